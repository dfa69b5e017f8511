"""Main text of web pages, without the site's template.

The subtrees of each page's elements are hashed, and Spark counts per host on how many pages
each of them occurs. Subtrees that recur on many pages of their host belong to the template
and are deleted. Elements that are boilerplate by their tag or class go too, which also serves
hosts with few pages.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.config import broadcast_if_small
from sellwise.llm.tables import frugal, materialize

# A subtree with blocks inside, outside the article, is template from this many pages of its host on
# and this share of them. A single text block, or a part of the article, must recur on most pages:
# articles quote each other.
PAGES, SHARE = 5, 0.01
MOST_PAGES, MOST_SHARE = 10, 0.6

# Elements that flow within a line; all others start a new block.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output picture progress q rb rp rt
    ruby s samp small source span strike strong sub sup time track tt u var wbr""".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where a sibling of their kind starts, and where the search for it stops.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select", "datalist"}),
}
# Never part of the text.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer form head iframe map math menu nav noscript object script select style svg template
    textarea title video""".split()
)
BOILERPLATE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in a class or id that mark boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related respond share sharing
    sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget""".split()
)
ARTICLE_TAGS, MAIN_TAGS = {"article"}, {"main"}
NAME_PARTS = re.compile(r"[a-z]+")
MENTIONED = re.compile(r"(?:has|no|with|without)[-_]?[a-z]+")  # as in "content-with-sidebar"
PAGES_AT_ONCE = 500

Range = tuple[int, int]


def outermost(ranges: Iterable[Range]) -> list[Range]:
    """Nested ranges without those that lie in others, in order."""
    out: list[Range] = []
    for start, end in sorted(ranges, key=lambda r: (r[0], -r[1])):
        if not out or start >= out[-1][1]:
            out.append((start, end))
    return out


def inside(start: int, ranges: list[Range]) -> bool:
    """Whether one of some separate ranges, in order, holds ``start``."""
    at = bisect_right(ranges, start, key=lambda r: r[0]) - 1
    return at >= 0 and start < ranges[at][1]


@dataclass
class Element:
    """An open or closed element: the text pieces from ``start`` to ``end`` are its content."""

    tag: str
    start: int
    boilerplate: bool
    parts: list[bytes]  # digests of its children and its own text
    end: int = -1
    digest: int = 0
    has_blocks: bool = False
    holds_main: bool = False


class Page(HTMLParser):
    """Text pieces and elements of a page; a ``None`` piece separates blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str | None] = []
        self.open = [Element("", 0, False, [])]
        self.closed: list[Element] = []
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._end_element()
        self.main = self._main_parts()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag not in INLINE:
            self._end_text(tag)
            self.pieces.append(None)
        if tag in VOID:
            return
        self.open.append(Element(tag, len(self.pieces), _is_boilerplate(tag, dict(attrs)), []))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """An element without content, as XHTML writes it."""
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self._end_element()

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # as in HTML; the parser's own version raises errors

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            found = self.open[at].tag
            if found == tag:
                while len(self.open) > at:
                    self._end_element()
                return
            if tag in INLINE and found not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        words = " ".join(data.split())
        if words:
            self.open[-1].parts.append(words.encode())

    def _end_text(self, tag: str) -> None:
        """Close the paragraph, or the sibling, that a new block ends."""
        ends, stops = SIBLINGS.get(tag, ({"p"}, frozenset()))
        for at in range(len(self.open) - 1, 0, -1):
            found = self.open[at].tag
            if found in ends:
                while len(self.open) > at:
                    self._end_element()
                return
            if found in stops or (not stops and found not in INLINE):
                return

    def _end_element(self) -> None:
        done, parent = self.open.pop(), self.open[-1]
        done.end = len(self.pieces)
        block = done.tag not in INLINE
        if block:
            self.pieces.append(None)
        done.digest = xxhash.xxh3_64_intdigest(b"\0".join([done.tag.encode(), *done.parts]))
        parent.parts.append(done.digest.to_bytes(8, "little"))
        parent.has_blocks |= block or done.has_blocks
        done.boilerplate &= not done.holds_main
        parent.holds_main |= done.holds_main or (done.tag in ARTICLE_TAGS | MAIN_TAGS and not done.boilerplate)
        if block or done.boilerplate:
            self.closed.append(done)

    def _main_parts(self) -> list[Range]:
        """Piece ranges of the articles, or else of the main elements; none if the page marks neither."""
        dropped = outermost((e.start, e.end) for e in self.closed if e.boilerplate)
        for tags in (ARTICLE_TAGS, MAIN_TAGS):
            parts = [(e.start, e.end) for e in self.closed if e.tag in tags and e.end > e.start and not inside(e.start, dropped)]
            if parts:
                return outermost(parts)
        return []

    def text(self, template: frozenset[int] = frozenset()) -> str:
        """Blocks of the main text, joined by line feeds, without elements whose digest is in ``template``."""
        keep = bytearray(len(self.pieces)) if self.main else bytearray(b"\1") * len(self.pieces)
        for start, end in self.main:
            keep[start:end] = b"\1" * (end - start)
        for e in self.closed:
            if e.boilerplate or (e.tag == "header" and not self.main) or (template and self._number(e) in template):
                keep[e.start : e.end] = bytes(e.end - e.start)
        blocks, block = [], []
        for piece, kept in zip([*self.pieces, None], [*keep, 1], strict=True):
            if piece is None:
                words = " ".join("".join(block).split())
                if words:
                    blocks.append(words)
                block = []
            elif kept:
                block.append(piece)
        return "\n".join(blocks)

    def subtrees(self) -> list[int]:
        """Digests of the elements that may be template; what lies within boilerplate is left out."""
        found, border = set(), len(self.pieces) + 1
        for e in reversed(self.closed):  # parents come before their children, later siblings before earlier ones
            if e.start < border:
                border = e.start if e.boilerplate else border
                if e.parts and e.tag not in ("html", "body", "head", "article", "main"):
                    found.add(self._number(e))
        return sorted(found)

    def _number(self, e: Element) -> int:
        """The digest as a signed number, odd if the subtree must recur on most pages to be template."""
        strict = not e.has_blocks or inside(e.start, self.main)
        return (e.digest & ~1 | strict) - (1 << 63)


def _is_boilerplate(tag: str, attrs: dict[str, str | None]) -> bool:
    if tag in BOILERPLATE_TAGS or "hidden" in attrs:
        return True
    if not attrs or tag in ("html", "body"):
        return False
    if (attrs.get("role") or "").lower() in BOILERPLATE_ROLES or attrs.get("aria-hidden") == "true":
        return True
    if re.search(r"display\s*:\s*none", attrs.get("style") or ""):
        return True
    names = MENTIONED.sub("", f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower())
    return not BOILERPLATE_NAMES.isdisjoint(NAME_PARTS.findall(names))


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the digests of the subtrees that recur on many pages of each host.

    ``pages`` has columns host and html. Pages with the same main text count once, so copied
    articles are no template. A list has at most as many digests as 1 / SHARE pages have elements.
    """

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Page(html or "") for html in batch["html"].to_pylist()]
            yield pa.record_batch(
                [
                    batch["host"], pa.array([xxhash.xxh3_64_intdigest(p.text().encode()) - (1 << 63) for p in found], pa.int64()),
                    pa.array([p.subtrees() for p in found], pa.list_(pa.int64())),
                ],
                names=["host", "text_key", "subtrees"],
            )

    surveyed = pages.select("host", "html").where("host != ''").mapInArrow(
        frugal(survey), "host string, text_key long, subtrees array<long>"
    )
    surveyed = materialize(surveyed, "subtrees")
    texts = surveyed.select("host", "text_key").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    seen = surveyed.select("host", "text_key", F.explode("subtrees").alias("subtree")).distinct()
    counts = seen.groupBy("host", "subtree").agg(F.count("*").alias("pages")).where(F.col("pages") >= PAGES)
    strict = F.col("subtree").bitwiseAND(1) == 1
    most = (F.col("pages") >= MOST_PAGES) & (F.col("pages") >= MOST_SHARE * F.col("texts"))
    some = F.col("pages") >= SHARE * F.col("texts")
    template = counts.join(texts, "host").where(F.when(strict, most).otherwise(some))
    return materialize(template.groupBy("host").agg(F.collect_list("subtree").alias("template")), "templates")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Text comes from the page's articles, or its main elements, or else its whole body.
    Menus, headers, footers, sidebars, notices, adverts, forms, reader comments, scripts and
    the host's template are left out. White space within a block becomes one space; blocks
    are joined by line feeds.

    A null or empty page gives an empty text. Pages without a host in their URL have no
    template. Rows that repeat a page_id each give a row; other columns are not read.
    """
    named = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    joined = named.join(broadcast_if_small(site_templates(named)), "host", "left").select("page_id", "url", "html", "template")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PAGES_AT_ONCE):
                part = batch.slice(at, PAGES_AT_ONCE)
                rows = zip(part["html"].to_pylist(), part["template"].to_pylist(), strict=True)
                texts = [Page(html or "").text(frozenset(template or ())) for html, template in rows]
                columns = [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(frugal(run), f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages`` of a folder."""
    return extract_text(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
