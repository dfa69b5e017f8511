"""Chat formatting: turns of typed content parts become one marked-up text per conversation.

The template is ``<turn ROLE>BODY</turn>`` and a line feed for each turn. Inside roles
and texts, ``\\\\`` is written ``\\\\s``, ``<`` is ``\\\\l`` and ``>`` is ``\\\\g``, so no text can
open or close a turn and the original comes back exactly. An image, audio clip or
document stands as ``<KIND>``; the n-th placeholder belongs to the n-th attachment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,reference:string,tokens:int>"
END = "</turn>\n"
ATTACHMENTS = ("image", "audio", "document")


def escape(text: Column) -> Column:
    """Write control characters of the template as two-character sequences."""
    out = F.coalesce(text, F.lit(""))
    for plain, written in (("\\", "\\s"), ("<", "\\l"), (">", "\\g")):
        out = F.replace(out, F.lit(plain), F.lit(written))
    return out


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    for plain, written in ((">", "\\g"), ("<", "\\l"), ("\\", "\\s")):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """A content list that holds one text part."""
    return F.array(
        F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("reference"), F.lit(0).alias("tokens"))
    ).cast(f"array<{PART}>")


def _visit(parts: Column) -> Column:
    """Flatten the parts of a turn: escaped texts, and a placeholder for each attachment."""
    return F.array_join(
        F.transform(
            parts,
            lambda p: F.when(
                p["kind"].isin(*ATTACHMENTS), F.concat(F.lit("<"), p["kind"], F.lit(">"))
            ).otherwise(escape(p["text"])),
        ),
        "",
    )


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, content).

    ``content`` is an array of parts (kind, text, reference, tokens). The result has
    ``formatted``; ``loss_spans``, the start (from 0) and length in characters of each
    body that ``trained_role`` wrote; ``attachments``, the kind, reference and token
    count of every placeholder in order; and ``attachment_tokens``, their sum.

    Turns are ordered by number (null first), then role, then body, so repeated
    turns stay and their order is fixed. Null roles, texts and contents count as
    empty. Other columns are not read.
    """
    content = F.coalesce("content", F.array().cast(f"array<{PART}>"))
    flat = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        _visit(content).alias("body"),
        F.filter(content, lambda p: p["kind"].isin(*ATTACHMENTS)).alias("found"),
    ).withColumn("head", F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">")))
    piece = F.concat("head", "body", F.lit(END))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body", "found")
    placed = flat.select(
        "conv_id",
        piece.alias("piece"),
        (F.sum(F.length(piece)).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.length(piece)).alias("at"),
        F.length("head").alias("skip"),
        F.length("body").alias("length"),
        (F.col("role") == trained_role).alias("trained"),
        "found",
    )
    together = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "piece", "skip", "length", "trained", "found"))).alias("turns")
    )
    attachments = F.transform(
        F.flatten(F.transform("turns", lambda t: t["found"])),
        lambda p: F.struct(p["kind"].alias("kind"), p["reference"].alias("reference"), p["tokens"].alias("tokens")),
    )
    return together.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t["trained"]),
            lambda t: F.struct((t["at"] + t["skip"]).alias("start"), t["length"].alias("length")),
        ).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, p: n + F.coalesce(p["tokens"], F.lit(0))).alias(
            "attachment_tokens"
        ),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), unescaped."""
    pieces = F.filter(F.split(formatted, END), lambda x: x != "")

    def parse(piece: Column) -> Column:
        head = F.substring_index(piece, ">", 1)
        return F.struct(
            unescape(F.substr(head, F.lit(len("<turn ") + 1))).alias("role"),
            unescape(F.substr(piece, F.length(head) + 2)).alias("text"),
        )

    return F.transform(pieces, parse)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"]))), ""
    )


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Format text-only conversations (conv_id, turn, role, text) and digest what reads back."""
    formatted = format_conversations(conversations.withColumn("content", text_part(F.col("text"))))
    line = F.lit("\n")
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], line, t["text"], line))
    return formatted.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
