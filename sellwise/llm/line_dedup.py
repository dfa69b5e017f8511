"""Removal of lines that repeat earlier ones, by a suffix array over line ids.

Every line start is a suffix of its document's sequence of line ids. The suffixes are sorted
by their first line, then by one line more in each pass: the rank of a suffix by ``n`` lines
and that of the next suffix give its rank by ``n + 1``. Suffixes with a common prefix then lie
side by side with equal ranks (an interval of the longest-common-prefix array). In each
interval the earliest suffix stays, and the others start a later copy. A copy of ``run`` lines
is removed unless it is mostly blank lines or brackets, a shorter one only if it holds enough
words: long passages go, and short common lines stay. Copies that overlap add up to the maximal repeated run. An order
deeper than ``run`` lines would not change what is deleted, so the passes end there. Suffixes
that are already unique leave the sort early.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sellwise.llm.tables import materialize, read_documents

RUN = 3
LINE_WORDS = 2  # and a run, if it has this many words a line on average: blank lines and brackets stay
RUN_WORDS = 20  # a copy of fewer lines than a run is removed if it has this many words
FIRST = -(1 << 63)  # a null doc_id comes before all others
# Keys with more than this share of all suffixes are joined by broadcast: there are fewer than 1 / share of them.
HOT_SHARE = 0.001


def line_starts(documents: DataFrame) -> DataFrame:
    """One row per line: row_key, doc_id, ``at`` (the line's number from 0), ``line`` (its hash) and its ``words``."""
    ids = F.transform(F.split("text", "\n"), lambda line: F.struct(F.xxhash64(line).alias("line"), _count_words(line).alias("words")))
    rows = documents.where("text != ''").select(
        _row_key().alias("row_key"), F.coalesce("doc_id", F.lit(FIRST)).alias("doc_id"), ids.alias("ids")
    )
    lines = rows.dropDuplicates(["row_key"]).select("row_key", "doc_id", F.posexplode("ids").alias("at", "id"))
    return lines.select("row_key", "doc_id", "at", "id.line", "id.words", F.col("id.words").alias("run_words"))


def _count_words(line: Column) -> Column:
    """Number of words between ASCII white space."""
    return F.size(F.array_remove(F.split(line, "[ \\t-\\r]+"), ""))


def _row_key():
    return F.xxhash64("doc_id", "text")


def rank_repeated(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """The suffixes whose ``keys`` occur more than once, with their ``rank`` in the order of the keys.

    ``later`` tells whether an equal suffix starts earlier. ``suffixes`` is a stored table.
    Ranks grow with the keys but leave gaps. ``words`` counts the words of a suffix's first
    line, ``run_words`` those of all lines that the keys stand for.
    """
    place = F.struct("doc_id", "at")
    repeated = suffixes.groupBy(*keys).agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    numbered = repeated.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranks = materialize(numbered.withColumn("rank_now", F.monotonically_increasing_id()), "line-ranks")
    frequent = F.col("n") > suffixes.count() * HOT_SHARE
    hot, others = F.broadcast(ranks.where(frequent)), ranks.where(~frequent)
    rest = suffixes.join(hot, keys, "left_anti")
    found = suffixes.join(hot, keys).unionByName(rest.join(others, keys))
    return found.select(
        "row_key", "doc_id", "at", "words", "run_words", F.col("rank_now").alias("rank"), (place > F.col("first")).alias("later")
    )


def later_copies(documents: DataFrame, run: int = RUN, run_words: int = RUN_WORDS) -> DataFrame:
    """(row_key, at, lines) of every copy that starts at line ``at`` and also starts earlier in the corpus.

    Copies have ``run`` lines with LINE_WORDS words each on average, or fewer lines with ``run_words`` words or more.
    """
    ranked = rank_repeated(materialize(line_starts(documents), "lines"), ["line"])
    copies = []
    following = Window.partitionBy("row_key").orderBy("at").rangeBetween(1, 1)
    for lines in range(1, run):
        # Without a ranked suffix ahead, the longer prefix is unique or passes the document's end.
        pairs = ranked.withColumn("next", F.first(F.struct("rank", "run_words")).over(following)).select(
            "row_key",
            "doc_id",
            "at",
            "words",
            "rank",
            F.col("next.rank").alias("ahead"),
            (F.col("words") + F.col("next.run_words")).alias("run_words"),
            (F.col("later") & (F.col("run_words") >= run_words)).alias("copy"),
        )
        pairs = materialize(pairs.where("ahead is not null or copy"), "line-pairs")
        copies.append(pairs.where("copy").select("row_key", "at", F.lit(lines).alias("lines")))
        ranked = rank_repeated(pairs.where("ahead is not null"), ["rank", "ahead"])
    wordy = ranked.where(F.col("later") & (F.col("run_words") >= min(run_words, LINE_WORDS * run)))
    return reduce(DataFrame.union, copies, wordy.select("row_key", "at", F.lit(run).alias("lines")))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    """Each text without the lines of the given numbers; null where none are given."""
    kept = []
    for text, numbers in zip(texts, removed, strict=True):
        if numbers is None:
            kept.append(None)
        else:
            gone = set(numbers)
            kept.append("\n".join([line for i, line in enumerate(text.split("\n")) if i not in gone]))
    return pd.Series(kept, dtype=object)


def remove_line_runs(documents: DataFrame, run: int = RUN, run_words: int = RUN_WORDS) -> DataFrame:
    """Remove every line in a run of lines that also starts earlier: in a smaller doc_id, or before in the text.

    A run has ``run`` lines with two words each on average, or fewer lines that hold ``run_words`` words or more together.

    Gives one row per document: ``document`` (a struct of all its columns, so their names
    cannot clash), ``n_lines``, ``n_removed`` and ``kept_text``. Lines end at ``\\n`` and are
    compared unchanged by 64-bit hashes; an empty line inside a text counts like any other.
    Runs are judged on the input, not on what is left. Null and empty texts have no lines and
    stay as they are. A null doc_id comes first.
    Rows with the same doc_id count as one place, so repeated rows do not remove each other.
    """
    covered = F.explode(F.sequence("at", F.col("at") + F.col("lines") - 1))
    removed = (
        later_copies(documents, run, run_words)
        .select("row_key", covered.alias("line"))
        .groupBy("row_key")
        .agg(F.collect_set("line").alias("removed"))
    )
    rows = documents.select(_row_key().alias("row_key"), F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"))
    text, changed = F.col("document.text"), F.col("removed").isNotNull()
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return rows.join(removed, "row_key", "left").select(
        "document",
        F.when(text != "", breaks + 1).otherwise(0).cast("long").alias("n_lines"),
        F.when(changed, F.size("removed")).otherwise(0).cast("long").alias("n_removed"),
        F.coalesce(_without(F.when(changed, text), "removed"), text).alias("kept_text"),
    )


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated line runs takes from each document of a folder."""
    result = remove_line_runs(read_documents(spark, folder).select("doc_id", "text"))
    kept = F.sha2(F.coalesce("kept_text", F.lit("")), 256)
    return result.select("document.doc_id", "n_lines", "n_removed", kept.alias("kept_sha256"))
