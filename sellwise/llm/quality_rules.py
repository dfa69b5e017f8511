"""Quality rules: a table of thresholds compiled into one projection of text ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.llm.tables import read_documents

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are as with his they be at this from have or by "
    "der die das und ist nicht ein eine zu den mit von auf für im dem sich des "
    "le la les de des et est un une que qui dans en du pour pas sur au "
    "el los las y es una por con para del se su al lo como"
).split()
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")

# Each rule: measure, lowest and highest accepted value (None: no limit on that side).
RULES: dict[str, tuple[str, float | None, float | None]] = {
    "word_length": ("mean_word_chars", 1.5, 25),
    "symbols": ("symbol_ratio", None, 0.3),
    "stop_words": ("stop_word_ratio", 0.001, None),
    "repeated_lines": ("dup_line_ratio", None, 0.5),
}


def _windows(words: Column) -> Column:
    """Hashes of all runs of REPEAT_WINDOW words."""
    last = F.size(words) - REPEAT_WINDOW + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW)))


def _covered(windows: Column) -> Column:
    """Words inside windows that occur at least twice, from the window hashes in text order."""
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    last = F.size(windows) - 1

    def repeated(sorted_pairs: Column) -> Column:
        return F.filter(
            sorted_pairs,
            lambda p, k: ((k > 0) & (sorted_pairs[F.greatest(k - 1, F.lit(0))]["h"] == p["h"]))
            | ((k < last) & (sorted_pairs[F.least(k + 1, last)]["h"] == p["h"])),
        )

    # The lambda over a one-element array names the sorted pairs, so they are sorted once.
    hits = F.transform(F.array(pairs), lambda s: F.sort_array(F.transform(repeated(s), lambda p: p["i"])))[0]
    total = F.aggregate(
        hits,
        F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("at")),
        lambda acc, i: F.struct(
            (acc["n"] + F.least(i - acc["at"], F.lit(REPEAT_WINDOW))).alias("n"), i.alias("at")
        ),
        lambda acc: acc["n"],
    )
    return total


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``row`` (all its columns) and ``quality`` (a struct of text measures).

    Words are runs of characters other than ASCII white space. A null or empty text
    has no words and all its counts are 0. ``n_stop_words`` is null, and its rule idle, where ``lang``
    names a language without listed stop words. The input's columns stay inside ``row``,
    so none of their names can clash.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    listed = F.coalesce(F.col("lang").isin(*STOP_WORD_LANGUAGES), F.lit(True)) if "lang" in documents.columns else F.lit(True)
    split = documents.select(
        F.struct("*").alias("row"),
        F.array_remove(F.split(value, SPACE + "+"), "").alias("words"),
        F.regexp_count(value, F.lit(SYMBOLS)).alias("n_symbols"),
        F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        listed.alias("listed"),
    )
    counted = split.select(
        "row",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.col("listed"), F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS)))).alias("n_stop_words"),
        _windows(F.col("words")).alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words"]
    n_repeat = F.when(repeats, _covered(F.col("windows"))).otherwise(0).cast("long")
    return counted.select(
        "row", F.struct(*(F.col(n).cast("long").alias(n) for n in names), n_repeat.alias("n_repeat_words")).alias("quality")
    )


def verdict(rules: dict[str, tuple[str, float | None, float | None]] = RULES) -> Column:
    """Names of the rules that a measured row breaks, compiled from the threshold table."""
    q = F.col("quality")
    n_words = F.greatest(q["n_words"], F.lit(1))
    measures = {
        "mean_word_chars": q["word_chars"] / n_words,
        "symbol_ratio": q["n_symbols"] / F.greatest(q["word_chars"], F.lit(1)),
        "stop_word_ratio": q["n_stop_words"] / n_words,
        "dup_line_ratio": q["n_dup_lines"] / F.greatest(q["n_lines"], F.lit(1)),
    }
    broken = []
    for name, (measured, low, high) in rules.items():
        value = measures[measured]
        outside = F.lit(False)
        if low is not None:
            outside = outside | (value < low)
        if high is not None:
            outside = outside | (value > high)
        broken.append(F.when(outside, F.lit(name)))
    return F.array_compact(F.array(*broken))


def base_failed() -> Column:
    """Under 20 words, or over 30 % of the words in runs that the text repeats."""
    q = F.col("quality")
    return (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = measure(read_documents(spark, folder).select("doc_id", "text", "lang"))
    q = F.col("quality")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select(
        "row.doc_id",
        *(q[n].alias(n) for n in names),
        base_failed().alias("base_failed"),
        (~base_failed() & (F.size(verdict()) == 0)).alias("kept"),
        verdict().alias("broken_rules"),
    )


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    good = ~base_failed() & (F.size(verdict()) == 0)
    # The row number keeps the optimizer from copying all measures into the filter, once for each use.
    once = F.monotonically_increasing_id() >= 0
    return measure(documents).select("row", (good & once).alias("good")).where("good").select("row.*")
