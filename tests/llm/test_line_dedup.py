"""Removal of repeated line runs against a brute-force version."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from sellwise.llm import line_dedup

from made_up import words


def expected(rows: list, run: int, run_words: int = 20) -> dict:
    """(lines, removed lines, text left) by doc_id, looking at every run of lines in turn."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        lines, gone = text.split("\n") if text else [], set()
        words = [len(re.findall(r"[^\x20\x09-\x0D]+", line)) for line in lines]
        for i in range(len(lines)):
            for length in range(1, min(run, len(lines) - i) + 1):
                found = tuple(lines[i : i + length])
                if found in seen and sum(words[i : i + length]) >= (min(run_words, 2 * run) if length == run else run_words):
                    gone.update(range(i, i + length))
                seen.add(found)
        left = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        out[doc_id] = (len(lines), len(gone), left if gone else text)
    return out


@pytest.fixture(scope="module")
def line_rows(odd_rows):
    """The odd rows and made-up texts of few different lines, one of them very common."""
    pick = random.Random(5)
    lines = ["common", "", " ", *(words(50 + i, 4) for i in range(6))]
    texts = ["\n".join(pick.choices(lines, [9, 1, 1] + [2] * 6, k=pick.randint(1, 12))) for _ in range(60)]
    copied = "\n".join(words(80 + i, 5) for i in range(40))
    long = "\n".join(["common"] * 3000)
    return odd_rows + list(enumerate([*texts, copied, "new\n" + copied, copied, long, "common\n"], start=100))


@pytest.mark.parametrize("run", [1, 2, 3, 7])
def test_line_runs(spark, line_rows, run):
    table = spark.createDataFrame(line_rows, "doc_id long, text string").repartition(6)
    found = line_dedup.remove_line_runs(table, run).select("document.doc_id", "n_lines", "n_removed", "kept_text")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected(line_rows, run)


def test_long_passages_of_few_lines(spark):
    one, two, short = words(90, 20), words(91, 12) + "\n" + words(92, 8), words(93, 10) + "\n" + words(94, 9)
    rows = [(1, one), (2, two), (3, short), (4, one), (5, f"new\n{two}\nend"), (6, short), (7, f"{one}\n{one} more")]
    found = line_dedup.remove_line_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    left = {r[0]: r[1] for r in found.select("document.doc_id", "kept_text").collect()}
    assert left == dict(rows) | {4: "", 5: "new\nend", 7: f"{one} more"}


def test_blank_lines_and_brackets_stay(spark):
    code = "f() {\n  a\n}\n\n}\n\n\n\nend"
    found = line_dedup.remove_line_runs(spark.createDataFrame([(1, code), (2, "other\n" + code)], "doc_id long, text string"))
    assert {r["n_removed"] for r in found.collect()} == {0}


def test_repeated_rows_clashing_names_and_empty_table(spark, no_documents):
    text = "one a\ntwo b\nthree c\nfour d"
    table = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    for name in ("row_key", "removed", "document", "rank", "a.b"):
        table = table.withColumn(name, F.lit(1))
    found = line_dedup.remove_line_runs(table).select("document.*", "n_removed").collect()
    assert sorted((r["doc_id"], r["a.b"], r["n_removed"]) for r in found) == [(1, 1, 0), (1, 1, 0), (2, 1, 4)]
    assert line_dedup.remove_line_runs(no_documents).count() == 0
