"""Exact, near and passage deduplication against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sellwise.llm import exact_dedup, near_dedup, substring_dedup
from sellwise.llm.components import connect

from made_up import words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def by_id(frame) -> dict:
    return {row["doc_id"]: row.asDict() for row in frame.collect()}


def test_exact_copies(odd_documents, odd_rows):
    groups = defaultdict(list)
    for doc_id, text in odd_rows:
        groups[fold(text)].append(doc_id)
    found = by_id(exact_dedup.find_copies(odd_documents))
    assert len(found) == len(odd_rows)
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for doc_id in ids:
            assert found[doc_id] == {
                "doc_id": doc_id, "keep_id": keep, "group_size": len(ids), "kept": doc_id == keep,
                "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
            }


def test_exact_dedup_keeps_columns(clashing):
    left = exact_dedup.drop_copies(clashing)
    assert left.columns == clashing.columns
    assert {r["doc_id"] for r in left.select("doc_id").collect()} == {3, 4, 6, 7, 9, 10, 11, 12, 13, 14, 15, None}


@pytest.mark.parametrize("bits", [0, 3, 24])
def test_filters_merge_without_loss(spark, bits):
    prints = spark.range(40_000).select((F.xxhash64("id") * 1).alias("fingerprint"))
    doubled = prints.union(prints.limit(300)).union(prints.limit(1)).union(prints.limit(1)).repartition(4)
    filters = exact_dedup.quotient_filters(doubled, bits)
    merged = exact_dedup.repeated_fingerprints(filters)
    short = doubled.select(exact_dedup.shorten(F.col("fingerprint"), bits).alias("fingerprint"))
    expected = short.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    assert sorted(merged.collect()) == sorted(expected.collect()) and expected.count() >= 300
    if bits == 0:
        size = filters.selectExpr("sum(length(slots) + length(remainders) + length(repeats))").first()[0]
        assert size < 5 * doubled.count()


def shingles(text: str | None) -> set:
    found = WORD.findall(fold(text))
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def test_near_copies(spark, odd_rows):
    # Made-up chains: each text differs from the one before by a word at its end.
    base = words(20, 100).split()
    rows = odd_rows + [(100 + k, " ".join(base[k * 3 :] + [f"end{j}" for j in range(k * 3)])) for k in range(12)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    for _ in rows:
        for a, one in sets.items():
            for b, two in sets.items():
                if one and two and 100 * len(one & two) >= 75 * len(one | two) and a is not None and b is not None:
                    component[a] = component[b] = min(component[a], component[b])
    found = by_id(near_dedup.find_near_copies(table))
    for doc_id, own in sets.items():
        assert found[doc_id] == {
            "doc_id": doc_id, "n_shingles": len(own), "component_id": component[doc_id],
            "kept": component[doc_id] == doc_id,
        }


def test_large_family_is_confirmed_in_cells(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CELL_DOCUMENTS", 10)
    monkeypatch.setattr(near_dedup, "CELL_SHINGLES", 1000)
    base = words(21, 80)
    rows = [(i, f"{base} tail{i}") for i in range(60)]
    found = near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r["component_id"] for r in found.collect()] == [0] * 60


def test_components_of_a_long_path(spark):
    path = spark.range(1, 200).select(F.col("id").alias("node"), (F.col("id") - 1).alias("other"))
    assert {tuple(r) for r in connect(path).collect()} == {(i, 0) for i in range(1, 200)}


def passages(rows: list, window: int = 20) -> dict:
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        found, gone = WORD.findall(text or ""), set()
        for i in range(len(found) - window + 1):
            run = tuple(found[i : i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        out[doc_id] = (len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
    return out


@pytest.mark.parametrize("window", [8, 20])
def test_repeated_passages(odd_documents, odd_rows, window):
    found = substring_dedup.remove_repeats(odd_documents, window).select("doc_id", "n_words", "n_removed", "kept_text")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == passages(odd_rows, window)


def test_passage_removal_keeps_columns_and_clean_texts(clashing, odd_rows):
    left = substring_dedup.drop_passages(clashing)
    assert left.columns == clashing.columns
    found = by_id(left)
    expected = passages(odd_rows)
    for doc_id, text in odd_rows:
        total, gone, kept = expected[doc_id]
        if gone and gone == total:
            assert doc_id not in found
        else:
            assert found[doc_id]["text"] == (kept if gone else text)


def test_repeated_rows_do_not_remove_each_other(spark):
    rows = [(1, words(30, 40))] * 2 + [(2, words(30, 40))]
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["n_removed"]) for r in found.collect()) == [(1, 0), (1, 0), (2, 40)]


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, near_dedup.drop_near_copies])
def test_copies_go_by_row(spark, drop):
    text = [words(60 + i, 30) for i in range(7)]
    rows = [
        (1, text[0]), (None, text[0]), (None, text[1]), (None, text[2]), (None, text[2].upper()),
        (2, text[3]), (3, text[3]), (2, text[4]), (3, text[5]), (4, text[6]), (4, text[6]), (5, None), (5, None),
    ]
    left = drop(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    found = sorted((r["text"] or "").lower() for r in left)
    assert found == sorted([*text, ""])
    ids = {(r["text"] or "").lower(): r["doc_id"] for r in left}
    assert [ids[t] for t in text] == [1, None, None, 3 if drop is exact_dedup.drop_copies else 2, 2, 3, 4]


def test_empty_table(no_documents):
    for operator in (
        exact_dedup.find_copies, exact_dedup.drop_copies, near_dedup.find_near_copies, near_dedup.drop_near_copies,
        substring_dedup.remove_repeats, substring_dedup.drop_passages,
    ):
        assert operator(no_documents).count() == 0


def test_passage_buckets_grow_with_the_text(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 1000)
    table = spark.createDataFrame([(i, "x" * 100) for i in range(50)] + [(51, None)], "doc_id long, text string")
    assert [substring_dedup.count_buckets(t) for t in (table, table.union(table), table.limit(0))] == [6, 11, 1]
