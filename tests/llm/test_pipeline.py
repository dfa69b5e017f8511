"""The corpus pipeline end to end over made-up documents."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
import numpy as np

from made_up import SCHEMA, words


def prose(seed: int, count: int = 80) -> str:
    """Made-up clean text: random words among frequent ones."""
    return " ".join(f"the {w}" for w in words(seed, count).split())


def test_stages_keep_clean_documents(spark, tmp_path, odd_documents):
    passage = prose(50, 40)
    rows = [
        (1, prose(51)), (2, prose(51)), (3, prose(52)), (4, prose(52) + " end"), (5, "buy now " * 50), (6, None),
        (7, prose(53) + " " + passage), (8, passage + " " + prose(54)), (9, prose(55)),
    ]
    docs = spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows], SCHEMA)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == odd_documents.columns and docs.dtypes == odd_documents.dtypes
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(left["quality rules"]) == {1, 2, 3, 4, 7, 8, 9}
    assert set(left["exact dedup"]) == {2, 3, 4, 7, 8, 9}
    assert set(left["near dedup"]) == {2, 3, 7, 8, 9}
    texts = left["substring dedup"]
    assert set(texts) == {2, 3, 7, 8, 9} and texts[7] == dict(rows)[7] and texts[8].split() == prose(54).split()


def test_run_packs_all_that_is_left(spark, tmp_path, library):
    """The sequences hold the ids of every clean text, end to end, and nothing else."""
    texts = {1: prose(60), 2: prose(61, 3000), 3: prose(62), 4: "buy now " * 50}
    rows = [(i, t, "en", "made-up", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect()
    ids = {i: b"".join(r["token_ids"] for r in packed if r["doc_id"] == i) for i in texts}
    assert ids == {i: np.array([*library(t), 0], "<u4").tobytes() if i < 4 else b"" for i, t in texts.items()}
    ends = defaultdict(int)
    for r in sorted(packed, key=lambda r: r["offset"]):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 2048


def test_run_on_an_empty_table(spark, tmp_path, no_documents):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
