"""Hard negatives against a plain comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

import pytest

from sellwise.llm import hard_negatives
from sellwise.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up(count: int, seed: int) -> list[tuple]:
    """Made-up unit-like vectors around a centre per label, with many ties."""
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(count):
        label = pick.randrange(4)
        rows.append((i, [round(c + pick.gauss(0, 0.7), 1) for c in centres[label]], label))
    return rows


ODD = [
    (1000, None, 1), (1050, [1.0] * 6, None), (1100, [1.0, None, 1.0], 1), (1150, [float("nan")] * 6, 1), (1200, [float("inf")] * 6, 2),
    (1250, [], 2), (1300, [0.5, 0.25], 1), (None, [1.0] * 6, 1), (1350, [0.0] * 6, 3), (1400, [3000.5] * 6, 0), (1450, [1.0] * 6, 9),
]


def plain_mining(rows: list[tuple], every: int) -> list[tuple]:
    good = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label in dict.fromkeys((i, v and tuple(v) if v != [] else (), label) for i, v, label in rows)
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, anchor, label in good:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v, strict=False)), i, other == label) for i, v, other in good if i != a)
        for s, p, _ in [x for x in scored if x[2]][:5]:
            window = [(n, i) for n, i, same in scored if not same and 50 * -s <= 100 * -n <= 95 * -s]
            out += [(a, p, k + 1, i, -s, -n) for k, (n, i) in enumerate(window[:3])]
    return sorted(out)


@pytest.mark.parametrize("tree_anchors", [2048, 7])
def test_equals_plain_mining(spark, tree_anchors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", tree_anchors)
    monkeypatch.setattr(hard_negatives, "BLOCK_TREES", 2)
    monkeypatch.setattr(hard_negatives, "TASK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 64)
    rows = [(i, [float.fromhex(float(x).hex()) for x in v], label) for i, v, label in made_up(600, 3)]
    table = spark.createDataFrame(rows + ODD + rows[:40], SCHEMA).repartition(3)
    stored = [(r["vec_id"], r["embedding"], r["label"]) for r in table.collect()]  # as 32-bit floats
    found = mine_negatives(table, anchor_every=10)
    expected = plain_mining(stored, 10)
    assert expected
    assert sorted(map(tuple, found.collect())) == expected


def test_empty_table_and_clashing_columns(spark):
    assert mine_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    table = spark.createDataFrame([(i, v, label, 1, 2) for i, v, label in made_up(120, 4)], SCHEMA + ", row int, tree int")
    assert sorted(map(tuple, mine_negatives(table, 20).collect())) == plain_mining([tuple(r)[:3] for r in table.collect()], 20)


def test_few_rows_are_scored_again(spark):
    """Far from the window, a parent's score is enough."""
    import numpy as np
    import pyarrow as pa

    near = np.array([[1000 + k, 0] for k in range(30)])
    tree = hard_negatives.span(np.arange(30), np.zeros(30, int), near)
    batch = pa.record_batch(
        [pa.array(range(500)), pa.array([1] * 500), pa.array([[k, 0] for k in range(500)])], names=["vec_id", "label", "vector"]
    )
    rows = hard_negatives.Rows(batch, 2)
    scored = []
    score = rows.score
    rows.score = lambda some, anchor: scored.append(len(some)) or score(some, anchor)
    results = list(rows.walk(tree, lambda i: (np.ones(500, bool), 450_000, np.inf)))
    assert scored[0] == 500 and max(scored[1:]) < 100
    for i, found, scores in results:
        assert scores.tolist() == [int(tree.vectors[i][0]) * k for k in found.tolist()]
        assert len(found) == sum(int(tree.vectors[i][0]) * k >= 450_000 for k in range(500))
