"""Items sold in the same week, against a plain count of pairs."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from sellwise.operators import baskets

SCHEMA = "accountid string, item string, yearweek string, qty int"


@pytest.fixture(scope="module")
def sold():
    """Baskets of one large and ten small accounts."""
    large = [("a", f"i{n:02d}", f"2015{w:02d}", 1) for n in range(40) for w in range(1, 9) if (n + w) % 3]
    small = [(f"b{k}", f"i{n:02d}", f"2015{w:02d}", 1) for k in range(10) for n in range(k, k + 3) for w in range(1, 5)]
    return large + small


@pytest.mark.parametrize("lane_items", [3, 256])
def test_pairs_equal_a_plain_count(spark, monkeypatch, sold, lane_items):
    monkeypatch.setattr(baskets, "LANE_ITEMS", lane_items)
    content = {}
    for account, item, week, _ in sold:
        content.setdefault((account, week), set()).add(item)
    want = Counter(pair for items in content.values() for pair in combinations(sorted(items), 2))
    rows = baskets.pairs_together(spark.createDataFrame(sold, SCHEMA), 4).collect()
    assert {(r.item_a, r.item_b): r.together for r in rows} == {k: n for k, n in want.items() if n >= 4}


def test_rows_that_meet_are_not_broadcast(spark, sold):
    """Their stored files are small, but every row holds a list of weeks."""
    pairs = baskets.pairs_together(spark.createDataFrame(sold, SCHEMA), 4)
    assert "SortMergeJoin [accountid" in pairs._jdf.queryExecution().executedPlan().toString()
