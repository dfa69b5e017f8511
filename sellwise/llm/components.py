"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellwise.llm.tables import materialize


def _hang_on_least(edges: DataFrame, smaller: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them and the node itself.

    ``edges`` has each link once, as (node, other) with other < node. Larger neighbours
    are moved, or with ``smaller`` the smaller ones and the node.
    """
    both = edges if smaller else edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    # Stored, so that adaptive execution can split the join of a node with very many neighbours.
    least = materialize(both.groupBy("node").agg(F.min("other").alias("least")), "least")
    if smaller:
        moved = edges.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        moved = moved.union(least.select("node", F.col("least").alias("other")))
    else:
        upward = edges.select(F.col("other").alias("node"), F.col("node").alias("up"))
        moved = upward.join(least, "node").select(
            F.col("up").alias("node"), F.least("node", "least").alias("other")
        )
    return moved.where("node > other").distinct()


def connect(edges: DataFrame) -> DataFrame:
    """(node, root) for every node but the roots, the root being the component's least node.

    ``edges`` has columns ``node`` and ``other`` in any direction. Each round hangs all
    neighbours of a node on the least one, until every component is a star; the number of
    rounds grows with the logarithm of the component size. Only two numbers a round reach
    the driver.
    """
    ordered = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    current = materialize(ordered.where("node > other").distinct(), "links")
    before = None
    while True:
        state = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())
        if state == before:
            return current.withColumnRenamed("other", "root")
        before = state
        current = materialize(_hang_on_least(_hang_on_least(current, smaller=False), smaller=True), "links")
