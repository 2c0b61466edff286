"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.storage import stored


def _hooked(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node around it.

    With ``both_ways`` this moves only larger neighbours (large star), else the
    node itself and its smaller neighbours (small star). ``edges`` run from the
    larger node to the smaller.
    """
    around = edges if not both_ways else edges.unionByName(
        edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    # Kept as a table, so that the join can split the many neighbours of one node.
    least = stored(around.groupBy("high").agg(F.min("low").alias("least"))
                   .withColumn("least", F.least("high", "least")), "least")
    joined = around.join(least, "high")
    if both_ways:
        moved = joined.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    return stored(moved.where(F.col("high") != F.col("low")).distinct(), "links")


def components(edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component: (node, component), both long.

    ``edges`` has two long columns of any name. Nodes without an edge to another
    node are left out. Each round points every node at a smaller one, alternately
    for its larger and its smaller neighbours, until only stars are left; the
    number of rounds grows with the logarithm of the longest path. Rounds are
    written to the shared folder and need no neighbourhood in one task.
    """
    a, b = edges.columns
    now = stored(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        new = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_000_007)).first()
        if new == state or not new[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        state = new
        now = _hooked(_hooked(now, True), False)
