"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest reachable node) for all nodes of links ``a``, ``b``.

    Each round hangs neighbours under the smallest node near them, which
    shortens paths by half or more; the number of rounds grows with the
    logarithm of the longest path. Links never leave the executors. Between
    rounds they are kept in the shared checkpoint folder, so a lost executor
    costs one round at most. Nodes without links are not returned.
    """
    down = materialize(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where(
        "hi != lo").distinct())
    before = None
    while True:
        both = down.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(down.select("lo", "hi"))
        large = both.join(both.groupBy("u").agg(F.min("v").alias("m")), "u").where("v > u").select(
            F.col("v").alias("hi"), F.least("m", "u").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
        down = materialize(small.select("e.*").where("hi != lo").distinct())
        # Links are at rest when their number and checksum stay: every node then has one link, to its root.
        state = down.agg(F.count(F.lit(1)), F.sum(F.hash("hi", "lo").cast("long"))).first()
        if state == before or not state[0]:
            return down.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                down.select("lo", "lo").distinct())
        before = state
