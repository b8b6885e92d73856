"""Range partitioning by sampled splitters.

Rows are ordered by a pair of 64-bit keys. A sample drawn in proportion to
each row's weight gives quantile boundaries, and a binary search in the
boundary list tells a row its range. Boundaries compare both keys, so a
first key shared by very many rows is spread over several ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.ranking import evenly_spaced

#: Sampled keys per range. The heaviest of many ranges then stays within
#: about a third of the mean.
SAMPLES_PER_RANGE = 100

#: Ranges per shuffle partition. Ranges are dealt to partitions by hash, which is even only for many.
RANGES_PER_PARTITION = 8


def range_count(spark: SparkSession, total: int, range_bytes: int) -> int:
    """Number of ranges that keeps each under ``range_bytes`` and all partitions busy."""
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(RANGES_PER_PARTITION * parallel, -(-total // range_bytes))


def sampled_splitters(df: DataFrame, first: Column, second: Column, weight: Column,
                      total: int, n_ranges: int) -> list[tuple[int, int]]:
    """At most ``n_ranges - 1`` ascending boundaries of near-equal total weight.

    ``total`` is the summed weight of ``df``. The sample has about
    ``SAMPLES_PER_RANGE * n_ranges`` keys. They are ranked in range buckets of
    their own, so no task holds them all and only the boundaries reach the caller.
    """
    if n_ranges < 2 or not total:
        return []
    scale = 1 << 40
    draw = F.pmod(F.xxhash64(first, second, F.lit("splitter")), F.lit(scale))
    chance = weight.cast("double") * (SAMPLES_PER_RANGE * n_ranges * scale / total)
    return evenly_spaced(df.where(draw < chance).select(first.alias("a"), second.alias("b")), ["a", "b"], n_ranges)


def range_index(first: Column, second: Column, splitters: list[tuple[int, int]]) -> Column:
    """Number of splitters at or below a row's keys, found by binary search."""
    if not splitters:
        return F.lit(0)
    a, b = (F.split(F.lit(",".join(str(s[i]) for s in splitters)), ",").cast("array<bigint>")
            for i in (0, 1))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))])

    def advance(pos: Column, step: Column) -> Column:
        at = pos + step - 1
        below = (F.get(a, at) < first) | ((F.get(a, at) == first) & (F.get(b, at) <= second))
        return F.when(F.coalesce(below, F.lit(False)), pos + step).otherwise(pos)

    return F.aggregate(steps, F.lit(0), advance)
