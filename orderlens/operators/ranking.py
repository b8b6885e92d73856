"""Exact global ranks and running totals without a single-task window.

A window with no partition, or partitioned by a key that one person or one
score value may dominate, runs in one task. Here the sort key is cut into
range buckets drawn from a sample, each bucket is ranked in its own task, and
running offsets are added for the few groups that straddle a bucket boundary.
The sample is ranked in the same way, so only one boundary per bucket reaches
the driver. Boundaries may be uneven; ranks are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.config import DEFAULTS
from orderlens.session import materialize

_BUCKET = "_rank_bucket"
_OFFSET = "_rank_offset"


def _typed_lit(value, dtype: T.DataType) -> Column:
    return F.lit(value).cast(dtype)


def _key_struct(names: Sequence[str]) -> Column:
    return F.struct(*[F.col(n).alias(f"k{i}") for i, n in enumerate(names)])


def _bucket_expr(names: Sequence[str], boundaries: list[tuple], types: list[T.DataType]) -> Column:
    """Bucket index = number of boundaries at or below the key, by binary search.

    ``boundaries`` is sorted ascending; the search takes log2(len) struct
    comparisons per row inside the JVM.
    """
    if not boundaries:
        return F.lit(0)
    bounds = F.array(*[
        F.struct(*[_typed_lit(v, t).alias(f"k{i}") for i, (v, t) in enumerate(zip(row, types))])
        for row in boundaries
    ])
    key = _key_struct(names)
    size = len(boundaries)
    levels = max(1, math.ceil(math.log2(size + 1)))
    steps = F.array(*[F.lit(1 << j) for j in range(levels - 1, -1, -1)])

    def step(acc: Column, width: Column) -> Column:
        nxt = acc + width
        return F.when((nxt <= F.lit(size)) & (key >= F.element_at(bounds, nxt)), nxt).otherwise(acc)

    return F.aggregate(steps, F.lit(0), step)


def evenly_spaced(df: DataFrame, names: Sequence[str], parts: int) -> list[tuple]:
    """At most ``parts - 1`` rows that cut sorted ``df`` into parts of equal length.

    The rows are ranked in range buckets themselves, so only the cuts reach the caller.
    """
    rows = materialize(df.select(*names))
    n = rows.count()
    at = F.col("_cut_rank")
    cuts = global_rank(rows, names, out="_cut_rank", n=n).where(
        (at < n) & (F.floor(at * parts / F.lit(n)) > F.floor((at - 1) * parts / F.lit(n))))
    return [tuple(r) for r in cuts.select(*names).distinct().orderBy(*names).collect()]


def _sample_boundaries(df: DataFrame, names: Sequence[str], n: int, buckets: int,
                       seed: int, oversample: int = 64) -> list[tuple]:
    fraction = min(1.0, oversample * buckets / max(n, 1))
    return evenly_spaced(df.select(*names).sample(withReplacement=False, fraction=fraction, seed=seed), names, buckets)


def running_total(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (),
                  weight: str | Sequence[str] | None = None,
                  out: str | Sequence[str] = "running_total",
                  rows_per_bucket: int | None = None,
                  seed: int = 17, n: int | None = None) -> DataFrame:
    """Add the inclusive running sum of ``weight`` (row count when None).

    ``weight`` and ``out`` may be equal-length lists to carry several sums
    through the same pass.

    Rows are taken in ascending ``(partition_by, order_by)`` order and the sum
    restarts for each ``partition_by`` group. The order key should be unique
    within a group; ties are then impossible and the result does not depend
    on partitioning. Every column must be non-null and orderable; negate a
    numeric key for a descending order. Pass ``n`` when the row count is
    already known to save a pass over the input.
    """
    rows_per_bucket = rows_per_bucket or DEFAULTS.rows_per_bucket
    names = list(partition_by) + list(order_by)
    n = df.count() if n is None else n
    buckets = max(1, math.ceil(n / rows_per_bucket))
    boundaries = _sample_boundaries(df, names, n, buckets, seed) if buckets > 1 else []
    types = [df.schema[c].dataType for c in names]
    staged = df.withColumn(_BUCKET, _bucket_expr(names, boundaries, types))

    weights = [weight] if isinstance(weight, str) or weight is None else list(weight)
    outs = [out] if isinstance(out, str) else list(out)
    w = Window.partitionBy(_BUCKET, *partition_by).orderBy(*order_by)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    locals_ = [F.row_number().over(w).cast("bigint") if wt is None else F.sum(F.col(wt)).over(frame)
               for wt in weights]

    if not boundaries:
        return staged.withColumns(dict(zip(outs, locals_))).drop(_BUCKET)

    offsets = _straddle_offsets(staged, partition_by, boundaries, weights, df.sparkSession)
    keys = [_BUCKET, *partition_by]
    joined = staged.join(F.broadcast(offsets), on=keys, how="left")
    added = {}
    for i, (o, wt, local) in enumerate(zip(outs, weights, locals_)):
        zero = F.lit(0) if wt is None else F.lit(0).cast(df.schema[wt].dataType)
        added[o] = local + F.coalesce(F.col(f"{_OFFSET}{i}"), zero)
    return joined.withColumns(added).drop(_BUCKET, *[f"{_OFFSET}{i}" for i in range(len(weights))])


def _straddle_offsets(staged: DataFrame, partition_by: Sequence[str], boundaries: list[tuple],
                      weights: list[str | None], spark) -> DataFrame:
    """Offsets of (bucket, group) pairs for groups cut by a bucket boundary.

    Only groups whose key equals a boundary's group part can span buckets,
    so the table has at most a few rows per bucket and is safe to broadcast.
    """
    measures = [(F.count(F.lit(1)) if wt is None else F.sum(F.col(wt))).alias(f"_size{i}")
                for i, wt in enumerate(weights)]
    if partition_by:
        groups = sorted({tuple(b[: len(partition_by)]) for b in boundaries})
        group_schema = T.StructType([staged.schema[c] for c in partition_by])
        cut = spark.createDataFrame(groups, group_schema)
        subset = staged.join(F.broadcast(cut), on=list(partition_by), how="left_semi")
    else:
        subset = staged
    sizes = subset.groupBy(_BUCKET, *partition_by).agg(*measures).collect()
    offset_types = [T.LongType() if wt is None else staged.schema[wt].dataType for wt in weights]
    zeros = [_zero(t) for t in offset_types]
    running: dict[tuple, list] = {}
    rows = []
    for r in sorted(sizes, key=lambda r: (tuple(r[c] for c in partition_by), r[_BUCKET])):
        g = tuple(r[c] for c in partition_by)
        before = running.get(g, list(zeros))
        rows.append((r[_BUCKET], *g, *before))
        running[g] = [b + (r[f"_size{i}"] if r[f"_size{i}"] is not None else zeros[i])
                      for i, b in enumerate(before)]
    schema = T.StructType(
        [T.StructField(_BUCKET, T.IntegerType())]
        + [staged.schema[c] for c in partition_by]
        + [T.StructField(f"{_OFFSET}{i}", t) for i, t in enumerate(offset_types)]
    )
    return spark.createDataFrame(rows, schema)


def _zero(dtype: T.DataType):
    """Additive zero of the Python type Spark uses for ``dtype``."""
    if isinstance(dtype, T.DecimalType):
        from decimal import Decimal

        return Decimal(0)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return 0.0
    return 0


def global_rank(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (),
                out: str = "rank", **kwargs) -> DataFrame:
    """1-based row number in ascending ``(partition_by, order_by)`` order, exact at any size."""
    return running_total(df, order_by, partition_by, weight=None, out=out, **kwargs)


def quantile_score(value: Column | str, edges: Sequence[float | Column], reverse: bool = False) -> Column:
    """Score 1..len(edges)+1: one plus the number of edges strictly below the value.

    Edges are right-closed, so equal values always share a score. With
    ``reverse`` the scale runs the other way (the top bin scores 1).
    """
    v = F.col(value) if isinstance(value, str) else value
    b = F.lit(1)
    for e in edges:
        b = b + F.when(v.cast("double") > (e if isinstance(e, Column) else F.lit(float(e))), 1).otherwise(0)
    return (F.lit(len(edges) + 2) - b) if reverse else b


def rank_quantile_score(rank: Column | str, n: int | Column, q: int = 5) -> Column:
    """Quantile bin of a 1-based rank among ``n``: ``max(1, ceil(q (rank - 1) / (n - 1)))``."""
    r = F.col(rank) if isinstance(rank, str) else rank
    if not isinstance(n, Column) and n <= 1:
        return F.lit(1)
    # Integer form of ceil(q (r - 1) / (n - 1)) avoids floating-point ties.
    num = F.lit(q) * (r - 1)
    den = F.greatest(n - 1, F.lit(1)) if isinstance(n, Column) else F.lit(n - 1)
    ceil_div = F.floor((num + den - 1) / den).cast("int")
    return F.greatest(F.lit(1), ceil_div)


def share_of_total(df: DataFrame, column: str, out: str, digits: int | None = 2,
                   scale: float = 100.0) -> DataFrame:
    """Add each row's percentage of the column total, rounded half to even.

    Meant for grouped results whose size is bounded by the number of groups;
    the total is one aggregate cross-joined back as a single row.
    """
    from orderlens.functions import round_half_even

    total = df.agg(F.sum(F.col(column)).alias("_total"))
    pct = F.try_divide(F.col(column).cast("double") * F.lit(scale), F.col("_total").cast("double"))
    if digits is not None:
        pct = round_half_even(pct, digits)
    return df.crossJoin(total).withColumn(out, pct).drop("_total")
