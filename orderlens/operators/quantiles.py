"""Exact and approximate percentiles of large columns.

Exact percentiles are read off order statistics: values are counted per
distinct value, a bucketed running count gives each value's position, and
only the few rows holding the wanted positions reach the driver. Memory
never grows with the number of distinct values, unlike a single
``percentile`` buffer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import running_total


def _positions(n: int, probs: Sequence[float]) -> list[tuple[int, int, float]]:
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo = math.floor(pos)
        out.append((lo, min(lo + 1, n - 1), pos - lo))
    return out


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    counts: dict[str, int] | None = None,
                    **bucket_kwargs) -> dict[str, list[float | None]]:
    """Linearly interpolated percentiles of each column, nulls skipped.

    Position ``p (n - 1)`` in the sorted non-null values (0-based); the
    result interpolates between the two neighbouring order statistics as
    ``lo + (hi - lo) * fraction``. An all-null column gives ``None``s.
    When ``counts`` is given it receives each column's non-null count.
    """
    columns = list(columns)
    long = (df.select(*[F.col(c).cast("double").alias(c) for c in columns])
            .unpivot([], columns, "column_name", "value")
            .where(F.col("value").isNotNull()))
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    stats = counted.groupBy("column_name").agg(F.sum("cnt").alias("n"),
                                               F.count(F.lit(1)).alias("distinct")).collect()
    totals = {r["column_name"]: r["n"] for r in stats}
    distinct = sum(r["distinct"] for r in stats)
    if counts is not None:
        counts.update({c: totals.get(c, 0) for c in columns})
    wanted: dict[str, list[tuple[int, int, float]]] = {
        c: _positions(totals[c], probs) for c in columns if totals.get(c)
    }
    if not wanted:
        return {c: [None] * len(probs) for c in columns}
    ranked = running_total(counted, ["value"], ["column_name"], weight="cnt", out="cum_end",
                           n=distinct, **bucket_kwargs)
    ranked = ranked.withColumn("cum_start", F.col("cum_end") - F.col("cnt"))
    cond = None
    for c, pos in wanted.items():
        idx = sorted({i for lo, hi, _ in pos for i in (lo, hi)})
        hit = F.lit(False)
        for i in idx:
            hit = hit | ((F.col("cum_start") <= F.lit(i)) & (F.col("cum_end") > F.lit(i)))
        part = (F.col("column_name") == F.lit(c)) & hit
        cond = part if cond is None else (cond | part)
    rows = ranked.where(cond).select("column_name", "value", "cum_start", "cum_end").collect()

    def value_at(c: str, i: int) -> float:
        for r in rows:
            if r["column_name"] == c and r["cum_start"] <= i < r["cum_end"]:
                return r["value"]
        raise RuntimeError(f"order statistic {i} of {c} not found")

    result: dict[str, list[float | None]] = {}
    for c in columns:
        if c not in wanted:
            result[c] = [None] * len(probs)
            continue
        vals = []
        for lo, hi, frac in wanted[c]:
            a, b = value_at(c, lo), value_at(c, hi)
            vals.append(a + (b - a) * frac)
        result[c] = vals
    return result


def exact_quantile(df: DataFrame, column: str, probs: Sequence[float], **kw) -> list[float | None]:
    return exact_quantiles(df, [column], probs, **kw)[column]


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                     rank_error: float = 0.001) -> list[float]:
    """Percentiles whose rank error is at most ``rank_error * n``.

    ``percentile_approx`` keeps a Greenwald-Khanna summary of size about
    ``1 / rank_error`` per partition and merges them, so it needs one pass
    and bounded memory; every returned value is one of the input values.
    """
    # A tenfold margin on the summary's nominal accuracy keeps the bound safe.
    accuracy = int(math.ceil(10.0 / rank_error))
    row = df.agg(F.percentile_approx(F.col(column).cast("double"), list(probs), accuracy)
                 .alias("q")).first()
    return list(row["q"]) if row and row["q"] is not None else [None] * len(probs)
