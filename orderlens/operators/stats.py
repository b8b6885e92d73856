"""Exploratory statistics that return tables.

Statistics a chart would draw (histograms, box plots, correlation heat
maps) are returned as small DataFrames; the heavy part is always a
partial aggregate over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import equal_width_bin_left, round_half_even
from orderlens.operators.quantiles import exact_quantile, exact_quantiles
from orderlens.operators.ranking import share_of_total


def value_counts(df: DataFrame, column: str, count_name: str = "count",
                 pct_name: str = "percentage", digits: int = 2) -> DataFrame:
    """Count and rounded percentage per non-null value, most frequent first, then by value."""
    counts = (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias(count_name)))
    return (share_of_total(counts, count_name, pct_name, digits)
            .orderBy(F.desc(count_name), F.asc(column)))


def value_distribution(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Rows per non-null value, in value order."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)).orderBy(column))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-null values."""
    return df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)


DESCRIBE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("mean", T.DoubleType()), T.StructField("std", T.DoubleType()),
    T.StructField("min", T.DoubleType()), T.StructField("q25", T.DoubleType()),
    T.StructField("q50", T.DoubleType()), T.StructField("q75", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
])


def describe(df: DataFrame, columns: Sequence[str], **bucket_kwargs) -> DataFrame:
    """Count, mean, sample standard deviation, extremes and interpolated quartiles per column.

    Moments come from one aggregate; quartiles are exact order statistics.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    moments = df.agg(*aggs).first()
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75], **bucket_kwargs)
    rows = []
    for c in columns:
        n = moments[f"{c}__n"]
        std = moments[f"{c}__std"] if n and n >= 2 else None
        rows.append((c, n, moments[f"{c}__mean"], std, moments[f"{c}__min"],
                     *quartiles[c], moments[f"{c}__max"]))
    return df.sparkSession.createDataFrame(rows, DESCRIBE_SCHEMA)


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram over ``[min, max]`` with every bin present.

    Bin i covers ``[lo, hi)`` with ``lo = min + (i - 1) w`` and
    ``hi = min + i w``; the last bin also holds the maximum. A constant
    column gives one bin. The range is one aggregate row cross-joined back.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    rng = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    counted = (values.crossJoin(rng)
               .withColumn("bin", equal_width_bin_left("v", F.col("lo"), F.col("hi"), bins))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    spark = df.sparkSession
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .crossJoin(rng).where(F.col("lo").isNotNull() & ((F.col("hi") > F.col("lo")) | (F.col("bin") == 1))))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    edges = grid.select(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.col("lo"))
        .otherwise(F.col("lo") + (F.col("bin") - 1).cast("double") * width).alias("lo"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi"))
        .otherwise(F.col("lo") + F.col("bin").cast("double") * width).alias("hi"),
    )
    return (edges.join(counted, on="bin", how="left")
            .select("bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def quantile_trim(df: DataFrame, column: str, q: float = 0.99, **bucket_kwargs) -> DataFrame:
    """Rows whose value is strictly below the interpolated ``q`` percentile."""
    cut = exact_quantile(df, column, [q], **bucket_kwargs)[0]
    if cut is None:
        return df.limit(0)
    return df.where(F.col(column).cast("double") < F.lit(cut))


def box_stats(df: DataFrame, column: str, **bucket_kwargs) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts."""
    q1, med, q3 = exact_quantile(df, column, [0.25, 0.5, 0.75], **bucket_kwargs)
    v = F.col(column).cast("double")
    values = df.select(v.alias("v")).where(F.col("v").isNotNull())
    if q1 is None:
        schema = ("n bigint, q1 double, median double, q3 double, iqr double, lower_whisker double, "
                  "upper_whisker double, low_outliers bigint, high_outliers bigint")
        return df.sparkSession.createDataFrame([(0, None, None, None, None, None, None, 0, 0)], schema)
    iqr = q3 - q1
    lo_lim, hi_lim = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    vv = F.col("v")
    return values.agg(
        F.count(F.lit(1)).alias("n"),
        F.lit(q1).alias("q1"), F.lit(med).alias("median"), F.lit(q3).alias("q3"),
        F.lit(iqr).alias("iqr"),
        F.min(F.when(vv >= F.lit(lo_lim), vv)).alias("lower_whisker"),
        F.max(F.when(vv <= F.lit(hi_lim), vv)).alias("upper_whisker"),
        F.count_if(vv < F.lit(lo_lim)).alias("low_outliers"),
        F.count_if(vv > F.lit(hi_lim)).alias("high_outliers"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, in long form; null for a constant column.

    All pairs come from one aggregate of co-moments; ``try_divide`` turns a
    zero variance into null instead of an error.
    """
    cols = list(columns)
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [F.regr_sxy(y, x).alias(f"{a}__{b}__sxy"), F.regr_sxx(y, x).alias(f"{a}__{b}__sxx"),
                     F.regr_syy(y, x).alias(f"{a}__{b}__syy")]
    one = df.agg(*aggs)
    pairs = []
    for a in cols:
        for b in cols:
            i, j = sorted((cols.index(a), cols.index(b)))
            key = f"{cols[i]}__{cols[j]}"
            corr = F.try_divide(F.col(f"{key}__sxy"),
                                F.sqrt(F.col(f"{key}__sxx") * F.col(f"{key}__syy")))
            corr = F.when(F.col(f"{key}__sxx") * F.col(f"{key}__syy") > 0, corr)
            pairs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                  corr.alias("correlation")))
    return one.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def bounded_sample(df: DataFrame, key: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, each equally likely, reproducible.

    Rows are ordered by a seeded hash of the key (then the key) and the
    first ``n`` kept: a bounded top-n that each task pre-selects before the
    merge, independent of partitioning.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in the given order (a bounded top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def top_categories(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Categories with the most item rows; unknown products and null categories left out.

    Item rows are counted per product before the join, so a popular
    product is joined once rather than once per row.
    """
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    joined = per_product.join(products.select("product_id", "product_category_name"),
                              on="product_id", how="inner")
    counts = (joined.where(F.col("product_category_name").isNotNull())
              .groupBy("product_category_name").agg(F.sum("rows").cast("bigint").alias("item_rows")))
    return counts.orderBy(F.desc("item_rows"), F.asc("product_category_name")).limit(k)


def monthly_counts(df: DataFrame, ts: str, out: str = "total_orders") -> DataFrame:
    """Rows per ``yyyy-MM`` month of ``ts``; empty months are absent."""
    from orderlens.functions import month_bucket

    return (df.where(F.col(ts).isNotNull()).groupBy(month_bucket(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias(out)).orderBy("month"))


def percent(num: Column, den: Column, digits: int | None = None) -> Column:
    """``100 * num / den`` as a double, null on a zero denominator, optionally rounded."""
    pct = F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))
    return round_half_even(pct, digits) if digits is not None else pct
