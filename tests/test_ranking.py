"""Bucketed global ranks, running totals and exact quantiles."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators.quantiles import exact_quantiles
from orderlens.operators.ranking import evenly_spaced, global_rank, quantile_score, rank_quantile_score, running_total


@pytest.fixture(scope="module")
def people(spark):
    rng = np.random.default_rng(3)
    # Made-up persons: most have one order, one person holds many.
    freq = np.where(rng.random(3000) < 0.7, 1, rng.integers(1, 9, 3000))
    freq[17] = 400
    pdf = pd.DataFrame({"uid": [f"u{i:05d}" for i in range(3000)], "freq": freq.astype("int64"),
                        "spend": np.round(rng.gamma(2.0, 50.0, 3000), 2)})
    return spark.createDataFrame(pdf).repartition(7)


def test_bucketed_rank_equals_single_window(people):
    exact = people.withColumn("r", F.row_number().over(Window.orderBy("freq", "uid")))
    bucketed = global_rank(people, ["freq", "uid"], out="r", rows_per_bucket=250)
    assert exact.select("uid", "r").exceptAll(bucketed.select("uid", "r")).count() == 0
    assert bucketed.count() == 3000


def test_grouped_running_totals_with_weights(people):
    exact = people.withColumn("c", F.sum("spend").over(
        Window.partitionBy("freq").orderBy("uid").rowsBetween(Window.unboundedPreceding, 0)))
    got = running_total(people, ["uid"], ["freq"], weight="spend", out="c", rows_per_bucket=100)
    joined = exact.alias("a").join(got.alias("b"), "uid")
    assert joined.where(F.abs(F.col("a.c") - F.col("b.c")) > 1e-6).count() == 0


def test_rank_does_not_depend_on_partitioning(people):
    a = global_rank(people.repartition(1), ["freq", "uid"], out="r", rows_per_bucket=300)
    b = global_rank(people.repartition(13), ["freq", "uid"], out="r", rows_per_bucket=300)
    assert a.exceptAll(b).count() == 0


def test_exact_quantiles_match_numpy(people):
    got = exact_quantiles(people, ["spend", "freq"], [0.2, 0.5, 0.99], rows_per_bucket=200)
    pdf = people.toPandas()
    for col in ("spend", "freq"):
        expected = np.percentile(pdf[col].astype(float), [20, 50, 99])
        assert np.allclose(got[col], expected, rtol=0, atol=1e-9)


def test_median_of_four(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert exact_quantiles(df, ["x"], [0.5])["x"] == [2.5]


def test_quintile_scores_share_ties(spark):
    vals = [1, 2, 2, 2, 3, 4, 5, 6, 7, 8]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    edges = exact_quantiles(df, ["x"], [0.2, 0.4, 0.6, 0.8])["x"]
    got = [r.s for r in df.select(quantile_score("x", edges).alias("s")).collect()]
    assert got == [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]


@pytest.mark.parametrize("n", [2, 3, 7, 10, 101, 999])
def test_rank_score_equals_qcut_of_ranks(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "rank")
    got = [r.s for r in df.select(rank_quantile_score("rank", n).alias("s")).orderBy("rank").collect()]
    expected = (pd.qcut(pd.Series(range(1, n + 1)), 5, labels=False) + 1).tolist()
    assert got == expected


def test_cuts_are_evenly_spaced(spark):
    numbers = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"), F.lit("x").alias("other"))
    cuts = [r[0] for r in evenly_spaced(numbers, ["v"], 8)]
    assert len(cuts) == 7 and all(abs(b - a - 125) <= 1 for a, b in zip([0, *cuts], [*cuts, 1000]))
    assert evenly_spaced(numbers, ["other"], 8) == [("x",)]
    assert evenly_spaced(numbers.limit(0), ["v"], 8) == [] and len(evenly_spaced(numbers.limit(3), ["v"], 8)) <= 3
