"""Splits, fitted models, scoring and persistence."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from orderlens.operators import models as md


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    n = 1200
    # Made-up persons whose label follows a rule on two of three inputs.
    pdf = pd.DataFrame({"customer_unique_id": [f"p{i:05d}" for i in range(n)],
                        "Recency": rng.integers(0, 700, n).astype("int64"),
                        "Frequency": rng.integers(1, 6, n).astype("int64"),
                        "Monetary": np.round(rng.gamma(2, 80, n), 2)})
    pdf["Churn"] = ((pdf.Recency > 180) & (pdf.Frequency <= 2)).astype("int32")
    return spark.createDataFrame(pdf).cache()


def test_split_sizes_follow_largest_remainder():
    assert md.class_test_sizes({0: 7, 1: 3}, 0.2) == {0: 1, 1: 1}
    sizes = md.class_test_sizes({0: 1000, 1: 333}, 0.2)
    assert sum(sizes.values()) == math.ceil(0.2 * 1333)


def test_split_is_exact_and_partition_independent(planted):
    a = md.stratified_split(planted.repartition(2), "Churn", rows_per_bucket=200)
    b = md.stratified_split(planted.repartition(9), "Churn", rows_per_bucket=200)
    assert a.select("customer_unique_id", "split").exceptAll(b.select("customer_unique_id", "split")).count() == 0
    counts = {r.Churn: r["count"] for r in planted.groupBy("Churn").count().collect()}
    sizes = md.class_test_sizes(counts, 0.2)
    got = {r.Churn: r["count"] for r in a.where(F.col("split") == "test").groupBy("Churn").count().collect()}
    assert got == sizes


def test_tree_recovers_rule_and_reloads(planted, tmp_out):
    split = md.stratified_split(planted, "Churn")
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    fitted = md.fit_candidates(train, ["Recency", "Frequency", "Monetary"], "Churn",
                               {k: v for k, v in md.churn_candidates(train.count()).items() if k == "decision_tree"})
    model = fitted["decision_tree"]
    scored = md.score(test, model, "p", "flag")
    acc = scored.select(F.avg((F.col("flag") == F.col("Churn")).cast("double"))).first()[0]
    assert acc >= 0.95
    model.write().overwrite().save(f"{tmp_out}/tree")
    again = md.score(test, PipelineModel.load(f"{tmp_out}/tree"), "p", "flag")
    assert scored.select("customer_unique_id", "p").exceptAll(again.select("customer_unique_id", "p")).count() == 0
    names = [n for n, _ in md.feature_importance(model, ["Recency", "Frequency", "Monetary"])]
    assert set(names) == {"Recency", "Frequency", "Monetary"}


def test_retention_encoding_keeps_all_levels(spark):
    rows = [(f"u{i}", i % 2, 1.0, 0, 2.0, 3.0, None, 4.0, pt, 1, 5.0, 6.0, None, cat, 3, 2)
            for i, (pt, cat) in enumerate([("voucher", "b"), ("card", "a"), ("card", "other")])]
    df = spark.createDataFrame(rows, "customer_unique_id string, repeat_within_90 int, delivery_days double, "
                               "late_delivery int, delivery_difference_days double, approval_time_hours double, "
                               "order_value decimal(18,2), review_score double, payment_type string, "
                               "payment_installments int, avg_price double, avg_freight double, n_items long, "
                               "category string, purchase_month int, purchase_dayofweek int")
    m = md.retention_model_matrix(df).orderBy("customer_unique_id").collect()
    names = m[0].feature_names
    assert names[12:] == ["payment_type_card", "payment_type_voucher", "category_a", "category_b", "category_other"]
    first = dict(zip(names, m[0].features))
    assert first["order_value"] == 0.0 and first["n_items"] == 0.0
    assert first["payment_type_voucher"] == 1.0 and first["category_b"] == 1.0


def test_model_matrix_matches_pandas_one_hot(spark, data_root):
    import os

    import oracle
    from orderlens.plans import jobs

    data = os.path.join(data_root, "sf0.01")
    with open(os.path.join(os.path.dirname(__file__), "..", "orderlens", "plans", "sql",
                           "first_order_features_90.sql"), encoding="utf-8") as fh:
        pdf = oracle.duckdb_views(data).execute(fh.read()).df()
    numeric = pdf[md.RETENTION_NUMERIC].astype(float)
    numeric[["order_value", "n_items"]] = numeric[["order_value", "n_items"]].fillna(0.0)
    parts = [numeric]
    names = list(md.RETENTION_NUMERIC)
    for col in md.RETENTION_CATEGORICAL:
        levels = sorted(pdf[col].unique())
        parts.append(pd.DataFrame({f"{col}_{v}": (pdf[col] == v).astype(float) for v in levels}))
        names += [f"{col}_{v}" for v in levels]
    expected = pd.concat(parts, axis=1)
    expected.index = pdf.customer_unique_id
    got = jobs.retention_model_matrix(spark, data).collect()
    assert len(got) == len(pdf)
    assert list(got[0].feature_names) == names
    for r in got:
        assert np.allclose(r.features, expected.loc[r.customer_unique_id].to_numpy(), rtol=0, atol=1e-9)
        assert r.label == int(pdf.loc[pdf.customer_unique_id == r.customer_unique_id, "repeat_within_90"].iloc[0])


def test_split_of_repeated_and_missing_keys_is_exact(spark):
    rows = [(None if i % 3 == 0 else f"p{i % 7}", i % 2, i) for i in range(500)]
    df = spark.createDataFrame(rows, "customer_unique_id string, y int, n int")
    split = md.stratified_split(df, "y").collect()
    assert sorted(r.n for r in split) == list(range(500))
    assert [sum(r.split == "test" and r.y == c for r in split) for c in (0, 1)] == [50, 50]


def test_split_moves_only_rows_near_the_cut(spark):
    """Rows of one class stay spread over the tasks that read them."""
    df = spark.range(0, 40_000, 1, 8).select(F.col("id").cast("string").alias("customer_unique_id"), F.lit(0).alias("y"))
    split = md.stratified_split(df, "y")
    sizes = [r["count"] for r in split.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and max(sizes) <= 5_000
    assert split.where("split = 'test'").count() == 8_000


def test_training_rows_are_spread_evenly_and_in_a_fixed_order(spark):
    df = spark.range(35_000).select(F.col("id").cast("string").alias("customer_unique_id"))
    spread = md.spread_rows(df, 35_000).rdd.map(lambda r: r[0]).glom().collect()
    assert len(spread) == 4 and max(map(len, spread)) < 10_000
    assert spread == md.spread_rows(df.repartition(7), 35_000).rdd.map(lambda r: r[0]).glom().collect()


def test_tree_rows_keep_their_nodes_and_the_model_stays_the_same(spark, planted):
    """Rows are not sent down all trees again on each level, and the trees are those of a fit that does so."""
    trees = [*md.churn_candidates(900).values(), *md.repeat_candidates(900).values(), md.retention_forest(9)]
    trees = [t for t in trees if t.hasParam("maxDepth")]
    assert len(trees) == 5 and all(t.getCacheNodeIds() and t.getCheckpointInterval() == -1 for t in trees)
    forest = md.churn_candidates(900)["random_forest"].setNumTrees(10)
    inputs = ["Recency", "Frequency", "Monetary"]
    kept, walked = (md.numeric_pipeline(inputs, forest.setCacheNodeIds(keep), "Churn").fit(planted) for keep in (True, False))
    assert kept.stages[-1].toDebugString.split("\n")[1:] == walked.stages[-1].toDebugString.split("\n")[1:]
