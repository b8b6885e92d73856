"""Stage jobs write their outputs, overwrite on rerun and hand off through storage."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from orderlens.plans import jobs

SQL = os.path.join(os.path.dirname(__file__), "..", "orderlens", "plans", "sql")


def sql(name):
    with open(os.path.join(SQL, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def test_raw_ingest_writes_seven_identical_copies(spark, data_root, tmp_out):
    data = os.path.join(data_root, "sf0.001")
    summary = {r.table_name: r for r in jobs.raw_ingest(spark, data, tmp_out).collect()}
    assert len(summary) == 9
    first = {}
    for name in ("shop_orders", "customers", "order_items", "payments", "reviews", "products", "sellers"):
        copy = spark.read.parquet(f"{tmp_out}/cleaned/{name}")
        source = spark.read.parquet(f"{data}/{name}.parquet")
        assert copy.count() == summary[name].row_count
        assert copy.exceptAll(source).count() == 0 and source.exceptAll(copy).count() == 0
        first[name] = copy.collect()
    assert not os.path.exists(f"{tmp_out}/cleaned/geolocation")
    jobs.raw_ingest(spark, data, tmp_out)
    for name, rows in first.items():
        assert sorted(spark.read.parquet(f"{tmp_out}/cleaned/{name}").collect()) == sorted(rows)


def test_missing_table_is_skipped(spark, data_root, tmp_out):
    import shutil

    data = os.path.join(tmp_out, "partial")
    os.makedirs(data)
    for name in ("shop_orders", "customers"):
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), data)
    names = {r.table_name for r in jobs.raw_ingest(spark, data, os.path.join(tmp_out, "out")).collect()}
    assert names == {"shop_orders", "customers"}


def test_churn_training_saves_a_reloadable_best_model(spark, data_root, tmp_out):
    data = os.path.join(data_root, "sf0.01")
    comparison = jobs.churn_model_train_select(spark, data, tmp_out).collect()
    assert [r.model for r in comparison][0] == comparison[0].model
    assert len(comparison) == 3
    for r in comparison:
        for m in ("accuracy", "precision", "recall", "f1_score", "roc_auc"):
            assert 0.0 <= r[m] <= 1.0
    tree = [r for r in comparison if r.model == "decision_tree"][0]
    assert tree.accuracy >= 0.95
    aucs = [r.roc_auc for r in comparison]
    assert aucs == sorted(aucs, reverse=True)
    scored = jobs.churn_risk_scoring(spark, data, tmp_out)
    assert scored.where((F.col("Churn_Probability") >= 0.5) != (F.col("Predicted_Churn") == 1)).count() == 0
    flagged = scored.where("Predicted_Churn = 1").count()
    high = spark.read.option("header", True).csv(f"{tmp_out}/high_risk_customers")
    assert high.count() == flagged
    first = sorted(scored.select("customer_unique_id", "Churn_Probability").collect())
    again = jobs.churn_risk_scoring(spark, data, tmp_out)
    assert sorted(again.select("customer_unique_id", "Churn_Probability").collect()) == first


def test_full_refresh_resumes_finished_stages(spark, data_root, tmp_out):
    data = os.path.join(data_root, "sf0.001")
    first = {r.stage: r for r in jobs.full_refresh_run(spark, data, tmp_out).collect()}
    assert all(r.status == "ran" for r in first.values())
    assert {"raw_ingest", "rfm_segment_build", "churn_risk_scoring", "retention_90_train_score",
            "repeat_180_train_score", "reports"} == set(first)
    again = {r.stage: r for r in jobs.full_refresh_run(spark, data, tmp_out).collect()}
    assert all(r.status == "resumed" for r in again.values())
    assert {k: v.rows for k, v in again.items()} == {k: v.rows for k, v in first.items()}
    scored = spark.read.parquet(f"{tmp_out}/churn_risk_scoring/rfm_customer_segments_scored")
    assert scored.count() == first["rfm_segment_build"].rows
    assert os.path.isdir(f"{tmp_out}/reports/watchlist_csv")


def test_saved_retention_model_scores_the_feature_table_alone(spark, data_root, tmp_out):
    from pyspark.ml import PipelineModel

    from orderlens.operators.models import positive_probability

    data = os.path.join(data_root, "sf0.001")
    scored = jobs.retention_90_train_score(spark, data, tmp_out)
    rows = sorted(scored.select("customer_unique_id", "Repeat_Probability").collect())
    assert all(0.0 <= r.Repeat_Probability <= 1.0 for r in rows)
    model = PipelineModel.load(f"{tmp_out}/models/retention_random_forest")
    features = spark.read.parquet(f"{tmp_out}/retention_model_features")
    again = positive_probability(model.transform(features), "p").select("customer_unique_id", "p").collect()
    assert sorted((r.customer_unique_id, r.p) for r in again) == [tuple(r) for r in rows]
    top = spark.read.parquet(f"{tmp_out}/retention_feature_importance").collect()
    assert len(top) == len({r.feature for r in top}) == model.stages[-1].numFeatures
