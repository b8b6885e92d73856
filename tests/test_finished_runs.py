"""Reports and scores taken from the tables and models of finished training runs."""

import datetime

import pytest
from pyspark.sql import functions as F

from orderlens.operators import reports as rp
from orderlens.operators import retention as rt
from orderlens.operators import segments as sg
from orderlens.plans import jobs
from orderlens.sources import load_catalog


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def churn_run(spark, data, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("churn"))
    jobs.churn_risk_scoring(spark, data, out)
    return out


@pytest.fixture(scope="module")
def retention_run(spark, data, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("retention"))
    jobs.retention_90_train_score(spark, data, out)
    return out


def test_churn_reports_agree_with_single_reports(spark, data, churn_run, tmp_out):
    scored = spark.read.parquet(f"{churn_run}/rfm_customer_segments_scored")
    rows = jobs.scored_churn_reports(spark, data, churn_run, tmp_out).collect()
    found = {(r["report"], r["item"]): r for r in rows}
    assert found["all", "all"]["customers"] == scored.count()
    for report in ("segment", "state", "recency"):
        assert sum(r["customers"] for r in rows if r["report"] == report) == scored.count()
    for r in rp.churn_by_segment(scored).collect():
        own = found["segment", r["Customer_Segment"]]
        assert (own["high_risk"], own["customers"], own["risk_rate"]) == (r["High_Risk"], r["Total"], r["Risk_Rate"])
    for r in rp.churn_by_recency(scored).collect():
        assert found["recency", str(r["bin"])]["risk_rate"] == pytest.approx(r["pct_flagged"])


def test_churn_reports_on_a_state_and_some_segments(spark, data, churn_run, tmp_out):
    scored = spark.read.parquet(f"{churn_run}/rfm_customer_segments_scored")
    customers = load_catalog(spark, data, ["customers"])["customers"]
    state = customers.groupBy("customer_state").count().orderBy(F.desc("count")).first()[0]
    people = {r[0] for r in customers.where(F.col("customer_state") == state).select("customer_unique_id").collect()}
    some = ["Champions", "Lost Customers"]
    want = [r for r in scored.collect() if r["customer_unique_id"] in people and r["Customer_Segment"] in some]
    rows = jobs.scored_churn_reports(spark, data, churn_run, tmp_out, some, state, min_spend=50).collect()
    total = next(r for r in rows if r["report"] == "all")
    assert want and (total["customers"], total["revenue"]) == (len(want), sum(r["Monetary"] for r in want))
    listed = [r for r in want if r["Churn_Probability"] >= 0.5 and r["Monetary"] >= 50]
    listed.sort(key=lambda r: (-r["Monetary"], -r["Churn_Probability"], r["customer_unique_id"]))
    # Part files read in name order hold the list in its order.
    files = sorted(r[0] for r in spark.read.format("binaryFile").load(f"{tmp_out}/watchlist/*.csv").select("path").collect())
    ids = [r["customer_unique_id"] for f in files for r in spark.read.option("header", True).csv(f).collect()]
    assert ids == [r["customer_unique_id"] for r in listed]
    assert jobs.scored_churn_reports(spark, data, churn_run, f"{tmp_out}/none", []).count() == 0


def test_churn_holdout_report_adds_up(spark, data, churn_run):
    rows = {r["row_label"]: r for r in jobs.churn_holdout_report(spark, data, churn_run).collect()}
    assert set(rows) == {"Not Churned", "Churned", "accuracy", "macro avg", "weighted avg"}
    for name in ("Not Churned", "Churned"):
        assert rows[name]["predicted_not_churned"] + rows[name]["predicted_churned"] == rows[name]["support"]
    assert rows["Churned"]["support"] + rows["Not Churned"]["support"] == rows["accuracy"]["support"]
    assert rows["accuracy"]["predicted_churned"] is None


def test_retention_reports_agree_with_single_reports(spark, data, retention_run, tmp_out):
    cohort = spark.read.parquet(f"{retention_run}/retention_model_scored")
    found = {(r["report"], r["item"]): r for r in jobs.scored_retention_reports(spark, data, retention_run, tmp_out, k=7).collect()}
    assert found["all", "all"]["persons"] == cohort.count()
    for report, table in (("category", rp.repeat_by_category), ("review", rp.repeat_by_review),
                          ("delivery", rp.repeat_by_delivery), ("month", rp.repeat_by_month)):
        single = table(cohort).collect()
        assert len(single) == sum(r == report for r, _ in found)
        for r in single:
            own = found[report, str(r[0])]
            assert (own["persons"], own["repeat_rate"]) == (r["persons"], pytest.approx(r["repeat_rate"]))
    assert spark.read.option("header", True).csv(f"{tmp_out}/prospects").count() == 7
    curve = jobs.retention_holdout_roc(spark, data, retention_run).orderBy(F.desc_nulls_first("threshold")).collect()
    assert curve[0]["threshold"] is None and (curve[-1]["fpr"], curve[-1]["tpr"]) == (1, 1)


def test_new_buyers_are_scored_alone_as_together(spark, data, retention_run):
    c = load_catalog(spark, data, ["shop_orders", "customers"])
    cohort = spark.read.parquet(f"{retention_run}/retention_model_scored")
    scored = jobs.new_buyer_scoring(spark, data, retention_run)
    rows = scored.collect()
    assert rows and len(rows) == rt.new_buyers(c["shop_orders"], c["customers"]).count()
    assert all(0 <= r["days_since_first_order"] < 90 and 0 <= r["Repeat_Probability"] <= 1 for r in rows)
    assert scored.join(cohort, "customer_unique_id").count() == 0
    kept = {r[0] for r in cohort.select("category").distinct().collect()}
    assert {r["category"] for r in rows} <= kept | {"other"}


def test_new_buyers_are_scored_once_before_they_are_sorted(spark, data, retention_run, capsys):
    jobs.new_buyer_scoring(spark, data, retention_run).explain()
    plan = capsys.readouterr().out
    assert "Sort" in plan and "Join" not in plan and "UDF" not in plan


def test_forecast_sees_nothing_after_its_date(spark, data, tmp_out):
    c = load_catalog(spark, data, ["shop_orders", "customers", "order_items"])
    base = sg.churn_forecast_base(c["shop_orders"], c["customers"], c["order_items"])
    orders = c["shop_orders"].join(c["customers"], "customer_id").select("customer_unique_id", "order_purchase_timestamp").toPandas()
    cut = orders["order_purchase_timestamp"].max() - datetime.timedelta(days=90)
    early, late = (orders[side] for side in (orders["order_purchase_timestamp"] <= cut, orders["order_purchase_timestamp"] > cut))
    want = early.groupby("customer_unique_id")["order_purchase_timestamp"].agg(["count", "max"])
    back = set(late["customer_unique_id"])
    got = {r["customer_unique_id"]: (r["Frequency"], r["Recency"], r["Churn"]) for r in base.collect()}
    assert got == {p: (r["count"], (cut - r["max"]).days, int(p not in back)) for p, r in want.iterrows()}
    scored = jobs.churn_forecast_train_score(spark, data, tmp_out)
    assert scored.count() == len(got) and scored.where("Churn_Probability between 0 and 1").count() == len(got)
    assert spark.read.parquet(f"{tmp_out}/model_comparison").count() == 3
