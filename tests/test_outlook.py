"""Forecasts and campaign results against orders placed after a past date, and distances between ZIP prefixes."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from orderlens.operators import outlook as ol
from orderlens.plans import jobs

DAY = datetime.datetime(2023, 1, 1)


@pytest.fixture(scope="module")
def shop(spark):
    """Orders of persons a to e, as (person, days before the latest purchase, value), made up for the test."""
    placed = [("a", 400, 10), ("a", 5, 7), ("b", 400, 20), ("c", 300, 30), ("c", 200, None), ("d", 290, 40), ("d", 90, 1),
              ("e", 0, 99), ("b", 89, 3)]
    rows = [(f"o{i}", f"r{i}", DAY - datetime.timedelta(days=ago)) for i, (_, ago, _) in enumerate(placed)]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    for name in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"):
        orders = orders.withColumn(name, F.lit(None).cast("timestamp_ntz"))
    orders = orders.withColumn("order_status", F.lit("delivered"))
    customers = spark.createDataFrame([(f"r{i}", p[0]) for i, p in enumerate(placed)], "customer_id string, customer_unique_id string")
    items = spark.createDataFrame([(f"o{i}", Decimal(p[2]), Decimal(0)) for i, p in enumerate(placed) if p[2] is not None],
                                  "order_id string, price decimal(18,2), freight_value decimal(18,2)")
    return orders, customers, items


def test_forecast_inputs_end_at_the_date(shop):
    rows = {r["customer_unique_id"]: r for r in ol.value_forecast_base(*shop, days=180).collect()}
    assert set(rows) == {"a", "b", "c", "d"}
    c, d = rows["c"], rows["d"]
    assert (c["Recency"], c["Frequency"], c["Monetary"], c["days_known"]) == (20, 2, 30, 120)
    assert (c["recent_orders"], c["recent_spend"], c["Future_Spend"]) == (2, 30, 0)
    assert (d["Recency"], d["Frequency"], d["Monetary"], d["Future_Spend"]) == (110, 1, 40, 1)
    assert (rows["a"]["recent_orders"], rows["a"]["Future_Spend"], rows["b"]["Future_Spend"]) == (0, 7, 3)


def test_targets_are_rare_buyers_long_inactive(shop):
    # d ordered exactly on the date; e only after it; c was away for 110 days.
    assert {r["customer_unique_id"] for r in ol.campaign_targets(*shop).collect()} == {"a", "b"}


def test_lift_between_groups(spark, shop):
    rows = [("a", "Lost Customers", True), ("c", "Lost Customers", True), ("b", "Lost Customers", False),
            ("d", "Lost Customers", False), ("x", "At Risk", True)]
    campaign = spark.createDataFrame(rows, "customer_unique_id string, Customer_Segment string, contacted boolean")
    risk, lost, total = ol.campaign_lift(campaign, *shop).collect()
    assert tuple(risk)[:7] == ("At Risk", 1, 0, 0, 0, 0, 0) and risk["lift"] is None and risk["z_score"] is None
    assert tuple(lost)[:7] == ("Lost Customers", 2, 1, 7, 2, 1, 3) and (lost["lift"], lost["z_score"]) == (0, 0)
    assert tuple(total)[:7] == ("all", 3, 1, 7, 2, 1, 3) and total["lift"] == pytest.approx(100 * (1 / 3 - 1 / 2))
    assert total["z_score"] == pytest.approx((1 / 3 - 1 / 2) / (0.4 * 0.6 * (1 / 3 + 1 / 2)) ** 0.5)
    nobody = ol.campaign_lift(campaign.limit(0), *shop).collect()
    assert [tuple(r) for r in nobody] == [("all", 0, 0, 0, 0, 0, 0, None, None)]


def test_contact_list_leaves_out_the_control_group(spark, data_root, tmp_out):
    data = f"{data_root}/sf0.001"
    targets = jobs.campaign_targets(spark, data).withColumn("contacted", F.crc32("customer_unique_id") % 2 == 0)
    jobs.retention_campaign_lift(spark, data, targets, tmp_out)
    want = sorted(((-r["Monetary"], r["customer_unique_id"]) for r in targets.where("contacted").collect()))
    files = sorted(r[0] for r in spark.read.format("binaryFile").load(f"{tmp_out}/contact_list/*.csv").select("path").collect())
    listed = [r["customer_unique_id"] for f in files for r in spark.read.option("header", True).csv(f).collect()]
    assert want and listed == [person for _, person in want]


def test_value_forecast_finds_the_spenders(spark, data_root, tmp_out):
    rows = jobs.customer_value_forecast(spark, f"{data_root}/sf0.01", tmp_out).toPandas()
    assert (rows["held_out"].sum(), rows["Predicted_Spend"].min() >= 0) == (-(-len(rows) // 5), True)
    train = rows[rows["held_out"] == 0]
    assert train["Predicted_Spend"].sum() == pytest.approx(float(train["Future_Spend"].sum()))
    error = spark.read.parquet(f"{tmp_out}/forecast_error").first()
    held_out = rows[rows["held_out"] == 1]
    miss = (held_out["Predicted_Spend"] - held_out["Future_Spend"].astype(float)).abs()
    assert error["mean_absolute_error"] == pytest.approx(miss.mean()) and error["top_tenth_share"] > 0.1
