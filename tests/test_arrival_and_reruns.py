"""Jobs and streams on new data, and on batches that arrive in any order or in parts."""

import os
import shutil

from pyspark.sql import functions as F

from orderlens.operators.retention import first_two_orders
from orderlens.plans import jobs
from orderlens.sources import load_catalog
from orderlens.streaming.revenue import monthly_revenue_table, start_monthly_revenue
from orderlens.streaming.upsert import merge_batches


def _revenue(spark, source, out):
    query = start_monthly_revenue(spark, f"{source}/shop_orders*", f"{source}/order_items*", out)
    query.awaitTermination()
    return [tuple(r) for r in monthly_revenue_table(spark, out).collect()]


def test_revenue_of_items_that_arrive_before_their_order(spark, data_root, tmp_out):
    source, out = f"{tmp_out}/in", f"{tmp_out}/out"
    c = load_catalog(spark, f"{data_root}/sf0.001", ["shop_orders", "order_items"])
    c["shop_orders"].limit(0).write.parquet(f"{source}/shop_orders_0")
    c["order_items"].write.parquet(f"{source}/order_items_0")
    assert _revenue(spark, source, out) == []
    c["shop_orders"].write.parquet(f"{source}/shop_orders_1")
    both = _revenue(spark, source, out)
    assert both and both == _revenue(spark, source, f"{tmp_out}/once")


def test_upsert_takes_batches_of_one_table_each(spark, data_root, tmp_out):
    c = load_catalog(spark, f"{data_root}/sf0.001", ["shop_orders", "order_items", "customers"])
    orders, items, people = c["shop_orders"], c["order_items"], c["customers"]
    none = [d.limit(0) for d in (orders, items, people)]
    whole = merge_batches(spark, f"{tmp_out}/whole", [(0, orders, items, people)]).orderBy("customer_unique_id").collect()
    for i, turn in enumerate([(0, 1, 2), (2, 0, 1), (1, 2, 0)]):
        parts = [(n, *[full if k == table else empty for k, (full, empty) in enumerate(zip((orders, items, people), none))])
                 for n, table in enumerate(turn)]
        assert merge_batches(spark, f"{tmp_out}/{i}", parts).orderBy("customer_unique_id").collect() == whole


def test_two_orders_per_person_are_cut_before_the_shuffle(spark, data_root):
    c = load_catalog(spark, f"{data_root}/sf0.001", ["shop_orders", "customers"])
    plan = first_two_orders(c["shop_orders"], c["customers"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scoring_follows_new_input_and_keeps_all_importances(spark, data_root, tmp_out):
    whole, small, out = f"{data_root}/sf0.001", f"{tmp_out}/small", f"{tmp_out}/out"
    os.makedirs(small)
    for name in os.listdir(whole):
        if name != "customers.parquet":
            shutil.copyfile(f"{whole}/{name}", f"{small}/{name}")
    spark.read.parquet(f"{whole}/customers.parquet").where(
        F.crc32(F.col("customer_unique_id").cast("binary")) % 2 == 0).write.parquet(f"{small}/customers.parquet")
    first = jobs.churn_risk_scoring(spark, whole, out).count()
    assert 0 < jobs.churn_risk_scoring(spark, small, out).count() < first
    held_out = spark.read.parquet(f"{out}/churn_split").where("split = 'test'").count()
    matrix = spark.read.parquet(f"{out}/churn_confusion_matrix")
    assert matrix.agg(F.sum(matrix.columns[-1])).first()[0] == held_out
    assert spark.read.parquet(f"{out}/churn_class_report").count() > 2
    assert jobs.retention_feature_importance(spark, small, out, k=30).count() > 15
    curve = spark.read.parquet(f"{out}/retention_roc_curve")
    assert curve.count() >= 2
