"""Scale guards: no Python in hot plans, pruned scans, results independent of partitioning."""

import os

import pytest

from orderlens.plans import queries as q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["orders_features", "customer_features", "monthly_revenue",
                                  "top_categories", "order_status_counts", "first_order_features_90"])
def test_no_python_udf_in_plan(spark, data_root, name):
    text = plan_text(getattr(q, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = q.order_status_counts(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "order_status" in text and "order_delivered_customer_date" not in text


def test_results_do_not_depend_on_shuffle_partitions(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = q.rfm_segments(spark, data).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = q.rfm_segments(spark, data).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a) == sorted(b)
