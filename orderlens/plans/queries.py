"""Read-only queries over the raw tables, one function per report or table.

Each function loads only the tables it needs; Catalyst prunes the columns
and pushes filters into the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import DEFAULTS
from orderlens.functions import late_flag, month_bucket
from orderlens.operators import features as fe
from orderlens.operators import journeys as jn
from orderlens.operators import reports as rp
from orderlens.operators import retention as rt
from orderlens.operators import segments as sg
from orderlens.operators import stats as st
from orderlens.operators.quantiles import approx_quantiles, exact_quantile
from orderlens.session import materialize
from orderlens.sources import load_catalog
from orderlens.sources.catalog import Catalog


def tables(spark: SparkSession, data_dir: str, *names: str) -> Catalog:
    return load_catalog(spark, data_dir, names or None)


# Order and person facts -----------------------------------------------------

def order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price plus freight per order that has item rows."""
    return fe.order_value(tables(spark, data_dir, "order_items")["order_items"])


def orders_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact table."""
    c = tables(spark, data_dir, "shop_orders", "customers", "order_items")
    return fe.orders_features(c["shop_orders"], c["customers"], c["order_items"])


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-person order count, spend, average order value, last purchase and recency."""
    c = tables(spark, data_dir, "shop_orders", "customers", "order_items")
    return fe.customer_features(c["shop_orders"], c["customers"], c["order_items"])


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tables(spark, data_dir, "shop_orders", "customers")
    return fe.customer_recency(c["shop_orders"], c["customers"])


def order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tables(spark, data_dir, "shop_orders", "customers")
    return rt.order_sequence(c["shop_orders"], c["customers"])


def repeat_label_90(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tables(spark, data_dir, "shop_orders", "customers")
    return rt.repeat_purchase_label(c["shop_orders"], c["customers"], 90, "repeat_within_90")


def repeat_label_180(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tables(spark, data_dir, "shop_orders", "customers")
    return rt.repeat_purchase_label(c["shop_orders"], c["customers"], 180, "repeat_purchase_180d",
                                    first_id="order_id")


def first_order_features_90(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tables(spark, data_dir, "shop_orders", "customers", "order_items", "payments", "reviews",
               "products")
    return rt.first_order_features_90(c["shop_orders"], c["customers"], c["order_items"],
                                      c["payments"], c["reviews"], c["products"])


def first_order_features_180(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tables(spark, data_dir, "shop_orders", "customers", "order_items", "payments", "reviews")
    return rt.first_order_features_180(c["shop_orders"], c["customers"], c["order_items"],
                                       c["payments"], c["reviews"])


def persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person features, materialised once because the RFM edges and ranks each read them."""
    return materialize(customer_features(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores and segment of every person."""
    return sg.rfm_segments(persons(spark, data_dir))


def churn_label(spark: SparkSession, data_dir: str, days: int = DEFAULTS.churn_days,
                max_orders: int = DEFAULTS.churn_max_orders) -> DataFrame:
    """Churn flag from recency and order count; the limits are parameters."""
    base = sg.rfm_base(customer_features(spark, data_dir))
    return sg.add_churn_label(base, days, max_orders).select(
        "customer_unique_id", "Recency", "Frequency", "Churn")


def churn_counts(spark: SparkSession, data_dir: str, days: int = DEFAULTS.churn_days,
                 max_orders: int = DEFAULTS.churn_max_orders) -> DataFrame:
    """Persons and share per churn class."""
    labelled = churn_label(spark, data_dir, days, max_orders)
    return (st.value_counts(labelled, "Churn", "persons", "percentage")
            .select("Churn", "persons", "percentage"))


# Profiling -------------------------------------------------------------------


def table_preview(spark: SparkSession, data_dir: str, n: int = 500, table: str = "shop_orders",
                  key: str = "order_id") -> DataFrame:
    """The first ``n`` rows of a table in ``key`` order (a bounded top-n)."""
    return st.top_k(tables(spark, data_dir, table)[table], n, F.asc(key))


def customer_state_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.distinct_values(tables(spark, data_dir, "customers")["customers"], "customer_state")


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = tables(spark, data_dir, "shop_orders")["shop_orders"]
    return st.value_counts(orders, "order_status", "order_count", "percentage")


def payment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = tables(spark, data_dir, "payments")["payments"]
    return st.value_counts(payments, "payment_type", "payment_count", "percentage")


def late_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = tables(spark, data_dir, "shop_orders")["shop_orders"]
    flags = orders.select(late_flag("order_delivered_customer_date",
                                    "order_estimated_delivery_date").alias("late_delivery"))
    return st.value_counts(flags, "late_delivery", "order_count", "percentage")


def orders_per_person_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tables(spark, data_dir, "shop_orders", "customers")
    per_person = (rt.person_orders(c["shop_orders"], c["customers"])
                  .groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("total_orders")))
    return st.value_distribution(per_person, "total_orders", "persons")


def installments_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = tables(spark, data_dir, "payments")["payments"]
    return st.value_distribution(payments, "payment_installments", "payment_rows")


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = tables(spark, data_dir, "reviews")["reviews"]
    return st.value_distribution(reviews, "review_score", "review_rows")


# Exploratory statistics ------------------------------------------------------

def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    c = tables(spark, data_dir, "order_items", "products")
    return st.top_categories(c["order_items"], c["products"], k)


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    cf = customer_features(spark, data_dir)
    return st.top_k(cf, k, F.desc("total_spent"), F.asc("customer_unique_id")).select(
        "customer_unique_id", "total_orders", "total_spent", "average_order_value", "recency_days")


def top_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    of = orders_features(spark, data_dir)
    return st.top_k(of, k, F.desc_nulls_last("order_value"), F.asc("order_id")).select(
        "order_id", "customer_unique_id", "order_purchase_timestamp", "order_status", "order_value")


def customer_features_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.describe(persons(spark, data_dir),
                       ["total_orders", "total_spent", "average_order_value", "recency_days"])


def order_features_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    of = materialize(orders_features(spark, data_dir))
    return st.describe(of, ["delivery_days", "approval_time_hours", "delivery_difference_days",
                            "order_value"])


def customer_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.correlation_matrix(customer_features(spark, data_dir),
                                 ["total_orders", "total_spent", "average_order_value", "recency_days"])


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = tables(spark, data_dir, "shop_orders")["shop_orders"]
    return st.monthly_counts(orders, "order_purchase_timestamp", "total_orders")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month from order values; months whose orders have no items show 0."""
    c = tables(spark, data_dir, "shop_orders", "order_items")
    orders = c["shop_orders"].select("order_id", "order_purchase_timestamp")
    valued = orders.join(fe.order_value(c["order_items"]), on="order_id", how="left")
    return rp.monthly_revenue(valued).select("month", "revenue")


def monthly_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and item rows per month over (order, item) pairs; item-less orders drop out.

    Items are reduced per order first, so the join carries one row per order.
    """
    c = tables(spark, data_dir, "shop_orders", "order_items")
    per_order = (c["order_items"].groupBy("order_id")
                 .agg(F.sum(F.col("price") + F.col("freight_value")).alias("value"),
                      F.count(F.lit(1)).alias("rows")))
    pairs = c["shop_orders"].select("order_id", "order_purchase_timestamp").join(
        per_order, on="order_id", how="inner")
    return (pairs.groupBy(month_bucket("order_purchase_timestamp").alias("month"))
            .agg(F.sum("value").cast("decimal(18,2)").alias("revenue"),
                 F.sum("rows").cast("bigint").alias("item_rows"))
            .orderBy("month"))


def order_value_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return st.histogram(order_value(spark, data_dir), "order_value", bins)


def payment_value_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return st.histogram(tables(spark, data_dir, "payments")["payments"], "payment_value", bins)


def order_value_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the value of each order with items."""
    c = tables(spark, data_dir, "shop_orders", "order_items")
    values = (c["shop_orders"].select("order_id")
              .join(fe.order_value(c["order_items"]), on="order_id", how="inner"))
    return st.box_stats(materialize(values), "order_value")


def monetary_trimmed_histogram(spark: SparkSession, data_dir: str, bins: int = 40,
                               q: float = 0.99) -> DataFrame:
    """Histogram of person spend below its 99th percentile."""
    spend = sg.rfm_base(persons(spark, data_dir))
    return st.histogram(st.quantile_trim(spend, "Monetary", q), "Monetary", bins)


def rfm_scatter_sample(spark: SparkSession, data_dir: str, n: int = 5000,
                       seed: int = DEFAULTS.seed) -> DataFrame:
    rfm = rfm_segments(spark, data_dir)
    return st.bounded_sample(rfm, "customer_unique_id", n, seed).select(
        "customer_unique_id", "Recency", "Frequency", "Monetary", "Customer_Segment")


# Segment reports -------------------------------------------------------------

def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons, revenue, mean R, F and M and shares per RFM segment."""
    return rp.segment_summary(rfm_segments(spark, data_dir))


def segment_filter(spark: SparkSession, data_dir: str,
                   segments: Sequence[str] | None = DEFAULTS.segments, state: str = "All") -> DataFrame:
    customers = tables(spark, data_dir, "customers")["customers"]
    return rp.segment_filter(rfm_segments(spark, data_dir), customers, segments, state)


def segment_summary_filtered(spark: SparkSession, data_dir: str,
                             segments: Sequence[str] | None = DEFAULTS.segments,
                             state: str = "All") -> DataFrame:
    customers = tables(spark, data_dir, "customers")["customers"]
    return rp.segment_summary_filtered(rfm_segments(spark, data_dir), customers, segments, state)


def customer_home_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.customer_home_state(tables(spark, data_dir, "customers")["customers"])


def cohort_monthly_revenue(spark: SparkSession, data_dir: str,
                           segments: Sequence[str] | None = DEFAULTS.segments,
                           state: str = "All") -> DataFrame:
    """Monthly orders and revenue of the persons a dashboard selection picks."""
    chosen = segment_filter(spark, data_dir, segments, state)
    return rp.monthly_revenue(rp.cohort_orders(orders_features(spark, data_dir), chosen)).select(
        "month", "orders", "revenue")


# Repeat-purchase reports -----------------------------------------------------

def repeat_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.repeat_by_category(first_order_features_90(spark, data_dir))


def repeat_by_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.repeat_by_review(first_order_features_90(spark, data_dir))


def repeat_by_delivery(spark: SparkSession, data_dir: str, last_edge: float = 200) -> DataFrame:
    return rp.repeat_by_delivery(first_order_features_90(spark, data_dir), last_edge=last_edge)


def repeat_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.repeat_by_month(first_order_features_90(spark, data_dir))


# Approximate statistics for very large person counts ------------------------

APPROX_PERCENTILES = (0.01, 0.05, 0.2, 0.25, 0.4, 0.5, 0.6, 0.75, 0.8, 0.95, 0.99)


def approx_monetary_percentiles(spark: SparkSession, data_dir: str,
                                probs: Sequence[float] = APPROX_PERCENTILES,
                                rank_error: float = 0.001) -> DataFrame:
    """Percentiles of person spend in one pass, each within ``rank_error * n`` ranks."""
    spend = sg.rfm_base(customer_features(spark, data_dir))
    values = approx_quantiles(spend, "Monetary", probs, rank_error)
    return spark.createDataFrame([(float(p), v) for p, v in zip(probs, values)],
                                 "percentile double, value double")


def approx_monthly_active_persons(spark: SparkSession, data_dir: str,
                                  relative_error: float = 0.01,
                                  exact_below: int = 1000) -> DataFrame:
    """Distinct ordering persons per month from a HyperLogLog++ sketch.

    The sketch gives every month an estimate with relative standard
    deviation ``relative_error`` in one pass. Months whose estimate could
    hide a true count of at most ``exact_below`` (estimate within 20 standard
    deviations of it) are recounted exactly; only their orders are
    regrouped, so the exact pass stays small.
    """
    c = tables(spark, data_dir, "shop_orders", "customers")
    po = (rt.person_orders(c["shop_orders"], c["customers"])
          .select(month_bucket("order_purchase_timestamp").alias("month"), "customer_unique_id"))
    est = (po.groupBy("month")
           .agg(F.approx_count_distinct("customer_unique_id", relative_error).alias("approx")))
    ceiling = int(exact_below * (1 + 20 * relative_error))
    small = [r["month"] for r in est.where(F.col("approx") <= ceiling).select("month").collect()]
    exact = (po.where(F.col("month").isin(small)).groupBy("month")
             .agg(F.count_distinct("customer_unique_id").alias("exact")))
    return (est.join(exact, on="month", how="left")
            .select("month", F.coalesce(F.col("exact"), F.col("approx")).cast("bigint")
                    .alias("active_persons"))
            .orderBy("month"))


def approx_rfm_segments(spark: SparkSession, data_dir: str, rank_error: float = 0.001) -> DataFrame:
    """RFM scores from one-pass approximate quintile edges of recency and spend.

    Edges come from ``percentile_approx`` within ``rank_error * n`` ranks. The
    frequency rank is exact.
    """
    from orderlens.operators.segments import approx_rfm

    return approx_rfm(persons(spark, data_dir), rank_error)


# How persons come back ---------------------------------------------------------

def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning persons and revenue of each month's new customers, month by month."""
    c = tables(spark, data_dir, "shop_orders", "customers", "order_items")
    return jn.cohort_retention(c["shop_orders"], c["customers"], c["order_items"])


def rfm_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons by RFM segment at the start of each quarter and at the one before."""
    c = tables(spark, data_dir, "shop_orders", "customers", "order_items")
    return jn.rfm_segment_transitions(c["shop_orders"], c["customers"], c["order_items"])


def category_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that buyers return for, by the category of their first order."""
    c = tables(spark, data_dir, "shop_orders", "customers", "order_items", "products")
    return jn.category_cross_sell(c["shop_orders"], c["customers"], c["order_items"], c["products"])


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers who have returned by each day after a first order, per category."""
    c = tables(spark, data_dir, "shop_orders", "customers", "order_items", "products")
    return jn.second_purchase_curve(c["shop_orders"], c["customers"], c["order_items"], c["products"])


# Payments, sellers and deliveries -----------------------------------------------
