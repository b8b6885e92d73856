"""Order sequence, repeat-purchase labels and first-order feature tables.

A person's orders are cut to the first two in each task before they are
shuffled, so a person with very many orders costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULTS
from orderlens.functions import weekday_monday0
from orderlens.functions.dates import MICROS_PER_DAY, floored_days, ntz_micros
from orderlens.operators import features as fe
from orderlens.operators.quantiles import exact_quantiles
from orderlens.operators.ranking import global_rank
from orderlens.session import materialize

FIRST_ORDER_90_COLUMNS = [
    "customer_unique_id", "first_order_id", "first_order_date", "repeat_within_90",
    "delivery_days", "late_delivery", "delivery_difference_days", "approval_time_hours",
    "order_value", "review_score", "payment_type", "payment_installments", "avg_price",
    "avg_freight", "n_items", "category", "purchase_month", "purchase_dayofweek",
]
MEDIAN_FILLED_90 = ["review_score", "delivery_days", "delivery_difference_days",
                    "approval_time_hours", "avg_price", "avg_freight"]
FIRST_ORDER_180_DOUBLES = ["first_order_value", "first_delivery_days", "first_late_delivery",
                           "first_approval_time_hours", "first_review_score",
                           "first_payment_installments"]


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders that reach a person through their customer record."""
    return (orders.select("order_id", "customer_id", "order_purchase_timestamp")
            .join(fe.person_of_record(customers), on="customer_id", how="inner")
            .where(F.col("customer_unique_id").isNotNull()
                   & F.col("order_purchase_timestamp").isNotNull()))


def order_sequence(orders: DataFrame, customers: DataFrame, **bucket_kwargs) -> DataFrame:
    """1-based chronological position of each order within its person's orders.

    Equal purchase times are ordered by order id. The rank is computed in
    range buckets of (person, time, order id), so a person holding a large
    share of all orders is spread over several tasks.
    """
    po = person_orders(orders, customers).select(
        "order_id", "customer_unique_id", "order_purchase_timestamp")
    ranked = global_rank(po, ["order_purchase_timestamp", "order_id"], ["customer_unique_id"],
                         out="order_rank", **bucket_kwargs)
    return ranked.select("order_id", "customer_unique_id", "order_purchase_timestamp",
                         F.col("order_rank").cast("int").alias("order_rank"))


def first_two_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: first order id and time, and the time of the second order (or null)."""
    # The rank limit is applied before the shuffle, so a person with very many
    # orders sends two from each task.
    by_time = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    key = F.struct("order_purchase_timestamp", "order_id")
    early = (person_orders(orders, customers)
             .select("customer_unique_id", "order_purchase_timestamp", "order_id",
                     F.dense_rank().over(by_time).alias("_place"))
             .where(F.col("_place") <= 2))
    return (early.groupBy("customer_unique_id")
            .agg(F.min(F.when(F.col("_place") == 1, key)).alias("_first"),
                 F.min(F.when(F.col("_place") == 2, key)).alias("_second"))
            .select("customer_unique_id",
                    F.col("_first.order_id").alias("first_order_id"),
                    F.col("_first.order_purchase_timestamp").alias("first_order_date"),
                    F.col("_second.order_purchase_timestamp").alias("second_order_date")))


def censor_observed(df: DataFrame, orders: DataFrame, days: int,
                    ts: str = "first_order_date") -> DataFrame:
    """Keep rows whose ``ts`` is at least ``days`` whole days before the latest purchase.

    The bound is inclusive to the microsecond; the latest purchase covers
    all orders, with or without a person.
    """
    ref = fe.reference_date(orders)
    elapsed = ntz_micros("reference_date") - ntz_micros(ts)
    return (df.crossJoin(ref).where(elapsed >= F.lit(days * MICROS_PER_DAY))
            .drop("reference_date"))


def repeat_purchase_label(orders: DataFrame, customers: DataFrame, days: int = 90,
                          label: str | None = None, first_id: str = "first_order_id") -> DataFrame:
    """Whether a person's second order came within ``days`` whole days of the first.

    A gap of 90 days and 23 hours counts for 90, as does a second order at
    the same instant. Persons observed for less than ``days`` are left out.
    """
    label = label or f"repeat_within_{days}"
    pairs = first_two_orders(orders, customers)
    gap = floored_days("first_order_date", "second_order_date")
    labelled = pairs.withColumn(
        label, F.when(F.col("second_order_date").isNotNull() & (gap <= F.lit(days)), 1)
        .otherwise(0).cast("int"))
    kept = censor_observed(labelled, orders, days)
    return kept.select("customer_unique_id", F.col("first_order_id").alias(first_id),
                       "first_order_date", label)


def median_impute(df: DataFrame, columns: Sequence[str], **bucket_kwargs) -> DataFrame:
    """Fill nulls with each column's exact median over ``df``'s rows (middle pair averaged)."""
    medians = exact_quantiles(df, columns, [0.5], **bucket_kwargs)
    fills = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c][0]).cast("double"))
             for c in columns}
    return df.withColumns(fills)


def top_values(df: DataFrame, column: str, n: int) -> list:
    """The ``n`` most frequent non-null values, ties to the smaller value."""
    rows = (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .orderBy(F.desc("count"), F.asc(column)).limit(n).collect())
    return [r[column] for r in rows]


def collapse_categories(df: DataFrame, column: str, n: int = DEFAULTS.top_categories,
                        other: str = "other") -> DataFrame:
    """Keep the ``n`` most frequent values of ``column``; the rest and null become ``other``."""
    keep = top_values(df, column, n)
    kept = F.col(column).isin(keep) if keep else F.lit(False)
    return df.withColumn(column, F.when(kept, F.col(column)).otherwise(F.lit(other)))


def first_order_features_90(orders: DataFrame, customers: DataFrame, items: DataFrame,
                            payments: DataFrame, reviews: DataFrame, products: DataFrame,
                            days: int = 90, top_categories: int = DEFAULTS.top_categories,
                            **bucket_kwargs) -> DataFrame:
    """First-order features of the repeat cohort, gaps filled, categories collapsed."""
    return fitted_first_order_features(orders, customers, items, payments, reviews, products, days,
                                       top_categories, **bucket_kwargs)[0]


def fitted_first_order_features(orders: DataFrame, customers: DataFrame, items: DataFrame,
                                payments: DataFrame, reviews: DataFrame, products: DataFrame,
                                days: int = 90, top_categories: int = DEFAULTS.top_categories,
                                **bucket_kwargs) -> tuple[DataFrame, dict]:
    """The cohort's features and what was learnt from it to fill them: medians and kept categories."""
    label_col = f"repeat_within_{days}"
    # The cohort feeds six semi-joins; writing it once keeps the two order
    # aggregations that define it from running again for each of them.
    cohort = materialize(repeat_purchase_label(orders, customers, days, label_col))
    wide = materialize(first_order_facts(cohort, orders, items, payments, reviews, products))
    # The medians and the top categories are independent passes over the
    # written table, so they run as concurrent jobs.
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=2) as pool:
        medians_job = pool.submit(exact_quantiles, wide, MEDIAN_FILLED_90, [0.5], **bucket_kwargs)
        top_job = pool.submit(top_values, wide, "category", top_categories)
        medians, keep = medians_job.result(), top_job.result()
    fills = {"medians": {c: m[0] for c, m in medians.items()}, "categories": keep}
    cols = [label_col if c == "repeat_within_90" else c for c in FIRST_ORDER_90_COLUMNS]
    return fill_first_order_facts(wide, fills).select(*cols), fills


def fill_first_order_facts(facts: DataFrame, fills: dict) -> DataFrame:
    """Fill gaps with the medians in ``fills``; categories outside it become ``other``."""
    filled = facts.withColumns({
        **{c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")) for c, m in fills["medians"].items()},
        "payment_installments": F.coalesce(F.col("payment_installments"), F.lit(1)).cast("int"),
        "payment_type": F.coalesce(F.col("payment_type"), F.lit("unknown")),
    })
    kept = F.col("category").isin(fills["categories"]) if fills["categories"] else F.lit(False)
    return filled.withColumn("category", F.when(kept, F.col("category")).otherwise(F.lit("other")))


def first_order_facts(first_orders: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame,
                      reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Delivery, payment, review, item and category facts of given first orders, with gaps.

    Child tables are cut to these orders (a semi-join) before they are reduced
    per order, then joined on the one key. Reviews and deliveries are not cut
    off at the second order's date. ``order_value`` and ``n_items`` are null
    for an order without items.
    """
    ids = first_orders.select(F.col("first_order_id").alias("order_id"))

    def of_first(child: DataFrame) -> DataFrame:
        return child.join(ids, on="order_id", how="left_semi")

    wide = first_orders.withColumnRenamed("first_order_id", "order_id")
    own_items = of_first(items)
    for facts in (fe.add_order_timings(of_first(orders.select(*fe.ORDER_COLUMNS))), fe.order_value(own_items),
                  fe.order_mean_review(of_first(reviews)), fe.order_first_payment(of_first(payments)),
                  fe.order_item_stats(own_items), fe.order_modal_category(own_items, products)):
        wide = wide.join(facts, on="order_id", how="left")
    return wide.select(
        "customer_unique_id", F.col("order_id").alias("first_order_id"),
        *[c for c in first_orders.columns if c not in ("customer_unique_id", "first_order_id")],
        F.col("delivery_days").cast("double").alias("delivery_days"),
        F.col("late_delivery").cast("int").alias("late_delivery"),
        F.col("delivery_difference_days").cast("double").alias("delivery_difference_days"),
        "approval_time_hours", "order_value", "review_score", "payment_type",
        "payment_installments", "avg_price", "avg_freight", "n_items", "category",
        F.month("first_order_date").alias("purchase_month"),
        weekday_monday0("first_order_date").alias("purchase_dayofweek"),
    )


def new_buyers(orders: DataFrame, customers: DataFrame, days: int = 90) -> DataFrame:
    """Persons with one order, placed less than ``days`` whole days before the latest purchase."""
    once = first_two_orders(orders, customers).where("second_order_date is null").crossJoin(fe.reference_date(orders))
    elapsed = ntz_micros("reference_date") - ntz_micros("first_order_date")
    return once.where(elapsed < F.lit(days * MICROS_PER_DAY)).select(
        "customer_unique_id", "first_order_id", "first_order_date",
        floored_days("first_order_date", "reference_date").alias("days_since_first_order"))


def first_order_features_180(orders: DataFrame, customers: DataFrame, items: DataFrame,
                             payments: DataFrame, reviews: DataFrame, days: int = 180,
                             **bucket_kwargs) -> DataFrame:
    """First-order value, timings, first review, most installments and calendar features.

    Every null among the six numeric features becomes that column's exact
    median over the cohort.
    """
    label_col = "repeat_purchase_180d" if days == 180 else f"repeat_purchase_{days}d"
    cohort = materialize(repeat_purchase_label(orders, customers, days, label_col, first_id="order_id"))
    ids = cohort.select("order_id")

    def for_cohort(child: DataFrame) -> DataFrame:
        return child.join(ids, on="order_id", how="left_semi")

    first = fe.add_order_timings(for_cohort(orders.select(*fe.ORDER_COLUMNS)))
    wide = (cohort.join(first.select("order_id", "delivery_days", "approval_time_hours", "late_delivery"),
                        on="order_id", how="left")
            .join(fe.order_value(for_cohort(items)), on="order_id", how="left")
            .join(fe.order_first_review(for_cohort(reviews)), on="order_id", how="left")
            .join(fe.order_max_installments(for_cohort(payments)), on="order_id", how="left"))
    wide = materialize(wide.select(
        "customer_unique_id", "order_id",
        F.col("order_value").cast("double").alias("first_order_value"),
        F.col("delivery_days").cast("double").alias("first_delivery_days"),
        F.when(F.col("late_delivery"), 1.0).otherwise(0.0).alias("first_late_delivery"),
        F.col("approval_time_hours").cast("double").alias("first_approval_time_hours"),
        F.col("first_review_score").cast("double").alias("first_review_score"),
        F.col("max_installments").cast("double").alias("first_payment_installments"),
        F.month("first_order_date").alias("first_order_month"),
        weekday_monday0("first_order_date").alias("first_order_dow"),
        label_col,
    ))
    return median_impute(wide, FIRST_ORDER_180_DOUBLES, **bucket_kwargs).select(
        "customer_unique_id", "order_id", *FIRST_ORDER_180_DOUBLES, "first_order_month",
        "first_order_dow", label_col)
