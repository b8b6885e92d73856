"""Order facts and person features.

The person behind an order is ``customers.customer_unique_id`` of the
order's ``customer_id``; ``customer_id`` is an order-time record, not the
person. Child tables are reduced to one row per order before any join, so
joins never fan out and each reduction is a partial (map-side) aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import elapsed_hours, floored_days, item_value, late_flag

MONEY = "decimal(18,2)"


def order_value(items: DataFrame) -> DataFrame:
    """Sum of price plus freight per order; repeated item rows count each time.

    Only orders with item rows get a row; payments play no part.
    """
    return (items.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.sum(item_value()).cast(MONEY).alias("order_value")))


def person_of_record(customers: DataFrame) -> DataFrame:
    """``customer_id -> customer_unique_id`` for records that name a person."""
    return (customers.select("customer_id", "customer_unique_id")
            .where(F.col("customer_id").isNotNull()))


def resolve_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_unique_id`` to each order; orders without a record keep a null."""
    return orders.join(person_of_record(customers), on="customer_id", how="left")


def add_order_timings(orders: DataFrame) -> DataFrame:
    """Delivery days, approval hours, lateness and delivery difference of each order."""
    return orders.withColumns({
        "delivery_days": floored_days("order_purchase_timestamp", "order_delivered_customer_date"),
        "approval_time_hours": elapsed_hours("order_purchase_timestamp", "order_approved_at"),
        "late_delivery": late_flag("order_delivered_customer_date", "order_estimated_delivery_date"),
        "delivery_difference_days": floored_days("order_estimated_delivery_date",
                                                 "order_delivered_customer_date"),
    })


ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def orders_features(orders: DataFrame, customers: DataFrame, items: DataFrame | None = None,
                    values: DataFrame | None = None) -> DataFrame:
    """The order fact table: each order, its timings, its person and its value.

    ``order_value`` is null for an order without items. Pass ``values`` (an
    already computed ``order_value`` table) instead of ``items`` to reuse it.
    """
    base = add_order_timings(orders.select(*ORDER_COLUMNS))
    with_person = base.join(person_of_record(customers), on="customer_id", how="left")
    out = with_person.join(values if values is not None else order_value(items), on="order_id", how="left")
    return out.select(*ORDER_COLUMNS, "delivery_days", "approval_time_hours", "late_delivery",
                      "delivery_difference_days", "customer_unique_id", "order_value")


def reference_date(orders: DataFrame) -> DataFrame:
    """One row: the latest purchase time over all orders, persons or not."""
    return orders.agg(F.max("order_purchase_timestamp").alias("reference_date"))


def person_features(orders_features: DataFrame) -> DataFrame:
    """Per person: order count, spend, average order value, last purchase and recency.

    Orders of any status count; item-less orders add 0 to spend. Recency is
    whole days from the last purchase to the latest purchase in the data,
    which also counts orders without a person. The latest purchase is one
    aggregate row cross-joined back (a broadcast of one row).
    """
    per_person = (orders_features.where(F.col("customer_unique_id").isNotNull())
                  .groupBy("customer_unique_id").agg(
                      F.count(F.lit(1)).alias("total_orders"),
                      F.coalesce(F.sum("order_value"), F.lit(0)).cast(MONEY).alias("total_spent"),
                      F.max("order_purchase_timestamp").alias("last_purchase_date")))
    return (per_person.crossJoin(reference_date(orders_features))
            .select(
                "customer_unique_id", "total_orders", "total_spent",
                (F.col("total_spent").cast("double") / F.col("total_orders")).alias("average_order_value"),
                "last_purchase_date",
                floored_days("last_purchase_date", "reference_date").alias("recency_days"),
            ))


def customer_features(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Person features straight from the raw tables; unused order columns are pruned."""
    return person_features(orders_features(orders, customers, items))


def customer_recency(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's latest purchase and whole days from it to the latest purchase overall."""
    last = (orders.select("customer_id", "order_purchase_timestamp")
            .join(person_of_record(customers), on="customer_id", how="inner")
            .groupBy("customer_unique_id")
            .agg(F.max("order_purchase_timestamp").alias("last_purchase_date")))
    return (last.crossJoin(reference_date(orders))
            .select("customer_unique_id", "last_purchase_date",
                    floored_days("last_purchase_date", "reference_date").alias("recency_days")))


def item_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each item row with its product's category; unknown products give a null category."""
    return items.join(products.select("product_id", "product_category_name"),
                      on="product_id", how="left")


def sales_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of an order and one of its item rows; orders without items drop out."""
    return orders.join(items, on="order_id", how="inner")


# Per-order reductions of the child tables.

def order_mean_review(reviews: DataFrame) -> DataFrame:
    """Mean review score per order as an exact sum over count."""
    return (reviews.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg((F.sum("review_score").cast("double") / F.count("review_score")).alias("review_score")))


def order_first_review(reviews: DataFrame) -> DataFrame:
    """Score of each order's earliest review by (creation date, review id), skipping null scores."""
    key = F.when(F.col("review_score").isNotNull(),
                 F.struct("review_creation_date", "review_id"))
    return (reviews.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.min_by("review_score", key).alias("first_review_score")))


def order_first_payment(payments: DataFrame) -> DataFrame:
    """Per order, each column's value on the lowest payment sequence where it is not null."""
    def first_of(c: str) -> F.Column:
        return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("payment_sequential")))

    return (payments.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(first_of("payment_type").alias("payment_type"),
                 first_of("payment_installments").alias("payment_installments")))


def order_max_installments(payments: DataFrame) -> DataFrame:
    """Largest installment count among each order's payments."""
    return (payments.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.max("payment_installments").alias("max_installments")))


def order_item_stats(items: DataFrame) -> DataFrame:
    """Mean price, mean freight and item-row count per order; repeated rows count."""
    return (items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        (F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
        (F.sum("freight_value").cast("double") / F.count("freight_value")).alias("avg_freight"),
        F.count(F.lit(1)).alias("n_items"),
    ))


def order_modal_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Most frequent non-null product category per order, ties to the smallest name.

    Orders whose items have no category get ``unknown``. Item rows are first
    counted per (order, product), so a popular product is joined once per
    order rather than once per row, and the mode is two partial aggregates.
    """
    per_product = (items.where(F.col("order_id").isNotNull())
                   .groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("rows")))
    # One shuffle by order serves both aggregations that follow the product join.
    per_category = (per_product.join(products.select("product_id", "product_category_name"),
                                     on="product_id", how="left")
                    .repartition("order_id")
                    .groupBy("order_id", "product_category_name")
                    .agg(F.sum("rows").alias("rows")))
    rank_key = F.when(F.col("product_category_name").isNotNull(),
                      F.struct((-F.col("rows")).alias("neg_rows"), F.col("product_category_name")))
    return (per_category.groupBy("order_id")
            .agg(F.coalesce(F.min_by("product_category_name", rank_key), F.lit("unknown"))
                 .alias("category")))
