"""Declared column names and types of the nine raw marketplace tables.

Money is ``decimal(18,2)`` so that sums do not depend on the order of
addition; every date-time is a zone-less timestamp. Readers bind these
columns by header name and pass any other column through unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
STR = T.StringType()
INT = T.IntegerType()
DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", STR), ("customer_id", STR), ("order_status", STR),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "customers": _schema(
        ("customer_id", STR), ("customer_unique_id", STR), ("customer_zip_code_prefix", INT),
        ("customer_city", STR), ("customer_state", STR),
    ),
    "order_items": _schema(
        ("order_id", STR), ("order_item_id", INT), ("product_id", STR), ("seller_id", STR),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY),
    ),
    "payments": _schema(
        ("order_id", STR), ("payment_sequential", INT), ("payment_type", STR),
        ("payment_installments", INT), ("payment_value", MONEY),
    ),
    "reviews": _schema(
        ("review_id", STR), ("order_id", STR), ("review_score", INT),
        ("review_comment_title", STR), ("review_comment_message", STR),
        ("review_creation_date", TS), ("review_answer_timestamp", TS),
    ),
    "products": _schema(
        ("product_id", STR), ("product_category_name", STR), ("product_name_length", INT),
        ("product_description_length", INT), ("product_photos_qty", INT),
        ("product_weight_g", INT), ("product_length_cm", INT), ("product_height_cm", INT),
        ("product_width_cm", INT),
    ),
    "sellers": _schema(
        ("seller_id", STR), ("seller_zip_code_prefix", INT), ("seller_city", STR),
        ("seller_state", STR),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", INT), ("geolocation_lat", DBL), ("geolocation_lng", DBL),
        ("geolocation_city", STR), ("geolocation_state", STR),
    ),
    "category_translation": _schema(
        ("product_category_name", STR), ("product_category_name_english", STR),
    ),
}

#: All raw tables in load order.
RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)

#: Tables whose typed copies the ingest job writes; the other two are only
#: loaded and counted.
CLEANED_TABLES: tuple[str, ...] = (
    "shop_orders", "customers", "order_items", "payments", "reviews", "products", "sellers",
)

#: Single-column primary keys checked by the quality audit.
PRIMARY_KEYS: tuple[tuple[str, str], ...] = (
    ("customers", "customer_id"),
    ("shop_orders", "order_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
    ("reviews", "review_id"),
)

#: Child-to-parent references checked for orphans.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
)
