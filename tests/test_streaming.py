"""Streaming ingest and streaming monthly revenue over files arriving in steps."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlens.streaming import ingest, revenue

T = dt.datetime.fromisoformat
ORDER_SCHEMA = pa.schema([("order_id", pa.string()), ("customer_id", pa.string()), ("order_status", pa.string()),
                          ("order_purchase_timestamp", pa.timestamp("us")), ("order_approved_at", pa.timestamp("us")),
                          ("order_delivered_carrier_date", pa.timestamp("us")),
                          ("order_delivered_customer_date", pa.timestamp("us")),
                          ("order_estimated_delivery_date", pa.timestamp("us"))])
ITEM_SCHEMA = pa.schema([("order_id", pa.string()), ("order_item_id", pa.int32()), ("product_id", pa.string()),
                         ("seller_id", pa.string()), ("shipping_limit_date", pa.timestamp("us")),
                         ("price", pa.decimal128(18, 2)), ("freight_value", pa.decimal128(18, 2))])


# Orders and items below are made up for the tests.
def order(oid, cust="c", ts="2021-03-05 10:00:00", status="delivered"):
    return (oid, cust, status, T(ts) if ts else None, None, None, None, T("2021-03-20 00:00:00"))


def item(oid, price, freight="0.00"):
    return (oid, 1, "p", "s", T("2021-03-06 00:00:00"), Decimal(price), Decimal(freight))


def land(folder, name, rows, schema):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, name))


def test_ingest_quarantines_dedups_and_resumes(spark, tmp_out):
    src, out = os.path.join(tmp_out, "landing"), os.path.join(tmp_out, "out")
    land(src, "shop_orders-001.parquet", [order("a"), order("b"), order("b"), order("x", cust=None)], ORDER_SCHEMA)
    ingest.run_available(ingest.start_orders_ingest(spark, src, out))
    assert sorted(r.order_id for r in ingest.cleaned_orders(spark, out).collect()) == ["a", "b"]
    # A restart picks up only the new file; a re-delivered order is not added twice.
    land(src, "shop_orders-002.parquet", [order("a"), order("c", ts="2020-01-01 00:00:00"),
                                          order("y", ts=None)], ORDER_SCHEMA)
    ingest.run_available(ingest.start_orders_ingest(spark, src, out, max_files_per_trigger=1))
    ingest.run_available(ingest.start_orders_ingest(spark, src, out))
    assert sorted(r.order_id for r in ingest.cleaned_orders(spark, out).collect()) == ["a", "b", "c"]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == ["missing customer_id", "missing order_purchase_timestamp"]


def test_streaming_revenue_counts_late_items_once(spark, tmp_out):
    orders_src, items_src = os.path.join(tmp_out, "orders"), os.path.join(tmp_out, "items")
    out = os.path.join(tmp_out, "rev")
    # Items arrive before their orders; one order never gets items; one item has no order.
    land(items_src, "i1.parquet", [item("a", "10.00", "1.00"), item("a", "10.00", "1.00"), item("z", "5.00")], ITEM_SCHEMA)
    land(orders_src, "o1.parquet", [order("b", ts="2021-04-01 00:00:00")], ORDER_SCHEMA)
    revenue.run_available(revenue.start_monthly_revenue(spark, orders_src, items_src, out))
    got = {r.month: r.revenue for r in revenue.monthly_revenue_table(spark, out).collect()}
    assert got == {"2021-04": Decimal("0.00")}
    land(orders_src, "o2.parquet", [order("a", ts="2021-03-31 23:59:59")], ORDER_SCHEMA)
    land(items_src, "i2.parquet", [item("b", "7.50")], ITEM_SCHEMA)
    revenue.run_available(revenue.start_monthly_revenue(spark, orders_src, items_src, out, 1))
    got = {r.month: r.revenue for r in revenue.monthly_revenue_table(spark, out).collect()}
    assert got == {"2021-03": Decimal("22.00"), "2021-04": Decimal("7.50")}


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_ingest_keeps_the_first_of_conflicting_copies(spark, tmp_out, files_per_batch):
    src, out = os.path.join(tmp_out, "landing"), os.path.join(tmp_out, f"out{files_per_batch}")
    for i, status in enumerate(["created", "shipped", "delivered"]):
        land(src, f"shop_orders-{9 - i}.parquet", [order("a", status=status), order("a", status="late"),
                                                   order(f"b{i}", status=status)], ORDER_SCHEMA)
        os.utime(os.path.join(src, f"shop_orders-{9 - i}.parquet"), (1_600_000_000 + i, 1_600_000_000 + i))
    ingest.run_available(ingest.start_orders_ingest(spark, src, out, files_per_batch))
    cleaned = ingest.cleaned_orders(spark, out)
    assert cleaned.columns == ORDER_SCHEMA.names
    got = {r.order_id: r.order_status for r in cleaned.collect()}
    assert got == {"a": "created", "b0": "created", "b1": "shipped", "b2": "delivered"}
