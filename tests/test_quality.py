"""Profiling checks and the CSV reader."""
from orderlens.sources import read_table


def test_csv_reader_edge_cases(spark, tmp_out):
    path = f"{tmp_out}/c.csv"
    # Made-up review text with a quoted newline, a doubled quote and missing values.
    with open(path, "w", encoding="utf-8-sig") as fh:
        fh.write('review_id,order_id,review_score,review_comment_message\n'
                 'r1,o1,5,"line one\nline two"\n'
                 'r2,o2,3,"say ""hi"""\n'
                 'r3,o3,NA,\n')
    df = read_table(spark, path, "reviews", fmt="csv", null_tokens=["NA"])
    rows = {r.review_id: r for r in df.collect()}
    assert df.columns[0] == "review_id" and len(rows) == 3
    assert rows["r1"].review_comment_message == "line one\nline two"
    assert rows["r2"].review_comment_message == 'say "hi"'
    assert rows["r3"].review_score is None and rows["r3"].review_comment_message is None
    assert dict(df.dtypes)["review_score"] == "int"


def test_csv_ingest_types_columns_by_header(spark, tmp_out):
    import os

    from orderlens.plans import jobs

    src = os.path.join(tmp_out, "csv")
    os.makedirs(src)
    # Made-up orders and records in CSV, columns in a different order than declared.
    with open(os.path.join(src, "orders.csv"), "w", encoding="utf-8") as fh:
        fh.write("order_status,order_id,customer_id,order_purchase_timestamp,order_approved_at,"
                 "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n"
                 "delivered,o1,c1,2021-02-03 10:11:12,2021-02-03 11:00:00,,2021-02-09 08:00:00,2021-02-20\n")
    with open(os.path.join(src, "customers.csv"), "w", encoding="utf-8") as fh:
        fh.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state,extra\n"
                 "c1,p1,01234,  sao paulo ,SP,kept\n")
    out = os.path.join(tmp_out, "out")
    summary = {r.table_name: (r.row_count, r.column_count) for r in jobs.raw_ingest(
        spark, src, out, fmt="csv", paths={"shop_orders": "orders.csv"}).collect()}
    assert summary == {"shop_orders": (1, 8), "customers": (1, 6)}
    orders = spark.read.parquet(f"{out}/cleaned/shop_orders")
    assert dict(orders.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
    row = orders.first()
    assert row.order_id == "o1" and row.order_delivered_carrier_date is None
    assert str(row.order_estimated_delivery_date) == "2021-02-20 00:00:00"
    cust = spark.read.parquet(f"{out}/cleaned/customers").first()
    assert cust.customer_zip_code_prefix == 1234 and cust.customer_city == "  sao paulo " and cust.extra == "kept"


def test_malformed_timestamp_raises(spark, tmp_out):
    import pytest

    path = f"{tmp_out}/bad.csv"
    # Made-up row with a malformed purchase time.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("order_id,order_purchase_timestamp\no1,not a time\n")
    with pytest.raises(Exception):
        read_table(spark, path, "shop_orders", fmt="csv").collect()
