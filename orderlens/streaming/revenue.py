"""Monthly revenue maintained from order and item streams, late rows included.

Items are joined to their order as streams, so an item counts once, in the
batch in which both have arrived, whichever came first. Orders also add a
zero to their month, so that months with only item-less orders appear. The
month totals of a batch are those of the batch before plus its own rows; a
batch that is run again after a failure rewrites its own totals only. No
watermark is set, because no delay is too long for an item to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import month_bucket
from orderlens.session import scratch_path
from orderlens.streaming.common import read_batches, run_available, table_stream, write_batch

TOTALS = "month string, cents long"


def revenue_events(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``month`` and ``cents`` (exact, from decimal money) of each item, and a zero for each order."""
    months = orders.select("order_id", month_bucket("order_purchase_timestamp").alias("month")).where(
        "order_id is not null and month is not null")
    cents = ((F.col("price") + F.col("freight_value")) * F.lit(100)).cast("long")
    values = items.select("order_id", F.coalesce(cents, F.lit(0)).alias("cents"))
    sold = months.dropDuplicates(["order_id"]).join(values, "order_id").select("month", "cents")
    return sold.unionByName(months.select("month", F.lit(0).cast("long").alias("cents")))


def _sink(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        before = read_batches(batch.sparkSession, f"{out_dir}/month_totals", TOTALS).where(
            F.col("batch_id") == batch_id - 1)
        totals = before.select("month", "cents").unionByName(batch).groupBy("month").agg(F.sum("cents").alias("cents"))
        write_batch(totals, f"{out_dir}/month_totals", batch_id)
    return handle


def start_monthly_revenue(spark: SparkSession, orders_source: str, items_source: str, out_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the query over Parquet files arriving under the two sources."""
    orders = table_stream(spark, orders_source, "shop_orders", max_files_per_trigger)
    items = table_stream(spark, items_source, "order_items", max_files_per_trigger)
    writer = (revenue_events(orders, items).writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint")
              .foreachBatch(_sink(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def monthly_revenue_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Revenue per month after the latest batch."""
    stored = read_batches(spark, f"{out_dir}/month_totals", TOTALS)
    latest = stored.agg(F.max("batch_id")).first()[0]
    revenue = (F.col("cents").cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)").alias("revenue")
    return stored.where(F.col("batch_id") == F.lit(latest)).select("month", revenue).orderBy("month")


def streaming_monthly_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the order and item files of ``data_dir`` as streams and return the month table."""
    out_dir = out_dir or scratch_path(spark, "streaming_monthly_revenue")
    base = data_dir.rstrip("/")
    query = start_monthly_revenue(spark, f"{base}/shop_orders*.parquet", f"{base}/order_items*.parquet",
                                  out_dir, max_files_per_trigger)
    run_available(query)
    return monthly_revenue_table(spark, out_dir)
