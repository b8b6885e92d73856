"""Streaming ingest of orders: validate, quarantine and append each order once.

Two queries read the same arriving files. One keeps rows whose required
fields are all present and appends each order's first arrival to the cleaned
table: the earliest batch, then the oldest file, then the first row. First
arrivals live in the streaming state store, so each micro-batch costs only
lookups of its own keys, and a batch that is run again rewrites its own
partition. The other query appends rows missing a required field to a
quarantine table with the reason. Both resume from their checkpoints after a
stop. No watermark is set: an order re-delivered at any later time is still
recognised. At large key counts use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import scratch_path
from orderlens.sources.schemas import SCHEMAS
from orderlens.streaming.common import run_available, table_stream, write_batch

REQUIRED = ("order_id", "customer_id", "order_status", "order_purchase_timestamp")
ORDER_COLUMNS = [f.name for f in SCHEMAS["shop_orders"].fields]


def missing_reason(required=REQUIRED) -> F.Column:
    """Comma-separated names of the required fields that are null, or null when none is."""
    parts = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required]
    reason = F.concat_ws(", ", *parts)
    return F.when(reason == "", F.lit(None)).otherwise(reason)


def first_arrivals(orders: DataFrame) -> DataFrame:
    """Each order in the batch that first brings it, with the row that arrived first.

    ``orders`` is a stream with the columns of the order table and ``arrival``.
    The result is for update mode, which gives the orders that a batch touches.
    """
    seen = orders.withColumn("seen", F.current_timestamp()).groupBy("order_id").agg(
        F.min_by(F.struct(*ORDER_COLUMNS), F.struct("seen", "arrival")).alias("first"),
        F.min("seen").alias("since"), F.max("seen").alias("now"))
    return seen.where("since = now").select("first.*")


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_orders_ingest(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> list:
    """Start the cleaned-table and quarantine queries over Parquet files under ``source``."""
    arrival = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    checked = table_stream(spark, source, "shop_orders", max_files_per_trigger).select(
        *ORDER_COLUMNS, arrival.alias("arrival"), missing_reason().alias("reason"))
    valid = first_arrivals(checked.where(F.col("reason").isNull()))
    invalid = checked.where(F.col("reason").isNotNull()).drop("arrival")

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/cleaned_orders", batch_id)

    return [
        _start(valid.writeStream.outputMode("update").foreachBatch(append),
               f"{out_dir}/_checkpoint/cleaned", available_now),
        _start(invalid.writeStream.format("parquet").option("path", f"{out_dir}/quarantine"),
               f"{out_dir}/_checkpoint/quarantine", available_now),
    ]


def cleaned_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted orders, one row per order id, with the order table's columns."""
    return spark.read.schema(SCHEMAS["shop_orders"]).parquet(f"{out_dir}/cleaned_orders").select(*ORDER_COLUMNS)


def orders_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the order files of ``data_dir`` as a stream and return the cleaned table."""
    out_dir = out_dir or scratch_path(spark, "orders_stream_ingest")
    run_available(start_orders_ingest(spark, f"{data_dir.rstrip('/')}/shop_orders*.parquet", out_dir,
                                      max_files_per_trigger))
    return cleaned_orders(spark, out_dir)
