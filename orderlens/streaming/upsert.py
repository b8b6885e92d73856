"""Keep the person feature table current by merging batches instead of rebuilding.

Each batch of new orders, items and customer records is stored as its own
partition of three fact tables (replaced if the same batch id is merged
again, so re-merging changes nothing). Only the persons a batch touches are
recomputed: those of its orders, of orders its items belong to, and of its
records. Every read of the stored history is first cut to their keys (a
broadcast semi-join when the key set is small), so no step shuffles the whole
history. Their fresh rows are appended to a person log under the batch id,
with the number of the merge; the current table takes each person's row from
the latest merge, whatever order the batches came in, and derives recency against the latest purchase seen so far. A merge that stops midway
is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import floored_days
from orderlens.session import materialize
from orderlens.streaming.common import read_batches, write_batch

MONEY = "decimal(18,2)"
#: Columns of the stored tables, so that a table without rows yet reads as empty.
STORED = {
    "orders": "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz",
    "item_values": "order_id string, value decimal(29,2), rows long",
    "records": "customer_id string, customer_unique_id string",
    "person_log": f"customer_unique_id string, total_orders long, total_spent {MONEY}, "
                  "last_purchase_date timestamp_ntz, merge_no long",
    "merged": "merged_batch long",
}
PERSON_COLUMNS = ["customer_unique_id", "total_orders", "total_spent", "average_order_value",
                  "last_purchase_date", "recency_days"]


def semi_filter(big: DataFrame, keys: DataFrame, on: str, broadcast_limit: int = 1_000_000) -> DataFrame:
    """Rows of ``big`` whose ``on`` value is among ``keys``.

    The key set is counted first and broadcast when it holds at most
    ``broadcast_limit`` values (about 50 MB of id strings at the default), so
    the history table is filtered where it is read instead of being
    shuffled; larger key sets use a shuffled semi-join.
    """
    keys = keys.select(on).where(F.col(on).isNotNull()).distinct()
    side = F.broadcast(keys) if keys.count() <= broadcast_limit else keys
    return big.join(side, on=on, how="left_semi")


class PersonFeatureStore:
    """Person features under ``root``, merged batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str) -> DataFrame:
        return read_batches(self.spark, self._path(name), STORED[name])

    def merged_batches(self) -> set[int]:
        return {r["batch_id"] for r in self._read("merged").select("batch_id").distinct().collect()}

    def merge(self, batch_id: int, orders: DataFrame, items: DataFrame, customers: DataFrame) -> None:
        """Merge one batch; merging the same ``batch_id`` again leaves the table unchanged."""
        write_batch(orders.select("order_id", "customer_id", "order_purchase_timestamp"),
                    self._path("orders"), batch_id)
        write_batch(items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value"))
                                                  .alias("value"), F.count(F.lit(1)).alias("rows")),
                    self._path("item_values"), batch_id)
        write_batch(customers.select("customer_id", "customer_unique_id"), self._path("records"), batch_id)

        orders_all = self._read("orders").drop("batch_id")
        records_all = self._read("records").drop("batch_id")
        values_all = self._read("item_values").drop("batch_id")
        this_batch = F.col("batch_id") == batch_id

        # Persons the batch touches: through its orders, its items' orders and its records.
        touched_orders = (self._read("orders").where(this_batch).select("order_id")
                          .unionByName(self._read("item_values").where(this_batch).select("order_id"))
                          .distinct())
        touched_records = (semi_filter(orders_all, touched_orders, "order_id").select("customer_id")
                           .unionByName(self._read("records").where(this_batch).select("customer_id"))
                           .distinct())
        affected = materialize(semi_filter(records_all, touched_records, "customer_id")
                               .select("customer_unique_id").distinct())

        # Their facts only: history is filtered by key before any de-duplication or grouping.
        records = materialize(semi_filter(records_all, affected, "customer_unique_id")
                              .dropDuplicates(["customer_id"]))
        orders = materialize(semi_filter(orders_all, records.select("customer_id"), "customer_id")
                             .dropDuplicates(["order_id"]))
        values = (semi_filter(values_all, orders.select("order_id"), "order_id")
                  .groupBy("order_id").agg(F.sum("value").alias("order_value")))
        facts = (orders.join(records, on="customer_id", how="inner")
                 .join(values, on="order_id", how="left"))
        fresh = facts.groupBy("customer_unique_id").agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.coalesce(F.sum("order_value"), F.lit(0)).cast(MONEY).alias("total_spent"),
            F.max("order_purchase_timestamp").alias("last_purchase_date"))
        merge_no = (self._read("person_log").agg(F.max("merge_no")).first()[0] or 0) + 1
        write_batch(fresh.withColumn("merge_no", F.lit(merge_no).cast("long")), self._path("person_log"), batch_id)
        write_batch(self.spark.createDataFrame([(batch_id,)], "merged_batch long"),
                    self._path("merged"), batch_id)

    def current(self) -> DataFrame:
        """One row per person from the latest merge that touched them, recency against the latest purchase."""
        log = self._read("person_log")
        latest = (log.groupBy("customer_unique_id")
                  .agg(F.max_by(F.struct("total_orders", "total_spent", "last_purchase_date"),
                                F.col("merge_no")).alias("p"))
                  .select("customer_unique_id", "p.*"))
        ref = self._read("orders").agg(F.max("order_purchase_timestamp").alias("reference_date"))
        return latest.crossJoin(ref).select(
            "customer_unique_id", F.col("total_orders").cast("bigint").alias("total_orders"),
            "total_spent",
            (F.col("total_spent").cast("double") / F.col("total_orders")).alias("average_order_value"),
            "last_purchase_date",
            floored_days("last_purchase_date", "reference_date").alias("recency_days"))


def merge_batches(spark: SparkSession, root: str,
                  batches: list[tuple[int, DataFrame, DataFrame, DataFrame]],
                  resume: bool = True) -> DataFrame:
    """Merge ``(batch_id, orders, items, customers)`` batches in order and return the table.

    With ``resume``, batches already recorded as merged are skipped.
    """
    store = PersonFeatureStore(spark, root)
    done = store.merged_batches() if resume else set()
    for batch_id, orders, items, customers in batches:
        if batch_id not in done:
            store.merge(batch_id, orders, items, customers)
    return store.current()


def customer_features_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the tables of ``data_dir`` as one batch into the store and return the table."""
    from orderlens.session import scratch_path
    from orderlens.sources import load_catalog

    root = out_dir or scratch_path(spark, "customer_features_upsert")
    c = load_catalog(spark, data_dir, ["shop_orders", "order_items", "customers"])
    return merge_batches(spark, root, [(0, c["shop_orders"], c["order_items"], c["customers"])])
