"""Size-balanced shards by sampled splitters and exact running sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.ranges import range_count, range_index, sampled_splitters

#: Bytes of records that one range, and so one sorting task, should hold.
RANGE_BYTES = 1 << 30


def shard_by_size(docs: DataFrame, size: Column, n_shards: int, text: str = "text",
                  key: str = "doc_id", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Records are ordered by the hash of their text, then by a hash of key and
    text, and dealt to ranges between sampled splitters. Ranges that turn
    out over twice their share are subdivided. Running sizes over the
    ordered ranges then cut the shards, so that two shards differ by about
    one record at most. Equal texts lie next to each other; where a group of
    them is larger than a shard, it goes on in the next one.

    Null texts and keys are ordinary values. Repeated rows each get a slot.
    Existing columns named ``shard`` or ``slot`` are replaced. An empty table
    stays empty.
    """
    total, rows = docs.agg(F.coalesce(F.sum(size), F.lit(0)), F.count(F.lit(1))).first()
    n_ranges = max(n_shards, range_count(docs.sparkSession, total, range_bytes)) if rows else 1
    group = F.xxhash64(F.col(text))
    member = F.xxhash64(F.col(key).cast("string"), F.col(text), F.lit("member"))
    cuts = sampled_splitters(docs, group, member, size, total, n_ranges)
    keyed = docs.withColumns({
        "shard": range_index(group, member, cuts), "__a": group, "__b": member, "__size": size})

    share = total / n_ranges
    loads = keyed.groupBy("shard").agg(F.sum("__size").alias("load"))
    overfull = {r["shard"]: -(-r["load"] // int(share + 1))
                for r in loads.where(F.col("load") > 2 * share).collect()}
    pieces = F.lit(1)
    if overfull:
        listed = F.create_map(*[F.lit(x) for pair in overfull.items() for x in pair])
        pieces = F.coalesce(F.try_element_at(listed, F.col("shard")), pieces)
    part = F.pmod(F.xxhash64("__b"), pieces).cast("int")
    ranged = keyed.withColumn("__range", F.struct(F.col("shard").alias("r"), part.alias("p")))

    before = _running(ranged.groupBy("__range").agg(F.sum("__size").alias("n")), "__range", [])
    ordered = Window.partitionBy("__range").orderBy("__a", "__b")
    upto = F.sum("__size").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    placed = ranged.withColumn("__upto", upto).join(F.broadcast(before), "__range").withColumn(
        "shard", F.least(F.lit(n_shards - 1), F.floor(
            (F.col("__upto") + F.col("__before") - F.col("__size") / 2) * n_shards / max(total, 1))).cast("int"))

    held = placed.groupBy("__range", "shard").agg(F.count(F.lit(1)).alias("n"))
    first_slot = _running(held, "__range", ["shard"])
    inside = Window.partitionBy("__range", "shard").orderBy("__a", "__b")
    numbered = placed.drop("__before").withColumn("slot", F.row_number().over(inside) - 1)
    result = numbered.join(F.broadcast(first_slot), ["__range", "shard"]).withColumn(
        "slot", F.col("slot") + F.col("__before"))
    return result.select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")


def _running(sums: DataFrame, order: str, by: list[str]) -> DataFrame:
    """Sum of ``n`` over all earlier ranges, per ``by``. One row per range, not per record."""
    earlier = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(order, *by, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))
