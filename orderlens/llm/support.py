"""Column helpers and size checks shared by the corpus operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest table that is sent to every executor, in bytes. A larger one is
#: joined by shuffling instead.
BROADCAST_BYTES = 32 << 20

#: Runs of ASCII characters that are neither letters nor digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; other letters keep their case.

    Texts of ASCII characters take Spark's faster ``lower``, which is the same there.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def words(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters, digits and all non-ASCII characters.

    Null and blank texts have no words.
    """
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS)
    return F.array_remove(parts, "")


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a row from its key's text; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def small_side(df: DataFrame, row_bytes: int | None = None, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if it fits into ``limit`` bytes.

    Give ``row_bytes`` only for rows of a fixed width; others are measured.
    A larger ``df`` leaves Spark free to shuffle both sides and to split skewed keys.
    """
    measured = F.octet_length(F.to_json(F.struct(*df.columns))) if row_bytes is None else F.lit(row_bytes)
    size = df.agg(F.sum(measured.cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df.hint("merge")


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small constant table, planned as an expression and so without Python on the executors."""
    listed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(listed))
