"""Shared helpers for streaming jobs: sources, idempotent batch writes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.schemas import SCHEMAS


def table_stream(spark: SparkSession, path: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files arriving under ``path`` (a folder or glob) with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing that partition only.

    A batch that is re-run after a failure rewrites the same partition, so
    the table holds each batch's rows exactly once.
    """
    from pyspark.sql import functions as F

    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that ``write_batch`` has stored so far; none if nothing was written yet."""
    full = f"{schema}, batch_id long"
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)


def run_available(queries) -> None:
    """Wait until ``availableNow`` queries have read everything and stopped, re-raising failures."""
    for query in queries if isinstance(queries, (list, tuple)) else [queries]:
        query.awaitTermination()
        err = query.exception()
        if err is not None:
            raise err
