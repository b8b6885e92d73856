"""Writers for stage outputs, ordered reports and fitted models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Overwrite a stage output; reruns on the same input give the same files' contents."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def export_csv(df: DataFrame, path: str, order_by: list[Column | str]) -> None:
    """Write a report as CSV with a header, rows in ``order_by`` order.

    A global sort range-partitions the rows, and Spark writes part files in
    partition order, so reading the part files in name order gives the rows in
    report order without funnelling an unbounded report through one task.
    """
    (df.orderBy(*order_by).write.mode("overwrite")
       .option("header", True).csv(path))


def save_model(model: PipelineModel, directory: str, name: str) -> str:
    """Save under the lower-case, underscored model name and return the path."""
    path = f"{directory.rstrip('/')}/{name.lower().replace(' ', '_')}"
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
