"""From raw documents to packed token sequences, stage by stage.

Each stage takes the rows that the one before it kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontamination, language, packing, quality, simhash
from orderlens.llm.support import fold, read_table
from orderlens.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised: null texts and texts without a letter.

    Where no document names its language, there is nothing to learn from, and all texts with letters stay.
    """
    model = language.train_language_model(docs.where(fold(F.col("doc_id"), 4) != 2))
    if model is None:
        return docs.where(language.has_letters())
    found = language.with_language(docs, model, lang="__lang", score="__score")
    return found.where(F.col("__lang") != language.UNKNOWN).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model puts on the side of junk."""
    labels = read_table(spark, sf_dir, "labels").where(fold(F.col("doc_id"), 3) != 1)
    scored = quality.with_quality(docs, quality.train_quality_model(docs, labels), name="__score")
    return scored.where(F.col("__score") >= 0.5).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, or consist mostly of its short items."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences of 4096."""
    return packing.pack_sequences(docs).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    base = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        path = f"{base}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
