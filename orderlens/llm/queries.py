"""The corpus operators applied to the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    decontamination,
    html_text,
    language,
    licenses,
    packing,
    quality,
    sharding,
    simhash,
    spot_signatures,
    suffix_index,
    toxicity,
)
from orderlens.llm.support import fold, read_table

#: Shards of a full export.
SHARDS = 40
#: Bytes counted for a record besides its text.
RECORD_BYTES = 16


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of each document, for 40 shards of near-equal bytes."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long")
    # Measured before the shuffle, which then carries no text.
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.shard_by_size(docs, F.col("size"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.license_report(docs).select(
        F.col("key").alias("doc_id"), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands word by word in the benchmark, and in which items."""
    report = decontamination.contamination_report(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return report.select(
        F.col("key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "near")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and its likeness to an edited copy and to the next document."""
    report = spot_signatures.edit_report(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return report.select(
        F.col("key").alias("doc_id"), "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        spot_signatures.digest(F.col("own")).alias("fingerprint"),
        spot_signatures.digest(F.col("changed")).alias("edited_fingerprint"), "near_edited", "near_next")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of those whose language is known."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.train_language_model(docs.where(~held_out))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.with_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    return _scores(scored, held_out)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return _scores(quality.with_quality(docs, quality.train_quality_model(docs, labels)), held_out)


def _scores(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near copies."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document's token ids in sequences of 4096."""
    packed = packing.pack_sequences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return packed.select(F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in one with a smaller id, and a hash of the rest."""
    left = suffix_index.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
