"""Bounded samples of labelled texts for training on the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.features import WordFeatures, chunks

#: Labelled texts used for training, per class.
SAMPLE_PER_CLASS = 4000


def sample_labels(labels: DataFrame, label: str, key: str = "doc_id",
                  per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``key``, ``label`` (0 or 1) and ``weight`` of at most ``per_class`` keys of each class.

    Keys are taken in the order of their hash. ``weight`` is the number of
    labelled keys that one sampled key stands for. Keys that are null, or
    whose labels are null or disagree, are left out.
    """
    agreed = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(
        F.min(label).alias("label"), F.max(label).alias("top")).where("label = top")
    counts = {r["label"]: r["n"] for r in agreed.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = [agreed.where(F.col("label") == c).orderBy(F.xxhash64("key"), "key").limit(per_class).select(
        "key", "label", F.lit(max(1.0, n / per_class)).alias("weight")) for c, n in counts.items()]
    return parts[0].union(parts[1]) if len(parts) == 2 else parts[0] if parts else agreed.select(
        "key", "label", F.lit(1.0).alias("weight"))


def collect_features(docs: DataFrame, sample: DataFrame, extractors: list[WordFeatures], text: str = "text",
                     key: str = "doc_id") -> tuple[list[list[np.ndarray]], np.ndarray, np.ndarray]:
    """Features by extractor, labels and weights of the sampled texts.

    Whole texts are read on the executors; only feature numbers reach the
    caller. The sample is broadcast; ``sample_labels`` bounds its size.
    """
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for part in chunks(batch["text"]):
                own = batch.iloc[at:at + len(part)]
                at += len(part)
                found = [extract(part) for extract in extractors]
                yield pd.DataFrame({"key": own["key"].astype(str), "label": own["label"], "weight": own["weight"],
                                    "features": [[f[s[i]:s[i + 1]].tobytes() for f, s in found] for i in range(len(part))]})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key").mapInPandas(
        features, "key string, label int, weight double, features array<binary>").collect()
    rows.sort(key=lambda r: (r["key"], r["features"]))
    return ([[np.frombuffer(r["features"][e], np.int32) for r in rows] for e in range(len(extractors))],
            np.array([r["label"] for r in rows], np.int64), np.array([r["weight"] for r in rows], np.float64))
