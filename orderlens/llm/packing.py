"""Token sequences of fixed length, packed by first-fit decreasing.

Texts become token ids on the executors and are cut at the sequence length.
Pieces go to random groups of bounded size; in each group the longest piece
is placed first, in the first sequence with enough room, which a tournament
tree over the sequences' free places finds in logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.features import chunks
from orderlens.llm.word_tokens import WordTokenizer

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2
#: Text bytes per group. A group is packed in one task's memory.
GROUP_BYTES = 16 << 20


class FreePlaces:
    """Tournament tree over bins: each inner node holds the most free places below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Take ``size`` places in the first bin that has them; the bin and its free places before."""
        node = 1
        while node < self.leaves:
            node = 2 * node if self.most[2 * node] >= size else 2 * node + 1
        free = self.most[node]
        self.most[node] = free - size
        found = node - self.leaves
        while node := node // 2:
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return found, free


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; no item may be larger than ``capacity``."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree = FreePlaces(len(sizes), capacity)
    for i in np.argsort(-sizes, kind="stable"):
        bins[i], free = tree.place(int(sizes[i]))
        offsets[i] = capacity - free
    return bins, offsets


def tokenize(docs: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id",
             sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT, narrow: bool = False) -> DataFrame:
    """Pieces of at most ``sequence_tokens`` ids of each text and its end id.

    Returns ``key``, ``start`` (ids of the text before the piece), ``length``,
    ``doc_tokens``, ``ids`` (32-bit little-endian) and ``mix``, a hash of the
    document that deals pieces to groups. With ``narrow``, the ids of a text
    that has none above 65,535 take 16 bits, which halves what a shuffle moves.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer.shared(tokenizer_file)
        for batch in batches:
            at = 0
            for part in chunks(batch["text"]):
                rows = []
                for ids, key_, mix in zip(tokenizer(part), batch["key"].iloc[at:at + len(part)],
                                          batch["mix"].iloc[at:at + len(part)], strict=True):
                    whole = np.append(ids, end_id)
                    whole = whole.astype("<u2" if narrow and whole.max() < 1 << 16 else "<u4")
                    rows += [(key_, lo, min(sequence_tokens, len(whole) - lo), len(whole), whole[lo:lo + sequence_tokens].tobytes(),
                              mix) for lo in range(0, len(whole), sequence_tokens)]
                at += len(part)
                yield pd.DataFrame(rows, columns=["key", "start", "length", "doc_tokens", "ids", "mix"])

    plain = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"),
                        F.xxhash64(F.col(key).cast("string"), F.col(text)).alias("mix"))
    return plain.mapInPandas(pieces, "key string, start long, length long, doc_tokens long, ids binary, mix long")


def widened(ids: bytes, length: int) -> bytes:
    """``length`` ids as 32-bit numbers, from 16-bit or 32-bit ones."""
    return ids if len(ids) == 4 * length else np.frombuffer(ids, "<u2").astype("<u4").tobytes()


def pack_sequences(docs: DataFrame, tokenizer_file: str | None = None, text: str = "text", key: str = "doc_id",
                   sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT,
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Pack all texts into sequences; one row per piece of a text.

    Returns the columns of ``tokenize`` without ``mix``, and ``sequence_id``
    and ``offset``, the piece's place. ``key`` keeps its type. Pieces fill a
    sequence from 0 on without gaps. Null and empty texts are their end id
    alone. Repeated rows are packed one by one.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    total = docs.agg(F.coalesce(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 16), F.lit(0))).first()[0]
    groups = max(1, round(total / group_bytes))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["mix", "key", "start"], ignore_index=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), sequence_tokens)
        number = int(group["group"].iloc[0])
        ids = [widened(i, n) for i, n in zip(group["ids"], group["length"], strict=True)]
        return group.drop(columns=["mix", "group"]).assign(ids=ids, sequence_id=(number << 32) + bins, offset=offsets)

    dealt = tokenize(docs, path, text, key, sequence_tokens, end_id, narrow=True).withColumn(
        "group", F.pmod(F.xxhash64("mix", "start"), F.lit(groups)))
    packed = dealt.groupBy("group").applyInPandas(
        pack, "key string, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long")
    return packed.withColumn("key", F.col("key").cast(docs.schema[key].dataType))
