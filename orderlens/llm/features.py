"""Hashed word features of text batches, for linear text classifiers."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.llm.word_table import WordTable

#: Words, and runs of punctuation.
TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Characters handled at once; a longer text is a batch of its own.
CHUNK_CHARS = 2_000_000


def chunks(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, in lists of bounded size. Null texts become empty."""
    part, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if part and size + len(text) > CHUNK_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


class WordFeatures:
    """Numbers the features of texts by hashing into ``2 ** bits`` buckets.

    Features are the tokens of a text and, for each length in ``prefixes``,
    the beginnings of its longer words, which helps in languages that build
    long words. With ``runs``, three equal words in a row are a feature,
    whatever the word. Every distinct word of a text counts once.
    """

    def __init__(self, bits: int = 20, prefixes: tuple[int, ...] = (), runs: bool = False):
        self.bits, self.prefixes, self.runs = bits, prefixes, runs
        self.table = WordTable(self._encode)

    def __reduce__(self) -> tuple:
        return type(self), (self.bits, self.prefixes, self.runs)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers of all texts in a row, and where each text's begin."""
        codes, starts = self.table.codes(texts)
        text = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(starts))
        words = _distinct((text << 32) | codes)
        features, places = self.table.expand(words & 0xFFFFFFFF)
        owner = np.repeat(words >> 32, np.diff(places))
        if self.runs and len(codes) > 2:
            again = (codes[2:] == codes[1:-1]) & (codes[1:-1] == codes[:-2]) & (text[2:] == text[:-2])
            owner = np.concatenate([owner, text[2:][again]])
            features = np.concatenate([features, np.zeros(again.sum(), np.int32)])
        found = _distinct((owner << self.bits) | features)
        return (found & ((1 << self.bits) - 1)).astype(np.int32), np.searchsorted(
            found, np.arange(len(texts) + 1, dtype=np.int64) << self.bits)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        numbers, sizes = [], []
        for word in words:
            tokens = TOKEN.findall(word.lower())
            tokens += [f"{n}^{t[:n]}" for n in self.prefixes for t in tokens if len(t) > n]
            sizes.append(len(tokens))
            numbers += [zlib.crc32(t.encode()) for t in tokens]
        # Bucket 0 is kept for runs.
        return np.array(numbers, np.int64) % ((1 << self.bits) - 1) + 1, np.array(sizes, np.int64)


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) != 0]


def text_sums(weights: np.ndarray, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Summed weight of each text's features."""
    total = np.concatenate([[0.0], np.cumsum(weights[features], dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def logistic(x: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def batch_scores(score: Callable[[list[str]], np.ndarray]) -> Callable[[Column], Column]:
    """A column function that gives each text the number ``score`` finds for it, in bounded batches."""
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *map(score, chunks(batch))]))

    return scores
