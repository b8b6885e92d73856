"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of equal length. Filters of several widths slide
over the bytes of a window, the strongest answer of each filter is kept,
and a softmax layer gives the chance of each language. A text's chances are
the mean over all its windows, weighted by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.features import chunks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
#: Texts used for training, per language, and windows from each of them.
SAMPLE_PER_LANGUAGE = 1500
WINDOWS_PER_TEXT = 4
#: Windows handled at once.
BATCH = 64

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """The network with its filters as lookup tables: by two bytes each, and by a last odd byte."""

    languages: list[str]
    tables: list[list[np.ndarray]]
    offset: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def window_chances(self, windows: np.ndarray) -> np.ndarray:
        """Chance of each language for windows of bytes, padded with 0."""
        found = np.empty((len(windows), len(self.languages)), np.float32)
        for lo in range(0, len(windows), BATCH):
            # Positions come first, so that the maximum runs over whole rows of filter answers.
            byte = np.ascontiguousarray(windows[lo:lo + BATCH].T).astype(np.intp)
            two = byte[:-1] * 256 + byte[1:]
            best = []
            for width, tables in zip(WIDTHS, self.tables, strict=True):
                places = WINDOW - width + 1
                answer = np.take(tables[0], two[:places], axis=0)
                for i, table in enumerate(tables[1:], start=1):
                    codes = two if 2 * i + 2 <= width else byte
                    answer += np.take(table, codes[2 * i:2 * i + places], axis=0)
                best.append(answer.max(axis=0))
            hidden = np.maximum(np.concatenate(best, axis=1) + self.offset, 0)
            found[lo:lo + BATCH] = _softmax(hidden @ self.output + self.bias)
        return found

    def chances(self, texts: list[str]) -> np.ndarray:
        """Chance of each language for whole texts; equal chances for empty ones."""
        windows, owner, size = to_windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        np.add.at(total, owner, self.window_chances(windows) * size[:, None])
        total += 1e-9
        return total / total.sum(axis=1, keepdims=True)


def to_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts' UTF-8 bytes, the text of each, and its bytes before padding."""
    coded = [t.encode() for t in texts]
    count = np.array([-(-len(c) // WINDOW) for c in coded], np.int64)
    joined = b"".join(c.ljust(n * WINDOW, b"\0") for c, n in zip(coded, count, strict=True))
    owner = np.repeat(np.arange(len(texts)), count)
    first = np.repeat(np.cumsum(count) - count, count)
    left = np.repeat([len(c) for c in coded], count) - (np.arange(len(owner)) - first) * WINDOW
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), owner, np.minimum(left, WINDOW)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], passes: int = 6,
                  rate: float = 0.005, seed: int = 5) -> LanguageModel:
    """Fit embedding, filters and output layer by Adam on windows of labelled texts."""
    rng = np.random.default_rng(seed)
    weights = {"embed": rng.normal(0, 0.3, (256, EMBEDDING)), "offset": np.zeros(FILTERS * len(WIDTHS)),
               "output": rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))), "bias": np.zeros(len(languages))}
    weights |= {f"filter{w}": rng.normal(0, 0.3, (w * EMBEDDING, FILTERS)) for w in WIDTHS}
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(windows))
        for lo in range(0, len(order), BATCH):
            step += 1
            at = order[lo:lo + BATCH]
            for k, g in _gradients(weights, windows[at], labels[at]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return _as_tables(weights, languages)


def _gradients(weights: dict[str, np.ndarray], windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    n, hidden, picked = len(windows), [], []
    embedded = weights["embed"][windows]
    for width in WIDTHS:
        patches = np.lib.stride_tricks.sliding_window_view(windows, width, axis=1)
        flat = np.lib.stride_tricks.sliding_window_view(embedded, width, axis=1).swapaxes(2, 3).reshape(
            n, patches.shape[1], width * EMBEDDING)
        answer = flat @ weights[f"filter{width}"]
        top = answer.argmax(axis=1)
        hidden.append(np.take_along_axis(answer, top[:, None], axis=1)[:, 0])
        picked.append((flat[np.arange(n)[:, None], top], patches[np.arange(n)[:, None], top]))
    raw = np.concatenate(hidden, axis=1) + weights["offset"]
    active = np.maximum(raw, 0)
    error = _softmax(active @ weights["output"] + weights["bias"])
    error[np.arange(n), labels] -= 1
    error /= n
    back = (error @ weights["output"].T) * (raw > 0)
    grads = {"output": active.T @ error, "bias": error.sum(axis=0), "offset": back.sum(axis=0),
             "embed": np.zeros_like(weights["embed"])}
    for i, width in enumerate(WIDTHS):
        own = back[:, i * FILTERS:(i + 1) * FILTERS]
        values, codes = picked[i]
        grads[f"filter{width}"] = np.einsum("nf,nfk->kf", own, values)
        onto = np.einsum("nf,kf->nfk", own, weights[f"filter{width}"]).reshape(-1, EMBEDDING)
        np.add.at(grads["embed"], codes.reshape(-1), onto)
    return grads


def _as_tables(weights: dict[str, np.ndarray], languages: list[str]) -> LanguageModel:
    """The trained filters' answers to every byte and every pair of bytes."""
    tables = []
    for width in WIDTHS:
        by_place = [weights["embed"] @ part for part in np.split(weights[f"filter{width}"], width)]
        pairs = [(a[:, None] + b[None]).reshape(-1, FILTERS) for a, b in zip(by_place[::2], by_place[1::2], strict=False)]
        tables.append([np.ascontiguousarray(t, np.float32) for t in pairs + by_place[2 * len(pairs):]])
    return LanguageModel(languages, tables, weights["offset"], weights["output"], weights["bias"])


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang",
                         per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on about ``per_language`` texts of each language, chosen by a hash of the text.

    Only windows at chance places of these texts reach the caller. Rows
    without text or language are left out. None if no row is left.
    """
    known = docs.where((F.length(text) > 0) & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_language / n)])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.try_element_at(share, F.col("lang")) * (1 << 30)
    places = F.transform(F.sequence(F.lit(1), F.lit(WINDOWS_PER_TEXT)), lambda i: F.substring("text", (
        F.pmod(F.xxhash64("text", i), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1).cast("int"), F.lit(WINDOW)))
    rows = sorted(known.where(drawn).select("lang", F.explode(F.array_distinct(places)).alias("part")).collect())
    languages = sorted(counts)
    windows, owner, _ = to_windows([r["part"] for r in rows])
    first = np.searchsorted(owner, np.arange(len(rows)))
    labels = np.array([languages.index(r["lang"]) for r in rows], np.int64)
    return train_network(windows[first], labels, languages)


def has_letters(text: str = "text") -> Column:
    """Whether a text holds a letter; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", lang: str = "lang_pred",
                  score: str = "lang_score") -> DataFrame:
    """Add the likeliest language of each whole text and its chance.

    Null texts and texts without a letter are ``und`` with chance 0, as is
    every text if there is no model. ``has_letters`` tells the two apart.
    """
    if model is None:
        return docs.withColumns({lang: F.lit(UNKNOWN), score: F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(shared.value.languages, object)
        for batch in batches:
            found = np.concatenate([np.zeros((0, len(names))), *map(shared.value.chances, chunks(batch))])
            yield pd.DataFrame({"lang": names[found.argmax(axis=1)], "score": found.max(axis=1)})

    read = F.col(text).rlike(r"\p{L}")
    found = docs.withColumn("__found", identify(F.col(text)))
    return found.withColumns({lang: F.when(read, F.col("__found.lang")).otherwise(UNKNOWN),
                              score: F.when(read, F.col("__found.score")).otherwise(0.0)}).drop("__found")
