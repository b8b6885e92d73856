"""Spelling variants: rare words that are one edit away from a frequent one.

Words are points: the counts of their letters. One edit moves a point by two
steps at most, so near words lie close together. A k-d tree over a sample of
the vocabulary deals all words of one length to cells. Each word is sent to the
cells it may have neighbours in, among words of its own length and of one
letter more. In a cell a tree of its own prunes boxes that are too far, and the
letters' order is compared for what is left.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word is a variant of a near one that is this many times as frequent.
RATIO = 10
#: Letter counts of a point: 26 plain letters, and others folded into the rest.
DIMENSIONS = 32
#: Words that a task should compare at once, and words drawn to place the cells' borders.
CELL_WORDS = 50_000
SAMPLE_WORDS = 100_000
#: Words under which a box is no longer divided.
LEAF_WORDS = 512
#: Different words counted in a task before they are passed on.
COUNTED_WORDS = 500_000

_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    r"""``word`` and how often it occurs, ``n``, over all texts.

    A word is a longest run of ``[A-Za-zÀ-ÿ]`` with A to Z in lower
    case. Null texts have none; shorter words are left out.
    """
    runs = re.compile(r"[A-Za-zÀ-ÿ]{%d,}" % least_letters)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()

        def table() -> pd.DataFrame:
            return pd.DataFrame({"word": pd.Series(list(found), dtype=object), "n": list(found.values())})

        for batch in batches:
            for t in batch.iloc[:, 0].dropna():
                found.update(runs.findall(t.translate(_LOWER)))
                if len(found) > COUNTED_WORDS:
                    yield table()
                    found.clear()
        yield table()

    return docs.select(text).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: list[str]) -> np.ndarray:
    """The words' letters as one row of bytes each; all words have the same length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter occurs in each word, up to 100 times."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64)
    plain = (codes >= ord("a")) & (codes <= ord("z"))
    dims = np.where(plain, codes - ord("a"), 26 + codes % (DIMENSIONS - 26))
    flat = np.repeat(np.arange(len(words)), lengths) * DIMENSIONS + dims
    return np.minimum(np.bincount(flat, minlength=len(words) * DIMENSIONS), 100).reshape(-1, DIMENSIONS).astype(np.int8)


@dataclass
class Box:
    """A node of a k-d tree: the least and greatest counts in it, and two halves or the points it holds."""

    low: np.ndarray
    high: np.ndarray
    points: np.ndarray
    split: tuple[int, int] | None = None
    halves: tuple[Box, Box] | None = None
    number: int = -1


def build_tree(counts: np.ndarray, leaf_words: int = LEAF_WORDS) -> tuple[Box, list[Box]]:
    """Halve the points at the median of their most spread letter until a box has few; returns root and leaves."""
    def box(points: np.ndarray) -> Box:
        own = counts[points]
        return Box(own.min(axis=0), own.max(axis=0), points)

    root, leaves = box(np.arange(len(counts))), []
    open_ = [root]
    while open_:
        node = open_.pop()
        if len(node.points) > leaf_words and (node.high > node.low).any():
            own = counts[node.points]
            letter = int(own.astype(np.float32).var(axis=0).argmax())
            at = min(int(np.median(own[:, letter])), int(node.high[letter]) - 1)
            below = own[:, letter] <= at
            node.split = letter, at
            node.halves = box(node.points[below]), box(node.points[~below])
            open_ += node.halves
        else:
            node.number = len(leaves)
            leaves.append(node)
    return root, leaves


def reached_leaves(root: Box, counts: np.ndarray, steps: int, tight: bool = True) -> Iterator[tuple[Box, np.ndarray]]:
    """Leaves with the rows of ``counts`` that have at most ``steps`` to their box.

    ``tight`` boxes end at their own points. Otherwise a box ends where the
    tree was split, so that points which were not in the tree are found too.
    """
    far = np.full(DIMENSIONS, 127, np.int8)
    open_ = [(root, np.arange(len(counts)), np.zeros(DIMENSIONS, np.int8), far)]
    while open_:
        node, rows, low, high = open_.pop()
        if tight:
            low, high = node.low, node.high
        own = counts[rows]
        outside = np.maximum(low - own, 0) + np.maximum(own - high, 0)
        rows = rows[outside.sum(axis=1, dtype=np.int32) <= steps]
        if not len(rows):
            continue
        if node.halves is None:
            yield node, rows
            continue
        letter, at = node.split
        below, above = high.copy(), low.copy()
        below[letter], above[letter] = at, at + 1
        open_ += [(node.halves[0], rows, low, below), (node.halves[1], rows, above, high)]


def near_pairs(points: list[str], queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, point) of all words one edit apart.

    All points have one length, and all queries have the same or one letter less.
    """
    shorter = len(points[0]) - len(queries[0])
    point_letters, query_letters = letters(points), letters(queries)
    point_counts, query_counts = letter_counts(points), letter_counts(queries)
    root, _ = build_tree(point_counts)
    # The product of a query's and a point's row is their squared distance.
    p, q = point_counts.astype(np.float32), query_counts.astype(np.float32)
    p = np.column_stack([-2 * p, np.ones(len(p), np.float32), (p * p).sum(axis=1)])
    q = np.column_stack([q, (q * q).sum(axis=1), np.ones(len(q), np.float32)])
    found = []
    for leaf, rows in reached_leaves(root, query_counts, 1 if shorter else 2):
        inside = np.ascontiguousarray(p[leaf.points].T)
        for some in np.array_split(rows, -(-len(rows) * len(leaf.points) // (1 << 18))):
            # One edit changes two counts by one at most: a squared distance of two.
            a, b = np.divmod(np.flatnonzero(q[some] @ inside < 2.5), len(leaf.points))
            for lo in range(0, len(a), 1 << 20):
                i, j = some[a[lo:lo + (1 << 20)]], leaf.points[b[lo:lo + (1 << 20)]]
                u, v = query_letters[i], point_letters[j]
                if shorter:
                    before = np.logical_and.accumulate(u == v[:, :-1], axis=1).sum(axis=1)
                    after = np.logical_and.accumulate((u == v[:, 1:])[:, ::-1], axis=1).sum(axis=1)
                    near = before + after >= u.shape[1]
                else:
                    near = (u != v).sum(axis=1) == 1
                found.append((i[near], j[near]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))


def _best_near(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each word of a cell, how many near ones the cell has and the most frequent of them."""
    points = pdf[pdf["is_point"]]
    pairs = []
    for shorter in (False, True):
        queries = pdf[pdf["shorter"] == shorter]
        if len(points) and len(queries):
            q, p = near_pairs(points["word"].tolist(), queries["word"].tolist())
            q, p = queries.index.to_numpy()[q], points.index.to_numpy()[p]
            pairs += [(q, p), (p, q)] if shorter else [(q, p)]
    if not pairs or not sum(len(a) for a, _ in pairs):
        return pd.DataFrame({"word": [], "n_near": [], "near_n": [], "near": []}, dtype=object)
    word, near = (np.concatenate(side) for side in zip(*pairs))
    names, n = pdf["word"].to_numpy(dtype=object), pdf["n"].to_numpy()
    place = np.empty(len(names), np.int64)
    place[np.argsort(names.astype(str), kind="stable")] = np.arange(len(names))
    order = np.lexsort((place[near], -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    return pd.DataFrame({"word": names[word[first]], "n_near": np.diff(np.append(first, len(word))),
                         "near_n": n[near[first]], "near": names[near[first]]})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each ``word`` with near ones: their number and the most frequent, ``near``, with its count.

    Of equally frequent ones the first in code-point order is taken.
    """
    n_words = vocabulary.count()
    drawn = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < (1 << 30) * SAMPLE_WORDS / max(n_words, 1))
    sample = [r["word"] for r in drawn.select("word").collect()]
    if not n_words:
        sample = []
    cell_share = max(len(sample) * CELL_WORDS // max(n_words, 1), 1)
    root = build_tree(letter_counts(sample), cell_share)[0] if sample else None

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch["word"].tolist()
            if not words:
                continue
            batch["word"] = batch["word"].astype(object)
            counts = letter_counts(words)
            for role, steps in (("point", 0), ("same", 2), ("shorter", 1)):
                cells = [(0, np.arange(len(words)))] if root is None else [
                    (leaf.number, rows) for leaf, rows in reached_leaves(root, counts, steps, tight=False)]
                for cell, rows in cells:
                    own = batch.iloc[rows]
                    yield pd.DataFrame({
                        "letters": own["word"].str.len() + (role == "shorter"), "cell": cell, "word": own["word"],
                        "n": own["n"], "is_point": role == "point", "shorter": None if role == "point" else role == "shorter"})

    dealt = vocabulary.select("word", "n").mapInPandas(
        deal, "letters int, cell int, word string, n long, is_point boolean, shorter boolean")
    found = dealt.groupBy("letters", "cell").applyInPandas(_best_near, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", F.col("b.near").alias("near"), (-F.col("b.less")).alias("near_n"))


def spelling_variants(counts: DataFrame, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """The usual form of each word in ``counts`` (``word``, ``n``).

    ``form`` is the most frequent word one letter away (one inserted, deleted
    or replaced), if it is at least ``ratio`` times as frequent, else null.
    ``root`` is the last form when forms are followed, and the word itself
    without one. ``n_near`` counts all words one letter away and ``form_n`` is
    the form's count. Words with fewer than ``least_count`` occurrences are
    left out and are nobody's form.
    """
    words = materialize(counts.where(F.col("n") >= least_count).where("word is not null and word != ''"))
    common = F.col("near_n") >= ratio * F.col("n")
    named = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n")))
    # Counts grow along forms, so chains end. Each turn doubles the steps that are taken at once.
    ahead = named.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        ahead = joined.select("word", "root")
        if joined.where("next is not null").isEmpty():
            break
    return named.join(ahead, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
