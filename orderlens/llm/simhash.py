"""Near duplicates by SimHash and the generalised pigeonhole principle.

The 64 fingerprint bits are dealt to parts of correlated bits. If the
parts' thresholds add up to ``max_bits - parts + 1``, two fingerprints
within ``max_bits`` bits agree in some part up to its threshold. Thresholds
may differ: dynamic programming picks those with the fewest estimated
candidates. Probing drops every fingerprint that shares no part, and no
slice of the other bits, with another. What is left is verified through midpoints: two fingerprints are
within ``max_bits`` bits exactly if both lie within half that distance of
one value, so each group around a value is linked to one of its members
and no group is expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.session import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
PARTS = 3


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bitwise majority of the hashes of all word shingles, repeats included."""
    terms = (text or "").encode().lower().split()
    if not terms:
        return 0
    last = max(len(terms) - shingle_words + 1, 1)
    ones, step = np.zeros(BITS, np.int64), 1 << 16
    for lo in range(0, last, step):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(terms[i:i + shingle_words]), 42)
                              for i in range(lo, min(lo + step, last))), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the 64-bit fingerprint of each text as a signed long.

    Words are separated by ASCII white space, and A to Z are lower-cased. A
    text with fewer words than a shingle is one shingle. Null and blank texts
    have fingerprint 0.
    """
    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            values = np.fromiter((fingerprint_of(t, shingle_words) for t in batch), np.uint64, len(batch))
            yield pd.Series(values.view(np.int64))

    return docs.withColumn(name, fingerprint(F.col(text)))


def bit_parts(fingerprints: DataFrame, parts: int = PARTS) -> list[list[int]]:
    """Deal the bits to ``parts`` parts of near-equal size, correlated bits together.

    Correlations are counted over all fingerprints, 64 by 64 sums per task.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            values = batch.iloc[:, 0].to_numpy(np.int64)
            for lo in range(0, len(values), 1 << 14):
                bits = np.unpackbits(values[lo:lo + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones = np.hstack([bits, np.ones((len(bits), 1))]).astype(np.float32)
                total += ones.T @ ones
        at = np.indices(total.shape).reshape(2, -1)
        yield pd.DataFrame({"i": at[0], "j": at[1], "n": total.ravel()})

    rows = fingerprints.mapInPandas(sums, "i int, j int, n double").groupBy("i", "j").agg(F.sum("n").alias("n")).collect()
    both = np.zeros((BITS + 1, BITS + 1))
    for r in rows:
        both[r["i"], r["j"]] = r["n"]
    n = max(both[BITS, BITS], 1)
    mean = both[BITS, :BITS] / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    alike = np.abs((both[:BITS, :BITS] / n - np.outer(mean, mean)) / np.outer(spread, spread))
    left, dealt = set(range(BITS)), []
    for part in range(parts):
        size = -(-len(left) // (parts - part))
        own = [max(left, key=lambda b: (alike[b, sorted(left)].sum(), -b))]
        left.remove(own[0])
        while len(own) < size:
            own.append(max(left, key=lambda b: (alike[b, own].sum(), -b)))
            left.remove(own[-1])
        dealt.append(sorted(own))
    return dealt


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """The bits as a signed 64-bit number."""
    return int(np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0])


def _around(value: Column, bits: list[int], radius: int) -> Column:
    """All values that differ from ``value`` in up to ``radius`` of ``bits``, each with its distance."""
    flips = [(_mask(c), r) for r in range(radius + 1) for c in combinations(bits, r)]
    masks = F.split(F.lit(",".join(str(m) for m, _ in flips)), ",").cast("array<bigint>")
    far = F.split(F.lit(",".join(str(r) for _, r in flips)), ",").cast("array<int>")
    return F.zip_with(masks, far, lambda m, r: F.struct(value.bitwiseXOR(m).alias("at"), r.alias("far")))


def _part_keys(value: Column, part: int, bits: list[int], threshold: int, max_bits: int) -> list[Column]:
    """Keys under which fingerprints meet that agree in a part up to its threshold.

    The other bits are cut into ``max_bits + 1`` slices, of which similar
    fingerprints share one. Each key holds a slice besides the part, since
    unlike fingerprints often share the few bits of a part by chance.
    """
    near = _around(value.bitwiseAND(F.lit(_mask(bits))), bits, threshold)
    others = [b for b in range(BITS) if b not in bits]

    def keys(number: int) -> Column:
        own = value.bitwiseAND(F.lit(_mask(others[number::max_bits + 1])))
        return F.transform(near, lambda x: F.struct(
            F.lit(part).alias("part"), F.lit(number).alias("slice"), x["at"].bitwiseOR(own).alias("at"),
            x["far"].alias("far")))

    return [keys(number) for number in range(max_bits + 1)]


def candidate_counts(fingerprints: DataFrame, parts: list[list[int]], max_bits: int) -> list[list[float]]:
    """Estimated candidate pairs of each part by threshold, from -1 (part unused) to ``max_bits``.

    Pairs that agree in the whole part are counted over all fingerprints; a
    threshold of t reaches as many times more values as there are ways to
    change up to t bits.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(
        F.lit(_mask(bits))).alias("at")) for i, bits in enumerate(parts)])).alias("k")
    same = fingerprints.select(keys).groupBy("k").agg(F.count(F.lit(1)).cast("double").alias("n")).groupBy(
        "k.part").agg(F.sum(F.col("n") * F.col("n")).alias("pairs"))
    exact = {r["part"]: r["pairs"] for r in same.collect()}
    reach = range(max_bits + 1)
    ways = [[sum(1 for r in range(t + 1) for _ in combinations(bits, r)) for t in reach] for bits in parts]
    return [[0.0] + [exact.get(i, 0.0) * w for w in ways[i]] for i in range(len(parts))]


def allocate_thresholds(costs: list[list[float]], max_bits: int) -> list[int]:
    """Thresholds that add up to ``max_bits - parts + 1`` with the least total cost.

    ``costs[i][t + 1]`` is the cost of threshold ``t`` for part ``i``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for t, more in enumerate(cost, start=-1):
                option = (spent + more, [*chosen, t])
                if total + t not in reached or option < reached[total + t]:
                    reached[total + t] = option
        best = reached
    return best[max_bits - len(costs) + 1][1]


def similar_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, parts: int = PARTS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` bits.

    Not every similar pair has a link of its own, but each is joined by links
    between fingerprints that are within ``max_bits`` bits themselves.
    """
    parts = min(parts, max_bits + 1)
    dealt = bit_parts(fingerprints, parts)
    thresholds = allocate_thresholds(candidate_counts(fingerprints, dealt, max_bits), max_bits)
    value = F.col("fingerprint")
    probes = [keys for i, (bits, t) in enumerate(zip(dealt, thresholds)) if t >= 0
              for keys in _part_keys(value, i, bits, t, max_bits)]
    probed = fingerprints.select("fingerprint", F.explode(F.concat(*probes)).alias("p"))
    shared = probed.groupBy("p.part", "p.slice", "p.at").agg(F.count(F.lit(1)).alias("n"), F.min("p.far").alias("least")).where(
        "n > 1 and least = 0").select("part", "slice", "at")
    met = materialize(probed.select("fingerprint", "p.part", "p.slice", "p.at").join(
        shared, ["part", "slice", "at"], "left_semi").select("fingerprint").distinct())

    spread = met.select("fingerprint", F.explode(_around(value, list(range(BITS)), -(-max_bits // 2))).alias("m"))
    member = F.struct(F.col("m.far").alias("far"), "fingerprint")
    centres = spread.groupBy("m.at").agg(F.min(member).alias("c"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = spread.join(centres.select("at", "c"), F.col("m.at") == F.col("at")).where(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("c.fingerprint"))) <= max_bits)
    return links.select(F.col("c.fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", max_bits: int = MAX_BITS,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and component of each document.

    Returns ``key``, ``text_hash``, ``fingerprint`` (signed long) and
    ``component``: the smallest key that can be reached over links of at most
    ``max_bits`` differing bits. Equal fingerprints are always together. Null
    keys are ignored when the smallest is taken; repeated rows stay.
    """
    signed = materialize(with_fingerprint(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text",
                                          "fingerprint", shingle_words).select(
        "key", F.xxhash64("text").alias("text_hash"), "fingerprint"))
    nodes = materialize(signed.groupBy("fingerprint").agg(F.min("key").alias("least")))
    members = connected_components(similar_links(nodes.select("fingerprint"), max_bits))
    linked = nodes.join(members, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    smallest = linked.groupBy("root").agg(F.min("least").alias("component"))
    named = linked.select("fingerprint", "root").join(smallest, "root")
    return signed.join(named, "fingerprint").select("key", "text_hash", "fingerprint", "component", "root")


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """One row of each component: the smallest key, null keys last. Columns stay as they are."""
    member = F.struct(F.col("key").isNull(), "key", "text_hash")
    kept = near_duplicates(docs, text, key, **options).groupBy("root").agg(F.min(member).alias("k")).select(
        _name("k.key").alias("__key"), F.col("k.text_hash").alias("__hash"))
    named = docs.withColumns({"__key": _name(key), "__hash": F.xxhash64(F.col(text))})
    return named.join(kept, ["__key", "__hash"], "left_semi").dropDuplicates(["__key", "__hash"]).select(*docs.columns)


def _name(key: str) -> Column:
    """A key's text, marked so that no text stands for null."""
    return F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("null"))
