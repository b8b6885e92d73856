"""Removal of long passages that an earlier document already has, byte by byte.

All strings of ``length`` bytes are compared. The least of the hashed grams in
such a string is its key; equal strings have equal keys, and neighbouring
strings mostly share one, so a text falls into few pieces with one key each.

1. Keys are dealt to bins, which name the documents that share a key.
2. Only pieces under shared keys are cut out and dealt to bins again.
3. A bin keeps a family of suffix arrays. Its documents arrive in order of their
   ids, in batches. Each batch's suffixes are sorted, scanned against the arrays
   already there and added; arrays of similar size are merged.

Passages that very many documents repeat are looked up in a table instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
#: Bytes of a gram. Shorter ones are shared by chance more often; longer ones make more pieces.
GRAM = 20
#: Bytes of text whose grams are hashed at once; more would not stay in the processor's cache.
CHUNK_BYTES = 1 << 17
#: Text bytes that a task works on at once. Its lists of pieces take several times as much.
PART_BYTES = 4 << 20
#: Text bytes for each bin of keys and for each bin of pieces.
KEY_BIN_BYTES, PIECE_BIN_BYTES = 96 << 20, 48 << 20
#: Suffixes in a batch of a bin.
BATCH = 1 << 18

#: Documents drawn to find grams that very many documents share, the share from which a gram
#: counts as one, and the most such grams and strings made of them that are looked up.
SAMPLE_DOCS, COMMON_SHARE, COMMON_GRAMS, COMMON_STRINGS = 20_000, 0.002, 1 << 16, 1 << 18

_COMMON = np.uint64(1 << 63)


#: A number for each byte value; those of neighbours have few bits in common.
_BYTES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring strings from their hashes."""
    h = left * np.uint64(0x9E3779B97F4A7C15)
    h += right
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes at each position, put together from hashes of 1, 2, 4 and more bytes."""
    part, width, done, made = _BYTES[data], 1, 0, None
    n = len(data) - size + 1
    while True:
        if size & width:
            own = part[done:done + n]
            made = own if made is None else _join(made, own)
            done += width
        if done == size:
            return made ^ (made >> np.uint64(32))
        part, width = _join(part[:-width], part[width:]), width * 2


def string_keys(data: np.ndarray, length: int, common: np.ndarray) -> np.ndarray:
    """Key of the string of ``length`` bytes at each position: its least hashed gram.

    Grams in ``common`` (sorted) come last in this order, with the highest bit
    set. A string has such a key only if it holds no other gram.
    """
    h = string_hashes(data, GRAM) >> np.uint64(1)
    if len(common):
        maybe = np.zeros(1 << 20, bool)
        maybe[common >> np.uint64(43)] = True
        at = np.flatnonzero(maybe[h >> np.uint64(43)])
        place = np.minimum(np.searchsorted(common, h[at]), len(common) - 1)
        h[at[common[place] == h[at]]] |= _COMMON
    wide, size = length - GRAM + 1, 1
    n = len(h) - wide + 1
    while size * 2 <= wide:
        h, size = np.minimum(h[:-size], h[size:]), size * 2
    return np.minimum(h[:n], h[wide - size:wide - size + n])


@dataclass
class Pieces:
    """Parts of texts whose strings share a key: text number, first byte, number of strings and key."""

    text: np.ndarray
    start: np.ndarray
    strings: np.ndarray
    key: np.ndarray


def cut_pieces(texts: list[bytes], length: int, common: np.ndarray) -> Pieces:
    """The pieces of all ``texts``. Long texts are hashed part by part."""
    none = np.zeros(0, np.int64)
    cut = [Pieces(none, none, none, none.astype(np.uint64))]
    chunk: list[tuple[int, int, bytes]] = []
    held = 0
    for number, text in enumerate(texts):
        for start in range(0, len(text) - length + 1, CHUNK_BYTES):
            part = text[start:start + CHUNK_BYTES + length - 1]
            chunk.append((number, start, part))
            held += len(part)
            if held >= CHUNK_BYTES:
                cut.append(_cut_chunk(chunk, length, common))
                chunk, held = [], 0
    if chunk:
        cut.append(_cut_chunk(chunk, length, common))
    return Pieces(*[np.concatenate([getattr(p, f.name) for p in cut]) for f in fields(Pieces)])


def _cut_chunk(chunk: list[tuple[int, int, bytes]], length: int, common: np.ndarray) -> Pieces:
    keys = string_keys(np.frombuffer(b"".join([part for _, _, part in chunk]), np.uint8), length, common)
    sizes = np.array([len(part) for _, _, part in chunk])
    part_of = np.repeat(np.arange(len(chunk)), sizes)
    whole = part_of[:len(keys)] == part_of[length - 1:]
    part_of = part_of[:len(keys)]
    change = (keys[1:] != keys[:-1]) | (part_of[1:] != part_of[:-1]) | (whole[1:] != whole[:-1])
    first = np.append(0, np.flatnonzero(change) + 1)
    strings = np.diff(np.append(first, len(keys)))
    first, strings = first[whole[first]], strings[whole[first]]
    part = part_of[first]
    begin = np.cumsum(sizes) - sizes
    numbers, starts = (np.array([c[i] for c in chunk]) for i in (0, 1))
    return Pieces(numbers[part], first - begin[part] + starts[part], strings, keys[first])


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """First position and end of each run of equal rows."""
    change = values[1:] != values[:-1]
    cuts = (np.flatnonzero(change if change.ndim == 1 else change.any(axis=1)) + 1).tolist()
    return list(zip([0, *cuts], [*cuts, len(values)])) if len(values) else []


def _expand(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from ``lo`` up to ``hi``, range by range, each with the number of its range."""
    sizes = hi - lo
    which = np.repeat(np.arange(len(lo)), sizes)
    return np.arange(len(which)) + (lo - np.cumsum(sizes) + sizes)[which], which


def _pack(*columns: np.ndarray) -> bytes:
    """Integers of equal length, as compressed differences."""
    return zstandard.compress(b"".join([np.diff(c.astype(np.int64), prepend=0).tobytes() for c in columns]), 1)


def _unpack(packed: bytes, columns: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(packed), np.int64).reshape(columns, -1), axis=1)


def text_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames that hold little more than ``PART_BYTES`` of text, or one longer text."""
    for batch in batches:
        sizes = [zstandard.frame_content_size(t) for t in batch["packed"]] if "packed" in batch else [len(t) for t in batch["text"]]
        ends = np.cumsum(sizes, dtype=np.int64)
        for lo, hi in _runs(ends // PART_BYTES):
            yield batch.iloc[lo:hi]


def _texts(batch: pd.DataFrame) -> list[bytes]:
    return [t.encode() for t in batch["text"]]


def _compressed(docs: DataFrame) -> DataFrame:
    """``doc``, its text compressed for shuffles and sorts, and the text's hash."""
    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in text_parts(batches):
            texts = _texts(batch)
            hashes = np.array([xxhash.xxh64_intdigest(t, 42) for t in texts], np.uint64).astype(np.int64)
            yield pd.DataFrame({"doc": batch["doc"], "packed": [compressor.compress(t) for t in texts], "own_hash": hashes})

    return docs.mapInPandas(compress, "doc long, packed binary, own_hash long")


def _restored(batch: pd.DataFrame) -> list[bytes]:
    decompressor = zstandard.ZstdDecompressor()
    return [decompressor.decompress(t) for t in batch["packed"]]


class SuffixLevels:
    """Sorted strings of the documents so far, in arrays of falling size.

    An array is merged with the one before it once it has half its size, so
    each string is merged a logarithmic number of times.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def holds(self, strings: np.ndarray) -> np.ndarray:
        """Which of the sorted ``strings`` are in some array."""
        found = np.zeros(len(strings), bool)
        for level in self.levels:
            at = np.searchsorted(level, strings)
            found |= level[np.minimum(at, len(level) - 1)] == strings
        return found

    def add(self, strings: np.ndarray) -> None:
        """Add an array of sorted, different strings that no array holds."""
        if len(strings):
            self.levels.append(strings)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            merged.sort(kind="stable")
            self.levels.append(merged)


def _shared_strings(data: bytes, sizes: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and piece of the strings whose hash several documents have, in order of the pieces.

    Strings are sorted one range of hashes at a time, since a sort of all of them would take far more
    memory than their hashes.
    """
    ends, begins = np.cumsum(sizes), np.cumsum(sizes) - sizes
    last = np.cumsum(sizes - length + 1)
    first = last - sizes + length - 1
    h, lo = np.empty(last[-1], np.uint64), 0
    while lo < len(sizes):
        hi = max(int(np.searchsorted(ends, begins[lo] + CHUNK_BYTES)), lo + 1)
        part = string_hashes(np.frombuffer(data, np.uint8, ends[hi - 1] - begins[lo], begins[lo]), length)
        h[first[lo]:last[hi - 1]] = part[_expand(begins[lo:hi] - begins[lo], ends[lo:hi] - begins[lo] - length + 1)[0]]
        lo = hi
    ranges = (h >> np.uint64(58)).astype(np.uint8)
    by_range = np.argsort(ranges, kind="stable")
    piece = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes - length + 1)
    shared, done = np.zeros(len(h), bool), 0
    for size in np.bincount(ranges):
        at = by_range[done:done + size]
        done += size
        if size:
            at = at[np.argsort(h[at])]
            same, owner = h[at], docs[piece[at]]
            new = np.flatnonzero(np.append(True, same[1:] != same[:-1]))
            several = np.minimum.reduceat(owner, new) != np.maximum.reduceat(owner, new)
            shared[at] = np.repeat(several, np.diff(np.append(new, size)))
    del h, by_range
    found, piece = np.flatnonzero(shared), piece[shared]
    found += (begins - first)[piece]
    return found, piece


def repeated_strings(pieces: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece and place in it of each string that a document with a smaller id has; ``docs`` ascends.

    Strings that only one document has are left out before the rest is sorted.
    """
    data = b"".join(pieces)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    at, piece = _shared_strings(data, sizes, docs, length)
    suffixes = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), length)
    index, owner = SuffixLevels(), docs[piece]
    found = [np.zeros(0, np.int64)]
    lo = 0
    while lo < len(at):
        # A batch ends with a document, so all that is indexed before it has a smaller id.
        hi = int(np.searchsorted(owner, owner[min(lo + BATCH, len(at)) - 1], side="right"))
        batch = suffixes[at[lo:hi]].view(f"S{length}").ravel()
        order = np.argsort(batch, kind="stable")
        ordered, own = batch[order], owner[lo:hi][order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        group = np.cumsum(new) - 1
        known = index.holds(ordered[new])
        found.append(lo + order[known[group] | (own > own[new][group])])
        index.add(ordered[new][~known])
        lo = hi
    kept = np.sort(np.concatenate(found))
    return piece[kept], at[kept] - (np.cumsum(sizes) - sizes)[piece[kept]]


def common_grams(docs: DataFrame, n_docs: int, length: int) -> tuple[np.ndarray, dict[bytes, int]]:
    """Grams that very many documents share, and the strings made of them alone with their first document.

    Any choice of grams gives the same removals. If too many strings came
    together, the rarer half of the grams is treated like all others.
    """
    none = np.zeros(0, np.uint64)
    share = min(SAMPLE_DOCS / max(n_docs, 1), 1)
    drawn = docs.where(F.pmod(F.xxhash64("doc", F.lit("gram")), F.lit(1 << 30)) < int(share * (1 << 30)))

    def shared(seeds: np.ndarray | None) -> np.ndarray:
        """The most shared keys, or the most shared grams of the pieces under the keys ``seeds``."""
        def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in text_parts(batches):
                texts = _texts(batch)
                p = cut_pieces(texts, length, none)
                text, key = p.text, p.key
                if seeds is not None:
                    inside = np.flatnonzero(np.isin(p.key, seeds))
                    grams = [string_hashes(np.frombuffer(texts[p.text[i]], np.uint8, p.strings[i] + length - 1, p.start[i]), GRAM)
                             for i in inside]
                    text = np.repeat(p.text[inside], [len(g) for g in grams])
                    key = np.concatenate([none.astype(np.uint64), *grams]) >> np.uint64(1)
                order = np.lexsort((key, text))
                pairs = np.column_stack([text[order], key[order].astype(np.int64)])
                yield pd.DataFrame({"key": [pairs[a, 1] for a, _ in _runs(pairs)]}, dtype=np.int64)

        found = drawn.mapInPandas(keys, "key long").groupBy("key").count().where(F.col("count") >= least)
        return np.array([r["key"] for r in found.orderBy(F.desc("count"), "key").limit(COMMON_GRAMS).collect()], np.uint64)

    least = max(COMMON_SHARE * min(n_docs, SAMPLE_DOCS), 20)
    grams = shared(None)
    grams = shared(grams) if len(grams) else grams
    while len(grams):
        common = np.sort(grams)

        def strings(batches: Iterator[pd.DataFrame], common: np.ndarray = common) -> Iterator[pd.DataFrame]:
            for batch in text_parts(batches):
                texts, ids, first = _texts(batch), batch["doc"].to_numpy(), {}
                p = cut_pieces(texts, length, common)
                seen: dict[bytes, int] = {}
                for i in np.flatnonzero(p.key >= _COMMON):
                    piece, own = texts[p.text[i]][p.start[i]:p.start[i] + p.strings[i] + length - 1], ids[p.text[i]]
                    if seen.get(piece, own + 1) > own:
                        seen[piece] = own
                for piece, own in seen.items():
                    for at in range(len(piece) - length + 1):
                        s = piece[at:at + length]
                        first[s] = min(first.get(s, own), own)
                yield pd.DataFrame({"string": list(first), "doc": list(first.values())}, dtype=object)

        found = docs.mapInPandas(strings, "string binary, doc long").groupBy("string").agg(F.min("doc").alias("doc"))
        rows = found.limit(COMMON_STRINGS + 1).collect()
        if len(rows) <= COMMON_STRINGS:
            return common, {bytes(r["string"]): r["doc"] for r in rows}
        grams = grams[:len(grams) // 2]
    return none, {}


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each text without the passages that a document with a smaller id has.

    Takes ``doc_id`` (a whole number) and ``text``. A byte is removed if it
    lies in a string of ``length`` bytes that also starts somewhere in such a
    document; all texts are judged as they came. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept``, the bytes left. Null texts count as empty. Rows with equal ids
    are not compared, and rows without an id stay whole.
    """
    spark = docs.sparkSession
    named = docs.select(F.col("doc_id").cast("long").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    known = named.where("doc is not null")
    n_docs, n_bytes = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_bins, piece_bins = (max(tasks, -(-n_bytes // size)) for size in (KEY_BIN_BYTES, PIECE_BIN_BYTES))
    common, first_docs = common_grams(known, n_docs, length)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_parts(batches):
            p = cut_pieces(_texts(batch), length, common)
            own = p.key < _COMMON
            key, doc = p.key[own], batch["doc"].to_numpy()[p.text[own]]
            bins = (key >> np.uint64(32)) % np.uint64(key_bins)
            order = np.argsort(bins, kind="stable")
            bins, short, doc = bins[order], key[order].astype(np.uint32), doc[order]
            yield pd.DataFrame([(int(bins[a]), _pack(doc[a:b]), short[a:b].tobytes()) for a, b in _runs(bins)],
                               columns=["bin", "docs", "keys"])

    def shared(pdf: pd.DataFrame) -> pd.DataFrame:
        doc = np.concatenate([_unpack(d, 1)[0] for d in pdf["docs"]])
        key = np.concatenate([np.frombuffer(k, np.uint32) for k in pdf["keys"]])
        order = np.argsort(key, kind="stable")
        doc, key = doc[order], key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        several = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
        several = np.repeat(several, np.diff(np.append(first, len(key))))
        return pd.DataFrame({"doc": doc[several], "key": key[several].view(np.int32)})

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_parts(batches):
            texts, ids, hashes = _restored(batch), batch["doc"].to_numpy(), batch["own_hash"].to_numpy()
            asked = [k.astype(np.int32).view(np.uint32) for k in batch["keys"]]
            numbers = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(k) for k in asked])
            asked = np.sort(np.concatenate([np.zeros(0, np.uint32), *asked]) | numbers << np.uint64(32))
            p = cut_pieces(texts, length, common)
            own = p.key.astype(np.uint32) | p.text.astype(np.uint64) << np.uint64(32)
            at = np.minimum(np.searchsorted(asked, own), max(len(asked) - 1, 0))
            kept = np.flatnonzero((p.key < _COMMON) & (asked[at] == own)) if len(asked) else np.zeros(0, np.int64)
            bins = p.key[kept] // np.uint64(1 << 20) % np.uint64(piece_bins)
            order = np.argsort(bins, kind="stable")
            kept, bins, rows = kept[order], bins[order], []
            for a, b in _runs(bins):
                text, start, strings = p.text[kept[a:b]], p.start[kept[a:b]], p.strings[kept[a:b]]
                ends = (start + strings + length - 1).tolist()
                body = b"".join([texts[t][i:j] for t, i, j in zip(text.tolist(), start.tolist(), ends)])
                rows.append((int(bins[a]), _pack(ids[text], hashes[text], start, strings), zstandard.compress(body, 3)))
            yield pd.DataFrame(rows, columns=["bin", "places", "body"])

    def spans(pdf: pd.DataFrame) -> pd.DataFrame:
        doc, text_hash, start, sizes = np.concatenate([_unpack(p, 4) for p in pdf["places"]], axis=1)
        sizes = sizes + length - 1
        order = np.argsort(doc, kind="stable")
        begin = (np.cumsum(sizes) - sizes)[order]
        doc, text_hash, start, sizes = doc[order], text_hash[order], start[order], sizes[order]
        body = b"".join([zstandard.decompress(b) for b in pdf["body"]])
        # Equal pieces are compared once, for the first document that has them.
        number: dict[bytes, int] = {}
        alike = np.array([number.setdefault(body[a:b], len(number)) for a, b in zip(begin.tolist(), (begin + sizes).tolist())])
        del body
        first_doc = doc[np.unique(alike, return_index=True)[1]]
        piece, at = repeated_strings(list(number), first_doc, length)
        new = np.append(True, (piece[1:] != piece[:-1]) | (at[1:] != at[:-1] + 1))[:len(piece)]
        piece, low, high = piece[new], at[new], at[np.append(new[1:], True)[:len(at)]] + length
        # Later documents have the whole piece again. The first one keeps what no earlier document has.
        again, own = np.flatnonzero(doc > first_doc[alike]), np.flatnonzero(doc == first_doc[alike])
        own = own[np.argsort(alike[own], kind="stable")]
        row, which = _expand(np.searchsorted(alike[own], piece), np.searchsorted(alike[own], piece, side="right"))
        row = np.append(again, own[row])
        low, high = np.append(0 * again, low[which]), np.append(sizes[again], high[which])
        return pd.DataFrame({"doc": doc[row], "text_hash": text_hash[row],
                             "span": (start[row] + low) << 32 | (start[row] + high)})

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_parts(batches):
            texts, ids = _restored(batch), batch["doc"].to_numpy(dtype=object)
            edges: dict[int, np.ndarray] = {}
            for i, found in enumerate(batch["spans"]):
                if found is not None and len(found):
                    edges[i] = np.zeros(len(texts[i]) + 1, np.int32)
                    np.add.at(edges[i], found >> 32, 1)
                    np.add.at(edges[i], found & 0xFFFFFFFF, -1)
            if first_docs:
                p = cut_pieces(texts, length, common)
                firsts: dict[bytes, np.ndarray] = {}
                for i in np.flatnonzero((p.key >= _COMMON) & ~pd.isna(ids)[p.text]):
                    lo, hi = p.start[i], p.start[i] + p.strings[i]
                    piece = texts[p.text[i]][lo:hi + length - 1]
                    if piece not in firsts:
                        firsts[piece] = np.array([first_docs[piece[at:at + length]] for at in range(hi - lo)])
                    again = firsts[piece] < ids[p.text[i]]
                    edge = edges.setdefault(p.text[i], np.zeros(len(texts[p.text[i]]) + 1, np.int32))
                    edge[lo:hi] += again
                    edge[lo + length:hi + length] -= again
            rows = []
            for i, (doc, text) in enumerate(zip(ids, texts)):
                kept, runs = text, 0
                if i in edges:
                    gone = np.cumsum(edges[i][:-1]) > 0
                    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((doc, len(text), len(text) - len(kept), runs, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    asked = known.mapInPandas(keys, "bin int, docs binary, keys binary").groupBy("bin").applyInPandas(
        shared, "doc long, key int").groupBy("doc").agg(F.collect_list("key").alias("keys"))
    # Both joins read one shuffle of the texts. The inner one needs ids, so the outer one asks for them as well.
    packed = _compressed(known).where("doc is not null")
    cut = packed.join(asked, "doc").mapInPandas(pieces, "bin int, places binary, body binary")
    found = cut.groupBy("bin").applyInPandas(spans, "doc long, text_hash long, span long").repartition("doc").groupBy(
        F.col("doc").alias("of"), "text_hash").agg(F.collect_list("span").alias("spans"))
    # Rows may share an id. The hash is no key of the join, which would need another shuffle.
    same_text = F.col("own_hash").bitwiseXOR(F.col("text_hash")) == 0
    judged = packed.join(found, (F.col("doc") == F.col("of")) & same_text, "left").select("doc", "packed", "spans")
    judged = judged.unionByName(_compressed(named.where("doc is null")).drop("own_hash"), allowMissingColumns=True)
    return judged.mapInPandas(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
