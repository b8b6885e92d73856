"""Trie of shared conversation beginnings, with what sharing them would save.

Conversations are sorted by their turns and cut into shards of neighbours. A
shard's trie is written as balanced parentheses in depth-first order: ``(``
opens a node and ``)`` closes it. Range minima over the excess of open
parentheses find where a subtree closes, a running count of ``()`` pairs gives
its leaves, and a running sum gives its savings. Only nodes on a shard's first
or last path can continue in another shard. These spines are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.support import small_side
from orderlens.session import materialize

#: Turns that one task should hold; a turn takes about 100 bytes there.
TURNS_PER_SHARD = 1_000_000
#: Characters of ids in one row while a hash over very many ids is made.
IDS_PER_ROW = 4096
#: Leading characters of a text that order turns with equal numbers and roles.
TIE_CHARS = 64

_NODE = ("node binary, above array<binary>, parent binary, conv_id long, parent_conv_id long, depth long, size long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, is_leaf long, ends string, part string")
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order: 128 hashed bits and the code points of each.

    Turns are ordered by ``turn``, null first, then by role and text. Null
    roles and texts count as empty; rows without ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    row = F.struct(
        "turn", role.alias("role"), F.left(text, F.lit(TIE_CHARS)).alias("tie"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("turn"), role, text).alias("b"), F.length(text).cast("long").alias("size"))
    ordered = F.sort_array(F.collect_list(row))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size"))).alias("turns"))


def find_close(excess: np.ndarray, opened: np.ndarray) -> np.ndarray:
    """Position of the parenthesis that closes each one at ``opened``.

    It is the next position with a smaller excess. Blocks of doubling length
    keep their least excess: a search climbs past blocks without a small
    enough value and then descends into the first that has one.
    """
    blocks = [excess]
    while len(blocks[-1]) > 1:
        low = blocks[-1]
        low = np.append(low, np.iinfo(low.dtype).max) if len(low) % 2 else low
        blocks[-1] = low
        blocks.append(np.minimum(low[::2], low[1::2]))
    want, at = excess[opened], opened + 1
    level = np.full(len(at), -1)
    for k, low in enumerate(blocks):
        open_ = level < 0
        here = open_ & (at % 2 == 1) | (open_ & (k == len(blocks) - 1))
        found = here & (low[np.minimum(at, len(low) - 1)] < want)
        level[found] = k
        on = open_ & ~found
        at[on] = (at[on] + 1) // 2
    for k in range(len(blocks) - 1, 0, -1):
        down = level >= k
        left = 2 * at[down]
        at[down] = left + (blocks[k - 1][left] >= want[down])
    return at


def shard_nodes(ids: np.ndarray, lengths: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """All nodes of the trie of sorted conversations, in depth-first order.

    ``lengths`` holds the turns of each conversation; ``keys`` and ``sizes``
    hold all turns one after another.
    """
    begins = np.cumsum(lengths) - lengths
    both = np.minimum(lengths[1:], lengths[:-1])
    step = np.arange(both.sum()) - np.repeat(np.cumsum(both) - both, both)
    same = (keys[np.repeat(begins[1:], both) + step] == keys[np.repeat(begins[:-1], both) + step]).all(axis=1)
    shared = both.copy()
    pair = np.repeat(np.arange(len(both)), both)[~same]
    np.minimum.at(shared, pair, step[~same])
    shared = np.concatenate([[-1], shared])

    # Each conversation closes what it does not share with the one before it and opens its own turns.
    closes = np.concatenate([lengths[:-1] - shared[1:], [lengths[-1] + 1]])
    runs = np.column_stack([lengths - shared, closes]).ravel()
    bits = np.repeat(np.tile([1, 0], len(ids)), runs).astype(np.int8)
    excess = np.cumsum(bits * 2 - 1, dtype=np.int64)
    ends_at = np.cumsum(runs)[::2] - 1
    opened = np.flatnonzero(bits)
    closed = find_close(excess, opened)
    depth = excess[opened] - 1

    wide = len(bits) + 1
    by_depth = np.argsort(depth * wide + opened)
    parent = by_depth[np.searchsorted((depth * wide + opened)[by_depth], (depth - 1) * wide + opened) - 1]
    parent[0] = -1
    first, last = np.searchsorted(ends_at, opened), np.searchsorted(ends_at, closed)
    least = np.minimum.reduceat(np.append(ids, ids[-1]), np.column_stack([first, last]).ravel())[::2]
    size = np.where(depth > 0, np.append(sizes, 0)[begins[first] + np.maximum(depth - 1, 0)], 0)
    own = (last - first - 1) * size
    pairs = np.cumsum((bits == 1) & (np.append(bits[1:], 0) == 0))
    saved = np.concatenate([[0], np.cumsum(own)])
    rank = np.arange(len(opened))
    return {
        "parent": parent, "conv_id": least, "depth": depth, "size": size, "n_convs": last - first,
        "n_children": np.bincount(parent[1:], minlength=len(opened)),
        "n_leaves": pairs[closed - 1] - pairs[opened] + (bits[opened + 1] == 0),
        "saved_tokens": saved[rank + (closed - opened + 1) // 2] - saved[rank],
        "first": first, "last": last, "ended": np.searchsorted(ends_at, opened, side="right")}


def _path_names(turn_keys: np.ndarray) -> list[bytes]:
    """A name for each beginning of a conversation, the same in every shard."""
    made = hashlib.blake2b(digest_size=16)
    names = [made.digest()]
    for key in turn_keys:
        made.update(key.tobytes())
        names.append(made.digest())
    return names


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    turns = table["turns"].combine_chunks()
    flat = turns.flatten()
    ids = table["conv_id"].to_numpy()
    lengths = turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    keys = np.column_stack([flat.field("a").to_numpy(), flat.field("b").to_numpy()])
    t = shard_nodes(ids, lengths, keys, flat.field("size").to_numpy())

    n, total = len(t["depth"]), len(ids)
    names: list[bytes | None] = [None] * n
    above: list[list[bytes] | None] = [None] * n
    for turn_keys, on_path in ((keys[:lengths[0]], t["first"] == 0),
                               (keys[len(keys) - lengths[-1]:], t["last"] == total)):
        path = _path_names(turn_keys)
        for node in np.flatnonzero(on_path):
            at = int(t["depth"][node])
            names[node], above[node] = path[at], path[:at + 1]
    parents = t["parent"]
    ends: list[str | None] = [_NO_ENDS] * n
    parts = []
    for node in np.flatnonzero(t["ended"] > t["first"]):
        own = ids[t["first"][node]:t["ended"][node]]
        if names[node] is None:
            ends[node] = hashlib.sha256(",".join(map(str, own.tolist())).encode()).hexdigest()
        else:
            parts += [(names[node], int(own[i]), ",".join(map(str, own[i:i + IDS_PER_ROW].tolist())))
                      for i in range(0, len(own), IDS_PER_ROW)]
    columns = {
        "node": names, "above": above, "parent": [names[p] if p >= 0 else None for p in parents],
        "conv_id": t["conv_id"], "parent_conv_id": [None if p < 0 else int(t["conv_id"][p]) for p in parents],
        **{c: t[c] for c in ("depth", "size", *_COUNTS)}, "is_leaf": (t["n_children"] == 0).astype(np.int64),
        "ends": ends, "part": [None] * n}
    schema = pa.schema([
        ("node", pa.binary()), ("above", pa.list_(pa.binary())), ("parent", pa.binary()),
        *[(c, pa.int64()) for c in ("conv_id", "parent_conv_id", "depth", "size", *_COUNTS, "is_leaf")],
        ("ends", pa.string()), ("part", pa.string())])
    made = pa.table({c: pa.array(v, schema.field(c).type) for c, v in columns.items()}, schema=schema)
    yield from made.to_batches(10_000)
    if parts:
        extra = {"node": [p[0] for p in parts], "conv_id": [p[1] for p in parts], "part": [p[2] for p in parts]}
        yield from pa.table({f.name: pa.array(extra.get(f.name, [None] * len(parts)), f.type) for f in schema},
                            schema=schema).to_batches(100)


def _hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per node over its parts, which arrive in order and are not kept."""
    node, made = None, None
    for batch in batches:
        done = []
        for name, part in zip(batch["node"].to_pylist(), batch["part"].to_pylist()):
            if name != node:
                if made is not None:
                    done.append((node, made.hexdigest()))
                node, made = name, hashlib.sha256(part.encode())
            else:
                made.update(b"," + part.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done]), pa.array([d[1] for d in done])], ["node", "ended"])
    if made is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([made.hexdigest()])], ["node", "ended"])


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``sequences``.

    Takes ``conv_id`` (unique) and ``turns`` as ``turn_sequences`` makes them.
    A beginning of ``depth`` turns is named by the smallest conversation that
    has it, ``conv_id``. ``n_convs`` conversations start with it,
    ``n_children`` different turns follow it and ``n_leaves`` beginnings below
    it have no continuation. ``saved_tokens`` adds up, over its subtree, the
    code points that need not be stored again. ``ends_sha256`` is the SHA-256
    of the ascending ids of conversations that end here. Conversations without
    turns belong to the root alone; no conversations give no rows.

    Equal conversations are spread over shards by id. The turns of one
    conversation are hashed and kept together, 24 bytes each.
    """
    spark = sequences.sparkSession
    kept = materialize(sequences.select("conv_id", "turns"))
    turns = kept.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // TURNS_PER_SHARD))
    found = materialize(kept.repartitionByRange(shards, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
                        .mapInArrow(_shard, _NODE))

    nodes = found.where("part is null")
    spine = nodes.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("k"), *[F.first(c).alias(c) for c in ("above", "parent", "depth", "size")],
        F.min("conv_id").alias("conv_id"), F.sum("is_leaf").alias("leaf_k"), *[F.sum(c).alias(c) for c in _COUNTS])
    spine = materialize(spine)
    # A node in k shards was counted k times by all nodes above it.
    again = spine.where("k > 1")
    fix = again.select(F.explode("above").alias("node"), ((F.col("k") - 1) * F.col("size")).alias("saved"),
                       ((F.col("leaf_k") == F.col("k")).cast("long") - F.col("leaf_k")).alias("leaves"), F.lit(0).alias("children"))
    fix = fix.unionByName(again.where("parent is not null").select(
        F.col("parent").alias("node"), F.lit(0).alias("saved"), F.lit(0).alias("leaves"), (1 - F.col("k")).alias("children")))
    fix = fix.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("saved", "leaves", "children")])
    ended = found.where("part is not null").select("node", "conv_id", "part").repartition("node").sortWithinPartitions(
        "node", "conv_id").select("node", "part").mapInArrow(_hash_parts, "node binary, ended string")
    own = {"saved_tokens": "saved", "n_leaves": "leaves", "n_children": "children"}
    merged = spine.join(fix, "node", "left").join(ended, "node", "left").select(
        "parent", "conv_id", F.lit(None).cast("long").alias("parent_conv_id"), "depth", "n_convs",
        *[(F.col(c) + F.coalesce(f, F.lit(0))).alias(c) for c, f in own.items()],
        F.coalesce("ended", F.lit(_NO_ENDS)).alias("ends"))
    rows = merged.unionByName(nodes.where("node is null").select(*merged.columns))
    names = small_side(spine.select(F.col("node").alias("parent"), F.col("conv_id").alias("above_id")), 64)
    return rows.join(names, "parent", "left").select(
        "conv_id", "depth", F.coalesce("above_id", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256"))
