"""Operators on text that documents, words or conversations share, against brute force."""

import hashlib
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import zstandard

from orderlens.llm import prefix_trie, spelling, suffix_index

DOCS = "doc_id long, text string"


# Repeated passages ------------------------------------------------------------

def _left(rows, length):
    """Every string of every text is looked up in all texts with smaller ids."""
    texts = [(d, (t or "").encode()) for d, t in rows]
    first = {}
    for d, t in texts:
        for i in range(len(t) - length + 1) if d is not None else ():
            first[t[i:i + length]] = min(first.get(t[i:i + length], d), d)
    out = []
    for d, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1) if d is not None else ():
            if first[t[i:i + length]] < d:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((d, len(t), len(t) - len(kept), runs, kept))
    return sorted(out, key=repr)


def _removed(spark, rows, **options):
    found = suffix_index.remove_repeats(spark.createDataFrame(rows, DOCS), **options)
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    return sorted([(*r[:4], bytes(r["kept"])) for r in found.collect()], key=repr)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of random words, with shared passages, copies and odd rows."""
    rng = random.Random(3)
    word = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(300)]
    passage = [" ".join(rng.choices(word, k=14)) for _ in range(4)]
    rows = []
    for i in range(90):
        parts = [" ".join(rng.choices(word, k=rng.randint(0, 30)))]
        parts += rng.sample(passage, rng.randint(0, 2)) + [" ".join(rng.choices(word, k=5))]
        rows.append((i * 3, " ".join(parts)))
    long = " ".join(rng.choices(word, k=3000))
    return [*rows, (7, rows[2][1]), (8, rows[2][1]), (8, rows[5][1]), (8, rows[5][1]), (None, rows[2][1]), (500, None),
            (501, ""), (502, "a" * 300), (503, "b" + "a" * 200), (504, "x\0" * 60), (505, "x\0" * 40), (506, long),
            (507, long[5000:9000]), (508, "é" * 60), (-4, passage[0])]


def test_repeats_are_removed_like_by_brute_force(spark, texts):
    assert _removed(spark, texts) == _left(texts, 50)


def test_repeats_with_small_batches_chunks_and_common_passages(spark, texts, monkeypatch):
    """Texts over several chunks, many batches per bin, and passages that are looked up in the table."""
    known = spark.createDataFrame([r for r in texts if r[0] is not None and r[1]], "doc long, text string")
    grams, table = suffix_index.common_grams(known, len(texts), 50)
    assert len(grams) and table
    data, first = np.frombuffer(texts[0][1].encode(), np.uint8), suffix_index.string_keys(
        np.frombuffer(texts[0][1].encode(), np.uint8), 50, np.zeros(0, np.uint64))
    assert len(first) == len(data) - 49
    monkeypatch.setattr(suffix_index, "CHUNK_BYTES", 700)
    assert suffix_index.cut_pieces([t.encode() for _, t in texts if t], 50, grams).strings.sum() == sum(
        max(len(t.encode()) - 49, 0) for _, t in texts if t)
    assert _removed(spark, texts) == _left(texts, 50)


def test_other_lengths_and_no_documents(spark, texts):
    assert _removed(spark, texts, length=90) == _left(texts, 90)
    assert _removed(spark, []) == []


def test_texts_are_shuffled_compressed_and_once(spark):
    rows = [(i, f"text {i} " + "word after word " * 40) for i in range(50)] + [(50, "")]
    docs = spark.createDataFrame(rows, "doc long, text string")
    packed = suffix_index._compressed(docs)
    batch = packed.toPandas().sort_values("doc")
    assert [t.decode() for t in suffix_index._restored(batch)] == [t for _, t in rows]
    assert batch["packed"].map(len).sum() < sum(len(t) for _, t in rows) / 3
    left = suffix_index.remove_repeats(docs.withColumnRenamed("doc", "doc_id"))
    left.collect()
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan


def test_comparing_strings_takes_little_more_memory_than_their_hashes():
    rng = np.random.default_rng(3)
    pieces = [rng.integers(97, 123, 100_000, dtype=np.uint8).tobytes() for _ in range(20)]
    pieces[7] = pieces[7][:500] + pieces[2][1000:1100] + pieces[7][600:]
    tracemalloc.start()
    piece, at = suffix_index.repeated_strings(pieces, np.arange(20), 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (piece.tolist(), at.tolist()) == ([7] * 51, list(range(500, 551)))
    assert peak < 48 * sum(map(len, pieces))


def test_suffix_levels_merge_geometrically():
    rng = np.random.default_rng(1)
    index, held = suffix_index.SuffixLevels(), set()
    for _ in range(40):
        batch = np.unique(rng.integers(0, 4000, 50).astype("S5"))
        assert index.holds(batch).tolist() == [s in held for s in batch.tolist()]
        index.add(batch[~index.holds(batch)])
        held.update(batch.tolist())
        sizes = [len(level) for level in index.levels]
        assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))
    assert sum(sizes) == len(held)


# Spelling variants --------------------------------------------------------------

def _variants(counts):
    """All words are compared with each other."""
    words = {w: n for w, n in counts if n >= 2}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    around = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(around[w], key=lambda v: (-words[v], v), default=None)
        if best is not None and words[best] >= 10 * n:
            form[w] = best
    out = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(around[w]), words.get(form.get(w))))
    return sorted(out)


def test_variants_are_found_like_by_comparing_all_words(spark, monkeypatch):
    """Made-up words over few letters, so that many are near, are anagrams or lie on a cell's border."""
    monkeypatch.setattr(spelling, "CELL_WORDS", 60)
    rng = random.Random(5)
    words = {"".join(rng.choices("abcàé", k=rng.randint(7, 9))) for _ in range(900)} | {"a" * 150, "a" * 151, "a" * 149 + "b"}
    counts = [(w, rng.choice([1, 2, 3, 30, 400, 5000])) for w in sorted(words)]
    found = spelling.spelling_variants(spark.createDataFrame(counts, "word string, n long"))
    assert sorted(tuple(r) for r in found.collect()) == _variants(counts)


def test_forms_are_followed_to_the_last(spark):
    chain = [("aaaaaaa", 2), ("aaaaaab", 20), ("aaaaabb", 200), ("aaaabbb", 2000), ("aaabbbb", 20000), ("zzzzzzz", 5)]
    found = {r["word"]: (r["form"], r["root"]) for r in spelling.spelling_variants(
        spark.createDataFrame(chain, "word string, n long")).collect()}
    assert found["aaaaaaa"] == ("aaaaaab", "aaabbbb")
    assert found["aaabbbb"] == (None, "aaabbbb")
    assert found["zzzzzzz"] == (None, "zzzzzzz")
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_word_counts_take_longest_runs(spark):
    docs = spark.createDataFrame([(1, "Éclairs! ÉCLAIRs éclairs shorter"), (2, None), (3, ""), (4, "x1shorter_SHORTER short")], DOCS)
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()} == {
        "Éclairs": 2, "éclairs": 1, "shorter": 3}


# Conversation beginnings ----------------------------------------------------------

def _beginnings(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[b] for b in below)
    for node, own in members.items():
        ended = ",".join(str(c) for c in sorted(own) if conversations[c] == node)
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                    leaves[node], saved[node], hashlib.sha256(ended.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_trie_of_conversations_like_by_brute_force(spark, monkeypatch):
    """Made-up conversations: many are equal, begin alike or are the beginning of others."""
    monkeypatch.setattr(prefix_trie, "IDS_PER_ROW", 3)
    rng = random.Random(9)
    conversations = {}
    for c in range(-5, 240):
        turns = tuple((rng.choice(["user", ""]), rng.choice(["", "hé", "hello"])) for _ in range(rng.choice([1, 1, 2, 3, 5])))
        conversations[c] = (("user", "hé"),) * 2 if c % 3 == 0 else turns
    conversations[900] = tuple(("user", str(i)) for i in range(120))
    rows = [(c, t, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    sequences = prefix_trie.turn_sequences(turns)
    silent = sequences.where("conv_id = 900").selectExpr("5000L as conv_id", "slice(turns, 1, 0) as turns")
    conversations[5000] = ()
    found = prefix_trie.prefix_trie(sequences.unionByName(silent))
    assert sorted([tuple(r) for r in found.collect()], key=repr) == _beginnings(conversations)


def test_no_conversations_have_no_beginnings(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(prefix_trie.turn_sequences(turns)).count() == 0


def test_find_close_matches_a_stack():
    rng = random.Random(2)
    bits, depth = [1], 1
    while len(bits) < 900:
        step = 1 if depth == 1 or rng.random() < 0.5 else 0
        bits.append(step)
        depth += 1 if step else -1
    bits += [0] * depth
    stack, close = [], {}
    for at, bit in enumerate(bits):
        if bit:
            stack.append(at)
        else:
            close[stack.pop()] = at
    opened = np.flatnonzero(bits)
    excess = np.cumsum(np.array(bits) * 2 - 1)
    assert prefix_trie.find_close(excess, opened).tolist() == [close[i] for i in opened.tolist()]


def test_texts_are_worked_on_in_small_parts(monkeypatch):
    monkeypatch.setattr(suffix_index, "PART_BYTES", 1000)
    plain = pd.DataFrame({"doc": range(50), "text": ["x" * (100 + 7 * i) for i in range(49)] + ["y" * 5000]})
    packed = plain.assign(packed=[zstandard.compress(t.encode()) for t in plain["text"]])
    for batch in (plain, packed.drop(columns="text")):
        parts = list(suffix_index.text_parts(iter([batch, batch.iloc[:0]])))
        assert pd.concat(parts).equals(batch)
        assert all(sum(plain["text"].str.len()[p["doc"]].iloc[1:]) <= 1000 for p in parts) and len(parts) > 10
