"""Operators with exact results, against brute force on small invented texts."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import decontamination, licenses, packing, sharding, simhash, spot_signatures
from orderlens.llm.simhash import allocate_thresholds, fingerprint_of

SCHEMA = "doc_id long, text string, shard string, w int"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: prose, near and exact copies, repeated rows, nulls, empty and long ones."""
    rng = random.Random(3)
    terms = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(300)] + ["the", "of", "and"] * 40
    texts = [" ".join(rng.choices(terms, k=rng.randint(1, 120))) for _ in range(60)]
    texts += [None, "", "  ", "...", "É é", "The the The", " ".join(rng.choices(terms, k=20000)), texts[3], texts[3]]
    texts += [texts[5] + " more", texts[6] + "!", "Released under the MIT License. MIT license mit-license"]
    found = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return [*found, found[0], found[0], (None, texts[1], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_are_even_and_gapless(spark, docs, rows):
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")
    got = sharding.shard_by_size(docs, size, 5).withColumn("size", size).collect()
    assert len(got) == len(rows)
    loads = {}
    for r in got:
        loads.setdefault(r["shard"], []).append(r)
    assert set(loads) <= set(range(5))
    for members in loads.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
    mean, largest = sum(r["size"] for r in got) / 5, max(r["size"] for r in got)
    assert all(abs(sum(r["size"] for r in m) - mean) <= largest for m in loads.values())
    assert sharding.shard_by_size(docs.limit(0), size, 5).count() == 0


def test_license_places_and_labels(spark, docs, rows):
    got = {(r["key"], r["n_base"], r["first_word"], r["last_word"], r["labels"]) for r in licenses.license_report(docs).collect()}
    marked = next(i for i, t, *_ in rows if t and "Released" in t)
    assert (marked, 3, 3, 7, "mit") in got
    assert licenses.license_report(docs).count() == len(rows)
    notice = [(1, "x Permission is hereby granted free of charge to any person obtaining one copy of this software and "
               "associated documentation files to deal in the Software"), (2, "permission of the person")]
    labels = {r["key"]: r["labels"] for r in licenses.license_report(spark.createDataFrame(notice, "doc_id int, text string")).collect()}
    assert labels == {1: "mit", 2: ""}


def test_benchmark_passages(spark, docs, rows):
    long_text = next(t for _, t, *_ in rows if t and len(t) > 20000).split()
    items = [("a", " ".join(long_text[50:70])), ("b", "MIT LICENSE"), ("c", None), (None, ""), ("d", "never seen words"),
             ("a", " ".join(long_text[50:70]))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = {r["key"]: r for r in decontamination.contamination_report(docs, bench).collect()}
    holder = next(i for i, t, *_ in rows if t and len(t) > 20000)
    assert got[holder]["n_hit"] == 20 and got[holder]["items"] == ["a"] and got[holder]["n_words"] == 20000
    marked = next(i for i, t, *_ in rows if t and "Released" in t)
    assert got[marked]["n_hit"] == 6 and got[marked]["items"] == ["b"]
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 2
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == len(rows)


def test_benchmark_too_large_to_broadcast(spark, docs, rows, monkeypatch):
    long_text = next(t for _, t, *_ in rows if t and len(t) > 20000).split()
    items = [(str(i), " ".join(long_text[i:i + 30])) for i in range(0, 9000, 45)] + [("short", rows[0][1].split()[0])]
    bench = spark.createDataFrame(items, "item_id string, text string")
    expected = sorted(map(str, decontamination.contamination_report(docs, bench).collect()))
    monkeypatch.setattr(decontamination, "small_side", lambda df, *_: df.hint("merge"))
    report = decontamination.contamination_report(docs, bench)
    # Whole texts are joined once per document, never once per word.
    assert "Generate" not in report._jdf.queryExecution().optimizedPlan().toString()
    got = report.collect()
    assert sorted(map(str, got)) == expected
    assert max(r["n_hit"] for r in got) >= 200 * 30


def test_near_copies_match_all_pairs(spark, docs, rows):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {}
    for i, t, *_ in rows:
        prints.setdefault(fingerprint_of(t), set()).add(i)
    groups = [{p} for p in prints]
    for a in prints:
        near = [g for g in groups if any((a ^ b).bit_count() <= 2 for b in g)]
        groups = [g for g in groups if g not in near] + [set().union(*near)]
    least = {p: min((i for q in g for i in prints[q] if i is not None), default=None) for g in groups for p in g}
    assert all(r["component"] == least[r["fingerprint"] % (1 << 64)] for r in got)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("thresholds", [[0, 0, 0], [1, -1, 0], [-1, 0, 1], [2, -1, -1]])
def test_links_join_all_similar_fingerprints_under_any_thresholds(spark, monkeypatch, thresholds):
    monkeypatch.setattr(simhash, "allocate_thresholds", lambda costs, max_bits: thresholds)
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)]
    changed = [b ^ (1 << i) ^ (1 << j) for b in base[:30] for i, j in [rng.sample(range(64), 2)]]
    further = [b ^ 0b111 for b in base[30:]]
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in [*base, *changed, *further]]
    links = {frozenset(r) for r in simhash.similar_links(spark.createDataFrame(signed, "fingerprint long")).collect()}
    assert links == {frozenset((a, b)) for (a,), (b,) in zip(signed[:30], signed[40:70])}


def test_thresholds_add_up_and_cost_least():
    assert allocate_thresholds([[0, 1, 30], [0, 50, 900], [0, 5, 90]], 2) in ([1, -1, 0], [0, 0, 0])
    assert sum(allocate_thresholds([[0, 9, 99], [0, 1, 2], [0, 9, 99]], 2)) == 0


def test_packing_keeps_every_token(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    exact = Tokenizer.from_file(path)
    exact.encode_special_tokens = True
    odd = [(900, "It's 4.0%  I'M o'clock xİ Ωmega Σ <|endoftext|> ½a² ﬁ é", "", 0)]
    table = docs.union(spark.createDataFrame(odd, SCHEMA))
    got = packing.pack_sequences(table, path, sequence_tokens=512).collect()
    want = sorted(tuple(exact.encode(t or "", add_special_tokens=False).ids) + (2,) for _, t, *_ in [*rows, *odd])
    texts = {}
    for r in sorted(got, key=lambda r: r["start"]):
        texts.setdefault((r["key"], r["doc_tokens"]), []).append(r)
    assert sum(r["length"] for r in got) == sum(map(len, want))
    assert {zlib.crc32(r["ids"]) for r in got if r["doc_tokens"] <= 512} == {
        zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)) for ids in want if len(ids) <= 512}
    places = {}
    for r in got:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512
    assert packing.pack_sequences(docs.limit(0), path).count() == 0
    # Ids that fit into 16 bits are shuffled as such.
    narrow = packing.tokenize(table, path, sequence_tokens=512, narrow=True).collect()
    assert all(len(r["ids"]) == 2 * r["length"] for r in narrow)
    whole = {(r["key"], r["start"], r["ids"]) for r in packing.tokenize(table, path, sequence_tokens=512).collect()}
    assert {(r["key"], r["start"], packing.widened(r["ids"], r["length"])) for r in narrow} == whole
    assert packing.widened(np.array([70_000, 2], "<u4").tobytes(), 2) == np.array([70_000, 2], "<u4").tobytes()


def test_fingerprints_and_next_texts(spark, rows):
    plain = [(i, t) for i, t, *_ in rows if i is not None][:-2]
    table = spark.createDataFrame(plain, "doc_id long, text string")
    got = {r["key"]: r for r in spot_signatures.edit_report(table).collect()}
    ordered = sorted(plain)
    for n, (i, text) in enumerate(ordered):
        own, after = text or "", ordered[(n + 1) % len(ordered)][1] or ""
        half = len(own) // 2
        assert got[i]["edited"] == own[:len(own) - half] + after[:half]
        assert 0 <= got[i]["near_edited"] <= 1
    copies = [r["own"] for r in got.values() if dict(plain)[r["key"]] == plain[3][1]]
    assert len(copies) == 3 and copies[0] == copies[1] == copies[2]
    assert spot_signatures.edit_report(table.limit(0)).count() == 0


def test_likeness_from_text_forms(spark):
    few, many = [-5, 3, 1 << 40, 1 << 50], [zlib.crc32(b"%d" % i) - (1 << 31) << 32 for i in range(3000)]
    rows = [(few, few[:3]), (few, few), ([], []), ([], few), (many[:2000], many[1000:])]
    sets = spark.createDataFrame([(sorted(a), sorted(b)) for a, b in rows], "a array<long>, b array<long>")
    a, b = (spot_signatures.digest(F.col(c)) for c in "ab")
    got = [r[0] for r in sets.select(spot_signatures.digest_likeness(a, b)).collect()]
    assert got[:4] == [0.75, 1, 1, 0]
    assert abs(got[4] - 1 / 3) < 0.2
