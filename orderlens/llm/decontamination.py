"""Benchmark passages found through a positional inverted index.

Benchmark texts are cut into windows of consecutive words. For each window
the two words that are rarest in the corpus are chosen, and the places of all
such words are stored as postings (text, position, word). The postings of a
window's rarest word are intersected with those of its second by text and
position. Only texts with a place left are read again, and compared word by
word there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.support import small_side, words
from orderlens.session import materialize

WINDOW_WORDS = 10
#: A match is near when its rarest words are at most this many words off their distance.
NEAR_WORDS = 5


def phrase_windows(items: DataFrame, text: str = "text", key: str = "item_id",
                   window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of ``window_words`` consecutive words, with the ids of their items.

    Shorter texts form one window; texts without words form none.
    """
    listed = items.select(F.col(key).cast("string").alias("item"), words(F.col(text)).alias("w")).where(
        F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window_words + 1, F.lit(1)))
    return listed.select("item", "w", F.explode(starts).alias("s")).groupBy(
        F.slice("w", F.col("s"), window_words).alias("phrase")).agg(F.collect_set("item").alias("items"))


def rare_terms(docs: DataFrame, windows: DataFrame, text: str = "text") -> DataFrame:
    """Each window with its two rarest words (``first``, ``second``) by their count in all documents.

    A word comes with its offset in the window; a window of one word has it
    twice. Windows with a word that no document holds cannot occur and are
    left out.
    """
    terms = windows.select("phrase", "items", F.posexplode("phrase").alias("offset", "term"))
    vocabulary = terms.select(F.xxhash64("term").alias("code")).distinct()
    counts = docs.select(F.explode(words(F.col(text))).alias("term")).select(F.xxhash64("term").alias("code")).join(
        small_side(vocabulary, 16), "code").groupBy("code").agg(F.count(F.lit(1)).alias("uses"))
    used = terms.withColumn("code", F.xxhash64("term")).join(counts, "code", "left")
    ranked = F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "offset", "term")))
    return used.groupBy("phrase", "items").agg(ranked.alias("r")).where("r[0].uses > 0").select(
        "phrase", "items", F.get("r", F.lit(0)).alias("first"),
        F.coalesce(F.get("r", F.lit(1)), F.get("r", F.lit(0))).alias("second"))


def word_postings(docs: DataFrame, windows: DataFrame, text: str = "text") -> DataFrame:
    """Where the two rarest words of any window stand: ``hash`` of the text, ``pos`` and ``code`` of the word.

    Equal texts are listed once.
    """
    rare = windows.select(F.explode(F.array("first.term", "second.term")).alias("term")).select(
        F.xxhash64("term").alias("code")).distinct()
    placed = docs.select(F.xxhash64(F.col(text)).alias("hash"), F.posexplode(words(F.col(text))).alias("pos", "term"))
    return placed.select("hash", "pos", F.xxhash64("term").alias("code")).join(small_side(rare, 16), "code").distinct()


def close_places(postings: DataFrame, windows: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """Places (``hash``, ``start``, ``window``) where a window's two rarest words are near their distance.

    ``window`` is the hash of the phrase. Positions meet by stretches of the
    text, so that a word that fills a long text is not paired with all its places.
    """
    stretch = 2 * near_words + 1
    pairs = windows.select(
        F.xxhash64("phrase").alias("window"), F.xxhash64("first.term").alias("code"),
        F.xxhash64("second.term").alias("other"), F.col("first.offset").alias("offset"),
        (F.col("second.offset") - F.col("first.offset")).alias("distance"))
    due = F.col("pos") + F.col("distance")
    ends = F.array_distinct(F.array(*(F.floor((due + d) / stretch) for d in (-near_words, near_words))))
    firsts = postings.join(small_side(pairs, 64), "code").select(
        "hash", "window", (F.col("pos") - F.col("offset")).alias("start"), F.col("other").alias("code"),
        due.alias("due"), F.explode(ends).alias("stretch"))
    seconds = postings.select("hash", "code", "pos", F.floor(F.col("pos") / stretch).alias("stretch"))
    same = [firsts[c] == seconds[c] for c in ("hash", "code", "stretch")]
    return firsts.join(seconds, [*same, F.abs(seconds["pos"] - firsts["due"]) <= near_words], "left_semi").select(
        "hash", "start", "window")


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", window_words: int = WINDOW_WORDS,
                  near_words: int = NEAR_WORDS) -> DataFrame:
    """The benchmark windows in each text that has any: ``text_hash`` and an array ``passages``.

    A passage has ``start`` and ``length`` in words, ``items`` (ids of the
    benchmark texts that hold the window) and ``exact``: true for the window
    word by word, false where only its two rarest words are within
    ``near_words`` words of their distance in the window.

    Equal texts have one row. Null and empty texts have none.
    """
    windows = materialize(rare_terms(docs, phrase_windows(items, window_words=window_words), text))
    places = close_places(materialize(word_postings(docs, windows, text)), windows, near_words)
    found = materialize(places.join(
        small_side(windows.withColumn("window", F.xxhash64("phrase"))), "window").groupBy("hash").agg(
        F.collect_set(F.struct("start", "phrase", "items", "first", "second")).alias("places")))
    # Only texts with a place are shuffled, and copies are merged before that.
    texts = docs.select(F.xxhash64(F.col(text)).alias("hash"), F.col(text).alias("text")).join(
        small_side(found.select("hash"), 16), "hash", "left_semi").groupBy("hash").agg(F.first("text").alias("text"))

    def is_exact(w: Column, p: Column) -> Column:
        return (p["start"] >= 0) & (F.slice(w, F.greatest(p["start"], F.lit(0)) + 1, F.size(p["phrase"])) == p["phrase"])

    def is_near(w: Column, p: Column) -> Column:
        due = p["start"] + p["second"]["offset"]
        lowest = F.greatest(due - near_words, F.lit(0))
        around = F.slice(w, lowest + 1, F.greatest(due + near_words + 1 - lowest, F.lit(0)))
        return (F.get(w, p["start"] + p["first"]["offset"]) == p["first"]["term"]) & F.array_contains(
            around, p["second"]["term"])

    def compared(w: Column) -> Column:
        return F.transform(F.filter("places", lambda p: is_exact(w, p) | is_near(w, p)), lambda p: F.struct(
            p["start"].alias("start"), F.size(p["phrase"]).alias("length"), p["items"].alias("items"),
            is_exact(w, p).alias("exact")))

    # As an array's only element, a text's words are made once for all its places.
    passages = F.get(F.transform(F.array(words(F.col("text"))), compared), F.lit(0))
    return materialize(texts.join(found, "hash").select(F.col("hash").alias("text_hash"), passages.alias("passages")))


def _exact_passages() -> Column:
    return F.array_sort(F.filter("passages", lambda p: p["exact"]))


def _covered_words(exact: Column) -> Column:
    """Number of words inside any of the sorted passages."""
    def cover(so_far: Column, p: Column) -> Column:
        end = p["start"] + p["length"]
        return F.struct(
            (so_far["n"] + F.greatest(F.lit(0), end - F.greatest(p["start"], so_far["end"]))).cast("long").alias("n"),
            F.greatest(so_far["end"], end).alias("end"))

    return F.aggregate(exact, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")), cover)["n"]


def contamination_report(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id",
                         **options) -> DataFrame:
    """One row per document: how many of its words lie in benchmark windows, and of which items.

    Returns ``key``, ``text_hash``, ``n_words``, ``n_hit`` (words inside any
    exact window), ``items`` (sorted ids) and ``near`` (matches that are close
    to a window but not exact).
    """
    found = find_passages(docs, items, text, **options)
    exact = _exact_passages()
    hits = found.select(
        "text_hash", _covered_words(exact).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform(exact, lambda p: p["items"])))).alias("items"),
        F.size(F.filter("passages", lambda p: ~p["exact"])).cast("long").alias("near"))
    counted = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text_hash"),
                          F.size(words(F.col(text))).cast("long").alias("n_words"))
    return counted.join(small_side(hits), "text_hash", "left").select(
        "key", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("near", F.lit(0).cast("long")).alias("near"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Documents that hold no exact benchmark window, with all their columns.

    Items shorter than a window count only where they make up half of a
    document: one of a single common word would else remove most documents.
    """
    exact = _exact_passages()
    hit = find_passages(docs, items, text, window_words).select(
        F.col("text_hash").alias("__hash"), _covered_words(exact).alias("__hit"),
        F.exists(exact, lambda p: p["length"] >= window_words).alias("__whole")).where("__hit > 0")
    same = F.xxhash64(F.col(text)) == F.col("__hash")
    counts = F.col("__whole") | (F.col("__hit") * 2 >= F.size(words(F.col(text))))
    return docs.join(small_side(hit, 24), same & counts, "left_anti")
