"""Licence notices found by diagonal voting.

Every rolling word k-gram of a document is joined to the template positions
where it stands. Matches of one copy share the offset between document and
template, their diagonal. Votes are summed by diagonal, neighbouring
diagonals (a word was added or left out) are merged, and a span counts when
enough of its template's k-grams are there.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.license_templates import BASE_PHRASES, NOTICES
from orderlens.llm.support import BROADCAST_BYTES, literal_table, words

#: Words in a k-gram of a notice. A base phrase is one k-gram of its own length.
GRAM_WORDS = 4
#: Bytes that a k-gram takes when it is sent to all executors.
GRAM_BYTES = 200
#: Diagonals this close belong to one copy of a notice.
SHIFT_WORDS = 3
#: Share of a notice's k-grams that a copy must hold.
MIN_COVERAGE = 0.5


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str],
                   gram_words: int = GRAM_WORDS) -> DataFrame:
    """One row per k-gram of each template, with its position."""
    rows = []
    for base, table in ((True, phrases.items()), (False, ((t, k) for k, t in notices.items()))):
        for text, label in table:
            terms = re.findall(r"[a-z0-9]+", text.lower())
            k = len(terms) if base else min(gram_words, len(terms))
            places = len(terms) - k + 1
            rows += [{"template": f"{int(base)}:{text}", "label": label, "base": base, "places": places,
                      "at": i, "gram": terms[i:i + k]} for i in range(places)]
    return literal_table(spark, rows, "template string, label string, base boolean, places int, "
                         "at int, gram array<string>")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None, text: str = "text", key: str = "doc_id",
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document and licence span, and one without a span for each document.

    Returns ``row`` (a number for each input row), ``key``, ``n_words``,
    ``label``, ``base`` (the span is a base phrase), ``first_word`` and
    ``last_word`` of the span counted from 0, and ``coverage`` (0 to 1).
    Documents without any span have nulls from ``label`` on.

    A phrase needs at least two words. Null and empty texts have no words.
    Repeated rows and keys are scanned one by one. ``docs`` should be read
    from storage, so that a task that runs again numbers its rows alike.
    """
    spark = docs.sparkSession
    grams = template_grams(spark, BASE_PHRASES if phrases is None else phrases,
                           NOTICES if notices is None else notices)
    grams = grams.withColumn("pair", F.xxhash64(F.get("gram", F.lit(0)), F.get("gram", F.lit(1))))
    placed = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                         words(F.col(text)).alias("w")).select(
        "row", "key", "w", F.posexplode_outer("w").alias("pos", "word"))
    same = (F.xxhash64("word", F.get("w", F.col("pos") + 1)) == F.col("pair")) & (
        F.slice("w", F.col("pos") + 1, F.size("gram")) == F.col("gram"))
    # Many templates are sent block by block, so that no text is shuffled word by word.
    blocks = max(-(-grams.count() * GRAM_BYTES // BROADCAST_BYTES), 1)
    found = [placed.join(F.broadcast(grams.where(F.pmod(F.xxhash64("template", "at"), F.lit(blocks)) == b)), same, "left").where(
        F.col("template").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0)) for b in range(blocks)]
    matches = reduce(DataFrame.unionAll, found)

    votes = matches.select(
        "row", "key", F.size("w").cast("long").alias("n_words"), "template", "label", "base", "places",
        "at", "pos", (F.col("pos") + F.size("gram") - 1).alias("end"),
        F.when(F.col("template").isNotNull(), F.col("pos") - F.col("at")).alias("diagonal"),
    ).repartition("row")
    copy = ["row", "key", "n_words", "template", "label", "base", "places"]
    lines = votes.groupBy(*copy, "diagonal").agg(
        F.collect_set("at").alias("seen"), F.min("pos").alias("lo"), F.max("end").alias("hi"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("base"), 0).otherwise(SHIFT_WORDS)
    spans = lines.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "copy", F.sum("apart").over(along)).groupBy(*copy, "copy").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("found"),
        F.min("lo").cast("long").alias("first_word"), F.max("hi").cast("long").alias("last_word"))
    coverage = F.col("found") / F.col("places")
    kept = coverage >= min_coverage
    blank = {c: F.when(kept, F.col(c)).alias(c) for c in ("label", "base", "first_word", "last_word")}
    return spans.select("row", "key", "n_words", *blank.values(), F.when(kept, coverage).alias("coverage"))


def license_report(docs: DataFrame, **options) -> DataFrame:
    """One row per document: its base phrases, all its labels and the best coverage.

    ``n_base`` counts the places of base phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word at which one starts.
    Labels are distinct, sorted and joined by commas; empty if there are none.
    """
    spans = scan_licenses(docs, **options)
    base = F.when(F.col("base"), F.col("label"))
    return spans.groupBy("row", "key", "n_words").agg(
        F.count(base).alias("n_base"),
        F.min(F.when(F.col("base"), F.col("first_word"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("first_word"))).alias("last_word"),
        _listed(base).alias("base_labels"), _listed(F.col("label")).alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"))


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(labels)), ",")
