"""The stages from raw documents to packed sequences, on small made-up corpora."""

import os

import corpus_pipeline
from orderlens.llm import decontamination, html_text

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_all_stages_on_the_smallest_tables(spark, data_root):
    data = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    packed = corpus_pipeline.run(spark, data)
    ids = {r[0] for r in packed.select("doc_id").distinct().collect()}
    assert 0.5 * docs.count() < len(ids) < docs.count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0
    assert os.environ["TOKENIZER_DIR"]


def test_texts_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "plain words", None, "a", 11), (2, "12 34", None, "a", 5), (3, None, None, "a", 0)], DOCS)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [1]


def test_a_short_benchmark_item_does_not_empty_the_corpus(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, "yes we went there and came back late"), (2, "yes"), (3, f"so {passage} and on")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("a", "yes"), ("b", passage)], "item_id string, text string")
    assert [r["doc_id"] for r in decontamination.drop_contaminated(docs, items).collect()] == [1]


def test_comments_and_adverts_are_no_main_text(spark):
    page = ('<body><article class="post category-social-media"><p>Story.</p><div class="ad-slot">Buy</div>'
            '<div class="share-buttons">Share</div><h2 id="comments-on-style">Style</h2><ul class="comment-list"><li>No!</li></ul>'
            '</article><article class="comment-body"><p>First!</p></article><div class="cookie-banner">Cookies</div></body>')
    pages = spark.createDataFrame([(1, "http://a.b/c", page, "x")], "page_id long, url string, html string, template string")
    row = html_text.extract_main_text(pages).first()
    assert row["text"] == "Story.\n\nStyle" and row["template"] == "x"
