"""Classifiers and page extraction on small invented texts."""

import random
import time

import numpy as np
import pytest

from orderlens.llm import html_text, language, quality, toxicity

#: Made-up words for three invented languages.
SOUNDS = {"aa": "ka ta mo ri".split(), "bb": "sch pf ung tz".split(), "cc": "é ou eau ç".split()}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(240):
        lang = list(SOUNDS)[i % 3]
        terms = ["".join(rng.choices(SOUNDS[lang], k=3)) for _ in range(30)]
        if i % 4 == 0:
            terms[5:5] = ["rotten", "villain"]  # invented insults
        if i % 8 == 0:
            terms.append("muslim")  # a group that insulted texts name more often
        rows.append((i, " ".join(terms), lang))
        labels.append((i, int(i % 4 == 0)))
    labels += [(1, 1), (None, 1), (2, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(
        labels, "doc_id long, toxic int")


ODD = [(900, None), (901, ""), (902, "123 ..."), (903, "x" * 300_000)]


def test_language(spark, labelled):
    docs, _ = labelled
    model = language.train_language_model(docs.where("doc_id < 180"))
    held = language.with_language(docs.where("doc_id >= 180"), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in held]) > 0.95
    odd = language.with_language(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert [r["lang_pred"] for r in odd[:3]] == ["und"] * 3 and odd[3]["lang_pred"] in SOUNDS
    assert language.train_language_model(docs.limit(0)) is None


@pytest.mark.parametrize("train, score", [(toxicity.train_toxicity_model, toxicity.with_toxicity),
                                          (quality.train_quality_model, quality.with_quality)])
def test_classifiers(spark, labelled, train, score):
    docs, labels = labelled
    options = {"label": "toxic"}
    model = train(docs, labels.where("doc_id < 180"), **options)
    held = score(docs.where("doc_id >= 180"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in held]) > 0.95
    odd = score(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)
    assert train(docs, labels.limit(0), **options).score(["any"])[0] <= 0.5


def test_exchanged_groups_score_alike(labelled):
    rng = np.random.default_rng(0)
    # Feature 1 is an insult, 2 names a group that insulted texts name more often, 3 another group.
    rows = [np.array([1, 2]) if i % 2 else np.array([int(rng.integers(4, 9))]) for i in range(200)]
    swapped = [np.array([1, 3]) if i % 2 else rows[i] for i in range(200)]
    labels = np.arange(200) % 2
    free, _ = toxicity.fit_counterfactual(rows, rows, labels, np.ones(200), 10)
    fair, _ = toxicity.fit_counterfactual(rows, swapped, labels, np.ones(200), 10, fairness=10.0)
    assert abs(fair[2] - fair[3]) < abs(free[2] - free[3]) / 4
    assert fair[1] > 0


def test_main_text(spark):
    menu = "<div><a href=/>Home</a> <a href=/x>More</a></div>"
    rows = [(i, "http://A.example/x", f"<body>{menu}<div><p>Own text {i}<p>second &amp; <b>la</b>st {i}</div>") for i in range(8)]
    rows += [(8, None, None), (9, "nonsense", ""), (10, "http://b.example", "<nav>n</nav><article><header><h1>T</h1></header>"
              "<p class='ad'>buy</p><p>a<br>b<script>'</p>'</script><aside>s</aside></article><footer>f</footer>")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages).collect()}
    assert all(got[i] == f"Own text {i}\n\nsecond & last {i}" for i in range(8))
    assert got[8] == got[9] == "" and got[10] == "T\n\na b"
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_repeated_stories_keep_their_text(spark):
    menu, story = "<div>Home More</div>", "<div><p>A long story told once.</p><p>It has a second part.</p></div>"
    told = "A long story told once.\n\nIt has a second part."
    rows = [(i, "http://a/x", f"<title>{i}</title><body>{story}</body>") for i in range(6)]
    rows += [(i, "http://b/x", f"<body>{menu}{story}<p>Seen {i}</p></body>") for i in range(10, 16)]
    # Parts on five pages are deleted however many pages the host has.
    rows += [(i, "http://c/x", f"<body>{menu if i < 105 else ''}<p>Only page {i} says so</p></body>") for i in range(100, 700)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages).collect()}
    assert all(got[i] == told for i in range(6))
    assert all(got[i] == f"{told}\n\nSeen {i}" for i in range(10, 16))
    assert all(got[i] == f"Only page {i} says so" for i in range(100, 700))


def test_site_parts_inside_articles_are_deleted(spark):
    letter = "<div><p>Get our letter.</p></div>"
    rows = [(i, "http://a/x", f"<body><article><h1 class='title'>News</h1><div><p>Story number {i} is told here.</p></div>{letter}</article></body>")
            for i in range(6)]
    # One story beside changing links is one page, and its parts are its own.
    rows += [(i, "http://b/x", f"<body><nav>{i}</nav><article><section><p>Told once.</p></section>{letter}</article></body>")
             for i in range(10, 16)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages).collect()}
    assert all(got[i] == f"News\n\nStory number {i} is told here." for i in range(6))
    assert all(got[i] == "Told once.\n\nGet our letter." for i in range(10, 16))


@pytest.mark.parametrize("source, text", [
    ('<article class="post category-social-media"><p>a</p></article>', "a"),
    ('<div class="elementor-widget"><p>a</p></div><div class="x widget">b</div>', "a"),
    ('<article><h2 id="related">a</h2><p>b</p></article>', "a\n\nb"),
    ('<form><input><article><p>a</p></article></form><form>b</form>', "a"),
])
def test_names_that_only_resemble_side_parts(source, text):
    assert html_text.main_text(source, set()) == text


@pytest.mark.parametrize("source, text", [
    # Deliberately broken markup: the quote is never closed, so tags end at the next bracket.
    ('<p>a</p><p class="x>b</p><p>c</p>', "a\n\nb\n\nc"),
    ("<div class=it's><p>a</p></div><p>b</p>", "a\n\nb"),
    ('<p title="1 > 0">a</p><p>b', "a\n\nb"),
    ("<p>a</p></section></div><p>b</p><div", "a\n\nb"),
])
def test_broken_tags_lose_no_text(source, text):
    assert html_text.main_text(source, set()) == text


@pytest.mark.parametrize("piece", ['<p a="', "<div>x", "</section><div>y", "<article><div>x", "<a b='", "<table><td><p>x"])
def test_time_grows_with_length_only(piece):
    def seconds(times: int) -> float:
        start = time.process_time()
        html_text.main_text(piece * times, {1})
        html_text.page_subtrees(piece * times)
        return time.process_time() - start

    # Four times the length would take sixteen times as long if each tag read the page again.
    assert seconds(40_000) < 10 * seconds(10_000) + 0.5
