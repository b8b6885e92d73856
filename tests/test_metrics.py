"""Evaluation metrics over (label, prediction, score)."""

import numpy as np

from orderlens.operators import metrics as mt


def pairs_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert mt.roc_auc(df, "y", "s").first().roc_auc == 0.875


def test_auc_matches_all_pairs_with_buckets(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 600).tolist()
    scores = np.round(rng.random(600), 2).tolist()
    df = spark.createDataFrame(list(zip(labels, scores)), "y int, s double")
    got = mt.roc_auc(df, "y", "s", rows_per_bucket=20).first().roc_auc
    assert abs(got - pairs_auc(labels, scores)) < 1e-12


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.4)], "y int, s double")
    assert mt.roc_auc(df, "y", "s").first().roc_auc is None


def test_no_predicted_positives_gives_zero(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (1, 0)], "y int, p int")
    r = mt.classification_metrics(df, "y", "p").first()
    assert (r.precision, r.recall, r.f1_score) == (0.0, 0.0, 0.0)
    assert abs(r.accuracy - 1 / 3) < 1e-12


def test_confusion_matrix_is_zero_filled(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "y int, p int")
    got = {(r.actual, r.predicted): r["count"] for r in mt.confusion_matrix(df, "y", "p").collect()}
    assert got == {(1, 1): 2, (0, 1): 1, (1, 0): 0, (0, 0): 0}


def test_classification_report_rows(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "y int, p int")
    rep = {r.row_label: r for r in mt.classification_report(df, "y", "p").collect()}
    assert rep["1"].precision == 1.0 and rep["1"].recall == 0.5 and rep["1"].support == 2
    assert abs(rep["0"].precision - 2 / 3) < 1e-12 and rep["0"].recall == 1.0
    assert rep["accuracy"].f1_score == 0.75 and rep["accuracy"].precision is None
    assert rep["weighted avg"].support == 4


def test_roc_curve_is_monotone_and_ends_at_one(spark):
    rng = np.random.default_rng(9)
    df = spark.createDataFrame([(int(y), float(s)) for y, s in zip(rng.integers(0, 2, 300), np.round(rng.random(300), 2))],
                               "y int, s double")
    curve = mt.roc_curve(df, "y", "s", rows_per_bucket=10).toPandas()
    origin = curve[curve.threshold.isna()]
    assert origin.fpr.tolist() == [0.0] and origin.tpr.tolist() == [0.0]
    pts = curve.dropna(subset=["threshold"]).sort_values("threshold", ascending=False)
    assert pts.fpr.is_monotonic_increasing and pts.tpr.is_monotonic_increasing
    assert pts.iloc[-1].fpr == 1.0 and pts.iloc[-1].tpr == 1.0
