"""Evaluation of binary classifiers as aggregations over (label, prediction, score).

Every metric is a partial aggregate; the ROC statistics count labels per
distinct score and take bucketed running sums, so no step sorts all rows
in one task and ties are handled exactly (a tied pair counts one half).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.ranking import running_total

METRIC_NAMES = ("accuracy", "precision", "recall", "f1_score", "roc_auc")


def _ratio0(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when ``den`` is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, label: str, prediction: str,
                     group_by: Sequence[str] = ()) -> DataFrame:
    """True/false positives and negatives (class 1 positive) in one aggregate."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*group_by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("rows"),
    )


def _metrics_from_counts(c: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    precision = _ratio0(tp, tp + fp)
    recall = _ratio0(tp, tp + fn)
    return c.select(
        *group_by,
        _ratio0(tp + tn, F.col("rows")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        _ratio0(F.lit(2.0) * precision * recall, precision + recall).alias("f1_score"),
    )


def classification_metrics(df: DataFrame, label: str, prediction: str,
                           group_by: Sequence[str] = ()) -> DataFrame:
    """Accuracy and positive-class precision, recall and F1; a zero denominator gives 0."""
    return _metrics_from_counts(confusion_counts(df, label, prediction, group_by), group_by)


def _per_score(df: DataFrame, label: str, score: str, group_by: Sequence[str]) -> DataFrame:
    y = F.col(label)
    return (df.where(y.isNotNull() & F.col(score).isNotNull())
            .groupBy(*group_by, F.col(score).cast("double").alias("_score"))
            .agg(F.count_if(y == 1).alias("_pos"), F.count_if(y != 1).alias("_neg")))


def roc_auc(df: DataFrame, label: str, score: str, group_by: Sequence[str] = (),
            **bucket_kwargs) -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative) pairs ranked right.

    Tied pairs count one half. Null when either class is absent.
    """
    per = _per_score(df, label, score, group_by)
    cum = running_total(per, ["_score"], group_by, weight="_neg", out="_neg_cum", **bucket_kwargs)
    below = F.col("_neg_cum") - F.col("_neg")
    dec = T.DecimalType(38, 0)
    num = F.sum(F.col("_pos").cast(dec) * (F.lit(2) * below + F.col("_neg")).cast(dec))
    agg = cum.groupBy(*group_by).agg(num.alias("_num"), F.sum("_pos").alias("_p"),
                                     F.sum("_neg").alias("_n"))
    return agg.select(
        *group_by,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.col("_num").cast("double")
               / (F.lit(2.0) * F.col("_p").cast("double") * F.col("_n").cast("double")))
        .alias("roc_auc"))


def roc_curve(df: DataFrame, label: str, score: str, **bucket_kwargs) -> DataFrame:
    """False and true positive rates at every distinct score threshold, plus the origin.

    A threshold t counts rows with score >= t as positive predictions.
    """
    per = _per_score(df, label, score, ()).withColumn("_neg_score", -F.col("_score"))
    cum = running_total(per, ["_neg_score"], (), weight=["_pos", "_neg"],
                        out=["_tp", "_fp"], **bucket_kwargs)
    totals = per.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    curve = cum.crossJoin(totals).select(
        F.col("_score").alias("threshold"),
        F.try_divide(F.col("_fp").cast("double"), F.col("_N").cast("double")).alias("fpr"),
        F.try_divide(F.col("_tp").cast("double"), F.col("_P").cast("double")).alias("tpr"),
    )
    origin = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(curve)


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Counts of (actual, predicted) over {0, 1} x {0, 1}, zero-filled."""
    c = confusion_counts(df, label, prediction)
    cells = [(1, 1, "tp"), (0, 1, "fp"), (1, 0, "fn"), (0, 0, "tn")]
    return c.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                 F.col(name).cast("bigint").alias("count"))
        for a, p, name in cells
    ])).alias("cell")).select("cell.*")


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and macro and weighted means."""
    c = confusion_counts(df, label, prediction)
    tp, fp, fn, tn, rows = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))

    def cls(pos_tp, pos_fp, pos_fn):
        p = _ratio0(pos_tp, pos_tp + pos_fp)
        r = _ratio0(pos_tp, pos_tp + pos_fn)
        return p, r, _ratio0(F.lit(2.0) * p * r, p + r)

    p1, r1, f1 = cls(tp, fp, fn)
    p0, r0, f0 = cls(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio0(tp + tn, rows)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1_score"),
                        s.cast("bigint").alias("support"))

    def wavg(a, b):
        return _ratio0(a * s0.cast("double") + b * s1.cast("double"), rows)

    return c.select(F.explode(F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, rows),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, rows),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), rows),
    )).alias("r")).select("r.*")


def compare_models(predictions: DataFrame, label: str, prediction: str, score: str,
                   model_col: str = "model", candidate_order: Sequence[str] | None = None,
                   **bucket_kwargs) -> DataFrame:
    """Metrics and AUC per model, by AUC descending, ties in candidate order."""
    metrics = classification_metrics(predictions, label, prediction, [model_col])
    auc = roc_auc(predictions, label, score, [model_col], **bucket_kwargs)
    out = metrics.join(auc, on=model_col, how="left")
    order = list(candidate_order or [])
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col(model_col)) if order else F.lit(0)
    return (out.withColumn("_pos", pos).orderBy(F.desc_nulls_last("roc_auc"), "_pos", model_col)
            .drop("_pos"))


def metrics_long(comparison: DataFrame, model_col: str = "model",
                 metrics: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """Wide comparison table reshaped to ``(model, Metric, Score)``."""
    return comparison.unpivot([model_col], list(metrics), "Metric", "Score")
