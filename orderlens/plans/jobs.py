"""Stage jobs that write their outputs, train models and score persons.

Each job reads the raw tables from ``data_dir`` and writes under
``out_dir`` (a shared folder; when omitted, a fresh folder under the
session's checkpoint folder). Outputs are overwritten, so a rerun on the
same input gives the same tables. Each job returns its main output read
back from storage, which also cuts the lineage for later stages.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import DEFAULTS
from orderlens.operators import features as fe
from orderlens.operators import metrics as mt
from orderlens.operators import models as md
from orderlens.operators import outlook as ol
from orderlens.operators import quality as qa
from orderlens.operators import reports as rp
from orderlens.operators import retention as rt
from orderlens.operators import segments as sg
from orderlens.operators.quantiles import exact_quantile
from orderlens.session import materialize, scratch_path
from orderlens.sources import CLEANED_TABLES, export_csv, load_catalog, write_table
from orderlens.sources.catalog import Catalog

log = logging.getLogger(__name__)

CHURN_MODELS = ("logistic_regression", "decision_tree", "random_forest")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


def _path(out_dir: str, *parts: str) -> str:
    return "/".join([out_dir.rstrip("/"), *parts])


def _write_read(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _source(spark: SparkSession, data_dir: str, names: Sequence[str]) -> Catalog:
    return load_catalog(spark, data_dir, names)


# Ingest and features ---------------------------------------------------------

def raw_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               fmt: str = "parquet", paths: dict[str, str] | None = None,
               null_tokens: Sequence[str] = ()) -> DataFrame:
    """Load the nine raw tables with declared schemas and write typed copies of seven.

    A missing table is logged and skipped. Nothing is dropped, trimmed or
    re-cased. ``null_tokens`` lists spellings of a missing value in CSV files,
    such as ``NA``. Returns one row per table found with its row and column count.
    """
    out_dir = _out(spark, out_dir, "raw_ingest")
    catalog = load_catalog(spark, data_dir, fmt=fmt, paths=paths, null_tokens=null_tokens)
    for name in catalog.missing:
        log.warning("raw table %s is missing and was skipped", name)
    for name in CLEANED_TABLES:
        if name in catalog:
            write_table(catalog[name], _path(out_dir, "cleaned", name))
    return qa.dataset_summary(catalog)


#: Spellings of a missing value in delivered CSV files.
MISSING = ("", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>", "#NA", "#N/A", "#N/A N/A",
           "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


def csv_catalog_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw tables from folders of CSV files, write typed copies and profile every column."""
    out_dir = _out(spark, out_dir, "csv_catalog_load")
    arrived = load_catalog(spark, data_dir, fmt="csv", null_tokens=MISSING)
    for name in arrived:
        write_table(arrived[name], _path(out_dir, name))
    return qa.value_profile({name: spark.read.parquet(_path(out_dir, name)) for name in arrived})


def customer_feature_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write order values, order facts and person features; return the person features.

    Each output is built from the one written before it, so the item table
    is aggregated once and the order joins run once.
    """
    out_dir = _out(spark, out_dir, "customer_feature_build")
    c = _source(spark, data_dir, ["shop_orders", "customers", "order_items"])
    values = _write_read(fe.order_value(c["order_items"]), _path(out_dir, "order_value"))
    facts = _write_read(fe.orders_features(c["shop_orders"], c["customers"], values=values),
                        _path(out_dir, "orders_features"))
    return _write_read(fe.person_features(facts), _path(out_dir, "customer_features"))


def rfm_segment_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score persons on R, F and M, name their segment and write the segment table."""
    out_dir = _out(spark, out_dir, "rfm_segment_build")
    features = customer_feature_build(spark, data_dir, out_dir)
    return _write_read(sg.rfm_segments(features), _path(out_dir, "rfm_customer_segments"))


# Churn models ----------------------------------------------------------------

def churn_model_train_select(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             days: int = DEFAULTS.churn_days,
                             max_orders: int = DEFAULTS.churn_max_orders,
                             rfm: DataFrame | None = None) -> DataFrame:
    """Label churn, split persons, fit three classifiers, compare them and save the best.

    The label is built from recency and frequency, two of the three model
    inputs, so near-perfect held-out scores are expected (label leakage).
    Writes ``model_comparison``, ``models/<best model name>`` and that model's
    held-out ``churn_class_report`` and ``churn_confusion_matrix``.
    """
    out_dir = _out(spark, out_dir, "churn_model_train_select")
    rfm = rfm if rfm is not None else rfm_segment_build(spark, data_dir, out_dir)
    return _train_churn_models(spark, sg.add_churn_label(rfm, days, max_orders), out_dir)


def _train_churn_models(spark: SparkSession, labelled: DataFrame, out_dir: str) -> DataFrame:
    """Fit the candidates on the labelled persons, compare them on held-out ones and save the best."""
    split = _write_read(md.stratified_split(labelled, "Churn"), _path(out_dir, "churn_split"))
    train, test, n_train = _parts(split)
    features = list(DEFAULTS.churn_features)
    candidates = md.churn_candidates(n_train, len(features))
    fitted = md.fit_candidates(train, features, "Churn", candidates)
    preds = None
    for name, model in fitted.items():
        p = md.score(test, model, "_prob").select(
            F.lit(name).alias("model"), "Churn", F.col("prediction").cast("int").alias("prediction"), "_prob")
        preds = p if preds is None else preds.unionByName(p)
    preds = materialize(preds)  # several reports read them
    comparison = mt.compare_models(preds, "Churn", "prediction", "_prob",
                                   candidate_order=list(fitted)).select(
        "model", "accuracy", "precision", "recall", "f1_score", "roc_auc")
    comparison = _write_read(comparison, _path(out_dir, "model_comparison"))
    ranked = sorted(comparison.collect(), key=lambda r: (-(r["roc_auc"] or 0.0), list(fitted).index(r["model"])))
    best = ranked[0]["model"]
    fitted[best].write().overwrite().save(_path(out_dir, "models", best))
    _write_json(spark, _path(out_dir, "models", "best.json"), {"model": best, "features": features})
    held_out = preds.where(F.col("model") == best)
    write_table(mt.classification_report(held_out, "Churn", "prediction"), _path(out_dir, "churn_class_report"))
    write_table(mt.confusion_matrix(held_out, "Churn", "prediction"), _path(out_dir, "churn_confusion_matrix"))
    train.unpersist()
    return _ordered_comparison(comparison, list(fitted))


def _parts(split: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Cached training rows and held-out rows of a split, both spread over tasks, and the number of training rows."""
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    train, test = (md.spread_rows(split.where(F.col("split") == part), sizes.get(part, 0)) for part in ("train", "test"))
    return train.cache(), test, sizes.get("train", 0)


def _ordered_comparison(comparison: DataFrame, order: list[str]) -> DataFrame:
    """Rows by AUC descending, ties in candidate order (storage does not keep row order)."""
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model"))
    return comparison.orderBy(F.desc_nulls_last("roc_auc"), pos)


def _write_json(spark: SparkSession, path: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)


def _read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


def best_churn_model(spark: SparkSession, out_dir: str) -> tuple[str, PipelineModel]:
    meta = _read_json(spark, _path(out_dir, "models", "best.json"))
    return meta["model"], PipelineModel.load(_path(out_dir, "models", meta["model"]))


def churn_risk_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       threshold: float = DEFAULTS.probability_threshold,
                       rfm: DataFrame | None = None, reuse_model: bool = False) -> DataFrame:
    """Train the churn models, score every person with the best; write the scored table and high-risk list.

    Persons always come from ``data_dir``, or from ``rfm``, an already
    written segment table of it. With ``reuse_model`` they are scored by the
    model that an earlier run left in ``out_dir``.
    """
    out_dir = _out(spark, out_dir, "churn_risk_scoring")
    rfm = rfm if rfm is not None else rfm_segment_build(spark, data_dir, out_dir)
    if not reuse_model:
        churn_model_train_select(spark, data_dir, out_dir, rfm=rfm)
    _, model = best_churn_model(spark, out_dir)
    labelled = sg.add_churn_label(rfm)
    scored = md.score(labelled, model, "Churn_Probability", "Predicted_Churn", threshold).select(
        *sg.RFM_COLUMNS, "Churn", "Churn_Probability", "Predicted_Churn")
    scored = _write_read(scored, _path(out_dir, "rfm_customer_segments_scored"))
    export_csv(scored.where(F.col("Predicted_Churn") == 1), _path(out_dir, "high_risk_customers"),
               [F.desc("Churn_Probability"), F.asc("customer_unique_id")])
    return scored


def churn_feature_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Importance of recency, frequency and spend in the best churn model of ``data_dir``, largest first."""
    out_dir = _out(spark, out_dir, "churn_feature_importance")
    churn_model_train_select(spark, data_dir, out_dir)
    _, model = best_churn_model(spark, out_dir)
    pairs = md.feature_importance(model, list(DEFAULTS.churn_features))
    return spark.createDataFrame(pairs, "feature string, importance double")


def model_metrics_long(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The churn model comparison as one row per model and metric."""
    return mt.metrics_long(churn_model_train_select(spark, data_dir, out_dir))


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = DEFAULTS.test_share,
                     seed: int = DEFAULTS.seed) -> DataFrame:
    """Train/test assignment of persons keeping churn class proportions."""
    c = _source(spark, data_dir, ["shop_orders", "customers", "order_items"])
    labelled = materialize(sg.add_churn_label(sg.rfm_base(
        fe.customer_features(c["shop_orders"], c["customers"], c["order_items"]))).select("customer_unique_id", "Churn"))
    return md.stratified_split(labelled, "Churn", test_share=test_share, seed=seed).select(
        "customer_unique_id", "Churn", "split")


# Repeat-purchase models ------------------------------------------------------

def retention_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded feature arrays of the 90-day cohort, with position names and labels."""
    c = _source(spark, data_dir, ["shop_orders", "customers", "order_items", "payments", "reviews",
                                  "products"])
    f90 = rt.first_order_features_90(c["shop_orders"], c["customers"], c["order_items"],
                                     c["payments"], c["reviews"], c["products"])
    return md.retention_model_matrix(f90)


def retention_90_train_score(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the balanced 90-day repeat forest and score every eligible person.

    Writes the feature table, the scored table, the model with its encoding
    and a report of held-out AUC, ROC curve, per-class metrics and all
    feature importances.
    """
    out_dir = _out(spark, out_dir, "retention_90_train_score")
    c = _source(spark, data_dir, ["shop_orders", "customers", "order_items", "payments", "reviews",
                                  "products"])
    features, fills = rt.fitted_first_order_features(c["shop_orders"], c["customers"], c["order_items"], c["payments"],
                                                     c["reviews"], c["products"])
    f90 = _write_read(features, _path(out_dir, "retention_model_features"))
    _write_json(spark, _path(out_dir, "models", "retention_fills.json"), fills)
    encoder = md.retention_encoder(f90)
    names = md.encoded_feature_names(encoder)
    encoded = md.encode_retention(f90, encoder).withColumn("label", F.col("repeat_within_90").cast("double"))
    rows, test, _ = _parts(md.stratified_split(encoded, "repeat_within_90"))
    train = md.balanced_weights(rows, "repeat_within_90")
    forest = md.retention_forest(len(names)).fit(train)
    model = PipelineModel(stages=[*encoder.stages, forest])
    model.write().overwrite().save(_path(out_dir, "models", "retention_random_forest"))

    test_scored = materialize(md.positive_probability(forest.transform(test), "_prob").select(
        "repeat_within_90", F.col("prediction").cast("int").alias("prediction"), "_prob"))
    auc = mt.roc_auc(test_scored, "repeat_within_90", "_prob").first()["roc_auc"]
    report = mt.classification_report(test_scored, "repeat_within_90", "prediction")
    top = md.feature_importance(PipelineModel(stages=[forest]), names)
    write_table(report, _path(out_dir, "retention_class_report"))
    write_table(mt.roc_curve(test_scored, "repeat_within_90", "_prob"), _path(out_dir, "retention_roc_curve"))
    write_table(spark.createDataFrame(top, "feature string, importance double"),
                _path(out_dir, "retention_feature_importance"))
    _write_json(spark, _path(out_dir, "retention_auc.json"), {"test_auc": auc, "features": names})
    log.info("retention forest held-out AUC %s", auc)
    rows.unpersist()

    scored = md.positive_probability(model.transform(f90), "Repeat_Probability")
    return _write_read(scored.select(*f90.columns, "Repeat_Probability"), _path(out_dir, "retention_model_scored"))


def retention_feature_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 k: int = 15) -> DataFrame:
    """The ``k`` most important encoded features of the 90-day forest, trained on ``data_dir``."""
    out_dir = _out(spark, out_dir, "retention_feature_importance")
    retention_90_train_score(spark, data_dir, out_dir)
    top = spark.read.parquet(_path(out_dir, "retention_feature_importance"))
    return top.orderBy(F.desc("importance"), F.asc("feature")).limit(k)


def repeat_180_train_score(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare 180-day repeat candidates on held-out persons and score everyone with the best."""
    out_dir = _out(spark, out_dir, "repeat_180_train_score")
    c = _source(spark, data_dir, ["shop_orders", "customers", "order_items", "payments", "reviews"])
    f180 = _write_read(rt.first_order_features_180(c["shop_orders"], c["customers"], c["order_items"],
                                                   c["payments"], c["reviews"]),
                       _path(out_dir, "first_order_features"))
    label = "repeat_purchase_180d"
    train, test, n_train = _parts(md.stratified_split(f180, label))
    feats = md.REPEAT_180_FEATURES
    fitted = md.fit_candidates(train, feats, label, md.repeat_candidates(n_train, len(feats)))
    preds = None
    for name, model in fitted.items():
        p = md.score(test, model, "_prob").select(
            F.lit(name).alias("model"), label, F.col("prediction").cast("int").alias("prediction"), "_prob")
        preds = p if preds is None else preds.unionByName(p)
    preds = materialize(preds)  # several reports read them
    comparison = mt.compare_models(preds, label, "prediction", "_prob", candidate_order=list(fitted))
    comparison = _write_read(comparison, _path(out_dir, "repeat_model_comparison"))
    ranked = sorted(comparison.collect(), key=lambda r: (-(r["roc_auc"] or 0.0), list(fitted).index(r["model"])))
    best = ranked[0]["model"]
    fitted[best].write().overwrite().save(_path(out_dir, "models", f"repeat_180_{best}"))
    train.unpersist()
    scored = md.score(f180, fitted[best], "Repeat_Purchase_Probability", "Predicted_Repeat_Purchase")
    return _write_read(scored.select(*f180.columns, "Repeat_Purchase_Probability", "Predicted_Repeat_Purchase"),
                       _path(out_dir, "first_order_features_scored"))


# The whole chain -------------------------------------------------------------

def full_refresh_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     resume: bool = True, with_repeat_180: bool = True) -> DataFrame:
    """Run every stage from raw tables to scored tables, models and reports.

    Each stage writes its outputs and then a marker; with ``resume`` a rerun
    skips stages whose marker was written for the same input files, so a
    stopped run continues where it left off and new data is never answered
    with old results. Returns one row per stage: name, output folder, rows of its
    main output and whether it ran or was resumed.
    """
    out_dir = _out(spark, out_dir, "full_refresh_run")
    source = _input_state(spark, data_dir)
    stages = [
        ("raw_ingest", lambda d: raw_ingest(spark, data_dir, d)),
        ("rfm_segment_build", lambda d: rfm_segment_build(spark, data_dir, d)),
        ("churn_risk_scoring", lambda d: churn_risk_scoring(
            spark, data_dir, d,
            rfm=spark.read.parquet(_path(out_dir, "rfm_segment_build", "rfm_customer_segments")))),
        ("retention_90_train_score", lambda d: retention_90_train_score(spark, data_dir, d)),
    ]
    if with_repeat_180:
        stages.append(("repeat_180_train_score", lambda d: repeat_180_train_score(spark, data_dir, d)))
    stages.append(("reports", lambda d: _reports(spark, data_dir, out_dir, d)))
    rows = []
    for name, run in stages:
        stage_dir = _path(out_dir, name)
        marker = _path(stage_dir, "_STAGE_DONE")
        meta = _marker(spark, marker) if resume else None
        if meta is not None and meta.get("input") == source:
            rows.append((name, stage_dir, meta["rows"], "resumed"))
            continue
        result = run(stage_dir)
        n = result.count()
        _write_json(spark, marker, {"rows": n, "input": source})
        rows.append((name, stage_dir, n, "ran"))
    return spark.createDataFrame(rows, "stage string, output string, rows bigint, status string")


def _input_state(spark: SparkSession, data_dir: str) -> str:
    """Number and checksum of the input files' paths, sizes and times; their content is not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(data_dir)
             .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    n, check = files.agg(F.count(F.lit(1)), F.sum(F.col("h").cast("decimal(38,0)"))).first()
    return f"{n}:{check}"


def _reports(spark: SparkSession, data_dir: str, out_dir: str, stage_dir: str) -> DataFrame:
    """Write the segment, churn, state and retention reports from the scored tables."""
    scored = spark.read.parquet(_path(out_dir, "churn_risk_scoring", "rfm_customer_segments_scored"))
    retention = spark.read.parquet(_path(out_dir, "retention_90_train_score", "retention_model_scored"))
    customers = load_catalog(spark, data_dir, ["customers"])["customers"]
    features = spark.read.parquet(_path(out_dir, "rfm_segment_build", "customer_features"))
    outputs = {
        "segment_summary": rp.segment_summary(scored),
        "kpi_summary": rp.kpi_summary(scored, features),
        "churn_by_segment": rp.churn_by_segment(scored),
        "churn_by_recency": rp.churn_by_recency(scored),
        "state_summary": rp.state_summary(scored, customers),
        "watchlist_kpis": rp.watchlist_kpis(scored),
        "retention_kpis": rp.retention_kpis(retention),
        "repeat_by_category": rp.repeat_by_category(retention),
        "repeat_by_review": rp.repeat_by_review(retention),
        "repeat_by_delivery": rp.repeat_by_delivery(retention),
        "repeat_by_month": rp.repeat_by_month(retention),
        "top_prospects": rp.top_prospects(retention),
    }
    for name, df in outputs.items():
        write_table(df, _path(stage_dir, name))
    export_csv(rp.watchlist(scored, k=None), _path(stage_dir, "watchlist_csv"),
               [F.desc("Monetary"), F.desc("Churn_Probability"), F.asc("customer_unique_id")])
    return spark.createDataFrame([(n,) for n in outputs], "report string")


def _marker(spark: SparkSession, path: str) -> dict | None:
    """The stage marker's content, or None when the stage has not finished."""
    try:
        return _read_json(spark, path)
    except AnalysisException:
        return None


def repeat_180_model_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out metrics of the three 180-day repeat candidates, best first."""
    out_dir = _out(spark, out_dir, "repeat_180_model_comparison")
    repeat_180_train_score(spark, data_dir, out_dir)
    table = spark.read.parquet(_path(out_dir, "repeat_model_comparison")).select(
        "model", "accuracy", "precision", "recall", "f1_score", "roc_auc")
    return _ordered_comparison(table, list(CHURN_MODELS))


def retention_class_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-class report of the 90-day retention forest on held-out persons."""
    out_dir = _out(spark, out_dir, "retention_class_report")
    retention_90_train_score(spark, data_dir, out_dir)
    return spark.read.parquet(_path(out_dir, "retention_class_report"))


# Reports and scores from finished training runs -----------------------------------

def _finished(spark: SparkSession, run_dir: str | None, table: str, name: str,
              job: Callable[[SparkSession, str, str], DataFrame], data_dir: str) -> str:
    """Folder of the run to report on: ``run_dir`` if given, else that of a run made now."""
    if run_dir:
        spark.read.parquet(_path(run_dir, table))  # a folder without the table is an error, not a reason to train
        return run_dir
    run_dir = scratch_path(spark, name)
    job(spark, data_dir, run_dir)
    return run_dir


def scored_churn_reports(spark: SparkSession, data_dir: str, run_dir: str | None = None, out_dir: str | None = None,
                         segments: Sequence[str] | None = DEFAULTS.segments, state: str = "All",
                         min_spend: float = 0) -> DataFrame:
    """Reports on the churn scores that a run of ``churn_risk_scoring`` left in ``run_dir``.

    ``segments`` and ``state`` choose persons; their scores stay as they are.
    Writes the selection's ``watchlist`` of persons who spent ``min_spend`` as
    CSV, its ``watchlist_kpis`` and its ``kpi_summary``.
    """
    out_dir = _out(spark, out_dir, "scored_churn_reports")
    run_dir = _finished(spark, run_dir, "rfm_customer_segments_scored", "churn_risk_scoring", churn_risk_scoring, data_dir)
    customers = _source(spark, data_dir, ["customers"])["customers"]
    scored = spark.read.parquet(_path(run_dir, "rfm_customer_segments_scored"))
    chosen = _write_read(rp.segment_filter(scored, customers, segments, state), _path(out_dir, "selection"))
    persons = scored.select((F.col("Monetary").cast("double") / F.col("Frequency")).alias("average_order_value"))
    write_table(rp.kpi_summary(chosen, persons), _path(out_dir, "kpi_summary"))
    write_table(rp.watchlist_kpis(chosen), _path(out_dir, "watchlist_kpis"))
    export_csv(rp.watchlist(chosen, min_spend, k=None), _path(out_dir, "watchlist"),
               [F.desc("Monetary"), F.desc("Churn_Probability"), F.asc("customer_unique_id")])
    return rp.churn_reports(chosen, customers)


def scored_retention_reports(spark: SparkSession, data_dir: str, run_dir: str | None = None, out_dir: str | None = None,
                             k: int = 100) -> DataFrame:
    """Reports on the repeat scores that a run of ``retention_90_train_score`` left in ``run_dir``.

    Writes the ``k`` best prospects as an ordered CSV.
    """
    out_dir = _out(spark, out_dir, "scored_retention_reports")
    run_dir = _finished(spark, run_dir, "retention_model_scored", "retention_90", retention_90_train_score, data_dir)
    cohort = spark.read.parquet(_path(run_dir, "retention_model_scored"))
    export_csv(rp.top_prospects(cohort, k), _path(out_dir, "prospects"), [F.desc("Repeat_Probability"), F.asc("customer_unique_id")])
    return rp.retention_reports(cohort)


def churn_holdout_report(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Class report and confusion matrix of the best churn model on held-out persons, in one table."""
    run_dir = _finished(spark, run_dir, "churn_class_report", "churn_models", churn_model_train_select, data_dir)
    matrix = spark.read.parquet(_path(run_dir, "churn_confusion_matrix")).groupBy(F.col("actual").cast("string").alias("row_label")).agg(
        F.sum(F.when(F.col("predicted") == 0, F.col("count"))).alias("predicted_not_churned"),
        F.sum(F.when(F.col("predicted") == 1, F.col("count"))).alias("predicted_churned"))
    name = F.when(F.col("row_label") == "0", "Not Churned").when(F.col("row_label") == "1", "Churned").otherwise(F.col("row_label"))
    return spark.read.parquet(_path(run_dir, "churn_class_report")).join(F.broadcast(matrix), "row_label", "left").withColumn(
        "row_label", name)


def retention_holdout_roc(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """ROC curve of the 90-day retention forest on held-out persons."""
    run_dir = _finished(spark, run_dir, "retention_roc_curve", "retention_90", retention_90_train_score, data_dir)
    return spark.read.parquet(_path(run_dir, "retention_roc_curve"))


def new_buyer_scoring(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Repeat probability of recent one-order buyers, from the forest that a training run left in ``run_dir``.

    Gaps are filled with the medians and categories of the training cohort, so
    nobody's score depends on which other buyers are scored.
    """
    run_dir = _finished(spark, run_dir, "retention_model_scored", "retention_90", retention_90_train_score, data_dir)
    c = _source(spark, data_dir, ["shop_orders", "customers", "order_items", "payments", "reviews", "products"])
    new = materialize(rt.new_buyers(c["shop_orders"], c["customers"]))  # every child table is cut to their orders
    buyers = rt.first_order_facts(new, c["shop_orders"], c["order_items"], c["payments"], c["reviews"], c["products"])
    filled = rt.fill_first_order_facts(buyers, _read_json(spark, _path(run_dir, "models", "retention_fills.json")))
    model = PipelineModel.load(_path(run_dir, "models", "retention_random_forest"))
    scored = md.positive_probability(model.transform(filled), "Repeat_Probability").select(
        "customer_unique_id", "first_order_id", "first_order_date", "days_since_first_order", "category", "order_value",
        "review_score", "delivery_days", "Repeat_Probability")
    # A sort reads its input twice, first to find ranges.
    return materialize(scored).orderBy(F.desc("Repeat_Probability"), "customer_unique_id")


def churn_forecast_train_score(spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 90) -> DataFrame:
    """Train a churn model on features at a past date and on who stayed away in the ``days`` after it; score everyone.

    Unlike the rule label, this one is not made from the model's inputs.
    Writes the held-out ``model_comparison`` and the best model.
    """
    out_dir = _out(spark, out_dir, "churn_forecast_train_score")
    c = _source(spark, data_dir, ["shop_orders", "customers", "order_items"])
    base = _write_read(sg.churn_forecast_base(c["shop_orders"], c["customers"], c["order_items"], days), _path(out_dir, "features"))
    _train_churn_models(spark, base, out_dir)
    scored = md.score(base, best_churn_model(spark, out_dir)[1], "Churn_Probability").select(*base.columns, "Churn_Probability")
    return _write_read(scored, _path(out_dir, "scored"))


def customer_value_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 180) -> DataFrame:
    """Forecast each person's spend in the ``days`` after a past date, and set it beside what they did spend.

    Writes the model and its ``forecast_error`` on held-out persons: mean
    spend and forecast, mean absolute and root mean squared error, and the
    share of all spend that came from the tenth with the highest forecasts.
    """
    out_dir = _out(spark, out_dir, "customer_value_forecast")
    c = _source(spark, data_dir, ["shop_orders", "customers", "order_items"])
    base = ol.value_forecast_base(c["shop_orders"], c["customers"], c["order_items"], days)
    everyone = _write_read(base.withColumns({"spent": F.col("Future_Spend").cast("double"), "group": F.lit(0)}),
                           _path(out_dir, "features"))
    split = _write_read(md.stratified_split(everyone, "group"), _path(out_dir, "split"))
    train, _, _ = _parts(split)
    model = md.spend_forecaster(train, ol.VALUE_FEATURES, "spent", "Predicted_Spend")
    train.unpersist()
    model.write().overwrite().save(_path(out_dir, "models", "spend_forest"))
    scored = _write_read(model.transform(split).select(
        "customer_unique_id", "Recency", "Frequency", "Monetary", "Future_Spend", (F.col("split") == "test").cast("int").alias("held_out"),
        "Predicted_Spend"), _path(out_dir, "forecast"))
    held_out = scored.where("held_out = 1")
    top = exact_quantile(held_out, "Predicted_Spend", [0.9])[0]
    miss = F.col("Predicted_Spend") - F.col("Future_Spend").cast("double")
    in_top = F.sum(F.when(F.col("Predicted_Spend") >= top, F.col("Future_Spend")))
    write_table(held_out.agg(
        F.count(F.lit(1)).alias("persons"), F.avg("Future_Spend").cast("double").alias("mean_spend"),
        F.avg("Predicted_Spend").alias("mean_forecast"), F.avg(F.abs(miss)).alias("mean_absolute_error"),
        F.sqrt(F.avg(miss * miss)).alias("root_mean_squared_error"),
        F.try_divide(in_top, F.sum("Future_Spend")).cast("double").alias("top_tenth_share")), _path(out_dir, "forecast_error"))
    return scored


def campaign_targets(spark: SparkSession, data_dir: str, window: int = 90) -> DataFrame:
    """Persons whom a retention campaign ``window`` days before the latest purchase should have reached."""
    c = _source(spark, data_dir, ["shop_orders", "customers", "order_items"])
    return ol.campaign_targets(c["shop_orders"], c["customers"], c["order_items"], window)


def retention_campaign_lift(spark: SparkSession, data_dir: str, campaign: DataFrame, out_dir: str | None = None,
                            window: int = 90) -> DataFrame:
    """Measure a campaign against its control group by the orders of the ``window`` days after it.

    ``campaign`` holds the targets with a boolean ``contacted``. Writes the
    contacted persons as CSV, highest spend first.
    """
    out_dir = _out(spark, out_dir, "retention_campaign_lift")
    c = _source(spark, data_dir, ["shop_orders", "customers", "order_items"])
    campaign = _write_read(campaign, _path(out_dir, "campaign"))
    export_csv(campaign.where("contacted").drop("contacted"), _path(out_dir, "contact_list"),
               [F.desc("Monetary"), F.asc("customer_unique_id")])
    return ol.campaign_lift(campaign, c["shop_orders"], c["customers"], c["order_items"], window)
