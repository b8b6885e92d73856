"""Model training, scoring and importances on ``pyspark.ml``.

Splits are exact and reproducible: each class gets its share of the
hold-out by largest remainder, and within a class the rows with the
smallest seeded hash of their key are held out; only rows near the last of
them are ranked, so no class is sorted in one task. Every fitted model is a ``PipelineModel``
that carries its own feature encoding.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULTS
from orderlens.operators.ranking import global_rank

RETENTION_NUMERIC = [
    "delivery_days", "late_delivery", "delivery_difference_days", "approval_time_hours",
    "order_value", "review_score", "payment_installments", "avg_price", "avg_freight", "n_items",
    "purchase_month", "purchase_dayofweek",
]
RETENTION_CATEGORICAL = ["payment_type", "category"]
REPEAT_180_FEATURES = [
    "first_order_value", "first_delivery_days", "first_late_delivery", "first_approval_time_hours",
    "first_review_score", "first_payment_installments", "first_order_month", "first_order_dow",
]


# Splitting -----------------------------------------------------------------

#: Ranges of hashes in which a split counts its rows, as a power of two.
SPLIT_RANGE_BITS = 12
#: Rows per task in model fits: for small tables, and at most.
TASK_ROWS = 10_000, 500_000


def class_test_sizes(class_counts: Mapping[int, int], test_share: float) -> dict[int, int]:
    """Hold-out rows per class: ``ceil(share * n)`` shared by largest remainder.

    Class c first gets ``floor(t n_c / n)``; the units still missing go to
    the classes with the largest remainders, ties to the smaller label.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    t = math.ceil(round(test_share * n, 9))
    base = {c: (t * k) // n for c, k in class_counts.items()}
    rem = {c: (t * k) % n for c, k in class_counts.items()}
    missing = t - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-rem[c], c))[:missing]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str, key: str = "customer_unique_id",
                     test_share: float = DEFAULTS.test_share, seed: int = DEFAULTS.seed,
                     out: str = "split", **bucket_kwargs) -> DataFrame:
    """Mark each row ``train`` or ``test`` keeping class proportions, reproducibly.

    Within a class the held-out rows are those with the smallest
    ``xxhash64(seed, key)``; the same seed and rows give the same split
    however the data is partitioned. Rows are counted per class and range of
    hashes. Only those in the range that holds a class's last held-out row
    are ranked; all others stay where they are. ``df`` is read three times.
    """
    hashed = df.withColumn("_split_hash", F.xxhash64(F.lit(seed), F.col(key))).withColumn(
        "_split_range", F.shiftright("_split_hash", 64 - SPLIT_RANGE_BITS))
    ranges = defaultdict(dict)
    for r in hashed.groupBy(label, "_split_range").count().collect():
        ranges[r[label]][r["_split_range"]] = r["count"]
    sizes = class_test_sizes({c: sum(found.values()) for c, found in ranges.items()}, test_share)
    cut, left, ranked_rows = F.lit(None).cast("long"), F.lit(0), 0
    for c, size in sizes.items():
        before = 0
        for at in sorted(ranges[c]):
            if before + ranges[c][at] >= size:
                break
            before += ranges[c][at]
        ranked_rows += ranges[c][at]
        cut = F.when(F.col(label) == F.lit(c), F.lit(at)).otherwise(cut)
        left = F.when(F.col(label) == F.lit(c), F.lit(size - before)).otherwise(left)
    clear = hashed.where(F.coalesce(F.col("_split_range") != cut, F.lit(True))).withColumn(
        out, F.when(F.col("_split_range") < cut, "test").otherwise("train"))
    ranked = global_rank(hashed.where(F.col("_split_range") == cut), ["_split_hash", key], [label], out="_split_rank",
                         n=ranked_rows, **bucket_kwargs)
    near = ranked.withColumn(out, F.when(F.col("_split_rank") <= left, "test").otherwise("train"))
    return clear.select(*df.columns, out).unionByName(near.select(*df.columns, out))


def spread_rows(df: DataFrame, n: int, key: str = "customer_unique_id") -> DataFrame:
    """Deal the ``n`` rows of ``df`` evenly to tasks, in an order that depends on the rows alone.

    Every task of a forest's fit also adds up all nodes of a level, so small
    tables get few tasks and larger ones get larger tasks before they get more.
    """
    tasks = max(1, min(-(-n // TASK_ROWS[0]), 64), -(-n // TASK_ROWS[1]))
    return df.repartition(tasks, key).sortWithinPartitions(key)


# Estimators ------------------------------------------------------------------

def _subset_strategy(n_features: int) -> str:
    return str(max(1, int(math.sqrt(n_features))))


#: Tree training settings that change speed, not the fitted model: a larger
#: per-executor budget lets each pass over the data split more nodes, and rows
#: that keep their node of every tree need not walk down all trees again on each
#: level. These nodes stay in the cache and are not written to checkpoints.
TREE_SPEED = {"maxMemoryInMB": 1024, "cacheNodeIds": True, "checkpointInterval": -1}


def churn_candidates(n_train: int, n_features: int = 3, seed: int = DEFAULTS.seed) -> dict:
    """Logistic regression, a depth-5 tree and a 200-tree forest, in comparison order."""
    return {
        "logistic_regression": LogisticRegression(maxIter=1000, regParam=1.0 / max(n_train, 1),
                                                  elasticNetParam=0.0, standardization=False),
        "decision_tree": DecisionTreeClassifier(maxDepth=5, maxBins=1024, impurity="gini", seed=seed,
                                                **TREE_SPEED),
        "random_forest": RandomForestClassifier(numTrees=200, maxDepth=8, maxBins=256, seed=seed,
                                                featureSubsetStrategy=_subset_strategy(n_features),
                                                **TREE_SPEED),
    }


def repeat_candidates(n_train: int, n_features: int = 8, seed: int = DEFAULTS.seed) -> dict:
    """Logistic regression, a tree of depth 5 with 50 rows per leaf, a 300-tree forest with 30."""
    return {
        "logistic_regression": LogisticRegression(maxIter=1000, regParam=1.0 / max(n_train, 1),
                                                  elasticNetParam=0.0, standardization=False),
        "decision_tree": DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=50, maxBins=256,
                                                seed=seed, **TREE_SPEED),
        "random_forest": RandomForestClassifier(numTrees=300, maxDepth=8, minInstancesPerNode=30,
                                                maxBins=256, seed=seed,
                                                featureSubsetStrategy=_subset_strategy(n_features),
                                                **TREE_SPEED),
    }


def spend_forecaster(train: DataFrame, features: Sequence[str], label: str, out: str,
                     seed: int = DEFAULTS.seed) -> PipelineModel:
    """A forest that forecasts an amount, scaled so that its forecasts for ``train`` add up to what was spent.

    Leaves hold at least 20 persons, since single large spenders would rule smaller ones.
    """
    forest = RandomForestRegressor(numTrees=100, maxDepth=6, minInstancesPerNode=20, maxBins=256, seed=seed, **TREE_SPEED)
    fitted = numeric_pipeline(features, forest, label).fit(train)
    spent, forecast = fitted.transform(train).agg(F.sum(label), F.sum("prediction")).first()
    factor = spent / forecast if forecast else 1.0
    scaled = SQLTransformer(statement=f"SELECT *, greatest(prediction * {factor!r}D, 0D) AS {out} FROM __THIS__")
    return PipelineModel(stages=[*fitted.stages, scaled])


def numeric_pipeline(features: Sequence[str], estimator, label: str) -> Pipeline:
    """Assemble numeric columns into a vector and fit ``estimator`` on ``label``."""
    estimator = estimator.copy()
    estimator.setLabelCol(label).setFeaturesCol("features")
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), estimator])


def fit_candidates(train: DataFrame, features: Sequence[str], label: str,
                   candidates: Mapping[str, object], parallel: bool = True) -> dict[str, PipelineModel]:
    """Fit each candidate on the same (persisted) training rows; results keep candidate order.

    The fits are independent Spark jobs, so by default they are submitted
    together from a thread pool and share the cluster instead of queueing.
    """
    names = list(candidates)

    def fit(name: str) -> PipelineModel:
        return numeric_pipeline(features, candidates[name], label).fit(train)

    if not parallel or len(names) < 2:
        return {name: fit(name) for name in names}
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        fitted = list(pool.map(fit, names))
    return dict(zip(names, fitted))


# Retention feature encoding --------------------------------------------------

def _numeric_fill_statement() -> str:
    """SQL of the fill stage: each numeric input as a double, a missing order value or item count as 0."""
    parts = []
    for c in RETENTION_NUMERIC:
        expr = f"CAST({c} AS DOUBLE)"
        if c in ("order_value", "n_items"):
            expr = f"COALESCE({expr}, 0.0)"
        parts.append(f"{expr} AS {c}__num")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def retention_encoder(features_90: DataFrame) -> PipelineModel:
    """Fit the encoding: numeric inputs, then one 0/1 column per payment type and category.

    The first stage casts the numeric inputs and fills a missing order value
    or item count with 0, so the fitted pipeline (and any model saved after
    it) applies to the feature table as written. Levels are sorted by code
    point and all of them are kept: the indexer reserves one extra index for
    unseen levels and ``dropLast`` removes exactly that slot, so an unseen
    level encodes as all zeros.
    """
    stages = [
        SQLTransformer(statement=_numeric_fill_statement()),
        StringIndexer(inputCols=RETENTION_CATEGORICAL, outputCols=[f"{c}__idx" for c in RETENTION_CATEGORICAL],
                      stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}__idx" for c in RETENTION_CATEGORICAL],
                      outputCols=[f"{c}__vec" for c in RETENTION_CATEGORICAL],
                      dropLast=True),
        VectorAssembler(inputCols=[f"{c}__num" for c in RETENTION_NUMERIC]
                        + [f"{c}__vec" for c in RETENTION_CATEGORICAL],
                        outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(features_90)


def encoded_feature_names(encoder: PipelineModel) -> list[str]:
    """Names of the encoded positions: numeric columns, then ``column_level`` indicators."""
    indexer = next(s for s in encoder.stages if hasattr(s, "labelsArray"))
    names = list(RETENTION_NUMERIC)
    for col, labels in zip(RETENTION_CATEGORICAL, indexer.labelsArray):
        names += [f"{col}_{v}" for v in labels]
    return names


_ENCODING_COLUMNS = ([f"{c}__num" for c in RETENTION_NUMERIC] + [f"{c}__idx" for c in RETENTION_CATEGORICAL]
                     + [f"{c}__vec" for c in RETENTION_CATEGORICAL])


def encode_retention(features_90: DataFrame, encoder: PipelineModel) -> DataFrame:
    """Apply the fitted encoding, adding the ``features`` vector column."""
    return encoder.transform(features_90).drop(*_ENCODING_COLUMNS)


def retention_model_matrix(features_90: DataFrame, label: str = "repeat_within_90") -> DataFrame:
    """One numeric array per person with the names of its positions and the label."""
    encoder = retention_encoder(features_90)
    names = encoded_feature_names(encoder)
    encoded = encoder.transform(features_90)
    width = encoded.schema["features"].metadata.get("ml_attr", {}).get("num_attrs")
    if width is not None and width != len(names):
        raise AssertionError(f"encoded width {width} does not match {len(names)} names")
    return encoded.select(
        "customer_unique_id",
        vector_to_array("features").alias("features"),
        F.array(*[F.lit(n) for n in names]).alias("feature_names"),
        F.col(label).cast("int").alias("label"),
    )


def balanced_weights(train: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Weight each row by ``n_train / (2 * rows of its class)``."""
    counts = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    n = sum(counts.values())
    w = F.lit(0.0)
    for c, k in counts.items():
        w = F.when(F.col(label) == F.lit(c), F.lit(n / (2.0 * k))).otherwise(w)
    return train.withColumn(out, w)


def retention_forest(n_features: int, seed: int = DEFAULTS.seed) -> RandomForestClassifier:
    """300 trees of depth 8 on weighted rows."""
    return RandomForestClassifier(numTrees=300, maxDepth=8, maxBins=256, seed=seed,
                                  featureSubsetStrategy=_subset_strategy(n_features),
                                  weightCol="weight", labelCol="label", featuresCol="features",
                                  **TREE_SPEED)


# Scoring and importances ---------------------------------------------------

def positive_probability(df: DataFrame, out: str, probability_col: str = "probability") -> DataFrame:
    """Add the class-1 probability as a double."""
    return df.withColumn(out, vector_to_array(F.col(probability_col)).getItem(1))


def score(df: DataFrame, model: PipelineModel, prob_col: str, flag_col: str | None = None,
          threshold: float = DEFAULTS.probability_threshold) -> DataFrame:
    """Add the model's class-1 probability and, optionally, a flag for ``>= threshold``."""
    scored = positive_probability(model.transform(df), prob_col)
    if flag_col:
        scored = scored.withColumn(flag_col, (F.col(prob_col) >= F.lit(threshold)).cast("int"))
    return scored


def feature_importance(model: PipelineModel, names: Sequence[str]) -> list[tuple[str, float]]:
    """Tree impurity importances or absolute coefficients, largest first, then by name."""
    est = model.stages[-1]
    if hasattr(est, "featureImportances"):
        values = est.featureImportances.toArray().tolist()
    elif hasattr(est, "coefficients"):
        values = [abs(v) for v in est.coefficients.toArray().tolist()]
    else:
        raise TypeError(f"{type(est).__name__} has no feature importances")
    return sorted(zip(names, values), key=lambda kv: (-kv[1], kv[0]))
