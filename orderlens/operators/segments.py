"""RFM scoring, named segments and the churn label.

Recency and spend are scored by exact quintile edges, so equal values share
a score. Frequency is scored by its global rank among persons ordered by
(frequency, person id): most persons have one order, so scoring by value
would put nearly everyone in one bin. Among one-order persons the score
therefore depends only on id order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULTS
from orderlens.functions import churn_rule, rfm_code, segment_rule
from orderlens.functions.dates import floored_days
from orderlens.operators import features as fe
from orderlens.operators.quantiles import exact_quantiles
from orderlens.operators.ranking import global_rank, quantile_score, rank_quantile_score

QUINTILE_EDGES = (0.2, 0.4, 0.6, 0.8)
RFM_COLUMNS = ["customer_unique_id", "Recency", "Frequency", "Monetary", "R_Score", "F_Score",
               "M_Score", "RFM_Score", "Customer_Segment"]


def rfm_base(customer_features: DataFrame) -> DataFrame:
    """Person id with recency, order count and spend renamed for scoring."""
    return customer_features.select(
        "customer_unique_id",
        F.col("recency_days").alias("Recency"),
        F.col("total_orders").alias("Frequency"),
        F.col("total_spent").alias("Monetary"),
    )


def rfm_segments(customer_features: DataFrame, **bucket_kwargs) -> DataFrame:
    """Score every person 1-5 on recency, frequency and spend and name a segment.

    ``R_Score`` runs from 5 (most recent) to 1; ``M_Score`` from 1 to 5. The
    input should be materialised (written or checkpointed) since the edges
    and the rank each read it.
    """
    base = rfm_base(customer_features)
    counts: dict[str, int] = {}
    edges = exact_quantiles(base, ["Recency", "Monetary"], QUINTILE_EDGES, counts=counts,
                            **bucket_kwargs)
    # Spend is filled with 0 and never null, so its count is the person count.
    return _score(base, edges, n=counts["Monetary"], **bucket_kwargs)


def approx_rfm(customer_features: DataFrame, rank_error: float = 0.001, **bucket_kwargs) -> DataFrame:
    """RFM segments with recency and spend edges from one-pass approximate percentiles.

    Each edge is within ``rank_error * n`` ranks of the exact one, so only
    persons whose value lies between the two can change score, by one. The
    frequency rank stays exact, which is within any rank tolerance.
    """
    from orderlens.operators.quantiles import approx_quantiles

    base = rfm_base(customer_features)
    edges = {c: approx_quantiles(base, c, QUINTILE_EDGES, rank_error) for c in ("Recency", "Monetary")}
    return _score(base, edges, **bucket_kwargs)


def _score(base: DataFrame, edges: dict, n: int | None = None, **bucket_kwargs) -> DataFrame:
    n = base.count() if n is None else n
    ranked = global_rank(base, ["Frequency", "customer_unique_id"], out="_f_rank", n=n,
                         **bucket_kwargs)
    scored = ranked.withColumns({
        "R_Score": quantile_score("Recency", edges["Recency"], reverse=True).cast("int"),
        "F_Score": rank_quantile_score("_f_rank", n).cast("int"),
        "M_Score": quantile_score("Monetary", edges["Monetary"]).cast("int"),
    })
    return scored.withColumns({
        "RFM_Score": rfm_code("R_Score", "F_Score", "M_Score"),
        "Customer_Segment": segment_rule("R_Score", "F_Score"),
    }).select(*RFM_COLUMNS)


def add_churn_label(rfm: DataFrame, days: int = DEFAULTS.churn_days,
                    max_orders: int = DEFAULTS.churn_max_orders) -> DataFrame:
    """Add ``Churn``: 1 when ``Recency > days`` and ``Frequency <= max_orders``."""
    return rfm.withColumn("Churn", churn_rule("Recency", "Frequency", days, max_orders))


def observation_date(orders: DataFrame, days: int) -> Column:
    """The time that lies ``days`` before the latest purchase, as a literal."""
    cut = orders.agg((F.max("order_purchase_timestamp") - F.expr(f"INTERVAL {int(days)} DAYS")).alias("t")).first()["t"]
    return F.lit(cut).cast("timestamp_ntz")


def churn_forecast_base(orders: DataFrame, customers: DataFrame, items: DataFrame, days: int = 90) -> DataFrame:
    """Recency, frequency and spend at a past date, and whether the person stayed away afterwards.

    The date lies ``days`` before the latest purchase. Later orders decide
    ``Churn`` alone: 1 for persons without any.
    """
    at = observation_date(orders, days)
    known = fe.customer_features(orders.where(F.col("order_purchase_timestamp") <= at), customers, items)
    back = orders.where(F.col("order_purchase_timestamp") > at).join(fe.person_of_record(customers), "customer_id").select(
        "customer_unique_id", F.lit(True).alias("back")).distinct()
    return known.join(back, "customer_unique_id", "left").select(
        "customer_unique_id", floored_days("last_purchase_date", at).alias("Recency"), F.col("total_orders").alias("Frequency"),
        F.col("total_spent").alias("Monetary"), F.col("back").isNull().cast("int").alias("Churn"))
