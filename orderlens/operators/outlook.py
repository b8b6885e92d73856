"""What persons do after a past date: their later spend, and their answer to a campaign.

Inputs of a forecast and targets of a campaign come from orders up to the
date. Later orders only measure the outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULTS
from orderlens.functions import churn_rule
from orderlens.functions.dates import floored_days
from orderlens.operators import features as fe
from orderlens.operators.retention import person_orders
from orderlens.operators.segments import observation_date, rfm_segments
from orderlens.session import materialize

MONEY = "decimal(18,2)"

#: What a spend forecast knows about a person.
VALUE_FEATURES = ["Recency", "Frequency", "Monetary", "days_known", "recent_orders", "recent_spend"]


def value_forecast_base(orders: DataFrame, customers: DataFrame, items: DataFrame, days: int = 180) -> DataFrame:
    """What was known of each person at a past date, and what they spent in the ``days`` since.

    Recent orders are those of the last ``days`` before the date. Persons
    without an order up to the date have no row.
    """
    at = observation_date(orders, days)
    placed = F.col("order_purchase_timestamp")
    known = placed <= at
    recent = known & (placed > at - F.expr(f"INTERVAL {int(days)} DAYS"))

    def spend(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("order_value"))), F.lit(0)).cast(MONEY)

    return person_orders(orders, customers).join(fe.order_value(items), "order_id", "left").groupBy("customer_unique_id").agg(
        floored_days(F.max(F.when(known, placed)), at).alias("Recency"), F.count_if(known).alias("Frequency"),
        spend(known).alias("Monetary"), floored_days(F.min(placed), at).alias("days_known"),
        F.count_if(recent).alias("recent_orders"), spend(recent).alias("recent_spend"),
        spend(~known).alias("Future_Spend")).where("Frequency > 0")


def campaign_targets(orders: DataFrame, customers: DataFrame, items: DataFrame, window: int = 90) -> DataFrame:
    """RFM segments, as of ``window`` days before the latest purchase, of persons at high risk of churn then."""
    at = observation_date(orders, window)
    known = fe.customer_features(orders.where(F.col("order_purchase_timestamp") <= at), customers, items)
    dated = materialize(known.withColumn("recency_days", floored_days("last_purchase_date", at)))
    return rfm_segments(dated).where(churn_rule("Recency", "Frequency", DEFAULTS.churn_days, DEFAULTS.churn_max_orders) == 1)


def campaign_lift(campaign: DataFrame, orders: DataFrame, customers: DataFrame, items: DataFrame, window: int = 90) -> DataFrame:
    """How many more persons bought after being contacted than in a control group, per segment and in all.

    ``campaign`` has ``customer_unique_id``, ``Customer_Segment`` and
    ``contacted`` (boolean), one row per person. ``lift`` is in percentage
    points; ``z_score`` compares the two shares of buyers by their pooled
    standard error.
    """
    after = orders.where(F.col("order_purchase_timestamp") > observation_date(orders, window))
    bought = person_orders(after, customers).join(fe.order_value(items), "order_id", "left").groupBy("customer_unique_id").agg(
        F.sum("order_value").alias("revenue"), F.lit(True).alias("back"))
    answers = campaign.join(bought, "customer_unique_id", "left")
    groups = {"contacted": F.col("contacted"), "control": ~F.col("contacted")}
    sums = {}
    for name, member in groups.items():
        sums |= {name: F.count_if(member), f"{name}_buyers": F.count_if(member & F.col("back")),
                 f"{name}_revenue": F.coalesce(F.sum(F.when(member, F.col("revenue"))), F.lit(0)).cast(MONEY)}
    by_segment = materialize(answers.groupBy(F.col("Customer_Segment").alias("segment")).agg(*[c.alias(n) for n, c in sums.items()]))
    total = by_segment.agg(F.lit("all").alias("segment"), *[
        F.coalesce(F.sum(n), F.lit(0)).cast(by_segment.schema[n].dataType).alias(n) for n in sums])
    a, b = F.try_divide("contacted_buyers", "contacted"), F.try_divide("control_buyers", "control")
    pooled = (F.col("contacted_buyers") + F.col("control_buyers")) / (F.col("contacted") + F.col("control"))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("contacted") + 1 / F.col("control")))
    both = (F.col("contacted") > 0) & (F.col("control") > 0)
    return by_segment.unionByName(total).select(
        "segment", *sums, (100 * (a - b)).alias("lift"), F.when(both, F.try_divide(a - b, error)).alias("z_score")).orderBy(
        F.col("segment") == "all", "segment")
