"""Business reports over the segment table, churn scores and the repeat cohort.

Inputs are the RFM segment table (optionally scored with
``Churn_Probability`` and ``Predicted_Churn``) and the 90-day first-order
feature table (optionally scored with ``Repeat_Probability``). Outputs are
small grouped tables; each is one partial aggregate over the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULTS
from orderlens.functions import (
    DELIVERY_EDGES, DELIVERY_LABELS, equal_width_bin_right, fixed_bins, month_bucket,
    round_half_even, state_label,
)
from orderlens.operators.stats import percent

MONEY = "decimal(18,2)"


def _mean(c: str) -> F.Column:
    """Exact-sum mean as a double, so results do not depend on the order of addition."""
    return F.sum(F.col(c)).cast("double") / F.count(F.col(c))


# Selection -----------------------------------------------------------------

def state_filter(persons: DataFrame, customers: DataFrame, state: str = "All") -> DataFrame:
    """Persons with any customer record in ``state`` (exact match); ``All`` keeps everyone."""
    if state == "All":
        return persons
    in_state = (customers.where(F.col("customer_state") == F.lit(state))
                .select("customer_unique_id"))
    return persons.join(in_state, on="customer_unique_id", how="left_semi")


def segment_filter(rfm: DataFrame, customers: DataFrame,
                   segments: Sequence[str] | None = DEFAULTS.segments,
                   state: str = "All") -> DataFrame:
    """Persons in the chosen segments and, unless ``All``, with a record in the state.

    An empty segment list selects nobody.
    """
    segs = list(segments) if segments is not None else list(DEFAULTS.segments)
    chosen = rfm.where(F.col("Customer_Segment").isin(segs)) if segs else rfm.limit(0)
    return state_filter(chosen, customers, state)


def customer_home_state(customers: DataFrame) -> DataFrame:
    """Each person's state from their record with the smallest ``customer_id``."""
    return (customers.where(F.col("customer_unique_id").isNotNull())
            .groupBy("customer_unique_id")
            .agg(F.min_by("customer_state", F.col("customer_id")).alias("customer_state")))


def cohort_orders(orders_features: DataFrame, persons: DataFrame) -> DataFrame:
    """Orders placed by the selected persons."""
    return orders_features.join(persons.select("customer_unique_id"),
                                on="customer_unique_id", how="left_semi")


# Segment and KPI summaries -------------------------------------------------

def segment_summary(rfm: DataFrame, digits: int = 2, with_means: bool = True) -> DataFrame:
    """Persons, revenue, mean R/F/M and shares of persons and revenue per segment.

    Sorted by revenue descending, then segment name.
    """
    aggs = [F.count(F.lit(1)).alias("Customer_Count"),
            F.sum("Monetary").cast(MONEY).alias("Total_Revenue")]
    if with_means:
        aggs += [_mean("Recency").alias("Avg_Recency"), _mean("Frequency").alias("Avg_Frequency"),
                 _mean("Monetary").alias("Avg_Monetary")]
    per = rfm.groupBy("Customer_Segment").agg(*aggs)
    totals = per.agg(F.sum("Customer_Count").alias("_persons"),
                     F.sum("Total_Revenue").alias("_revenue"))
    out = per.crossJoin(totals).withColumns({
        "Pct_of_Customers": percent(F.col("Customer_Count"), F.col("_persons"), digits),
        "Pct_of_Revenue": percent(F.col("Total_Revenue"), F.col("_revenue"), digits),
    }).drop("_persons", "_revenue")
    return out.orderBy(F.desc("Total_Revenue"), F.asc("Customer_Segment"))


def segment_summary_filtered(rfm: DataFrame, customers: DataFrame,
                             segments: Sequence[str] | None = DEFAULTS.segments,
                             state: str = "All") -> DataFrame:
    """Counts, revenue and one-decimal shares per segment for a dashboard selection."""
    chosen = segment_filter(rfm, customers, segments, state)
    return segment_summary(chosen, digits=1, with_means=False)


def kpi_summary(scored: DataFrame, customer_features: DataFrame) -> DataFrame:
    """Persons, revenue, average order value, churn rate and high-risk count in one row.

    The average order value is the mean of per-person averages over the
    whole person table, whatever selection ``scored`` holds.
    """
    base = scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("Monetary"), F.lit(0)).cast(MONEY).alias("revenue"),
        (F.lit(100.0) * F.avg(F.col("Churn").cast("double"))).alias("churn_rate"),
        F.count_if(F.col("Predicted_Churn") == 1).alias("high_risk"),
    )
    aov = customer_features.agg(F.avg("average_order_value").alias("avg_order_value"))
    return base.crossJoin(aov).select("customers", "revenue", "avg_order_value", "churn_rate",
                                      "high_risk")


def churn_by_segment(scored: DataFrame) -> DataFrame:
    """Flagged persons, total and risk rate (percent, 1 decimal) per segment, riskiest first."""
    per = scored.groupBy("Customer_Segment").agg(
        F.count_if(F.col("Predicted_Churn") == 1).alias("High_Risk"),
        F.count(F.lit(1)).alias("Total"))
    return (per.withColumn("Risk_Rate", percent(F.col("High_Risk"), F.col("Total"), 1))
            .orderBy(F.desc("Risk_Rate"), F.asc("Customer_Segment")))


def churn_by_recency(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Percent flagged per right-closed equal-width recency band; empty bands are absent.

    The lowest edge sits 0.1% of the range below the minimum so that the
    minimum falls in band 1.
    """
    rng = scored.agg(F.min("Recency").cast("double").alias("_lo"),
                     F.max("Recency").cast("double").alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    r = hi - lo
    binned = scored.crossJoin(rng).withColumn("bin", equal_width_bin_right("Recency", lo, hi, bins))
    per = binned.groupBy("bin", "_lo", "_hi").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("Predicted_Churn") == 1).alias("_flagged"))
    k = F.col("bin").cast("double")

    def edge(kk: F.Column) -> F.Column:
        return lo + kk * r / F.lit(float(bins))

    bin_lo = F.when(r == 0, lo).when(F.col("bin") == 1, lo - F.lit(0.001) * r).otherwise(edge(k - 1))
    bin_hi = F.when(r == 0, hi).otherwise(edge(k))
    return per.select(F.col("bin").cast("int").alias("bin"), bin_lo.alias("bin_lo"),
                      bin_hi.alias("bin_hi"), F.col("persons").cast("bigint").alias("persons"),
                      percent(F.col("_flagged"), F.col("persons")).alias("pct_flagged")).orderBy("bin")


def state_summary(scored: DataFrame, customers: DataFrame,
                  names: Mapping[str, str] | None = None) -> DataFrame:
    """Persons, revenue and percent flagged per home state, with a display label.

    Persons without a home state are left out; sorted by revenue
    descending, then state code.
    """
    home = customer_home_state(customers)
    per = (scored.join(home, on="customer_unique_id", how="inner")
           .where(F.col("customer_state").isNotNull())
           .groupBy("customer_state").agg(
               F.count(F.lit(1)).alias("Customers"),
               F.sum("Monetary").cast(MONEY).alias("Revenue"),
               F.count_if(F.col("Predicted_Churn") == 1).alias("_flagged")))
    return (per.select("customer_state", state_label("customer_state", names).alias("State"),
                       "Customers", "Revenue",
                       percent(F.col("_flagged"), F.col("Customers"), 1).alias("Avg_Churn_Risk"))
            .orderBy(F.desc("Revenue"), F.asc("customer_state")))


def top_states(summary: DataFrame, k: int = 15, measure: str = "Revenue") -> DataFrame:
    """The ``k`` states with the highest ``measure``, ties by state code."""
    return summary.orderBy(F.desc(measure), F.asc("customer_state")).limit(k)


# Churn watchlists ------------------------------------------------------------

def high_risk_customers(scored: DataFrame, threshold: float = DEFAULTS.probability_threshold) -> DataFrame:
    """Everyone with churn probability at or above ``threshold``, most likely first.

    The prediction is that of ``threshold``, whatever the table was scored with.
    """
    return (scored.where(F.col("Churn_Probability") >= F.lit(threshold))
            .withColumn("Predicted_Churn", F.lit(1))
            .orderBy(F.desc("Churn_Probability"), F.asc("customer_unique_id")))


def watchlist(scored: DataFrame, min_spend: float = 0, k: int | None = 200,
              threshold: float = DEFAULTS.probability_threshold) -> DataFrame:
    """Flagged persons spending at least ``min_spend``, by spend then probability.

    ``k`` limits the view; pass ``None`` for the full list used by exports.
    """
    flagged = scored.where((F.col("Churn_Probability") >= F.lit(threshold))
                           & (F.col("Monetary") >= F.lit(min_spend)))
    ordered = flagged.orderBy(F.desc("Monetary"), F.desc("Churn_Probability"),
                              F.asc("customer_unique_id"))
    return ordered.limit(k) if k is not None else ordered


def watchlist_kpis(scored: DataFrame, threshold: float = DEFAULTS.probability_threshold) -> DataFrame:
    """Watchlist size, revenue at risk, mean probability and flagged share of all persons."""
    flagged = F.col("Churn_Probability") >= F.lit(threshold)
    return scored.agg(
        F.count_if(flagged).alias("watchlist_size"),
        F.coalesce(F.sum(F.when(flagged, F.col("Monetary"))), F.lit(0)).cast(MONEY).alias("revenue_at_risk"),
        F.avg(F.when(flagged, F.col("Churn_Probability"))).alias("avg_probability"),
        percent(F.count_if(flagged), F.count(F.lit(1))).alias("flagged_share"),
    )


# Repeat-purchase reports ---------------------------------------------------

def retention_kpis(cohort: DataFrame, label: str = "repeat_within_90",
                   score: str = "Repeat_Probability") -> DataFrame:
    """Cohort size, actual repeat rate and mean predicted probability, in percent."""
    return cohort.agg(
        F.count(F.lit(1)).alias("eligible"),
        (F.lit(100.0) * _mean(label)).alias("repeat_rate"),
        (F.lit(100.0) * F.avg(score)).alias("avg_probability"),
    )


def _repeat_rate_by(cohort: DataFrame, key: F.Column, name: str, label: str) -> DataFrame:
    return (cohort.groupBy(key.alias(name))
            .agg(F.count(F.lit(1)).alias("persons"),
                 (F.lit(100.0) * _mean(label)).alias("repeat_rate")))


def repeat_by_category(cohort: DataFrame, label: str = "repeat_within_90") -> DataFrame:
    """Repeat rate per collapsed first-order category, highest first."""
    return (_repeat_rate_by(cohort, F.col("category"), "category", label)
            .orderBy(F.desc("repeat_rate"), F.asc("category")))


def repeat_by_review(cohort: DataFrame, label: str = "repeat_within_90") -> DataFrame:
    """Repeat rate per review score rounded half to even to whole stars."""
    stars = round_half_even("review_score", 0).cast("int")
    return _repeat_rate_by(cohort, stars, "review_stars", label).orderBy("review_stars")


def repeat_by_delivery(cohort: DataFrame, label: str = "repeat_within_90",
                       last_edge: float = 200) -> DataFrame:
    """Repeat rate per right-closed delivery band; days outside ``(0, last_edge]`` are dropped."""
    edges = (*DELIVERY_EDGES[:-1], last_edge)
    band = fixed_bins("delivery_days", edges, DELIVERY_LABELS)
    order = F.array_position(F.array(*[F.lit(x) for x in DELIVERY_LABELS]), F.col("delivery_band"))
    return (_repeat_rate_by(cohort.where(band.isNotNull()), band, "delivery_band", label)
            .orderBy(order))


def repeat_by_month(cohort: DataFrame, label: str = "repeat_within_90") -> DataFrame:
    """Repeat rate per calendar month of the first purchase, pooled over years."""
    return _repeat_rate_by(cohort, F.col("purchase_month"), "purchase_month", label).orderBy("purchase_month")


def top_prospects(cohort: DataFrame, k: int = 100, score: str = "Repeat_Probability") -> DataFrame:
    """The ``k`` persons most likely to buy again, ties by person id."""
    return cohort.orderBy(F.desc(score), F.asc("customer_unique_id")).limit(k)


# Revenue over time -----------------------------------------------------------

def monthly_revenue(orders_features: DataFrame) -> DataFrame:
    """Revenue and order count per ``yyyy-MM`` month; item-less orders add 0."""
    return (orders_features.groupBy(month_bucket("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("order_value"), F.lit(0)).cast(MONEY).alias("revenue"))
            .orderBy("month"))


# Several reports in one pass ---------------------------------------------------

def _exploded(df: DataFrame, items: Mapping[str, F.Column]) -> DataFrame:
    """One row per report that a row counts in; rows without an item are left out of that report."""
    entries = F.array(*[F.struct(F.lit(name).alias("report"), item.cast("string").alias("item")) for name, item in items.items()])
    return df.withColumn("_entry", F.explode(entries)).where("_entry.item is not null").withColumns(
        {"report": F.col("_entry.report"), "item": F.col("_entry.item")})


def churn_reports(chosen: DataFrame, customers: DataFrame, bins: int = 10) -> DataFrame:
    """Persons, revenue, churned and flagged persons overall and by segment, home state and recency band.

    The recency bands are those of ``churn_by_recency`` over ``chosen``.
    """
    ends = chosen.agg(F.min("Recency").cast("double").alias("_lo"), F.max("Recency").cast("double").alias("_hi"))
    wide = chosen.join(customer_home_state(customers), "customer_unique_id", "left").crossJoin(ends)
    per = _exploded(wide, {
        "all": F.lit("all"), "segment": F.col("Customer_Segment"), "state": F.col("customer_state"),
        "recency": equal_width_bin_right("Recency", F.col("_lo"), F.col("_hi"), bins).cast("int")}).groupBy("report", "item").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("Monetary").cast(MONEY).alias("revenue"),
        F.count_if(F.col("Churn") == 1).alias("churned"), F.count_if(F.col("Predicted_Churn") == 1).alias("high_risk"))
    rate = percent(F.col("high_risk"), F.col("customers"))
    return per.withColumn("risk_rate", F.when(F.col("report") == "recency", rate).otherwise(
        percent(F.col("high_risk"), F.col("customers"), 1)))


def retention_reports(cohort: DataFrame, label: str = "repeat_within_90", score: str = "Repeat_Probability",
                      last_edge: float = 200) -> DataFrame:
    """Actual repeat rate beside the mean predicted one, overall and by trait of the first order."""
    return _exploded(cohort, {
        "all": F.lit("all"), "category": F.col("category"), "review": round_half_even("review_score", 0).cast("int"),
        "delivery": fixed_bins("delivery_days", (*DELIVERY_EDGES[:-1], last_edge), DELIVERY_LABELS),
        "month": F.col("purchase_month")}).groupBy("report", "item").agg(
        F.count(F.lit(1)).alias("persons"), (F.lit(100.0) * _mean(label)).alias("repeat_rate"),
        (F.lit(100.0) * F.avg(score)).alias("avg_probability"))
