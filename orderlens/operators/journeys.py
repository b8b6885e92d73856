"""How persons come back: cohorts, second purchases, next categories and changes of segment.

Orders are reduced per person and month, quarter or category before persons
are compared over time, so a person with very many orders weighs no more than
the periods they were active in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.labels import segment_rule
from orderlens.functions.dates import floored_days, month_bucket
from orderlens.operators import features as fe
from orderlens.operators.ranking import global_rank, quantile_score, rank_quantile_score
from orderlens.operators.retention import first_two_orders, person_orders
from orderlens.operators.segments import QUINTILE_EDGES
from orderlens.session import materialize

MONEY = "decimal(18,2)"


def _period(ts: str, months: int) -> Column:
    """Number of a timestamp's period of ``months`` calendar months."""
    return F.floor((F.year(ts) * 12 + F.month(ts) - 1) / months).cast("int")


def _valued_orders(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    return person_orders(orders, customers).join(fe.order_value(items), "order_id", "left")


def cohort_retention(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Persons, orders and revenue of each month's new customers in every month that follows.

    A cohort holds the persons whose first purchase fell in that calendar
    month. It has a row for each month up to the latest purchase, also where
    nobody bought.
    """
    monthly = _valued_orders(orders, customers, items).groupBy(
        "customer_unique_id", _period("order_purchase_timestamp", 1).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("revenue"),
        F.min(month_bucket("order_purchase_timestamp")).alias("name"))
    person = Window.partitionBy("customer_unique_id")
    active = materialize(monthly.withColumns({"first": F.min("month").over(person), "cohort": F.min("name").over(person)})
                         .groupBy("cohort", "first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    last = fe.reference_date(orders).select(_period("reference_date", 1).alias("last"))
    grid = active.where("months_since = 0").crossJoin(last).select(
        "cohort", F.col("active").alias("cohort_size"), F.explode(F.sequence(F.lit(0), F.col("last") - F.col("first"))).alias("months_since"))
    zero = F.lit(0)
    return grid.join(active.drop("first"), ["cohort", "months_since"], "left").select(
        "cohort", "months_since", "cohort_size", F.coalesce("active", zero).cast("long").alias("active"),
        F.coalesce("orders", zero).cast("long").alias("orders"), F.coalesce("revenue", zero).cast(MONEY).alias("revenue"),
        (F.lit(100.0) * F.coalesce("active", zero) / F.col("cohort_size")).alias("retention_rate")).orderBy("cohort", "months_since")


def _person_categories(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct categories of each person's first order and of all their later ones."""
    bought = items.select("order_id", "product_id").distinct().join(
        products.select("product_id", F.col("product_category_name").alias("category")).where("category is not null"),
        "product_id").select("order_id", "category").distinct()
    first = first_two_orders(orders, customers).select("customer_unique_id", "first_order_id")
    placed = person_orders(orders, customers).select("order_id", "customer_unique_id").join(bought, "order_id").join(
        first, "customer_unique_id")
    return placed.select("customer_unique_id", (F.col("order_id") != F.col("first_order_id")).alias("later"), "category").distinct()


def category_cross_sell(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Which categories buyers return for after a first order in a given category.

    ``lift`` compares the share of followers with that among all persons whose
    first order had a category. Categories are made distinct per person before
    they are paired, so the pairs are bounded by the number of categories.
    """
    known = materialize(_person_categories(orders, customers, items, products))
    first = known.where("not later").select("customer_unique_id", F.col("category").alias("from_category"))
    base = first.select("customer_unique_id").distinct()
    later = known.where("later").join(base, "customer_unique_id", "left_semi").select(
        "customer_unique_id", F.col("category").alias("to_category"))
    buyers = first.groupBy("from_category").agg(F.count(F.lit(1)).alias("buyers"))
    returned = later.groupBy("to_category").agg(F.count(F.lit(1)).alias("returned"))
    pairs = first.join(later, "customer_unique_id").groupBy("from_category", "to_category").agg(
        F.count(F.lit(1)).alias("followers"))
    rate = F.col("followers") / F.col("buyers")
    return pairs.join(buyers, "from_category").join(returned, "to_category").crossJoin(
        base.agg(F.count(F.lit(1)).alias("persons"))).select(
        "from_category", "to_category", "buyers", "followers", (F.lit(100.0) * rate).alias("follow_rate"),
        (rate / (F.col("returned") / F.col("persons"))).alias("lift")).orderBy("from_category", "to_category")


def second_purchase_curve(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Share of each first-order category's buyers who have returned by each day.

    Recent buyers count for as long as they were observed, so the share is not
    pulled down by those who had little time to return (a Kaplan-Meier curve).
    """
    pairs = first_two_orders(orders, customers).crossJoin(fe.reference_date(orders))
    ids = pairs.select(F.col("first_order_id").alias("order_id"))
    category = fe.order_modal_category(items.join(ids, "order_id", "left_semi"), products)
    timed = pairs.withColumnRenamed("first_order_id", "order_id").join(category, "order_id", "left").select(
        F.coalesce("category", F.lit("unknown")).alias("category"), F.col("second_order_date").isNotNull().alias("back"),
        floored_days("first_order_date", F.coalesce("second_order_date", "reference_date")).alias("day"))
    daily = timed.groupBy("category", "day").agg(F.count(F.lit(1)).alias("persons"), F.count_if("back").alias("returned"))
    by_day = Window.partitionBy("category").orderBy("day")
    counted = daily.withColumn("at_risk", F.sum("persons").over(by_day.rowsBetween(0, Window.unboundedFollowing))).where("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_day)
    return counted.select("category", "day", "at_risk", "returned", (F.lit(100.0) * (1 - stayed)).alias("returned_share")).orderBy(
        "category", "day")


def segments_by_quarter(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """RFM segment of every known person at the start of each calendar quarter.

    A snapshot sees only orders placed before it. All snapshots are scored
    together: quintile edges from counts per value, ranks in range buckets.
    """
    quarterly = _valued_orders(orders, customers, items).groupBy(
        "customer_unique_id", _period("order_purchase_timestamp", 3).alias("quarter")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("spent"), F.max("order_purchase_timestamp").alias("last"))
    so_far = Window.partitionBy("customer_unique_id").orderBy("quarter")
    state = quarterly.select(
        "customer_unique_id", "quarter", F.lead("quarter").over(so_far).alias("next"), F.max("last").over(so_far).alias("last"),
        F.sum("orders").over(so_far).alias("Frequency"), F.coalesce(F.sum("spent").over(so_far), F.lit(0)).cast(MONEY).alias("Monetary"))
    # One row per quarter with orders; later snapshots without new orders keep the same latest purchase.
    placed = orders.groupBy(_period("order_purchase_timestamp", 3).alias("quarter")).agg(F.max("order_purchase_timestamp").alias("latest"))
    ends = placed.agg(F.min("quarter").alias("a"), F.max("quarter").alias("b")).where("b > a")
    snapshots = ends.select(F.explode(F.expr("sequence(a + 1, b)")).alias("snapshot")).join(
        placed, F.col("quarter") < F.col("snapshot")).groupBy("snapshot").agg(F.max("latest").alias("reference_date"))
    last_snapshot = placed.agg(F.max("quarter").alias("end"))
    known = state.crossJoin(last_snapshot).where("quarter < end").withColumn(
        "snapshot", F.explode(F.expr("sequence(quarter + 1, coalesce(next, end))")))
    base = materialize(known.join(F.broadcast(snapshots), "snapshot").select(
        "customer_unique_id", "snapshot", floored_days("last", "reference_date").alias("Recency"), "Frequency", "Monetary"))

    probs = F.array(*[F.lit(p) for p in QUINTILE_EDGES])
    edges = base.groupBy("snapshot", F.col("Recency").cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n")).groupBy(
        "snapshot").agg(F.percentile("value", probs, F.col("n")).alias("edges"), F.sum("n").alias("persons"))
    ranked = global_rank(base, ["Frequency", "customer_unique_id"], ["snapshot"], out="_f_rank")
    scored = ranked.join(F.broadcast(edges), "snapshot").withColumns({
        "R_Score": quantile_score("Recency", [F.col("edges")[i] for i in range(4)], reverse=True).cast("int"),
        "F_Score": rank_quantile_score("_f_rank", F.col("persons")).cast("int")})
    start = F.make_date(F.floor(F.col("snapshot") / 4).cast("int"), F.col("snapshot") % 4 * 3 + 1, F.lit(1))
    return scored.select("customer_unique_id", start.alias("snapshot_date"), segment_rule("R_Score", "F_Score").alias("segment"))


def rfm_segment_transitions(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """How many persons moved from one RFM segment to another between quarters; ``New`` had not ordered before."""
    before = F.lag("segment", 1, "New").over(Window.partitionBy("customer_unique_id").orderBy("snapshot_date"))
    return segments_by_quarter(orders, customers, items).select(
        "snapshot_date", before.alias("from_segment"), F.col("segment").alias("to_segment")).groupBy(
        "snapshot_date", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers")).orderBy(
        "snapshot_date", "from_segment", "to_segment")
