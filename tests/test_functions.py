"""Column expressions: floored day counts, bins, rounding and labels."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from orderlens.functions import (
    equal_width_bin_right, fixed_bins, floored_days, late_flag, round_half_even, rfm_code,
    segment_rule, weekday_monday0,
)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_floored_days_and_lateness(spark):
    # Made-up purchase, delivery and estimate times with their expected day counts.
    rows = [
        (ts("2020-01-01 00:00"), ts("2020-01-09 18:00"), ts("2020-01-10 00:00"), 8, -1, False),
        (ts("2020-03-31 23:00"), ts("2020-04-01 01:00"), ts("2020-04-10 00:00"), 0, -9, False),
        (ts("2020-01-01 00:00"), ts("2020-01-10 06:00"), ts("2020-01-10 00:00"), 9, 0, True),
        (ts("2020-04-01 00:00"), None, ts("2020-04-20 00:00"), None, None, False),
        (ts("2020-10-02 00:00:01"), ts("2020-10-08 00:00:01"), ts("2020-10-20 00:00"), 6, -12, False),
    ]
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz, e timestamp_ntz, days long, diff long, late boolean")
    got = df.select(floored_days("p", "d").alias("a"), floored_days("e", "d").alias("b"),
                    late_flag("d", "e").alias("c"), "days", "diff", "late").collect()
    for r in got:
        assert (r.a, r.b, r.c) == (r.days, r.diff, r.late)


def test_fixed_bins_are_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (6.0,), (200.0,), (201.0,)], "x double")
    got = [r.b for r in df.select(fixed_bins("x").alias("b")).collect()]
    assert got == [None, "0-5", "6-10", "30+", None]


def test_equal_width_right_closed_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 5, 10, 10]], "x double")
    rng = df.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    got = [r.b for r in df.crossJoin(rng).select(
        equal_width_bin_right("x", F.col("lo"), F.col("hi"), 10).alias("b")).collect()]
    assert got == [1, 1, 5, 10, 10]
    flat = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rng = flat.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    assert {r.b for r in flat.crossJoin(rng).select(
        equal_width_bin_right("x", F.col("lo"), F.col("hi"), 10).alias("b")).collect()} == {1}


@settings(max_examples=30, deadline=None)
@given(hs.lists(hs.integers(min_value=-10**6, max_value=10**6), min_size=1, max_size=20))
def test_round_half_even_matches_numpy(spark, values):
    xs = [v / 1000.0 for v in values]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.y for r in df.select(round_half_even("x", 2).alias("y")).collect()]
    assert got == [float(v) for v in np.round(np.array(xs), 2)]


def test_weekday_starts_monday(spark):
    df = spark.createDataFrame([(ts("2020-01-06 10:00"),), (ts("2020-01-12 23:00"),)], "t timestamp_ntz")
    assert [r.w for r in df.select(weekday_monday0("t").alias("w")).collect()] == [0, 6]


@pytest.mark.parametrize("r,f,segment", [
    (5, 5, "Champions"), (4, 4, "Loyal Customers"), (5, 4, "Loyal Customers"), (4, 1, "Potential Loyalists"),
    (3, 5, "Need Attention"), (2, 3, "At Risk"), (1, 5, "At Risk"), (2, 2, "Lost Customers"),
])
def test_segment_rule(spark, r, f, segment):
    row = spark.createDataFrame([(r, f, 3)], "r int, f int, m int").select(
        segment_rule("r", "f").alias("s"), rfm_code("r", "f", "m").alias("c")).first()
    assert row.s == segment and row.c == f"{r}{f}3"


def test_state_label_uses_lookup_then_code(spark):
    from orderlens.functions import state_label

    df = spark.createDataFrame([("SP",), ("XX",), (None,)], "c string")
    got = [r.s for r in df.select(state_label("c", {"SP": "Sao Paulo"}).alias("s")).collect()]
    assert got == ["Sao Paulo (SP)", "XX", None]
    plain = [r.s for r in df.select(state_label("c", {"SP": "Sao Paulo"}, with_code=False).alias("s")).collect()]
    assert plain == ["Sao Paulo", "XX", None]
    assert [r.c for r in df.select(state_label("c").alias("c")).collect()] == ["SP", "XX", None]


def test_left_closed_bins_put_edges_in_the_upper_bin(spark):
    from orderlens.functions import equal_width_bin_left

    df = spark.createDataFrame([(0.0,), (0.1,), (0.2,), (0.3,), (1.0,)], "x double")
    lo, hi = F.lit(0.0), F.lit(1.0)
    got = [r.b for r in df.select(equal_width_bin_left("x", lo, hi, 10).alias("b")).collect()]
    edges = [0.0 + i * (1.0 / 10) for i in range(11)]
    expected = [max(i for i in range(1, 11) if v >= edges[i - 1]) for v in [0.0, 0.1, 0.2, 0.3, 1.0]]
    assert got == expected
