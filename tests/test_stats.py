"""Exploratory statistics against NumPy and pandas on generated input."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as hs

from orderlens.operators import stats as st


@settings(max_examples=25, deadline=None)
@given(hs.lists(hs.integers(min_value=-500, max_value=500), min_size=1, max_size=60),
       hs.sampled_from([1, 3, 7, 50]))
def test_histogram_matches_numpy(spark, ints, bins):
    values = [v / 4.0 for v in ints]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = st.histogram(df, "x", bins).orderBy("bin").toPandas()
    if min(values) == max(values):
        assert got["count"].tolist() == [len(values)] and got.bin.tolist() == [1]
        return
    counts, _ = np.histogram(np.array(values), bins=bins, range=(min(values), max(values)))
    assert got["count"].tolist() == counts.tolist()
    assert got.bin.tolist() == list(range(1, bins + 1))


def test_describe_matches_pandas(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"a": rng.normal(size=501), "b": rng.integers(0, 9, 501).astype(float)})
    pdf.loc[::7, "a"] = np.nan
    rows = [tuple(None if pd.isna(v) else float(v) for v in r) for r in pdf.itertuples(index=False)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = st.describe(df, ["a", "b"], rows_per_bucket=50).toPandas().set_index("column_name")
    ref = pdf.describe()
    for c in ("a", "b"):
        assert got.loc[c, "count"] == ref.loc["count", c]
        for ours, theirs in (("mean", "mean"), ("std", "std"), ("min", "min"), ("q25", "25%"),
                             ("q50", "50%"), ("q75", "75%"), ("max", "max")):
            assert abs(got.loc[c, ours] - ref.loc[theirs, c]) < 1e-9


def test_correlation_is_null_for_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 7.0)], "a double, b double, c double")
    got = {(r.column_a, r.column_b): r.correlation for r in st.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "b")] is None and got[("b", "b")] is None
    assert abs(got[("a", "a")] - 1.0) < 1e-12
    assert abs(got[("a", "c")] - np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1]) < 1e-12
    assert got[("a", "c")] == got[("c", "a")]


def test_value_counts_share_and_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("c",), ("a",)], "s string")
    rows = st.value_counts(df, "s").collect()
    assert [(r.s, r["count"]) for r in rows] == [("a", 2), ("b", 2), ("c", 1)]
    assert [r.percentage for r in rows] == [40.0, 40.0, 20.0]


def test_bounded_sample_is_exact(spark):
    df = spark.range(0, 1000).selectExpr("cast(id as string) as k")
    assert st.bounded_sample(df, "k", 37).count() == 37
    assert st.bounded_sample(df, "k", 5000).count() == 1000


def test_box_stats_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    r = st.box_stats(spark.createDataFrame([(v,) for v in vals], "v double"), "v").first()
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert r.lower_whisker == 1.0 and r.upper_whisker == 4.0 and r.high_outliers == 1 and r.low_outliers == 0
