"""Approximate statistics stay within their stated error bounds."""

import os

import numpy as np
import pytest

import oracle
from orderlens.plans import queries as q



@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.01")


def test_percentiles_within_rank_error(spark, data):
    spend = np.array(sorted(float(r.Monetary) for r in q.rfm_segments(spark, data).collect()))
    n = len(spend)
    rows = q.approx_monetary_percentiles(spark, data).orderBy("percentile").collect()
    assert len(rows) == 11
    values = [r.value for r in rows]
    assert values == sorted(values)
    for r in rows:
        assert r.value in set(spend)
        below = np.sum(spend < r.value)
        at_or_below = np.sum(spend <= r.value)
        assert below <= (r.percentile + 0.001) * n and at_or_below >= (r.percentile - 0.001) * n


def test_monthly_active_persons_exact_when_small(spark, data):
    con = oracle.duckdb_views(data)
    exact = dict(con.execute(
        "SELECT strftime(o.order_purchase_timestamp, '%Y-%m'), COUNT(DISTINCT c.customer_unique_id) "
        "FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1").fetchall())
    got = {r.month: r.active_persons for r in q.approx_monthly_active_persons(spark, data).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n <= 1000:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_approx_segments_follow_rules_and_stay_close(spark, data):
    exact = {r.customer_unique_id: r for r in q.rfm_segments(spark, data).collect()}
    approx = q.approx_rfm_segments(spark, data).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.customer_unique_id]
        assert abs(r.R_Score - e.R_Score) <= 1 and abs(r.M_Score - e.M_Score) <= 1
        assert r.F_Score == e.F_Score
        assert r.RFM_Score == f"{r.R_Score}{r.F_Score}{r.M_Score}"
    changed = sum(1 for r in approx if (r.R_Score, r.M_Score) != (exact[r.customer_unique_id].R_Score,
                                                                   exact[r.customer_unique_id].M_Score))
    assert changed <= 0.01 * len(approx)


def test_scatter_sample_is_exact_size_and_reproducible(spark, data):
    a = q.rfm_scatter_sample(spark, data, n=500)
    b = q.rfm_scatter_sample(spark, data, n=500)
    rows = a.collect()
    assert len(rows) == 500 and len({r.customer_unique_id for r in rows}) == 500
    assert sorted(rows) == sorted(b.collect())
    assert q.rfm_scatter_sample(spark, data).count() == q.rfm_segments(spark, data).count()
