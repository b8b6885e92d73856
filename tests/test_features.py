"""A hand-made set of orders with known facts, segments and labels."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.operators import features as fe
from orderlens.operators import retention as rt
from orderlens.operators import segments as sg

T = dt.datetime.fromisoformat

# Made-up orders: (order, record, purchased, delivered, estimated)
ORDERS = [
    ("o1", "c1", "2020-01-01 00:00:00", "2020-01-09 18:00:00", "2020-01-10"),
    ("o2", "c2", "2020-03-31 23:00:00", "2020-04-01 01:00:00", "2020-04-10"),
    ("o3", "c3", "2020-01-01 00:00:00", "2020-01-10 06:00:00", "2020-01-10"),
    ("o4", "c4", "2020-04-01 00:00:00", None, "2020-04-20"),
    ("o5", "c5", "2020-07-04 00:00:00", "2020-07-09 00:00:00", "2020-07-20"),
    ("o6", "c6", "2020-07-03 00:00:00", None, "2020-07-20"),
    ("o7", "c7", "2020-10-02 00:00:00", "2020-11-05 00:00:00", "2020-10-20"),
    ("o8", "c8", "2020-10-02 00:00:01", "2020-10-08 00:00:01", "2020-10-20"),
    ("o9", "c9", "2020-12-21 00:00:00", None, "2021-01-10"),
    ("oX", "cX", "2020-12-31 00:00:00", None, "2021-01-20"),
]
PERSONS = {"c1": "A", "c2": "A", "c9": "A", "c3": "B", "c4": "B", "c5": "C", "c6": "D", "c7": "E", "c8": "F"}
ITEMS = [("o1", "10", "1"), ("o1", "20", "2"), ("o2", "30", "3"), ("o3", "40", "4"), ("o4", "10", "1"),
         ("o5", "20", "2"), ("o7", "70", "7"), ("o8", "80", "8"), ("o9", "90", "9"), ("oX", "100", "10")]


@pytest.fixture(scope="module")
def tables(spark):
    orders = spark.createDataFrame(
        [(o, c, "delivered", T(p), None, None, T(d) if d else None, T(e)) for o, c, p, d, e in ORDERS],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    customers = spark.createDataFrame([(c, p, "SP") for c, p in PERSONS.items()],
                                      "customer_id string, customer_unique_id string, customer_state string")
    items = spark.createDataFrame([(o, Decimal(p), Decimal(f)) for o, p, f in ITEMS],
                                  "order_id string, price decimal(18,2), freight_value decimal(18,2)")
    return orders, customers, items


def test_order_facts(tables):
    orders, customers, items = tables
    got = {r.order_id: r for r in fe.orders_features(orders, customers, items).collect()}
    expect = {"o1": (8, -1, False, 33), "o2": (0, -9, False, 33), "o3": (9, 0, True, 44),
              "o4": (None, None, False, 11), "o6": (None, None, False, None), "o7": (34, 16, True, 77),
              "o8": (6, -12, False, 88)}
    for oid, (days, diff, late, value) in expect.items():
        r = got[oid]
        assert (r.delivery_days, r.delivery_difference_days, r.late_delivery) == (days, diff, late)
        assert r.order_value == (Decimal(value) if value is not None else None)
    assert got["oX"].customer_unique_id is None


def test_person_features_and_segments(tables):
    orders, customers, items = tables
    rfm = {r.customer_unique_id: r for r in sg.rfm_segments(fe.customer_features(orders, customers, items)).collect()}
    expect = {"A": (10, 3, 165, "555", "Champions"), "B": (274, 2, 55, "142", "At Risk"),
              "C": (180, 1, 22, "311", "Need Attention"), "D": (181, 1, 0, "211", "Lost Customers"),
              "E": (90, 1, 77, "423", "Potential Loyalists"), "F": (89, 1, 88, "534", "Potential Loyalists")}
    assert set(rfm) == set(expect)
    for uid, (rec, freq, money, code, seg) in expect.items():
        r = rfm[uid]
        assert (r.Recency, r.Frequency, r.Monetary, r.RFM_Score, r.Customer_Segment) == \
            (rec, freq, Decimal(money), code, seg)
    churn = {r.customer_unique_id: r.Churn for r in sg.add_churn_label(sg.rfm_base(
        fe.customer_features(orders, customers, items))).collect()}
    assert churn == {"A": 0, "B": 1, "C": 0, "D": 1, "E": 0, "F": 0}


def test_repeat_labels_and_censoring(tables):
    orders, customers, _ = tables
    l90 = {r.customer_unique_id: r.repeat_within_90 for r in
           rt.repeat_purchase_label(orders, customers, 90).collect()}
    assert l90 == {"A": 1, "B": 0, "C": 0, "D": 0, "E": 0}
    l180 = {r.customer_unique_id: r.repeat_within_180 for r in
            rt.repeat_purchase_label(orders, customers, 180).collect()}
    assert l180 == {"A": 1, "B": 1, "C": 0, "D": 0}


def test_order_sequence(tables):
    orders, customers, _ = tables
    seq = {r.order_id: r.order_rank for r in rt.order_sequence(orders, customers, rows_per_bucket=3).collect()}
    assert (seq["o1"], seq["o2"], seq["o9"], seq["o3"], seq["o4"]) == (1, 2, 3, 1, 2)
    assert "oX" not in seq


def test_per_order_reductions(spark):
    reviews = spark.createDataFrame(
        [("r1", "o1", 3, T("2020-01-01 00:00:00")), ("r2", "o1", 2, T("2020-01-02 00:00:00"))],
        "review_id string, order_id string, review_score int, review_creation_date timestamp_ntz")
    assert fe.order_mean_review(reviews).first().review_score == 2.5
    assert fe.order_first_review(reviews).first().first_review_score == 3
    payments = spark.createDataFrame([("o1", 1, None, 3), ("o1", 2, "voucher", 5)],
                                     "order_id string, payment_sequential int, payment_type string, payment_installments int")
    first = fe.order_first_payment(payments).first()
    assert (first.payment_type, first.payment_installments) == ("voucher", 3)
    assert fe.order_max_installments(payments).first().max_installments == 5
    items = spark.createDataFrame([("o1", "p1"), ("o1", "p2"), ("o1", "p3"), ("o1", "p4"), ("o2", "p3")],
                                  "order_id string, product_id string")
    products = spark.createDataFrame([("p1", "b"), ("p2", "a"), ("p3", None), ("p4", None)],
                                     "product_id string, product_category_name string")
    modes = {r.order_id: r.category for r in fe.order_modal_category(items, products).collect()}
    assert modes == {"o1": "a", "o2": "unknown"}


def test_collapse_and_median_impute(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 3.0), ("c", 4.0), (None, None)],
                               "category string, x double")
    out = rt.median_impute(rt.collapse_categories(df, "category", 2), ["x"]).collect()
    assert [r.category for r in out] == ["a", "a", "b", "other", "other"]
    assert out[-1].x == 2.5
