"""Reports on small hand-built tables with worked-out answers."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.labels import format_count, format_crore, title_case
from ledgerlens.plans import reports

TRANS = "state STRING, year INT, quarter INT, transaction_type STRING, transaction_count BIGINT, transaction_amount DOUBLE"


def test_growth_and_trend_labels(spark):
    amounts = [(2020, 1, 100.0), (2020, 2, 105.0), (2020, 3, 210.0), (2020, 4, 199.5), (2021, 2, 0.0), (2021, 3, 50.0), (2021, 4, 75.0)]
    df = spark.createDataFrame([("s", y, q, "Others", 1, a) for y, q, a in amounts], TRANS)
    got = {(r.year, r.quarter): (r.growth_percentage, r.trend_status) for r in reports.transaction_dynamics(df).collect()}
    assert got[(2020, 1)] == (None, "Declining")
    assert got[(2020, 2)][0] == pytest.approx(5.0) and got[(2020, 2)][1] == "Stable"
    assert got[(2020, 3)] == (100.0, "Growing")
    assert got[(2020, 4)][0] == pytest.approx(-5.0) and got[(2020, 4)][1] == "Stable"
    assert got[(2021, 2)] == (-100.0, "Declining")
    assert got[(2021, 3)] == (None, "Declining")
    assert got[(2021, 4)] == (50.0, "Growing")
    m = reports.market_expansion(df).collect()[0]
    assert (m.total_transactions, m.total_transaction_amount, m.avg_growth_rate) == (7, 739.5, 10.0)


def test_engagement_lag_orders(spark):
    schema = "state STRING, year INT, quarter INT, brand STRING, registered_users BIGINT, app_opens BIGINT, total_registered_users BIGINT, total_app_opens BIGINT, user_percentage DOUBLE"
    data = [
        ("s1", 2020, 1, "B", 10, 100, 0, 0, 0.0),
        ("s2", 2020, 1, "B", 20, 400, 0, 0, 0.0),
        ("s1", 2020, 2, "B", 10, 200, 0, 0, 0.0),
        ("s2", 2020, 2, "B", 0, 100, 0, 0, 0.0),
        ("s1", 2020, 2, None, 5, 5, 0, 0, 0.0),
        ("s1", 2020, 2, "unknown", 5, 5, 0, 0, 0.0),
    ]
    df = spark.createDataFrame(data, schema)
    by = {(r.state, r.quarter): (r.engagement_rate, r.prev_app_opens, r.growth_percentage) for r in reports.device_engagement(df).collect()}
    assert by == {
        ("s1", 1): (1000.0, None, None),
        ("s2", 1): (2000.0, 100, 300.0),
        ("s1", 2): (2000.0, 400, -50.0),
        ("s2", 2): (None, 200, -50.0),
    }
    per = {(r.state, r.quarter): (r.prev_app_opens, r.growth_percentage) for r in reports.device_engagement(df, per_state=True).collect()}
    assert per == {("s1", 1): (None, None), ("s2", 1): (None, None), ("s1", 2): (100, 100.0), ("s2", 2): (400, -75.0)}


def test_penetration_fanout(spark):
    ins_schema = "state STRING, year INT, quarter INT, insurance_type STRING, insurance_count BIGINT, insurance_amount DOUBLE"
    ins = spark.createDataFrame(
        [("s1", 2021, 1, "d1", 10, 1.0)] + [("s1", 2021, 1, "d2", c, 1.0) for c in (1, 2, 3, 4)]
        + [("s1", 2021, 1, None, 7, 1.0), ("s2", 2021, 1, "d3", 7, 1.0)],
        ins_schema,
    )
    trans = spark.createDataFrame([("s1", 2021, 1, "a", 100, 1.0), ("s1", 2021, 1, "b", 300, 1.0)], TRANS)
    got = {r.insurance_type: (r.total_policies, r.penetration_rate) for r in reports.insurance_penetration(ins, trans).collect()}
    assert got == {"d1": (10, 5.0), "d2": (10, 1.25)}
    direct = {r.insurance_type: r.penetration_rate for r in reports.insurance_penetration(ins, trans, fanout=False).collect()}
    assert direct == {"d1": 2.5, "d2": 2.5}


def test_mixed_levels_and_labels(spark):
    schema = "location STRING, year INT, quarter INT, category STRING, transaction_count BIGINT, transaction_amount DOUBLE"
    top = spark.createDataFrame(
        [("s1", 2023, 2, "states", 1, 900.0), ("s1", 2023, 2, "districts", 1, 50.0), ("d1", 2023, 2, "districts", 1, 500.0), ("560001", 2023, 2, "pincodes", 1, 100.0)],
        schema,
    )
    board = [(r.rank, r.name, r.total_amount) for r in reports.top_postal_codes(top, 2023, 2).collect()]
    assert board == [(1, "s1", 950.0), (2, "d1", 500.0), (3, "560001", 100.0)]
    only = [(r.rank, r.name) for r in reports.top_postal_codes(top, 2023, 2, level="pincodes").collect()]
    assert only == [(1, "560001")]
    df = spark.createDataFrame(
        [("peer-to-peer payments", 1234567, 1250000.0), ("bills & top-ups", 1, 26750000.0), ("2nd ÉCOLE", 0, 0.125e7)],
        "t STRING, c BIGINT, a DOUBLE",
    )
    out = df.select(title_case(F.col("t")), format_count(F.col("c")), format_crore(F.col("a"))).collect()
    assert [tuple(r) for r in out] == [
        ("Peer-To-Peer Payments", "1,234,567", "0.12 Cr"),
        ("Bills & Top-Ups", "1", "2.67 Cr"),
        ("2Nd École", "0", "0.12 Cr"),
    ]


def test_leaderboard_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [("b", 2023, 2, "x", 1, 5.0), ("a", 2023, 2, "x", 1, 5.0), (None, 2023, 2, "x", 1, 5.0), ("c", 2023, 2, "x", 1, None)],
        TRANS,
    )
    got = [(r.rank, r.name) for r in reports.top_states(df, 2023, 2).collect()]
    assert got == [(1, None), (2, "a"), (3, "b"), (4, "c")]


def test_reports_on_empty_input(spark):
    empty = spark.createDataFrame([], TRANS)
    assert reports.transaction_dynamics(empty).count() == 0
    assert reports.top_states(empty, 2023, 2).count() == 0
