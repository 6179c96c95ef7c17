"""Edge cases of document reading, ranks, series, interchange files and quality checks; all inputs are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.documents import as_type, node, parse_document
from ledgerlens.operators.series import previous_row
from ledgerlens.operators.stats import global_ranks
from ledgerlens.plans import quality, reports
from ledgerlens.sources.landed import current_versions, read_table, state_tree_files

TREE = "aggregated/transaction/country/avalora"


def test_documents_with_repeated_keys_and_closing_text(spark, small_root):
    read_table(spark, small_root, "region_names")  # sets how repeated keys are read
    rows = spark.createDataFrame([('{"a":1,"a":2}',), ('{"a":1},0] x',), ('{"a":3}',), ('{"a":1} {"a":2}',)], "c STRING")
    found = rows.select(as_type(node(parse_document(F.col("c")), "$.a"), "int").alias("a")).collect()
    assert [r.a for r in found] == [2, None, 3, None]


def test_document_too_large_for_the_parser_fails(spark):
    rows = spark.range(1).select(F.concat(F.lit('{"a":"'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}')).alias("c"))
    with pytest.raises(Exception, match="too large"):
        rows.select(parse_document(F.col("c")).isNull().alias("n")).collect()


def test_global_ranks_find_every_rank_once(spark):
    n = 1_000_000
    rows = spark.range(n).select(F.lit("g").alias("g"), F.xxhash64("id").alias("v"), F.repeat(F.lit("y"), 9).alias("extra"))
    ranked = global_ranks(rows, "g", ["v"])
    got = ranked.agg(F.count("*"), F.count_distinct("_rank"), F.min("_rank"), F.max("_rank")).first()
    assert tuple(got) == (n, n, 0, n - 1)


def test_previous_row_crosses_quarters(spark):
    rows = [("b", "s1", 2020, 1, 1), ("b", "s2", 2020, 1, 2), ("b", "s1", 2020, 3, 3), ("c", "s9", 2020, 3, 4)]
    df = spark.createDataFrame(rows, "brand STRING, state STRING, year INT, quarter INT, v INT")
    got = {(r.brand, r.v): r.prev for r in previous_row(df, ["brand"], "v", ["state"]).collect()}
    assert got == {("b", 1): None, ("b", 2): 1, ("b", 3): 2, ("c", 4): None}


def test_brand_growth_bars_stack_signs_apart(spark):
    df = spark.createDataFrame([("b", "s", 5.0), ("b", "s", -2.0), ("b", "s", None), ("b", "t", None)], "brand STRING, state STRING, growth_percentage DOUBLE")
    got = {r.state: tuple(r)[2:] for r in reports.brand_growth_bars(df).collect()}
    assert got == {"s": (5.0, -2.0, 3.0), "t": (0.0, 0.0, 0.0)}


def test_distinct_districts_of_small_states(spark):
    df = spark.range(2000).selectExpr("concat('s', id) AS state", "id % 17 + 3 AS k").selectExpr("state", "explode(sequence(1, k)) AS d", "k")
    rows = df.selectExpr("state", "concat(state, d) AS transaction_type", "2020 AS year", "1 AS quarter", "k")
    true = {r.state: r.k for r in rows.select("state", "k").distinct().collect()}
    assert all(abs(r.distinct_districts_estimate / true[r.state] - 1) <= 0.05 for r in reports.approx_distinct_districts(rows).collect())


def deliveries(spark, rows):
    return spark.createDataFrame([(p, dt.datetime(2021, 1, d), c) for p, d, c in rows], "path STRING, modified_at TIMESTAMP, content STRING")


def test_quality_checks_read_one_country_and_the_right_levels(spark):
    files = deliveries(spark, [
        (f"{TREE}/state/a/2020/1.json", 1, ""), (f"{TREE}/state/a/2020/3.json", 1, ""), ("aggregated/transaction/country/other/state/a/2020/1.json", 1, ""),
        ("aggregated/transaction/hover/country/avalora/state/a/2020/2.json", 1, ""), ("map/user/country/avalora/state/a/2020/2.json", 1, ""),
        ("map/user/hover/country/avalora/state/a/2020/2.json", 1, ""),
    ])
    assert [tuple(r) for r in quality.file_gaps(files, "avalora").collect()] == [("transaction", "a", 2020, 2)]
    lag = quality.delivery_lag_summary(files, "avalora").collect()
    assert sorted((r.family, r.subject, r.quarter, r.files) for r in lag) == [("aggregated", "transaction", 1, 1), ("aggregated", "transaction", 3, 1), ("map", "user", 2, 1)]


def test_restated_totals_skip_versions_in_between(spark):
    text = '{"data":{"transactionData":[{"name":"x","paymentInstruments":[{"type":"TOTAL","count":1,"amount":%d}]}]}}'
    path = f"{TREE}/state/a/2020/1.json"
    files = deliveries(spark, [(path, 1, text % 10), (path, 2, "broken"), (path, 3, text % 15), (path, 3, text % 15)])
    assert [tuple(r) for r in quality.restated_state_totals(files, TREE).collect()] == [("a", 2020, 1, 3, 10.0, 15.0, 50.0)]


def test_period_filter_reaches_the_scan(spark, small_root):
    files = current_versions(state_tree_files(read_table(spark, small_root, "agg_files"), TREE)).where("year = 2023 AND quarter = 2")
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "2023" in plan[plan.rindex("Exchange") :]
