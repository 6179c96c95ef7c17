"""Stored tables, quarantine, history and the reports on growth, engagement and top lists."""

import datetime as dt
import json

import pytest
from compare import diff_rows

from ledgerlens import jobs
from ledgerlens.plans import reports


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_history_ends_with_the_current_rows(spark, small_root):
    history = jobs.agg_trans_history(spark, small_root)
    current = history.where("valid_to IS NULL").drop("valid_from", "valid_to")
    assert diff_rows(_rows(current), _rows(jobs.agg_trans_table(spark, small_root))) is None
    assert history.where("valid_to <= valid_from").isEmpty()


def test_history_skips_replaced_malformed_versions(spark):
    row = [("upi", 1, 2.0)]
    day = lambda d: dt.datetime(2024, 1, d)
    schema = (
        "path STRING, modified_at TIMESTAMP, state STRING, year INT, quarter INT, problem STRING, "
        "rows ARRAY<STRUCT<transaction_type: STRING, transaction_count: BIGINT, transaction_amount: DOUBLE>>"
    )
    versions = [("p", day(1), "x", 2023, 1, None, row), ("p", day(2), "x", 2023, 1, "invalid_json", None), ("p", day(3), "x", 2023, 1, None, row)]
    got = _rows(reports.delivery_history(spark.createDataFrame(versions + versions[:1], schema)))
    assert [r[-2:] for r in got] == [(day(1), day(2)), (day(3), None)]
    with pytest.raises(Exception, match="invalid_json"):
        reports.delivery_history(spark.createDataFrame(versions[:2], schema)).collect()


def test_validation_passes_only_valid_files_on(spark, scratch):
    # figures and faults are made up for the test
    good = json.dumps({"data": {"transactionData": [{"name": "a", "paymentInstruments": [{"count": 3, "amount": 1.5}]}]}})
    path = "aggregated/transaction/country/avalora/state/{}/2023/1.json"
    files = [(path.format("x"), dt.datetime(2024, 1, 1), good), (path.format("y"), dt.datetime(2024, 1, 1), "{broken")]
    schema = "path STRING, modified_at TIMESTAMP, content STRING"
    spark.createDataFrame(files, schema).write.parquet(f"{scratch}/agg_files.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/map_files.parquet")
    got = _rows(jobs.document_validation(spark, scratch).select("state", "valid", "reason"))
    assert got == [("x", True, None), ("y", False, "invalid_json")]


def test_district_engagement_beside_its_state(spark):
    rows = [("x", "a", 10, 20), ("x", "a", 10, None), ("x", "b", 0, 10), ("x", None, 5, 5), ("y", "a", 4, 2)]
    got = _rows(reports.district_engagement(spark.createDataFrame(rows, "state STRING, district STRING, registered_users BIGINT, app_opens BIGINT")))
    assert got == [("x", "a", 20, 20, 1.0, 1.5), ("x", "b", 0, 10, None, 1.5), ("y", "a", 4, 2, 0.5, 0.5)]
