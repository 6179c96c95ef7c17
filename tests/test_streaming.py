"""Streaming and incremental jobs: arrival order, batch sizes and restarts do not change results."""

import datetime as dt
import json
import random

import pytest
from compare import diff_rows
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.sources.landed import read_table, tree_prefix
from ledgerlens.streaming import deliveries


def _split_deliveries(spark, root, table, folder, parts, seed):
    """Write the delivery log as ``parts`` Parquet files in a shuffled order (later files land later)."""
    rows = read_table(spark, root, table).withColumn("_part", (F.rand(seed) * parts).cast("int"))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    for i, p in enumerate(order):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/landed/batch_{i:03d}")
    return f"{folder}/landed/batch_*"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_totals_survive_restarts_and_order(spark, small_root, scratch, monkeypatch):
    monkeypatch.setattr(deliveries, "MERGE_EVERY", 2)
    source = _split_deliveries(spark, small_root, "agg_files", scratch, 5, seed=7)
    prefix = tree_prefix("aggregated", "transaction", "avalora")
    for _ in range(2):
        out = deliveries.run_state_period_totals(
            spark, source, prefix, f"{scratch}/state", max_files_per_trigger=1, base_path=f"{scratch}/landed"
        )
    expected = (
        jobs.agg_trans_table(spark, small_root)
        .groupBy("state", "year", "quarter")
        .agg(F.sum("transaction_count"), F.sum("transaction_amount"))
    )
    assert diff_rows(_rows(out), _rows(expected)) is None


def _deliver(spark, root, day, *files):
    """Add deliveries to the state transaction log of ``root``; figures are made up for the test."""
    rows = [(f"aggregated/transaction/country/avalora/state/{state}/2023/1.json", dt.datetime(2024, 1, day), text) for state, text in files]
    spark.createDataFrame(rows, deliveries.LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/agg_files.parquet")


def _document(count):
    return json.dumps({"data": {"transactionData": [{"name": "a", "paymentInstruments": [{"count": count, "amount": 1.5}]}]}})


@pytest.mark.parametrize("job", [jobs.upsert_agg_trans_incremental, jobs.stream_state_period_totals])
def test_jobs_resume_and_mend_malformed_versions(spark, scratch, job):
    counts = lambda: sorted((r[0], r["transactions" if "transactions" in r else "transaction_count"]) for r in job(spark, scratch).collect())
    _deliver(spark, scratch, 2, ("x", _document(1)), ("y", _document(5)))
    assert counts() == [("x", 1), ("y", 5)]
    _deliver(spark, scratch, 3, ("x", "{broken"))
    with pytest.raises(Exception, match="invalid_json"):
        counts()
    _deliver(spark, scratch, 4, ("x", _document(2)))
    _deliver(spark, scratch, 1, ("y", _document(9)))
    assert counts() == [("x", 2), ("y", 5)]
    assert counts() == [("x", 2), ("y", 5)]


def test_alerts_once_per_bad_delivery(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    source = _split_deliveries(spark, root, "agg_files", scratch, 3, seed=1)
    prefix = tree_prefix("aggregated", "user", "avalora")
    for _ in range(2):
        alerts = deliveries.run_bad_file_alerts(
            spark, {prefix: source}, f"{scratch}/alerts", max_files_per_trigger=1, base_path=f"{scratch}/landed"
        )
    got = _rows(alerts)
    assert len(got) == len({(p, m) for p, m, _ in got}) == spark.read.parquet(f"{scratch}/alerts/alerts").count()
    assert got and {r for _, _, r in got} <= {"empty", "blank", "invalid_json"}
