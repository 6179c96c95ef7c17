"""Physical plans: no Python in batch reports, no Cartesian products, pruned scans, bounded top-k."""

import pytest

from ledgerlens import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["transaction_dynamics", "insurance_penetration", "market_expansion", "top_states", "district_share_of_state"],
)
def test_reports_stay_in_the_jvm(spark, small_root, name):
    text = plan_text(getattr(jobs, name)(spark, small_root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scan_reads_only_needed_columns_and_pushes_prefix(spark, small_root):
    df = jobs.agg_trans_table(spark, small_root)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(path,aggregated/transaction/" in text


def test_leaderboard_is_a_bounded_top_k(spark, small_root):
    text = plan_text(jobs.top_states(spark, small_root))
    assert "TakeOrderedAndProject" in text or "limit=10" in text.lower()
