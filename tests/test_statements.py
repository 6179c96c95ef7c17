"""Every job with a SQL statement agrees with DuckDB running it over the same tables."""

import os

import pytest
from compare import diff_rows, duckdb_rows

from ledgerlens import jobs
from ledgerlens.plans.sql_statements import STATEMENTS

ROOTS = ["sf0.001", "odd"]


@pytest.mark.parametrize("root_name", ROOTS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_dir, name, root_name):
    root = f"{data_dir}/{root_name}"
    if not os.path.exists(f"{root}/agg_files.parquet"):
        root = f"{os.path.dirname(data_dir.rstrip('/'))}/{root_name}"
    if not os.path.exists(f"{root}/agg_files.parquet"):
        pytest.skip(f"no {root_name} tables")
    cols, expected = duckdb_rows(root, STATEMENTS[name])
    df = getattr(jobs, name)(spark, root)
    assert df.columns == cols
    problem = diff_rows([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
