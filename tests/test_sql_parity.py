"""Each deterministic job agrees row for row with its DuckDB statement."""

import pytest

from compare import diff, duckdb_rows
from tidemark import jobs
from tidemark.operators import sql

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sql.available())
def test_job_matches_sql(spark, data_dir, dataset, name):
    source = data_dir / dataset
    if not source.exists():
        pytest.skip(f"{dataset} not present")
    if not hasattr(jobs, name):
        pytest.skip(f"{name} needs a prepared deployment")
    df = getattr(jobs, name)(spark, str(source))
    cols, expected = duckdb_rows(str(source), sql.statement(name))
    assert df.columns == cols
    report = diff([tuple(r) for r in df.collect()], expected)
    assert not report, report
