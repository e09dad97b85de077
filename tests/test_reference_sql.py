"""Every job with reference SQL gives exactly the rows DuckDB gives, on the small tables and on the
odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from compare import diff, duckdb_rows
from jobs import library_jobs
from lakekit.plans import sql as reference_sql

JOBS = library_jobs()
CHECKED = [n for n in reference_sql.names() if n in JOBS]


def test_most_jobs_have_reference_sql():
    assert len(CHECKED) >= 45


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    df = JOBS[name](spark, root)
    cols, expected = duckdb_rows(root, reference_sql.load(name))
    assert df.columns == cols
    problem = diff(df.collect(), expected)
    assert not problem, problem
