"""Every query with a DuckDB statement returns the same rows as DuckDB over
the raw tables, on the small tables and on the dirty copy."""

import os

import pytest

from tripcube import jobs
from .compare import duckdb_rows, same_rows
from tripcube.oracle import oracle_queries

STATEMENTS = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb(spark, test_data_root, folder, name):
    data_dir = os.path.join(test_data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables under TEST_DATA_DIR")
    df = getattr(jobs, name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(data_dir, STATEMENTS[name])
    assert df.columns == cols
    ok, why = same_rows(got, expected)
    assert ok, why


def test_every_statement_has_a_job():
    for name in STATEMENTS:
        assert callable(getattr(jobs, name))
