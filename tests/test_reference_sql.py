"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import duckdb
import pytest

from compare import PROJECT_TABLES, assert_same_rows, rows_of
from jobs import job
from quarry.plans.oracle import oracle_queries, register_tables

QUERIES = oracle_queries()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    register_tables(con, data_dir, PROJECT_TABLES)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, data_dir, duck, name):
    expected = duck.execute(QUERIES[name]).fetchdf()
    actual = job(name)(spark, data_dir).toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(rows_of(actual), rows_of(expected))


def test_every_reference_has_a_job():
    for name in QUERIES:
        assert callable(job(name))
