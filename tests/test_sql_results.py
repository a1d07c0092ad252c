"""Each job against its SQL statement, run by DuckDB on the same tables."""

import os

import pytest

from ticketbook import jobs, jobs_sql

from .compare import differences, duck, rows_of_duck, rows_of_spark

TABLE_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request, data_dir):
    base = os.path.join(data_dir, request.param)
    return base, duck(base)


@pytest.mark.parametrize("name", sorted(jobs_sql.RESULT_SQL))
def test_job_matches_sql(spark, tables, name):
    base, con = tables
    got = rows_of_spark(getattr(jobs, name)(spark, base))
    want = rows_of_duck(con, jobs_sql.RESULT_SQL[name])
    only_spark, only_sql = differences(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)
