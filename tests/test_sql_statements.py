"""Each job with a SQL statement of its result returns the same rows on DuckDB."""

import pytest

from termsift import jobs
from termsift.plans import sql_statement, sql_statement_names

from conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql

NAMES = [n for n in sql_statement_names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_statement(spark, sf001, name):
    got = rows_of_spark(getattr(jobs, name)(spark, sf001))
    want = rows_of_sql(duck(sf001), sql_statement(name))
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd, name):
    """The small tables with nulls, repeated rows and repeated keys."""
    if name not in NAMES:
        pytest.skip("no SQL statement")
    got = rows_of_spark(getattr(jobs, name)(spark, odd))
    want = rows_of_sql(duck(odd), sql_statement(name))
    assert_same_rows(got, want)
