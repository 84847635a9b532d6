"""Every job with a SQL statement of its result matches that statement, on
the small tables and on the tables with nulls, copies and repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck_result
from uwledger.plans import ledger_jobs, report_jobs
from uwledger.plans.sql_statements import sql_statements

SQL = sql_statements()


def job(name):
    return getattr(ledger_jobs, name, None) or getattr(report_jobs, name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_matches_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    got = job(name)(spark, tables_dir).toPandas()
    want = duck_result(tables_dir, SQL[name])
    assert_same_rows(got, want)
