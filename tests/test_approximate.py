"""Approximate results stay within their stated error of the exact ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from uwledger.functions import normalize_name
from uwledger.plans import ledger_jobs
from uwledger.sources import read_ledger


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_insured_count_within_five_percent(spark, request, tables):
    d = request.getfixturevalue(tables)
    got = ledger_jobs.approx_insured_count_by_branch(spark, d)
    exact = read_ledger(spark, d).groupBy("as_of_date", "branch").agg(
        F.count_distinct(normalize_name("insured_name")).alias("exact")
    )
    rows = got.join(exact, ["as_of_date", "branch"], "full").collect()
    assert rows
    off = [r for r in rows if abs(r.insured - r.exact) > 0.05 * r.exact]
    assert len(off) <= 0.05 * len(rows)


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_premium_quantiles_rank_error(spark, request, tables):
    d = request.getfixturevalue(tables)
    got = {(r.as_of_date, r.cob): r for r in ledger_jobs.premium_quantiles_by_class(spark, d).collect()}
    values = (
        read_ledger(spark, d)
        .where(F.col("our_premium") > 0)
        .select("as_of_date", "cob", F.col("our_premium").cast("double").alias("p"))
        .toPandas()
    )
    for (snap, cob), g in values.groupby(["as_of_date", "cob"]):
        xs = sorted(g.p)
        n = len(xs)
        r = got[(snap, cob)]
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (cob, q)
