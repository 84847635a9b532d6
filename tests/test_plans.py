"""Physical plans: no Python in the hot path, no cartesian products, filters
and column pruning reaching the scan, and the top-k kept per task."""

from __future__ import annotations

import pytest

from uwledger.operators.segments import rollup_segments
from uwledger.plans import ledger_jobs, pipeline, report_jobs
from uwledger.sources import read_ledger


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: pipeline.facts(s, d),
        lambda s, d: report_jobs.portfolio(s, d),
        lambda s, d: report_jobs.production_by_branch(s, d),
        lambda s, d: ledger_jobs.calendar_exposure_by_class(s, d),
    ],
)
def test_no_python_or_cartesian(spark, tiny, build):
    p = plan(build(spark, tiny))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


def test_rollup_reads_the_ledger_once(spark, tiny):
    assert plan(rollup_segments(read_ledger(spark, tiny))).count("FileScan") == 1


def test_scan_prunes_columns(spark, tiny):
    p = plan(ledger_jobs.snapshot_dates(spark, tiny))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<as_of_date:date,loaded_at:timestamp_ntz>" in scan


def test_snapshot_filter_reaches_scan(spark, tiny):
    p = plan(ledger_jobs.snapshot_movement_by_class(spark, tiny))
    scans = [line for line in p.splitlines() if "FileScan parquet" in line and "ledger_entries" in line]
    assert scans and all("as_of_date" in line.split("PushedFilters")[1] for line in scans)


def test_top_k_limited_before_shuffle(spark, tiny):
    df = ledger_jobs.top_claim_policies(spark, tiny)
    df.collect()
    assert "WindowGroupLimit" in plan(df)
