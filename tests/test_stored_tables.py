"""Jobs read only the tables they need, and a rerun replaces what it stored."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from uwledger.plans import ledger_jobs, report_jobs
from uwledger.sources import read_ledger, snapshots_of
from uwledger.sources.tables import table_path
from uwledger.workspace import table_folder

LEDGER = ("ledger_entries",)


@pytest.mark.parametrize(
    "job, tables",
    [
        (ledger_jobs.segment_rollup, LEDGER),
        (ledger_jobs.segment_scope_counts, LEDGER),
        (ledger_jobs.policy_segments_build, LEDGER),
        (ledger_jobs.earned_days, (*LEDGER, "policy_date_fixes")),
        (ledger_jobs.override_ratio_match, (*LEDGER, "prior_study")),
        (report_jobs.net_written_premium, (*LEDGER, "prior_study")),
        (report_jobs.earned_premium, (*LEDGER, "prior_study", "policy_date_fixes")),
        (report_jobs.production_by_class, (*LEDGER, "policy_date_fixes", "xol_terms")),
        (report_jobs.claim_control_totals, (*LEDGER, "policy_date_fixes", "xol_terms")),
    ],
)
def test_job_reads_only_its_tables(spark, tiny, tmp_path, job, tables):
    for name in tables:
        spark.read.parquet(table_path(tiny, name)).write.parquet(table_path(str(tmp_path), name))
    assert job(spark, str(tmp_path)).count() > 0


def test_written_premium_has_one_row_per_segment(spark, tiny):
    segments = ledger_jobs.segment_scope_counts(spark, tiny).agg(F.sum("in_scope"), F.sum("in_scope_premium")).first()
    rows = report_jobs.net_written_premium(spark, tiny).agg(F.count("*"), F.sum("premium")).first()
    assert tuple(rows) == tuple(segments)


STORING = [
    ledger_jobs.ledger_snapshot_load,
    ledger_jobs.ledger_line_quarantine,
    ledger_jobs.policy_segments_build,
    ledger_jobs.segment_snapshot_merge,
    report_jobs.policy_facts_build,
    report_jobs.portfolio_summary_build,
]


@pytest.mark.parametrize("job", STORING)
def test_rerun_on_a_changed_ledger_leaves_no_old_row(spark, tiny, tmp_path, job):
    """First the ledger as it is; then one snapshot with a few valid lines and one
    with lines that no segment in scope has; then an empty ledger."""
    tables = str(tmp_path / "changing")
    for name in ("prior_study", "policy_date_fixes", "xol_terms"):
        spark.read.parquet(table_path(tiny, name)).write.parquet(table_path(tables, name))
    ledger = read_ledger(spark, tiny)
    first, second = snapshots_of(ledger)
    valid = ledger.where("our_premium > 0 and eff_date <= exp_date and eff_date <= as_of_date").limit(50)
    tiny_premium = F.lit(0.001).cast("decimal(20,4)")
    changed = valid.withColumn("as_of_date", F.lit(second)).unionByName(
        valid.withColumn("as_of_date", F.lit(first)).withColumn("our_premium", tiny_premium)
    )
    job(spark, tiny_copy(spark, ledger, tables)).collect()
    again = job(spark, tiny_copy(spark, changed, tables)).collect()
    fresh = str(tmp_path / "fresh")
    for name in ("prior_study", "policy_date_fixes", "xol_terms"):
        spark.read.parquet(table_path(tiny, name)).write.parquet(table_path(fresh, name))
    assert sorted(map(str, again)) == sorted(map(str, job(spark, tiny_copy(spark, changed, fresh)).collect()))
    empty = job(spark, tiny_copy(spark, ledger.limit(0), str(tmp_path / "empty"), tiny))
    assert empty.collect() == []


def tiny_copy(spark, ledger, tables, others=None):
    """Write `ledger`, and the other tables of the folder `others`, to the folder `tables`."""
    ledger.write.mode("overwrite").parquet(table_path(tables, "ledger_entries"))
    for name in ("prior_study", "policy_date_fixes", "xol_terms") if others else ():
        spark.read.parquet(table_path(others, name)).write.parquet(table_path(tables, name))
    return tables


@pytest.mark.parametrize(
    "job, table",
    [
        (ledger_jobs.ledger_snapshot_load, "ledger"),
        (ledger_jobs.segment_snapshot_merge, "segments"),
        (ledger_jobs.ledger_line_quarantine, "valid_ledger"),
    ],
)
def test_rerun_replaces_the_table(spark, tiny, job, table):
    first = sorted(map(str, job(spark, tiny).collect()))
    stored = spark.read.parquet(table_folder(spark, table, tiny)).count()
    assert sorted(map(str, job(spark, tiny).collect())) == first
    assert spark.read.parquet(table_folder(spark, table, tiny)).count() == stored


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_reserve_counts_each_segment_once(spark, request, tables):
    """Policies with several insured names or register listings repeat in the facts, not here."""
    d = request.getfixturevalue(tables)
    reserve = report_jobs.unearned_reserve_by_class(spark, d).agg(F.sum("segments"), F.sum("nwp")).first()
    written = report_jobs.net_written_premium(spark, d).agg(F.count("*"), F.sum("nwp")).first()
    assert reserve[0] == written[0] and reserve[1] == pytest.approx(written[1])
