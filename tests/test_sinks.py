"""Stored tables and exports: round trips, snapshot replacement, re-runs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from uwledger.plans import ledger_jobs
from uwledger.sources import read_ledger, snapshots_of, write_snapshots
from uwledger.sources.sinks import OPEN_FILES


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="uwledger-test-")


def test_ledger_load_round_trip_and_rerun(spark, odd):
    table = fresh_dir() + "/ledger"
    ledger = read_ledger(spark, odd)
    first = ledger_jobs.load_ledger_snapshots(ledger, table).collect()
    again = ledger_jobs.load_ledger_snapshots(ledger, table).collect()
    assert sorted(first) == sorted(again)
    stored = spark.read.schema(ledger.schema).parquet(table).select(*ledger.columns)
    assert stored.exceptAll(ledger).count() == 0 and ledger.exceptAll(stored).count() == 0
    assert sum(r.ledger_rows for r in first) == ledger.count()


def test_rewrite_leaves_other_snapshots(spark, tiny):
    table = fresh_dir() + "/ledger"
    ledger = read_ledger(spark, tiny)
    write_snapshots(ledger, table)
    dates = sorted(r[0] for r in ledger.select("as_of_date").distinct().collect())
    one = ledger.where(F.col("as_of_date") == dates[-1]).limit(5)
    write_snapshots(one, table)
    stored = spark.read.parquet(table)
    counts = dict(stored.groupBy("as_of_date").count().collect())
    assert counts[dates[-1]] == 5
    assert counts[dates[0]] == ledger.where(F.col("as_of_date") == dates[0]).count()


def test_segment_merge_is_idempotent(spark, odd):
    from uwledger.plans import pipeline

    table = fresh_dir() + "/segments"
    segs, ledger = pipeline.all_segments(spark, odd), read_ledger(spark, odd)
    dates = snapshots_of(ledger)
    for d in [*reversed(dates), dates[0]]:
        stored = ledger_jobs.merge_segment_snapshots(ledger.where(F.col("as_of_date") == d), table)
    assert stored.exceptAll(segs).count() == 0 and segs.exceptAll(stored).count() == 0


def test_snapshots_are_written_without_a_sort(spark, monkeypatch):
    """Tasks keep the files of several snapshots open instead of sorting their rows."""
    save, seen = DataFrameWriter.save, []
    monkeypatch.setattr(DataFrameWriter, "save", lambda *a: seen.append(int(spark.conf.get(OPEN_FILES))) or save(*a))
    before, table = spark.conf.get(OPEN_FILES), fresh_dir() + "/table"
    dates = [dt.date(2026, 1 + i % 6, 1) for i in range(60)]
    df = spark.createDataFrame([(d, i) for i, d in enumerate(dates)], "as_of_date date, n long")
    write_snapshots(df, table)
    assert seen[0] > 1 and spark.conf.get(OPEN_FILES) == before
    assert sorted((r.n, r.as_of_date) for r in spark.read.parquet(table).collect()) == [*enumerate(dates)]
