"""Report sheets come in their reading order, and spreadsheet exports read
back with the values they were written with."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from uwledger.operators import reports
from uwledger.plans import pipeline, report_jobs
from uwledger.sources import read_export


@pytest.fixture(scope="module")
def facts(spark, odd):
    return pipeline.facts(spark, odd)


def _nonincreasing(values):
    return all(a >= b for a, b in zip(values, values[1:]))


def test_agent_sheets_largest_first(facts):
    sheets = report_jobs.agent_sheets(facts)
    for name, measure in (("by_cob", "gwp"), ("by_branch", "total"), ("by_production", "total"), ("by_uw_result", "total")):
        rows = sheets[name].collect()
        assert rows, name
        for snap in {r.as_of_date for r in rows}:
            vals = [r[measure] for r in rows if r.as_of_date == snap]
            assert _nonincreasing(vals), name


def test_detail_sheet_order(facts):
    rows = report_jobs.statement_sheets(facts)["detail_2025"].select("as_of_date", "uw_year", "premium").collect()
    keys = [(r.as_of_date, r.uw_year, -r.premium) for r in rows]
    assert keys == sorted(keys)
    data = report_jobs.agent_sheets(facts)["data"].select("as_of_date", "uw_year", "premium").collect()
    keys = [(r.as_of_date, r.uw_year, -r.premium) for r in data]
    assert keys == sorted(keys)


def test_statement_sheet_lines_in_order(facts):
    rows = report_jobs.statement_sheets(facts)["statement_2025"].collect()
    for snap in {r.as_of_date for r in rows}:
        assert [r.line_no for r in rows if r.as_of_date == snap] == list(range(1, 14))


def test_wide_trend_keeps_every_year(spark, facts):
    history = reports.channel_rows(facts, 2023, None)
    trend = reports.claim_trend(history, "branch")
    years = sorted(r[0] for r in trend.select("uw_year").distinct().collect())
    wide = reports.wide_trend(trend, "branch", 2025)
    assert [c for c in wide.columns if c.startswith("gwp_")] == [f"gwp_{y}" for y in years]
    total_long = sum(r.gwp for r in trend.collect())
    total_wide = sum(sum(r[f"gwp_{y}"] for y in years) for r in wide.collect())
    assert total_wide == pytest.approx(total_long, rel=1e-12)


def test_crosstab_keeps_null_cells_apart_from_absent(spark):
    from decimal import Decimal

    # Invented detail: branch B has no MV business, and one of A's FR
    # premiums is unknown.
    detail = spark.createDataFrame(
        [
            (dt.date(2025, 1, 31), "A", "FR", Decimal("10"), Decimal("0")),
            (dt.date(2025, 1, 31), "A", "FR", None, Decimal("0")),
            (dt.date(2025, 1, 31), "A", "MV", Decimal("5"), Decimal("1")),
            (dt.date(2025, 1, 31), "B", "FR", Decimal("7"), Decimal("2")),
        ],
        "as_of_date date, branch string, cob string, premium decimal(30,4), discount decimal(30,4)",
    )
    rows = {(r.branch, r.cob): r for r in reports.production_by_branch(detail).collect()}
    assert set(rows) == {("A", "FR"), ("A", "MV"), ("B", "FR"), ("B", "MV")}
    assert rows[("A", "FR")].gwp is None and rows[("A", "FR")].total is None
    assert rows[("B", "MV")].gwp == 0 and rows[("B", "FR")].total == 5


@pytest.mark.parametrize(
    "sheet, job",
    [
        ("by_branch", "production_by_branch"),
        ("by_production", "production_by_intermediary"),
        ("by_uw_result", "result_by_intermediary"),
    ],
)
def test_pack_crosstabs_match_their_jobs(spark, odd, facts, sheet, job):
    alone = getattr(report_jobs, job)(spark, odd).collect()
    wide = report_jobs.agent_sheets(facts)[sheet].collect()
    packed = {(r[0], r[1], c): r[c] for r in wide for c in r.asDict() if c not in r.__fields__[:2]}
    long = {(r[0], r[1], r.cob): r[3] for r in alone} | {(r[0], r[1], "total"): r.total for r in alone}
    assert long and long.keys() <= packed.keys()
    assert all(packed[k] == pytest.approx(v, abs=1e-4) for k, v in long.items())
    # A class that another snapshot has and this one lacks is 0 throughout.
    assert all(packed[k] == 0 for k in packed.keys() - long.keys())


def test_crosstabs_take_any_class_name(spark):
    day, other = dt.date(2025, 1, 31), dt.date(2025, 2, 28)
    rows = [(day, "A", "O'X", 3.0), (day, "B", "FR", 4.0), (day, "B", "FR", 1.0), (other, None, "FR", 2.0)]
    detail = spark.createDataFrame(rows, "as_of_date date, branch string, cob string, v double")
    long = {tuple(r) for r in reports.crosstab(detail, "branch", F.col("v"), "v").collect()}
    assert long == {
        (day, "A", "O'X", 3.0, 3.0), (day, "A", "FR", 0.0, 3.0),
        (day, "B", "O'X", 0.0, 5.0), (day, "B", "FR", 5.0, 5.0), (other, None, "FR", 2.0, 2.0),
    }
    wide = reports.wide_crosstab(detail, "branch", F.col("v"), ["FR", "O'X"])
    assert wide.columns == ["as_of_date", "branch", "total", "FR", "O'X"]
    assert {tuple(r) for r in wide.collect()} == {(day, "A", 3.0, 0.0, 3.0), (day, "B", 5.0, 5.0, 0.0), (other, None, 2.0, 2.0, 0.0)}


def test_bundle_counts_written_rows_and_totals_each_year(spark, odd, facts):
    written = report_jobs.uw_statement_bundle(spark, odd).collect()
    details = {(r.sheet, r.as_of_date): r.rows for r in written if r.sheet.startswith("detail_")}
    want = facts.where("uw_year between 2022 and 2025").groupBy("uw_year", "as_of_date").count().collect()
    assert details == {(f"detail_{r.uw_year}", r.as_of_date): r["count"] for r in want}
    path = next(r.path for r in written if r.sheet == "total_results")
    totals = read_export(spark, path, ["uw_year", "uw_result"]).collect()
    results = facts.groupBy("as_of_date", "uw_year").agg(F.sum("uw_result")).collect()
    results = {(r[0], r[1]): r[2] for r in results}
    assert len(totals) == len(want)
    for r in totals:
        assert float(r.uw_result) == pytest.approx(results[r.as_of_date, int(r.uw_year)], rel=1e-6, abs=1e-2)
