"""Reports on a few made-up lines and segments, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from uwledger import schemas
from uwledger.operators import analytics, corrections, development, ledger_checks, reports, segments
from uwledger.plans import ledger_jobs

from .test_worked_example import DEFAULTS, SNAPSHOT, ledger_rows

D = dt.date
EARLIER = D(2025, 2, 14)


def rows(df, *keys):
    """Remaining columns of each row by its key columns."""
    return {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in df.collect()}


def ledger(spark, *lines):
    names = [f.name for f in schemas.LEDGER.fields]
    money = lambda c, v: Decimal(v) if c in schemas.LEDGER_MONEY_COLUMNS and v is not None else v
    return spark.createDataFrame(
        [tuple(money(c, (DEFAULTS | line).get(c)) for c in names) for line in lines], schemas.LEDGER
    )


def test_result_kpis(spark):
    facts = spark.createDataFrame(
        [
            (SNAPSHOT, 2025, "NON_FRONTING", "PARTNERSHIP", 10.0),
            (SNAPSHOT, 2025, "FRONTING", "PARTNERSHIP", 5.0),
            (SNAPSHOT, 2025, None, "AGENT", -2.0),
            (SNAPSHOT, 2026, "FRONTING", None, 7.0),
            (SNAPSHOT, 2024, "NON_FRONTING", "AGENT", 100.0),
        ],
        "as_of_date date, uw_year int, is_fronting string, reclass_tob string, uw_result double",
    )
    assert rows(reports.result_kpis(facts), "uw_year") == {(2025,): (SNAPSHOT, 13, 10, 15), (2026,): (SNAPSHOT, 7, 0, 0)}


def test_claims_by_age(spark):
    def claim(policy, booked, amount, **more):
        return dict(policy_no=policy, our_premium=500, claim_os=amount, booked_at=booked, eff_date=D(2023, 6, 1), **more)

    lines = [
        claim("P1", dt.datetime(2025, 3, 14), 1),
        claim("P1", dt.datetime(2024, 3, 15), 2),
        claim("P1", dt.datetime(2024, 3, 14, 23), 4),  # a full year before the snapshot
        claim("P2", dt.datetime(2023, 3, 15), 8),
        claim("P2", dt.datetime(2023, 3, 14), 16),  # two full years
    ]
    moves = development.claim_movements(ledger(spark, *lines))
    assert rows(moves, "uw_year", "dev_year") == {
        (2023, 2): (SNAPSHOT, "FR", 3),
        (2023, 1): (SNAPSHOT, "FR", 12),
        (2023, 0): (SNAPSHOT, "FR", 16),
    }


def test_claim_triangle(spark):
    amounts = {2022: [100, 50, 0, 15], 2023: [200, 100, 30], 2024: [100, 50], 2025: [40]}
    moves = [(SNAPSHOT, "FR", year, age, Decimal(x)) for year, a in amounts.items() for age, x in enumerate(a) if x]
    moves = spark.createDataFrame(moves, "as_of_date date, cob string, uw_year int, dev_year int, claim decimal(38,4)")
    got = {}
    for r in development.claim_triangle(moves).orderBy("dev_year").collect():
        got.setdefault(r.uw_year, []).append(r.claim)
    # Claims grow by 600 / 400, then 480 / 450, then 165 / 150.
    want = {2022: [100, 150, 150, 165], 2023: [200, 300, 330, 363], 2024: [100, 150, 160, 176], 2025: [40, 60, 64, 70.4]}
    assert {year: got[year] for year in want} == {year: pytest.approx(claims) for year, claims in want.items()}


def test_line_measures(spark):
    got = rows(segments.line_measures(spark.createDataFrame(ledger_rows(), schemas.LEDGER)), "row_seq")
    assert got[1,] == (0, 0, 300, 30)
    assert got[2,] == (200, 60, 0, 0)
    assert got[5,] == (1000, 400, 0, 0)


def test_resent_lines(spark):
    line = lambda seq, premium, day=SNAPSHOT: dict(row_seq=seq, policy_no="P", our_premium=premium, as_of_date=day)
    df = ledger(spark, *[line(1, 100)] * 3, *[line(2, None)] * 2, line(3, 70), line(1, 100, EARLIER))
    assert rows(ledger_checks.resent_lines(df), "policy_no") == {("P",): (SNAPSHOT, 2, 3, 200)}


def test_insured_name_variants(spark):
    names = [("Acme Ltd", "P1"), ("ACME LTD", "P1"), (" acme ltd", "P2"), ("Acme Ltd", "P3"), ("Other", "P4"), (None, "P5")]
    df = ledger(spark, *[dict(insured_name=n, policy_no=p) for n, p in names])
    assert [(r.spellings, r.lines, r.policies) for r in ledger_checks.insured_name_variants(df).collect()] == [(3, 4, 3)]


def test_late_arrivals(spark):
    booked = dt.datetime(2025, 1, 31, 12)
    lags = [dt.timedelta(hours=72), dt.timedelta(hours=71, minutes=59), dt.timedelta(minutes=-30)]
    lines = [dict(booked_at=booked, loaded_at=booked + lag) for lag in lags]
    early = dict(booked_at=dt.datetime(2025, 2, 1), loaded_at=dt.datetime(2025, 1, 31, 23, 30))
    got = rows(ledger_checks.late_arrival_profile(ledger(spark, *lines, early)), "booked_month")
    assert got == {(D(2025, 1, 1),): (3, 1, 72), (D(2025, 2, 1),): (1, 0, -1)}


def test_hot_policies(spark):
    policies = ["hot"] * 3 + ["warm"] * 2 + [f"P{i}" for i in range(195)]
    df = ledger(spark, *[dict(policy_no=p, our_premium=10) for p in policies])
    # Two of 200 lines are 1% and not more.
    assert rows(ledger_checks.hot_policies(df), "policy_no") == {("hot",): (SNAPSHOT, 3, 0.015, 30)}


def test_fix_conflicts(spark):
    at = dt.datetime(2025, 4, 1)
    listed = [("P1", at, None), ("P1", at, None), ("P2", at, None), ("P2", None, at), ("P3", at, at)]
    fixes = spark.createDataFrame(listed, schemas.POLICY_DATE_FIXES)
    got = rows(corrections.fix_conflicts(fixes, ledger(spark, dict(policy_no="P2"), dict(policy_no="P3"))), "policy_no")
    assert got == {("P1",): (2, 1, False), ("P2",): (2, 2, True)}


def test_restated_commission(spark):
    segs = segments.build_segments(spark.createDataFrame(ledger_rows(), schemas.LEDGER))
    got = rows(analytics.ri_commission_restatement(segs), "cob", "uw_year")
    assert got["LB", 2025] == (SNAPSHOT, 1, 500, pytest.approx(98.5))
    assert got["FR", 2025] == (SNAPSHOT, 0, 30, 30)


def test_class_and_channel_mix(spark):
    segs = spark.createDataFrame(
        [
            (SNAPSHOT, 2025, 1, "crane", "AGENT", "ST", Decimal(100), Decimal(10), Decimal(5)),
            (SNAPSHOT, 2025, 1, "crane", "AGENT", "LT", Decimal(50), None, None),
            (SNAPSHOT, 2025, 1, "truck", "AGENT", "ST", Decimal(7), Decimal(0), Decimal(1)),
        ],
        "as_of_date date, uw_year int, uw_month int, equipment_class string, reclass_tob string, term_class string,"
        "premium decimal(31,4), discount decimal(31,4), gross_claim decimal(31,4)",
    )
    assert rows(analytics.channel_and_term(segs), "channel", "term_class") == {
        ("AGENT", "ST"): (SNAPSHOT, 2025, 1, 2, 107),
        ("AGENT", "LT"): (SNAPSHOT, 2025, 1, 1, 50),
    }
    mix = rows(analytics.equipment_class_mix(segs), "equipment_class")
    assert mix["truck",] == (SNAPSHOT, 2025, 1, 7, 1)
    assert mix["crane",][2] == 2 and mix["crane",][4] == 5


def test_snapshot_movement(spark):
    segs = spark.createDataFrame(
        [
            (SNAPSHOT, "FR", 2025, Decimal(100), Decimal(9)),
            (SNAPSHOT, "FR", 2025, Decimal(20), Decimal(0)),
            (EARLIER, "FR", 2025, Decimal(150), Decimal(4)),
            (EARLIER, "MV", 2024, Decimal(5), Decimal(1)),
        ],
        "as_of_date date, cob string, uw_year int, premium decimal(31,4), gross_claim decimal(31,4)",
    )
    got = rows(analytics.snapshot_movement(segs, SNAPSHOT, EARLIER), "cob", "uw_year")
    assert got == {("FR", 2025): (120, 150, 9, 4, -30), ("MV", 2024): (0, 5, 0, 1, -5)}


def test_change_history_moves_lines_few_times(spark, tiny):
    plan = ledger_jobs.policy_change_history(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 8
