"""A thirteen-line ledger whose facts, statement and exposure are known by
hand. The snapshot, 2025-03-14, is day 73 of 365, so a calendar-2025 cover
is exactly 20% earned.

All rows here are invented for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from uwledger import schemas
from uwledger.config import DEFAULT as DEFAULT_SETTINGS
from uwledger.operators.corrections import differing_fixes
from uwledger.operators.earning import build_facts
from uwledger.operators.exposure import add_exposure, premium_by_period
from uwledger.operators.override import override_ratios, type_prior_study
from uwledger.operators.reports import result_comparison, uw_statement
from uwledger.operators.segments import build_segments
from uwledger.operators.xol import xol_claims, xol_recovery

D = dt.date
SNAPSHOT = D(2025, 3, 14)

DEFAULTS = dict(
    as_of_date=SNAPSHOT,
    insured_name="A",
    account_name="Other",
    account_name_proxy="Other",
    marketing_name="General",
    marketing_group="Retail",
    reclass_tob="AGENT",
    cob="FR",
    lob="GENERAL",
    tob="T",
    branch="B1",
    is_fronting="NON_FRONTING",
    is_group="NON_GROUP",
    eff_date=D(2025, 1, 1),
    exp_date=D(2025, 12, 31),
    our_premium=1000,
)

LINES = [
    (1, "G1", dict(account_name_proxy="Acme", our_premium=600, our_discount=100, our_commission=90,
                   premium_fac=100, premium_treaty=200, comm_fac=10, comm_ri=20, marketing_group="Partnership")),
    (2, "G1", dict(account_name_proxy="Acme", our_premium=400, claim_os=50, claim_paid=-150,
                   claim_os_ri=20, claim_paid_ri=-40)),
    (3, "G2", dict(cob="MS", lob="Trade Credit Insurance", our_commission=100, premium_treaty=500)),
    (4, "G3", dict(cob="LB", is_fronting="FRONTING", our_premium=10000, premium_fac=10000, comm_fac=500)),
    (5, "G4", dict(eff_date=D(2024, 1, 1), exp_date=D(2025, 1, 1), claim_os=1000, claim_os_ri=400)),
    (6, "G5", dict(eff_date=D(2023, 1, 1), exp_date=D(2024, 1, 2), claim_os=500)),
    (7, "G6", dict(eff_date=D(2024, 7, 1), exp_date=D(2025, 6, 30))),
    (8, "G7", dict(eff_date=D(2022, 1, 1), exp_date=D(2022, 12, 31), claim_os=600)),
    (9, "G7", dict(cob="MV", eff_date=D(2022, 1, 1), exp_date=D(2022, 12, 31), claim_os=400)),
    (10, "G8", dict(claim_os=70)),
    (11, "G8", dict(our_premium=-1000)),
    (12, "G9", dict(eff_date=D(2025, 3, 15))),
    (13, "G10", dict(eff_date=D(2021, 12, 31))),
]


def ledger_rows():
    rows = []
    for seq, policy, diff in LINES:
        r = {f.name: None for f in schemas.LEDGER.fields}
        r.update(DEFAULTS)
        r.update(diff)
        r["row_seq"], r["policy_no"] = seq, policy
        for c in schemas.LEDGER_MONEY_COLUMNS:
            if r[c] is not None:
                r[c] = Decimal(r[c])
        rows.append(tuple(r[f.name] for f in schemas.LEDGER.fields))
    return rows


@pytest.fixture(scope="module")
def inputs(spark):
    ledger = spark.createDataFrame(ledger_rows(), schemas.LEDGER)
    study = spark.createDataFrame(
        [
            (1, "2025", "General", "Acme", "FR", "NON_GROUP", None, None, None, None, None, None, None, "20", "1000"),
            (2, "2025", "General", "acme", "FR", "NON_GROUP", None, None, None, None, None, None, None, "10", "200"),
        ],
        schemas.PRIOR_STUDY,
    )
    fixes = spark.createDataFrame(
        [("G6", dt.datetime(2025, 4, 1), dt.datetime(2026, 3, 31))], schemas.POLICY_DATE_FIXES
    )
    terms = spark.createDataFrame(
        [("G4", "cap", 350.0, None), ("G7", "cap", 350.0, None), ("G5", "share", 3000.0, 0.25)],
        schemas.XOL_TERMS,
    )
    return ledger, study, fixes, terms


@pytest.fixture(scope="module")
def facts(inputs):
    ledger, study, fixes, terms = inputs
    segs = build_segments(ledger)
    ratios = override_ratios(type_prior_study(study))
    rec = xol_recovery(xol_claims(segs, terms), terms)
    return build_facts(segs, ratios, fixes, rec).toPandas()


# policy, cob: uw_year, term, period, earned, override, ri_comm, nwp, gwp_earned,
# comm_earned, ri_earned, upr, xol, net_claim, opex, result
EXPECTED = {
    ("G1", "FR"): (2025, "ST", 365, 73, 45, 30, 495, 180, 27, 54, 396, 0, 140, 21.6, -62.6),
    ("G2", "MS"): (2025, "ST", 365, 73, 0, 0, 400, 1000, 100, 100, -400, 0, 0, 1, 799),
    ("G3", "LB"): (2025, "ST", 365, 73, 0, 98.5, 98.5, 2000, 0, 1980.3, 78.8, 0, 0, 2, 17.7),
    ("G4", "FR"): (2024, "ST", 367, 367, 0, 0, 1000, 1000, 0, 0, 0, 250, 350, 120, 530),
    ("G5", "FR"): (2023, "LT", 367, 367, 0, 0, 1000, 1000, 0, 0, 0, -250, 750, 120, 130),
    ("G6", "FR"): (2024, "ST", 365, 0, 0, 0, 1000, 0, 0, 0, 1000, 0, 0, 0, 0),
    ("G7", "FR"): (2022, "ST", 365, 365, 0, 0, 1000, 1000, 0, 0, 0, 650, -50, 120, 930),
    ("G7", "MV"): (2022, "ST", 365, 365, 0, 0, 1000, 1000, 0, 0, 0, 650, -250, 120, 1130),
}
COLUMNS = (
    "uw_year", "term_class", "policy_period", "earned_period", "override_amount", "ri_comm", "nwp",
    "gwp_earned", "comm_earned", "ri_earned", "upr", "xol_amount", "net_claim", "opex", "uw_result",
)


def test_facts_rows(facts):
    got = {(r.policy_no, r.cob) for r in facts.itertuples()}
    assert got == set(EXPECTED), "G8 (cancelled), G9 (not started) and G10 (too old) are out"


@pytest.mark.parametrize("key", sorted(EXPECTED))
def test_facts_values(facts, key):
    row = facts[(facts.policy_no == key[0]) & (facts.cob == key[1])].iloc[0]
    for col, want in zip(COLUMNS, EXPECTED[key]):
        got = row[col]
        if isinstance(want, str):
            assert got == want, col
        else:
            assert float(got) == pytest.approx(want, abs=1e-6), col


def test_partnership_and_last_marketing_group(facts):
    g1 = facts[facts.policy_no == "G1"].iloc[0]
    # The last line of G1 is Retail, so the channel stays AGENT.
    assert g1.marketing_group == "Retail"
    assert g1.reclass_tob == "AGENT"
    assert g1.override_ratio == pytest.approx(0.05)


def test_statement_2025(facts, spark, inputs):
    ledger, study, fixes, terms = inputs
    segs = build_segments(ledger)
    rec = xol_recovery(xol_claims(segs, terms), terms)
    f = build_facts(segs, override_ratios(type_prior_study(study)), fixes, rec)
    st = uw_statement(f, (2025,)).toPandas().set_index("cob")
    want = {
        "FR": dict(gwp=900, ri_premium=-300, net_written_premium=600, upr=-396, net_premium_income=204,
                   commission=-90, override_amount=-45, ri_comm=30, net_commission=-105,
                   gross_claim=-200, net_claim=-140, opex=-21.6, uw_result=-62.6),
        "LB": dict(gwp=10000, ri_premium=-10000, net_written_premium=0, upr=-78.8, net_premium_income=-78.8,
                   commission=0, override_amount=0, ri_comm=98.5, net_commission=98.5,
                   gross_claim=0, net_claim=0, opex=-2, uw_result=17.7),
        "MS": dict(gwp=1000, ri_premium=-500, net_written_premium=500, upr=400, net_premium_income=900,
                   commission=-100, override_amount=0, ri_comm=0, net_commission=-100,
                   gross_claim=0, net_claim=0, opex=-1, uw_result=799),
    }
    assert set(st.index) == set(want)
    for cob, metrics in want.items():
        for m, v in metrics.items():
            assert st.loc[cob, m] == pytest.approx(v, abs=1e-6), (cob, m)
    assert st["uw_result"].sum() == pytest.approx(754.1, abs=1e-6)


def test_exposure(spark, inputs):
    ledger = inputs[0]
    e = add_exposure(build_segments(ledger)).toPandas()

    def days(policy, cob="FR"):
        r = e[(e.policy_no == policy) & (e.cob == cob)].iloc[0]
        return {c: int(r[c]) for c in e.columns if c.startswith("days_") and int(r[c]) != 0}

    assert days("G1") == {"days_2025": 365, "days_valuation_1": 73, "days_valuation_2": 292}
    assert days("G4") == {"days_2024": 366, "days_2025": 1, "days_valuation_1": 1}
    assert days("G5") == {"days_2023": 365, "days_2024": 2}
    assert days("G6") == {"days_2024": 184, "days_2025": 181, "days_valuation_1": 73, "days_valuation_2": 108}
    assert days("G7") == {"days_2022": 365}


def _facts_with(inputs, settings, fixes=None):
    from uwledger.operators.segments import build_corrected_segments

    ledger, study, default_fixes, terms = inputs
    fixes = default_fixes if fixes is None else fixes
    if settings.correct_dates_first:
        segs = build_corrected_segments(ledger, fixes, settings)
        fx = None
    else:
        segs = build_segments(ledger, settings)
        fx = fixes
    rec = xol_recovery(xol_claims(segs, terms), terms)
    return build_facts(segs, override_ratios(type_prior_study(study), settings), fx, rec, settings).toPandas()


def test_allocated_recovery(inputs):
    from uwledger.config import Settings

    f = _facts_with(inputs, Settings(allocate_xol=True))
    g7 = f[f.policy_no == "G7"].set_index("cob")
    assert g7.loc["FR", "xol_amount"] == pytest.approx(390)
    assert g7.loc["MV", "xol_amount"] == pytest.approx(260)
    assert f[f.policy_no == "G4"].iloc[0].xol_amount == pytest.approx(250)
    assert len(f) == len(EXPECTED)


def test_dates_corrected_first(inputs):
    from uwledger.config import Settings

    f = _facts_with(inputs, Settings(correct_dates_first=True))
    # G6's corrected start lies after the snapshot, so it leaves the scope.
    assert "G6" not in set(f.policy_no)
    assert len(f) == len(EXPECTED) - 1


def test_conflicting_listings_rejected(spark, inputs):
    from uwledger.config import Settings

    # Invented register: G6 listed twice as exact copies, G1 with two versions.
    fixes = spark.createDataFrame(
        [
            ("G6", dt.datetime(2025, 4, 1), dt.datetime(2026, 3, 31)),
            ("G6", dt.datetime(2025, 4, 1, 9, 30), dt.datetime(2026, 3, 31)),
            ("G1", dt.datetime(2025, 1, 2), None),
            ("G1", dt.datetime(2025, 1, 3), None),
        ],
        schemas.POLICY_DATE_FIXES,
    )
    kept = _facts_with(inputs, DEFAULT_SETTINGS, fixes)
    assert (kept.policy_no == "G6").sum() == 2 and (kept.policy_no == "G1").sum() == 2
    rejected = _facts_with(inputs, Settings(date_fix_listings="reject"), fixes)
    assert (rejected.policy_no == "G6").sum() == 1 and (rejected.policy_no == "G1").sum() == 1
    assert rejected[rejected.policy_no == "G6"].iloc[0].eff_date == D(2025, 4, 1)
    assert rejected[rejected.policy_no == "G1"].iloc[0].eff_date == D(2025, 1, 1)


def test_premium_by_period(spark, inputs):
    ledger, study, fixes, terms = inputs
    segs = build_segments(ledger)
    facts = build_facts(segs, override_ratios(type_prior_study(study)), fixes, None)
    got = {(r.cob, r.period): r for r in premium_by_period(facts).collect()}
    # MS is G2 alone: a credit line, so its premium and commission fall on 1 January.
    assert got["MS", "2025_1"].premium == pytest.approx(1000)
    assert got["MS", "2025_1"].commission == pytest.approx(100)
    assert got["MS", "2025_1"].reinsurance == pytest.approx(500 * 73 / 365)
    assert got["MS", "2025_2"].premium == 0
    assert got["MS", "2025_2"].reinsurance == pytest.approx(500 * 292 / 365)
    # LB is G3's yearly cover: a fifth of it lies before the snapshot date.
    assert got["LB", "2025_1"].premium == pytest.approx(2000)
    assert got["LB", "2025_2"].premium == pytest.approx(8000)


def test_result_comparison(spark, inputs):
    ledger, study, _, terms = inputs
    # Invented register: G6 twice with differing dates, so it keeps its own.
    fixes = spark.createDataFrame(
        [("G6", dt.datetime(2025, 1, 2), None), ("G6", dt.datetime(2025, 1, 3), None)], schemas.POLICY_DATE_FIXES
    )
    once = DEFAULT_SETTINGS.__class__(date_fix_listings="reject", allocate_xol=True)
    segs = build_segments(ledger)
    rec = xol_recovery(xol_claims(segs, terms), terms)
    ratios = override_ratios(type_prior_study(study))
    both = result_comparison(build_facts(segs, ratios, fixes, rec), build_facts(segs, ratios, fixes, rec, once))
    got = {(r.uw_year, r.cob): r for r in both.collect()}
    assert sum(r.segments for r in got.values()) == segs.count()
    # G7 has a recovery of 650 on two segments: both carried it whole, now they share it.
    assert got[2022, "FR"].difference + got[2022, "MV"].difference == pytest.approx(-650)
    assert [(r.policy_no, r.fix_eff_date) for r in differing_fixes(fixes).orderBy("fix_eff_date").collect()] == [
        ("G6", D(2025, 1, 2)),
        ("G6", D(2025, 1, 3)),
    ]
