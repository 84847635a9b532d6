"""Properties every result must have, checked on the tables with nulls,
copies and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from uwledger.operators import reports
from uwledger.operators.earning import MEASURES
from uwledger.operators.exposure import add_exposure, exposure_years
from uwledger.plans import pipeline, report_jobs


@pytest.fixture(scope="module")
def facts(spark, odd):
    return pipeline.facts(spark, odd).cache()


def test_exposure_adds_up(spark, odd):
    seg = add_exposure(pipeline.segments(spark, odd))
    total = sum((F.col(f"days_{y}") for y in exposure_years()), F.lit(0))
    valid = (
        (F.col("eff_date") >= "2022-01-01")
        & (F.col("exp_date") <= "2030-12-31")
        & (F.col("exp_date") >= F.col("eff_date"))
    )
    bad = seg.where(valid & (total != F.datediff("exp_date", "eff_date") + 1))
    assert bad.count() == 0
    split = F.col("days_valuation_1") + F.col("days_valuation_2")
    val_year = F.coalesce(*[F.when(F.year("as_of_date") == y, F.col(f"days_{y}")) for y in exposure_years()])
    assert seg.where(F.col("exp_date").isNotNull() & (split != val_year)).count() == 0


def test_earned_days(facts):
    bad = facts.where(
        (F.col("earned_period") + F.col("unearned_period") != F.col("policy_period"))
        | ((F.col("policy_period") > 0) & ((F.col("earned_period") < 0) | (F.col("earned_period") > F.col("policy_period"))))
    )
    assert bad.count() == 0


def test_claims_balance(facts):
    diff = F.col("gross_claim").cast("double") - F.col("ri_claim").cast("double") - F.col("xol_amount") - F.col("net_claim")
    assert facts.where(F.abs(diff) > 1e-4).count() == 0


def test_result_identity(facts):
    r = F.col("gwp_earned") - F.col("comm_earned") - F.col("ri_earned") - F.col("opex") - F.col("net_claim")
    assert facts.where(F.abs(r - F.col("uw_result")) > 1e-4 * (1 + F.abs(F.col("uw_result")))).count() == 0


def test_expired_cover_has_no_reserve(facts):
    expired = (F.col("exp_date") < F.col("as_of_date")) & (F.col("policy_period") > 0)
    tolerance = F.lit(1e-9) * F.abs(F.col("nwp")) + F.lit(1e-6)
    assert facts.where(expired & (F.abs(F.col("upr")) > tolerance)).count() == 0


def test_results_agree_across_reports(facts):
    statement = reports.uw_statement(facts).groupBy("as_of_date", "uw_year").agg(F.sum("uw_result").alias("a"))
    portfolio = reports.portfolio_summary(facts).groupBy("as_of_date", "uw_year").agg(F.sum("uw_result").alias("b"))
    detail = facts.groupBy("as_of_date", "uw_year").agg(F.sum("uw_result").alias("c"))
    rows = statement.join(portfolio, ["as_of_date", "uw_year"], "full").join(detail, ["as_of_date", "uw_year"], "full")
    for r in rows.collect():
        scale = 1 + abs(r.c)
        assert abs(r.a - r.c) <= 1e-6 * scale and abs(r.b - r.c) <= 1e-6 * scale


@pytest.mark.parametrize("job", ["production_by_branch", "production_by_intermediary", "result_by_intermediary"])
def test_crosstab_cells_add_up(spark, odd, job):
    df = getattr(report_jobs, job)(spark, odd)
    value = df.columns[3]
    key = df.columns[1]
    sums = df.groupBy("as_of_date", key).agg(F.sum(value).alias("cells"), F.first("total").alias("total"))
    assert sums.where(F.abs(F.col("cells") - F.col("total")) > 1e-6 * (1 + F.abs("total"))).count() == 0


def test_joins_keep_their_counts(spark, odd):
    segs = pipeline.segments(spark, odd)
    fanout = report_jobs.pipeline.facts(spark, odd, with_exposure=False).groupBy("as_of_date").count()
    from uwledger.plans import ledger_jobs

    audit = ledger_jobs.date_correction_fanout(spark, odd)
    xol = ledger_jobs.xol_fanout_audit(spark, odd)
    assert audit.where(F.col("rows_out") < F.col("segments_in")).count() == 0
    assert xol.where(F.col("rows_out") < F.col("segments")).count() == 0
    assert segs.count() <= sum(r["count"] for r in fanout.collect())


def test_loss_ratios_match_brute_force(facts):
    got = reports.loss_ratios(facts).toPandas().set_index(["as_of_date", "uw_year", "cob"])
    f = facts.select(
        "as_of_date", "uw_year", "cob", "gwp_earned", "ri_earned", F.col("gross_claim").cast("double"), "net_claim"
    ).toPandas()
    for key, g in f.groupby(["as_of_date", "uw_year", "cob"]):
        row = got.loc[key]
        assert row.fact_rows == len(g)
        ge, ne = g.gwp_earned.sum(), (g.gwp_earned - g.ri_earned).sum()
        want_gross = g.gross_claim.sum() / ge if ge != 0 else None
        want_net = g.net_claim.sum() / ne if ne != 0 else None
        for got_v, want_v in ((row.gross_loss_ratio, want_gross), (row.net_loss_ratio, want_net)):
            if want_v is None:
                assert got_v != got_v or got_v is None
            else:
                assert got_v == pytest.approx(want_v, rel=1e-9, abs=1e-9)


def test_rows_for_sums_carry_every_recovery(spark, odd, facts):
    segments = pipeline.segments(spark, odd)
    terms = pipeline.xol_terms(spark, odd)
    names = pipeline.recovery(segments, terms).groupBy("as_of_date", "policy_no").count()
    assert names.where("count > 1").count() > 0
    summed = pipeline.facts(spark, odd, with_exposure=False, for_sums=True).cache()
    assert summed.count() < facts.count()
    keys = ["as_of_date", "policy_no"]
    total = lambda df: df.groupBy(*keys).agg(*[F.sum(F.col(m).cast("double")).alias(m) for m in MEASURES])
    want = {(r[0], r[1]): r for r in total(facts).collect()}
    got = {(r[0], r[1]): r for r in total(summed).collect()}
    assert want.keys() == got.keys()
    for key, row in want.items():
        for m in MEASURES:
            assert got[key][m] == pytest.approx(row[m], rel=1e-9, abs=0.01), (key, m)


def test_reserve_by_expiry_adds_up(facts):
    by_expiry = reports.unearned_reserve_by_expiry(facts).groupBy("as_of_date").agg(F.sum("upr").alias("a"))
    direct = facts.groupBy("as_of_date").agg(F.sum("upr").alias("b"))
    for r in by_expiry.join(direct, "as_of_date", "full").collect():
        assert r.a == pytest.approx(r.b, rel=1e-9, abs=1e-6)
    # Valid covers that ended before last year carry no reserve.
    valid = facts.where(F.col("policy_period") > 0)
    late = reports.unearned_reserve_by_expiry(valid).where(F.col("expiry_year") < F.year("as_of_date") - 1)
    assert all(abs(r.upr) <= 1e-9 * abs(r.nwp) + 1e-6 for r in late.collect())
