"""Policy facts: written, earned and unearned premium, expenses and result.

Facts are segments enriched with the override ratio, corrected dates and
excess-of-loss recovery, then earned day by day to the snapshot date. The
order of the steps is part of the meaning: year, term class, scope and
exposure use the envelope dates; only earning uses the corrected ones.

Amounts from the ledger stay exact decimals; the derived measures (override,
earned premium, reserve, expenses, result) are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uwledger.config import DEFAULT, Settings
from uwledger.operators.corrections import apply_date_corrections, earned_periods, usable_fixes
from uwledger.operators.exposure import add_exposure
from uwledger.operators.override import attach_override_ratio
from uwledger.operators.segments import SEGMENT_AMOUNTS
from uwledger.operators.xol import allocate_recovery, attach_mean_recovery, attach_recovery


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def is_credit(s: Settings = DEFAULT) -> Column:
    """Credit lines: the line of business contains the credit phrase, any case."""
    return F.coalesce(F.upper(F.col("lob")).contains(s.credit_phrase), F.lit(False))


def restated_ri_comm(s: Settings = DEFAULT) -> Column:
    """RI commission, restated at a flat rate of ceded premium for fronting
    business in the listed classes up to the last listed year."""
    test = (
        (F.col("is_fronting") == F.lit(s.fronting))
        & F.col("cob").isin(*s.restated_ri_comm_cobs)
        & (F.col("uw_year") <= F.lit(s.restated_ri_comm_last_year))
    )
    return F.when(F.coalesce(test, F.lit(False)), F.lit(s.restated_ri_comm_rate) * _d("ri_premium"))


def restate_ri_commission(df: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Apply the restatement; `ri_comm` becomes a double."""
    return df.withColumn("ri_comm", F.coalesce(restated_ri_comm(s), _d("ri_comm")))


def write_premium(df: DataFrame) -> DataFrame:
    """Add the override amount and net written premium: premium less discount,
    commission, override and reinsurance. Takes `restate_ri_commission` rows."""
    gwp = _d("premium") - _d("discount")
    df = df.withColumn("override_amount", _z(F.col("override_ratio") * gwp))
    outgo = _d("commission") + F.col("override_amount") + _d("ri_premium")
    return df.withColumn("nwp", gwp - outgo + F.col("ri_comm"))


def earn(df: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Derive override, net written premium, earned amounts, reserve, claims,
    expenses and the underwriting result from enriched segments.

    Credit lines earn premium and commission at once but reinsurance over
    time, so their reserve can be negative. The earned fraction is
    earned/period; a zero or unknown period earns nothing.
    """
    gwp = _d("premium") - _d("discount")
    credit = is_credit(s)
    frac = F.try_divide(F.col("earned_period").cast("double"), F.col("policy_period").cast("double"))
    df = write_premium(earned_periods(df))
    df = df.withColumns(
        {
            "is_credit": credit,
            "earned_fraction": frac,
        }
    )
    df = df.withColumns(
        {
            "gwp_earned": F.when(F.col("is_credit"), gwp).otherwise(
                _z(F.col("earned_fraction") * gwp)
            ),
            "comm_earned": F.when(
                F.col("is_credit"), _d("commission") + F.col("override_amount")
            ).otherwise(
                _z(F.col("earned_fraction") * (_d("commission") + F.col("override_amount")))
            ),
            "ri_earned": _z(F.col("earned_fraction") * (_d("ri_premium") - F.col("ri_comm"))),
            "xol_amount": _z(F.col("xol_amount")),
        }
    )
    df = df.withColumns(
        {
            "upr": _z(
                F.col("nwp") - (F.col("gwp_earned") - F.col("comm_earned") - F.col("ri_earned"))
            ),
            "net_claim": _z(_d("gross_claim") - _d("ri_claim") - F.col("xol_amount")),
            "opex": F.when(
                F.col("is_fronting") == F.lit(s.fronting),
                F.lit(s.opex_fronting) * F.col("gwp_earned"),
            )
            .when(F.col("is_credit"), F.lit(s.opex_fronting) * F.col("gwp_earned"))
            .when(
                F.col("is_fronting") == F.lit(s.non_fronting),
                F.lit(s.opex_non_fronting) * F.col("gwp_earned"),
            )
            .otherwise(F.lit(0.0)),
        }
    )
    return df.withColumn(
        "uw_result",
        _z(F.col("nwp") - F.col("upr") - F.col("opex") - F.col("net_claim")),
    ).drop("earned_fraction")


FACT_COLUMNS = (
    "as_of_date",
    "uw_year",
    "uw_month",
    "policy_no",
    "insured_name",
    "account_name",
    "account_name_proxy",
    "sob_group",
    "reclass_tob",
    "cob",
    "lob",
    "tob",
    "branch",
    "is_fronting",
    "is_group",
    "equipment_class",
    "marketing_group",
    "pckg_desc",
    "envelope_eff_date",
    "eff_date",
    "exp_date",
    "corrected",
    "term_class",
    "policy_period",
    "earned_period",
    "unearned_period",
    "premium",
    "discount",
    "commission",
    "override_ratio",
    "override_amount",
    "ri_premium",
    "ri_comm",
    "nwp",
    "upr",
    "is_credit",
    "gwp_earned",
    "comm_earned",
    "ri_earned",
    "gross_claim",
    "ri_claim",
    "xol_amount",
    "net_claim",
    "opex",
    "uw_result",
)


# Segment columns that the measures are derived from, and those that name a ratio.
EARNED_FROM = (
    "as_of_date", "policy_no", "insured_name", "uw_year", "cob", "lob", "is_fronting", "eff_date", "exp_date", *SEGMENT_AMOUNTS
)
RATIO_COLUMNS = ("sob_group", "is_group", "pckg_desc")

# Columns that reports add up.
MEASURES = (
    "premium",
    "discount",
    "commission",
    "override_amount",
    "ri_premium",
    "ri_comm",
    "nwp",
    "upr",
    "gwp_earned",
    "comm_earned",
    "ri_earned",
    "gross_claim",
    "ri_claim",
    "xol_amount",
    "net_claim",
    "opex",
    "uw_result",
)


def build_facts(
    segments: DataFrame,
    ratios: DataFrame | None,
    fixes: DataFrame | None,
    recovery: DataFrame | None,
    s: Settings = DEFAULT,
    with_exposure: bool = True,
    for_sums: bool = False,
) -> DataFrame:
    """Enrich in-scope classified segments and earn them.

    `segments` come from `build_segments` (or `build_corrected_segments`, in
    which case `fixes` is None: the dates are corrected already); `ratios`
    from `override_ratios`, or None to leave the override out (reports that
    use written premium and claims only); `fixes` is the raw date register;
    `recovery` from `xol_recovery`, or None for reports on premium only.

    A policy with several recoveries has each of its segments once for every
    recovery. `for_sums` gives such a segment one row that carries the sum of
    every measure over those rows: the same totals, for reports that only add up.
    """
    base = add_exposure(segments, s) if with_exposure else segments
    if ratios is None:
        enriched = base.withColumn("override_ratio", F.lit(None).cast("double"))
    else:
        enriched = attach_override_ratio(base, ratios)
    if fixes is not None:
        enriched = apply_date_corrections(enriched, usable_fixes(fixes, s.date_fix_listings))
    if recovery is None:
        enriched = enriched.withColumn("xol_amount", F.lit(0.0))
    elif s.allocate_xol:
        enriched = allocate_recovery(enriched, recovery)
    elif for_sums:
        enriched = attach_mean_recovery(enriched, recovery)
    else:
        enriched = attach_recovery(enriched, recovery)
    enriched = restate_ri_commission(enriched, s)
    facts = earn(enriched, s)
    if "recoveries" in facts.columns:
        times = F.col("recoveries")
        facts = facts.withColumns({m: (F.col(m) * times).cast(facts.schema[m].dataType) for m in MEASURES})
    days = [c for c in facts.columns if c.startswith("days_")]
    return facts.select(*[c for c in FACT_COLUMNS if c in facts.columns], *days)
