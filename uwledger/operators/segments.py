"""From ledger lines to policy segments.

A segment is the set of ledger lines of one snapshot that share policy,
insured (normalised), intermediary, channel, class, line, type, branch,
fronting and group flags, equipment class and (key account only) package.
Segments are the grain of every underwriting result.

The roll-up is one hash aggregate. Its partial (map-side) phase collapses the
lines of each segment inside every input task before the shuffle, so a policy
holding a large share of all lines reaches the shuffle as a handful of rows
per task rather than as all of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uwledger.config import DEFAULT, Settings
from uwledger.functions import (
    contains_any,
    count_where,
    includes_any_day,
    inclusive_days,
    normalize_name,
    zero_sum,
)
from uwledger.schemas import SUM_MONEY

SEGMENT_KEYS = (
    "as_of_date",
    "policy_no",
    "insured_name",
    "account_name",
    "account_name_proxy",
    "reclass_tob",
    "sob_group",
    "cob",
    "lob",
    "tob",
    "branch",
    "is_fronting",
    "is_group",
    "equipment_class",
    "pckg_desc",
)

SEGMENT_AMOUNTS = (
    "premium",
    "discount",
    "commission",
    "ri_premium",
    "ri_comm",
    "gross_claim",
    "ri_claim",
)

SEGMENT_COLUMNS = SEGMENT_KEYS + SEGMENT_AMOUNTS + ("marketing_group", "eff_date", "exp_date")

# Ledger columns the roll-up needs; everything else is pruned at the scan.
ROLLUP_INPUTS = (
    "row_seq",
    "as_of_date",
    "policy_no",
    "insured_name",
    "account_name",
    "account_name_proxy",
    "marketing_name",
    "marketing_group",
    "pckg_desc",
    "reclass_tob",
    "cob",
    "lob",
    "tob",
    "branch",
    "is_fronting",
    "is_group",
    "eff_date",
    "exp_date",
    "our_premium",
    "our_discount",
    "our_commission",
    "premium_fac",
    "premium_treaty",
    "comm_fac",
    "comm_ri",
    "claim_os",
    "claim_paid",
    "claim_salvage",
    "claim_vatx",
    "claim_os_ri",
    "claim_paid_ri",
    "claim_salvage_ri",
)


def _z(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0).cast("decimal(20,4)"))


def gross_claim_expr() -> Column:
    """Incurred gross claim of a line: outstanding less paid, salvage and VAT.

    Paid amounts and VAT are stored negative, so subtracting them adds them.
    """
    return _z("claim_os") - _z("claim_paid") - _z("claim_salvage") - _z("claim_vatx")


def ri_claim_expr() -> Column:
    """Reinsurers' share of the incurred claim."""
    return _z("claim_os_ri") - _z("claim_paid_ri") - _z("claim_salvage_ri")


def ri_premium_expr() -> Column:
    """Premium ceded facultatively and by treaty."""
    return _z("premium_fac") + _z("premium_treaty")


def ri_comm_expr() -> Column:
    """Commission received on ceded premium."""
    return _z("comm_fac") + _z("comm_ri")


def line_measures(ledger: DataFrame) -> DataFrame:
    """Per ledger line: incurred gross and ceded claims, ceded premium and commission.

    Null inputs count as 0, so the results are exact decimals and never null.
    """
    money = "decimal(24,4)"
    return ledger.select(
        "row_seq",
        gross_claim_expr().cast(money).alias("gross_claim"),
        ri_claim_expr().cast(money).alias("ri_claim"),
        ri_premium_expr().cast(money).alias("ri_premium"),
        ri_comm_expr().cast(money).alias("ri_comm"),
    )


def source_group(marketing_name: Column, proxy: Column, s: Settings = DEFAULT) -> Column:
    """Source of business: the key account by name, others by reporting intermediary.

    Null when the marketing name is null (the test is unknown, so is the answer).
    """
    key = F.lit(s.key_account)
    return F.when(marketing_name == key, normalize_name(key)).when(
        marketing_name != key, normalize_name(proxy)
    )


def key_account_package(marketing_name: Column, package: Column, s: Settings = DEFAULT) -> Column:
    """Product package, kept only for the key account."""
    return F.when(marketing_name == F.lit(s.key_account), package)


def equipment_class(cob: Column, lob: Column, s: Settings = DEFAULT) -> Column:
    """Heavy equipment within engineering, other engineering, or not engineering."""
    he, non_he, other = s.equipment_labels
    is_eng = cob == F.lit(s.equipment_cob)
    return (
        F.when(is_eng & contains_any(lob, s.equipment_lob_phrases), F.lit(he))
        .when(is_eng, F.lit(non_he))
        .otherwise(F.lit(other))
    )


def classify_lines(ledger: DataFrame, s: Settings = DEFAULT, *others: str) -> DataFrame:
    """Segment keys and per-line amounts of ledger lines, and any `others` of their columns."""
    mn = F.col("marketing_name")
    return ledger.select(
        "row_seq",
        "as_of_date",
        "policy_no",
        normalize_name("insured_name").alias("insured_name"),
        "account_name",
        "account_name_proxy",
        "reclass_tob",
        source_group(mn, F.col("account_name_proxy"), s).alias("sob_group"),
        "cob",
        "lob",
        "tob",
        "branch",
        "is_fronting",
        "is_group",
        equipment_class(F.col("cob"), F.col("lob"), s).alias("equipment_class"),
        key_account_package(mn, F.col("pckg_desc"), s).alias("pckg_desc"),
        "marketing_group",
        "eff_date",
        "exp_date",
        F.col("our_premium").alias("premium"),
        F.col("our_discount").alias("discount"),
        F.col("our_commission").alias("commission"),
        ri_premium_expr().alias("ri_premium"),
        ri_comm_expr().alias("ri_comm"),
        gross_claim_expr().alias("gross_claim"),
        ri_claim_expr().alias("ri_claim"),
        *others,
    )


def rollup_segments(ledger: DataFrame, s: Settings = DEFAULT, *more: Column) -> DataFrame:
    """Roll ledger lines up to segments, with any `more` aggregates of their lines.

    Amounts are summed exactly as decimals with nulls as 0 (re-sent copies
    count, as they do in the ledger). The marketing group is the one on the
    line with the highest `row_seq`, null included; the cover envelope is the
    earliest start and the latest end, nulls skipped. Null keys group together.
    """
    lines = classify_lines(ledger.select(*ROLLUP_INPUTS), s)
    return lines.groupBy(*SEGMENT_KEYS).agg(
        *[zero_sum(a).cast(SUM_MONEY).alias(a) for a in SEGMENT_AMOUNTS],
        F.max_by("marketing_group", "row_seq").alias("marketing_group"),
        F.min("eff_date").alias("eff_date"),
        F.max("exp_date").alias("exp_date"),
        *more,
    )


def in_scope(s: Settings = DEFAULT) -> Column:
    """Scope rule: underwriting year from the first year, started by the
    snapshot date, summed premium at least the minimum. Unknown is out."""
    test = (
        (F.year("eff_date") >= F.lit(s.first_uw_year))
        & (F.col("eff_date") <= F.col("as_of_date"))
        & (F.col("premium") >= F.lit(s.min_premium))
    )
    return F.coalesce(test, F.lit(False))


def scope_segments(segments: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Keep the in-scope segments.

    The rule tests summed premium, so it can only run after the roll-up.
    """
    return segments.where(in_scope(s))


def scope_counts(segments: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Segments per snapshot before and after the scope rule."""
    ok = in_scope(s)
    return segments.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("segments"),
        count_where(ok).alias("in_scope"),
        zero_sum(F.when(ok, F.col("premium"))).cast(SUM_MONEY).alias("in_scope_premium"),
        zero_sum(F.when(~ok, F.col("gross_claim"))).cast(SUM_MONEY).alias("dropped_gross_claim"),
    )


def channel(s: Settings = DEFAULT) -> Column:
    """Reclassified channel: partnership business is its own channel."""
    return F.when(
        F.col("marketing_group") == F.lit(s.partnership_group), F.lit(s.partnership_channel)
    ).otherwise(F.col("reclass_tob"))


def term_class(eff: Column, exp: Column, s: Settings = DEFAULT) -> Column:
    """'LT' when the cover is longer than a year (a day longer across a listed
    leap day), else 'ST', also when the end is unknown."""
    days = inclusive_days(eff, exp)
    limit = F.when(includes_any_day(eff, exp, s.leap_days), F.lit(s.long_term_days + 1)).otherwise(
        F.lit(s.long_term_days)
    )
    return F.when(F.coalesce(days > limit, F.lit(False)), F.lit("LT")).otherwise(F.lit("ST"))


def classify_segments(segments: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Reclassify the channel and add underwriting year and month and term class.

    The channel replaces `reclass_tob` in place; segments are not regrouped.
    """
    eff, exp = F.col("eff_date"), F.col("exp_date")
    return segments.withColumns(
        {
            "reclass_tob": channel(s),
            "uw_year": F.year(eff),
            "uw_month": F.month(eff),
            "term_class": term_class(eff, exp, s),
        }
    )


def build_segments(ledger: DataFrame, s: Settings = DEFAULT, *more: Column) -> DataFrame:
    """In-scope, classified segments: the base of every underwriting result."""
    return classify_segments(scope_segments(rollup_segments(ledger, s, *more), s), s)


def build_corrected_segments(ledger: DataFrame, fixes: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Like `build_segments`, but with the register's dates applied before
    year, term class and scope are set (the date-correction option)."""
    from uwledger.operators.corrections import apply_date_corrections, usable_fixes

    rolled = apply_date_corrections(rollup_segments(ledger, s), usable_fixes(fixes, s.date_fix_listings))
    return classify_segments(scope_segments(rolled, s), s)
