"""Corrected cover dates from the digital-policy register.

The register is matched to segments on the policy number alone. A policy
listed k times gives k rows; these jobs keep that behaviour and report it
(the audits below), since dropping or picking a listing would change results
without telling anyone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uwledger.functions import count_where, inclusive_days, strict_greatest, strict_least


def typed_fixes(fixes: DataFrame) -> DataFrame:
    """Register rows with their corrected start and end cut to calendar dates."""
    return fixes.select(
        "policy_no",
        F.to_date("tanggal_mulai").alias("fix_eff_date"),
        F.to_date("tanggal_berakhir").alias("fix_exp_date"),
    )


def usable_fixes(fixes: DataFrame, listings: str = "keep") -> DataFrame:
    """Register rows to apply.

    'keep' uses every row. 'reject' counts exact copies once (after cutting
    to dates) and drops policies listed with differing dates, so that no
    policy is multiplied and no conflicting listing is picked at random.
    """
    if listings == "keep":
        return fixes
    if listings != "reject":
        raise ValueError(f"unknown register rule: {listings}")
    t = fixes.select(
        "policy_no",
        F.to_date("tanggal_mulai").alias("tanggal_mulai"),
        F.to_date("tanggal_berakhir").alias("tanggal_berakhir"),
    ).dropDuplicates()
    single = t.groupBy("policy_no").agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") == 1)
    return t.join(single.select("policy_no"), "policy_no", "left_semi")


def apply_date_corrections(segments: DataFrame, fixes: DataFrame) -> DataFrame:
    """Replace start and end, each on its own, where the register has a date.

    Left join on the policy number: a segment without a listing keeps its
    envelope; a policy listed k times yields k rows. The envelope start is
    kept as `envelope_eff_date` for audits.
    """
    f = typed_fixes(fixes).withColumnRenamed("policy_no", "fix_policy_no")
    joined = segments.join(f, segments["policy_no"] == f["fix_policy_no"], "left")
    return joined.withColumns(
        {
            "envelope_eff_date": F.col("eff_date"),
            "corrected": F.col("fix_policy_no").isNotNull(),
            "eff_date": F.coalesce("fix_eff_date", "eff_date"),
            "exp_date": F.coalesce("fix_exp_date", "exp_date"),
        }
    ).drop("fix_policy_no", "fix_eff_date", "fix_exp_date")


def earned_periods(df: DataFrame) -> DataFrame:
    """Policy period, earned and unearned days on the (corrected) cover.

    period = end - start + 1; earned = the days up to the snapshot date,
    bounded by 0 and the period; unearned = the rest. Null when a date is null.
    """
    period = inclusive_days(F.col("eff_date"), F.col("exp_date"))
    to_date = inclusive_days(F.col("eff_date"), F.col("as_of_date"))
    earned = strict_greatest(strict_least(to_date, period), F.lit(0))
    return df.withColumns(
        {"policy_period": period, "earned_period": earned}
    ).withColumn("unearned_period", F.col("policy_period") - F.col("earned_period"))


def differing_fixes(fixes: DataFrame) -> DataFrame:
    """Policies listed with differing dates, each with the versions of its cover."""
    versions = typed_fixes(fixes).groupBy("policy_no").agg(
        F.sort_array(F.collect_set(F.struct("fix_eff_date", "fix_exp_date"))).alias("versions")
    )
    return versions.where(F.size("versions") > 1).select("policy_no", F.inline("versions"))


def fix_conflicts(fixes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Policies listed more than once in the register.

    listings counts rows (exact copies too); distinct_versions counts the
    distinct (start, end) date pairs, null being a value; in_ledger tells
    whether the ledger has the policy. The ledger's lines are reduced to distinct
    policy numbers before they meet the conflicts, so a policy with very many
    lines is one row by then.
    """
    t = typed_fixes(fixes)
    conflicts = (
        t.groupBy("policy_no")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct(F.struct("fix_eff_date", "fix_exp_date")).alias("distinct_versions"),
        )
        .where(F.col("listings") >= 2)
    )
    seen = ledger.select("policy_no").distinct().withColumn("in_ledger", F.lit(True))
    return conflicts.join(seen, "policy_no", "left").select(
        "policy_no",
        "listings",
        "distinct_versions",
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
    )


def correction_fanout(segments: DataFrame, fixes: DataFrame) -> DataFrame:
    """Audit of the correction join, per snapshot, without materialising it.

    The register is aggregated per policy (and per policy and start date), so
    each segment meets one summary row: rows_out, corrected and start_changed
    follow from the counts. A policy listed very often costs one row here,
    not one row per listing.
    """
    t = typed_fixes(fixes)
    per_policy = t.groupBy("policy_no").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("fix_eff_date").alias("with_start"),
    )
    per_start = (
        t.where(F.col("fix_eff_date").isNotNull())
        .groupBy(F.col("policy_no").alias("s_policy_no"), F.col("fix_eff_date").alias("s_eff"))
        .agg(F.count(F.lit(1)).alias("same_start"))
    )
    seg = segments.select("as_of_date", "policy_no", "eff_date")
    j = seg.join(per_policy, "policy_no", "left").join(
        per_start,
        (seg["policy_no"] == per_start["s_policy_no"]) & (seg["eff_date"] == per_start["s_eff"]),
        "left",
    )
    listings = F.coalesce("listings", F.lit(0))
    changed = F.coalesce("with_start", F.lit(0)) - F.coalesce("same_start", F.lit(0))
    return j.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("segments_in"),
        F.sum(F.greatest(listings, F.lit(1))).cast("bigint").alias("rows_out"),
        count_where(listings > 0).alias("corrected"),
        F.sum(changed).cast("bigint").alias("start_changed"),
    )
