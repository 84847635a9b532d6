"""Override-commission ratios from the prior profitability study.

The study is a spreadsheet export with every cell as text. Its cells are
typed first (unreadable text becomes null), then the ratio of override paid
to gross earned premium is measured per underwriting year, source, class,
group flag and package, and applied to the segments' written premium.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uwledger.config import DEFAULT, Settings
from uwledger.functions import clean_cell, normalize_name, parse_number, parse_whole_number

RATIO_KEYS = ("uw_year", "sob_group", "cob", "is_group", "pckg_desc")

def type_prior_study(raw: DataFrame) -> DataFrame:
    """Type the all-text study: trimmed text, whole-number year, numeric amounts.

    Blank cells become null; text keeps its case. Amounts in plain or
    scientific notation parse; thousands separators and words give null.
    """
    return raw.select(
        "sheet_row",
        parse_whole_number("uw_year").alias("uw_year"),
        clean_cell("marketing_name").alias("marketing_name"),
        clean_cell("account_name").alias("account_name"),
        clean_cell("cob").alias("cob"),
        clean_cell("is_group").alias("is_group"),
        clean_cell("pckg_desc").alias("pckg_desc"),
        parse_number("ovr_idr").alias("ovr_idr"),
        parse_number("gross_ep").alias("gross_ep"),
    )


def study_source(marketing_name: Column, account_name: Column, s: Settings = DEFAULT) -> Column:
    """Source as written in the study: the key account, else the account itself."""
    key = F.lit(s.key_account)
    return F.when(marketing_name == key, key).when(marketing_name != key, account_name)


def override_ratios(typed: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """One override ratio per (year, source, class, group flag, package).

    Ratios are measured on the source as written, so spelling variants of an
    account are measured apart; they then meet on the upper-cased source and
    the highest ratio wins. A ratio with no earned premium is null. Both
    steps are hash aggregates with a map-side phase, so a source that holds
    much of the study does not load one task.
    """
    mn = F.col("marketing_name")
    per_spelling = (
        typed.select(
            "uw_year",
            study_source(mn, F.col("account_name"), s).alias("source"),
            "cob",
            "is_group",
            F.when(mn == F.lit(s.key_account), F.col("pckg_desc")).alias("pckg_desc"),
            "ovr_idr",
            "gross_ep",
        )
        .groupBy("uw_year", "source", "cob", "is_group", "pckg_desc")
        .agg(
            F.coalesce(F.sum("ovr_idr"), F.lit(0.0)).alias("ovr"),
            F.sum("gross_ep").alias("gep"),
        )
        .select(
            "uw_year",
            normalize_name("source").alias("sob_group"),
            "cob",
            "is_group",
            "pckg_desc",
            F.when(F.col("gep") != 0, F.col("ovr") / F.col("gep")).alias("override_ratio"),
        )
    )
    return per_spelling.groupBy(*RATIO_KEYS).agg(F.max("override_ratio").alias("override_ratio"))


def attach_override_ratio(segments: DataFrame, ratios: DataFrame) -> DataFrame:
    """Look up each segment's override ratio on the five keys, null matching null.

    Ratios are unique per key, so the join never adds rows. Null-safe
    equality is still an equi-join, so the planner may hash or sort-merge it,
    and adaptive execution broadcasts the ratios when they turn out small.
    """
    r = ratios.select(*[F.col(k).alias(f"r_{k}") for k in RATIO_KEYS], "override_ratio")
    cond = segments["uw_year"].eqNullSafe(r["r_uw_year"])
    for k in RATIO_KEYS[1:]:
        cond = cond & segments[k].eqNullSafe(r[f"r_{k}"])
    return segments.join(r, cond, "left").drop(*[f"r_{k}" for k in RATIO_KEYS])


def ratio_match_counts(segments: DataFrame, matched: DataFrame) -> DataFrame:
    """Per snapshot: segments before the ratio join and rows after it (equal
    unless the ratios repeat a key), how many found a ratio, how many of
    those through a null package, and how many found none."""
    has = F.col("override_ratio").isNotNull()
    before = segments.groupBy("as_of_date").agg(F.count(F.lit(1)).alias("segments"))
    after = matched.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("rows_after_join"),
        F.count_if(has).alias("with_ratio"),
        F.count_if(has & F.col("pckg_desc").isNull()).alias("with_ratio_null_package"),
        F.count_if(~has).alias("without_ratio"),
    )
    return before.join(after, "as_of_date", "full")
