"""Calendar exposure: how many cover days fall into each calendar year.

The valuation year (the year of the snapshot date) is split at the snapshot
date: part 1 runs through the snapshot date, part 2 starts the day after.
Cover is taken from the uncorrected envelope, both ends counted.

All values are row-local, so exposure is a projection: no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uwledger.config import DEFAULT, Settings
from uwledger.functions import count_where, overlap_days, year_end, year_start, zero_sum

VALUATION_PART_1 = "days_valuation_1"
VALUATION_PART_2 = "days_valuation_2"


def exposure_years(s: Settings = DEFAULT) -> range:
    return range(s.exposure_first_year, s.exposure_last_year + 1)


def year_days(eff: Column, exp: Column, year: int) -> Column:
    """Cover days in one calendar year."""
    return overlap_days(eff, exp, year_start(year), year_end(year))


def valuation_split(eff: Column, exp: Column, valuation: Column) -> tuple[Column, Column]:
    """Cover days of the valuation year up to and after the valuation date."""
    y = F.year(valuation)
    first = F.make_date(y, F.lit(1), F.lit(1))
    last = F.make_date(y, F.lit(12), F.lit(31))
    part1 = overlap_days(eff, exp, first, valuation)
    part2 = overlap_days(eff, exp, F.date_add(valuation, 1), last)
    return part1, part2


def add_exposure(segments: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Append `days_<year>` for each horizon year and the valuation-year split.

    `days_<year>` counts the whole calendar year; for the valuation year the
    two `days_valuation_*` columns split that count at the snapshot date.
    The schema is fixed, whatever snapshots the data holds.
    """
    eff, exp = F.col("eff_date"), F.col("exp_date")
    cols = {f"days_{y}": year_days(eff, exp, y) for y in exposure_years(s)}
    p1, p2 = valuation_split(eff, exp, F.col("as_of_date"))
    cols[VALUATION_PART_1] = p1
    cols[VALUATION_PART_2] = p2
    return segments.withColumns(cols)


def exposure_by_class(segments: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Cover days per snapshot, class and period, summed over segments.

    Periods are the horizon years, with the valuation year replaced by
    '<year>_1' and '<year>_2'. Segments without an end date are left out.
    Aggregates first over wide day columns (one pass, partial aggregation),
    then unpivots the small per-class result into one row per period.
    """
    eff, exp, val = F.col("eff_date"), F.col("exp_date"), F.col("as_of_date")
    val_year = F.year(val)
    p1, p2 = valuation_split(eff, exp, val)
    periods: list[tuple[str, Column]] = []
    for y in exposure_years(s):
        in_val = val_year == F.lit(y)
        periods.append((str(y), F.when(~in_val, year_days(eff, exp, y))))
        periods.append((f"{y}_1", F.when(in_val, p1)))
        periods.append((f"{y}_2", F.when(in_val, p2)))

    aggs = []
    for i, (_, days) in enumerate(periods):
        aggs.append(F.sum(days).cast("bigint").alias(f"d{i}"))
        aggs.append(count_where(days > 0).alias(f"n{i}"))
    # A period exists for a snapshot exactly when its days column is set.
    wide = (
        segments.where(exp.isNotNull())
        .groupBy("as_of_date", "cob")
        .agg(*aggs)
    )
    stacked = ", ".join(f"'{name}', d{i}, n{i}" for i, (name, _) in enumerate(periods))
    return (
        wide.select(
            "as_of_date",
            "cob",
            F.expr(f"stack({len(periods)}, {stacked}) as (period, days, segments)"),
        )
        .where(F.col("days").isNotNull())
        .select("as_of_date", "cob", "period", "days", F.col("segments").cast("bigint"))
    )


def premium_by_period(facts: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Written premium, commission (with override) and reinsurance (less its
    commission) of policy facts, spread over the calendar periods of cover.

    Every day of the (corrected) cover carries the same share, but for credit
    lines, whose premium and commission fall on the first day. Periods are the
    horizon years, the valuation year in two parts, and what lies before and after
    the horizon. Facts without a period of cover are 'undated'.
    """
    eff, exp, val = F.col("eff_date"), F.col("exp_date"), F.col("as_of_date")

    def period(name: str, first: Column, last: Column) -> Column:
        return F.struct(F.lit(name).alias("period"), first.alias("first"), last.alias("last"))

    periods = [
        period(f"before_{s.exposure_first_year}", F.least(eff, year_start(s.exposure_first_year)), year_end(s.exposure_first_year - 1)),
        period(f"after_{s.exposure_last_year}", year_start(s.exposure_last_year + 1), F.greatest(exp, year_end(s.exposure_last_year))),
    ]
    for y in exposure_years(s):
        split = F.year(val) == F.lit(y)
        periods.append(F.when(~split, period(str(y), year_start(y), year_end(y))))
        periods.append(F.when(split, period(f"{y}_1", year_start(y), val)))
        periods.append(F.when(split, period(f"{y}_2", F.date_add(val, 1), year_end(y))))

    dated = F.coalesce(F.col("policy_period") >= 1, F.lit(False))
    covered = F.filter(F.array(*periods), lambda p: overlap_days(eff, exp, p["first"], p["last"]) > 0)
    undated = F.array(period("undated", eff, exp))
    # A fact becomes one row for each period that it covers, rarely more than three.
    rows = facts.withColumn("p", F.explode(F.when(dated, covered).otherwise(undated)))

    first, last = F.col("p.first"), F.col("p.last")
    by_day = F.when(dated, overlap_days(eff, exp, first, last) / F.col("policy_period")).otherwise(F.lit(1.0))
    at_once = F.when(~dated | eff.between(first, last), F.lit(1.0)).otherwise(F.lit(0.0))
    share = F.when(F.col("is_credit"), at_once).otherwise(by_day)
    return rows.groupBy("as_of_date", "cob", F.col("p.period").alias("period")).agg(
        zero_sum((F.col("premium") - F.col("discount")).cast("double") * share).alias("premium"),
        zero_sum((F.col("commission").cast("double") + F.col("override_amount")) * share).alias("commission"),
        zero_sum((F.col("ri_premium").cast("double") - F.col("ri_comm")) * by_day).alias("reinsurance"),
    )
