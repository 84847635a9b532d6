"""Claim development: how the claims of each underwriting year grow as they age,
and what they are expected to come to.

A development year is a year of age at the snapshot date: claims booked in the
twelve months up to the snapshot belong to the latest one, claims booked in the
twelve months before that to the one before. Ages that lie ahead are projected
by chain ladder, with the growth that older underwriting years showed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uwledger.config import DEFAULT, Settings
from uwledger.functions import zero_sum
from uwledger.operators.segments import ROLLUP_INPUTS, SEGMENT_KEYS, classify_lines, in_scope
from uwledger.schemas import SUM_MONEY


def full_years_since(booked: Column, valuation: Column) -> Column:
    """Earlier anniversaries of the valuation date on or after the booking date."""
    years = F.year(valuation) - F.year(booked)
    passed = F.add_months(valuation, -12 * years) >= booked
    return F.greatest(F.when(passed, years).otherwise(years - 1), F.lit(0))


def claim_movements(ledger: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Gross claims of in-scope segments per snapshot, class, underwriting year and
    development year in which they were booked.

    The scope and the year belong to the whole segment, so lines are first summed
    per segment and age, which leaves a few rows for even the largest segment, and
    those meet in their segment.
    """
    aged = ledger.select(*ROLLUP_INPUTS, full_years_since(F.to_date("booked_at"), F.col("as_of_date")).alias("age"))
    lines = classify_lines(aged, s, "age")
    sums = lines.groupBy(*SEGMENT_KEYS, "age").agg(
        zero_sum("premium").cast(SUM_MONEY).alias("premium"),
        zero_sum("gross_claim").cast(SUM_MONEY).alias("claim"),
        F.min("eff_date").alias("eff_date"),
    )
    segments = sums.groupBy(*SEGMENT_KEYS).agg(
        F.sum("premium").alias("premium"),
        F.min("eff_date").alias("eff_date"),
        F.collect_list(F.struct("age", "claim")).alias("moves"),
    )
    moves = segments.where(in_scope(s)).select("as_of_date", "cob", F.year("eff_date").alias("uw_year"), F.inline("moves"))
    dev_year = F.greatest(F.year("as_of_date") - F.col("uw_year") - F.col("age"), F.lit(0))
    return moves.groupBy("as_of_date", "cob", "uw_year", dev_year.alias("dev_year")).agg(
        F.sum("claim").cast(SUM_MONEY).alias("claim")
    )


def claim_triangle(movements: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Accumulated claims per snapshot, class, underwriting year and development
    year, with ages after the snapshot projected.

    Every class has a row for each year since the first one and each age, 0 where
    nothing was claimed. The factor to an age is the claims at that age over those
    a year younger, of all underwriting years old enough; 1 if there were none.
    """
    last = F.year("as_of_date") - F.lit(s.first_uw_year)
    cells = (
        movements.groupBy("as_of_date", "cob")
        .agg(F.collect_list(F.struct("uw_year", "dev_year", "claim")).alias("moves"))
        .withColumn("uw_year", F.explode(F.sequence(F.lit(s.first_uw_year), F.year("as_of_date"))))
        .withColumn("dev_year", F.explode(F.sequence(F.lit(0), last)))
    )

    def claimed(by: Column) -> Column:
        own = F.filter("moves", lambda m: (m["uw_year"] == F.col("uw_year")) & (m["dev_year"] <= by))
        return F.aggregate(own, F.lit(0).cast(SUM_MONEY), lambda total, m: (total + m["claim"]).cast(SUM_MONEY))

    cells = cells.select(
        "as_of_date",
        "cob",
        "uw_year",
        "dev_year",
        claimed(F.col("dev_year")).alias("claim"),
        claimed(F.col("dev_year") - 1).alias("before"),
        (F.col("dev_year") > F.year("as_of_date") - F.col("uw_year")).alias("projected"),
    )
    age = Window.partitionBy("as_of_date", "cob", "dev_year")
    known = ~F.col("projected")
    growth = F.try_divide(
        F.sum(F.when(known, F.col("claim"))).over(age).cast("double"),
        F.sum(F.when(known, F.col("before"))).over(age).cast("double"),
    )
    cells = cells.withColumn("factor", F.when(F.col("projected"), F.coalesce(growth, F.lit(1.0))))
    ahead = Window.partitionBy("as_of_date", "cob", "uw_year").orderBy("dev_year")
    factors = F.collect_list("factor").over(ahead)
    return cells.withColumn("factors", factors).select(
        "as_of_date",
        "cob",
        "uw_year",
        "dev_year",
        F.aggregate("factors", F.col("claim").cast("double"), lambda claim, factor: claim * factor).alias("claim"),
        "projected",
    )
