"""Checks and profiles of the raw ledger: snapshots, re-sent lines, invalid
lines, name spellings, arrival lateness and policy concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uwledger.functions import count_where, normalize_name, zero_sum
from uwledger.schemas import SUM_MONEY

def snapshot_dates(ledger: DataFrame) -> DataFrame:
    """Snapshot dates present, with their row counts and latest arrival."""
    return ledger.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.max("loaded_at").alias("last_loaded_at")
    )


def snapshot_load_summary(ledger: DataFrame) -> DataFrame:
    """Rows, distinct policies and exact premium total per snapshot."""
    return ledger.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count_distinct("policy_no").alias("policies"),
        zero_sum("our_premium").cast(SUM_MONEY).alias("premium_total"),
    )


def quarantine_reason() -> F.Column:
    """First failing check of a line, or null when the line is valid."""
    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)) == 0

    empty = z("our_premium") & z("claim_os") & z("claim_paid") & z("claim_os_ri")
    return (
        F.when(F.col("eff_date").isNull(), F.lit("no_start"))
        .when(F.col("exp_date") < F.col("eff_date"), F.lit("end_before_start"))
        .when(empty, F.lit("empty"))
    )


def split_quarantine(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid lines (unchanged) and failing lines with their reason."""
    tagged = ledger.withColumn("reason", quarantine_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad


def resent_lines(ledger: DataFrame) -> DataFrame:
    """Per snapshot and policy: lines delivered more than once and what the
    extra copies carry. Copies are exact, so a line's premium is the same on
    every copy."""
    per_line = ledger.groupBy("as_of_date", "policy_no", "row_seq").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.coalesce("our_premium", F.lit(0))).alias("p"),
    )
    extra = F.col("n") - 1
    return (
        per_line.where(F.col("n") > 1)
        .groupBy("as_of_date", "policy_no")
        .agg(
            F.count(F.lit(1)).alias("resent_lines"),
            F.sum(extra).cast("bigint").alias("extra_rows"),
            F.sum(extra * F.col("p")).cast(SUM_MONEY).alias("extra_premium"),
        )
    )


def insured_name_variants(ledger: DataFrame) -> DataFrame:
    """Normalised insured names reached from two or more raw spellings."""
    # Lines are counted per spelling and policy first, so the two distinct counts
    # shuffle those counts and not every line twice over.
    counts = ledger.groupBy("insured_name", "policy_no").agg(F.count(F.lit(1)).alias("lines"))
    return (
        counts.withColumn("name", normalize_name("insured_name"))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count_distinct("insured_name").alias("spellings"),
            F.sum("lines").alias("lines"),
            F.count_distinct("policy_no").alias("policies"),
        )
        .where(F.col("spellings") >= 2)
        .withColumnRenamed("name", "insured_name")
    )


HOUR_MICROS = 3_600_000_000


def lag_hours() -> F.Column:
    """Whole hours from booking to arrival in the warehouse, rounded down.

    The lag is taken in microseconds and rounded down to a whole multiple of
    an hour before dividing, so the division is exact for negative lags too.
    """
    micros = F.expr("timestampdiff(MICROSECOND, booked_at, loaded_at)")
    whole = micros - F.pmod(micros, F.lit(HOUR_MICROS))
    return (whole / F.lit(HOUR_MICROS)).cast("bigint")


def late_arrival_profile(ledger: DataFrame, late_hours: int = 72) -> DataFrame:
    """Per booking month: lines, lines arriving at least `late_hours` late,
    and the largest lag, to size a streaming watermark."""
    lag = lag_hours()
    return (
        ledger.select(F.trunc(F.to_date("booked_at"), "month").alias("booked_month"), lag.alias("lag"))
        .groupBy("booked_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            count_where(F.col("lag") >= late_hours).alias("late_lines"),
            F.max("lag").alias("max_lag_hours"),
        )
    )


def hot_policies(ledger: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Policies holding more than `min_share` of a snapshot's lines.

    The totals have one row per snapshot date, so they are broadcast: a window
    or a shuffle on the date would bring a whole snapshot to one task.
    """
    per_policy = ledger.groupBy("as_of_date", "policy_no").agg(
        F.count(F.lit(1)).alias("lines"), zero_sum("our_premium").cast(SUM_MONEY).alias("premium")
    )
    # Snapshot totals are summed from the per-policy counts (partially
    # aggregated, one row per policy) rather than counted from the lines.
    totals = per_policy.groupBy("as_of_date").agg(F.sum("lines").alias("snapshot_rows"))
    return (
        per_policy.join(F.broadcast(totals), "as_of_date")
        .where(F.col("lines") > F.lit(min_share) * F.col("snapshot_rows"))
        .select(
            "as_of_date",
            "policy_no",
            "lines",
            (F.col("lines") / F.col("snapshot_rows")).alias("line_share"),
            "premium",
        )
    )
