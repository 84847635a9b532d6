"""Portfolio analytics over segments and ledger lines: class mixes, channel
and term profiles, exposure, restatement effects, rankings, approximate
distinct counts and quantiles, and snapshot-to-snapshot movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uwledger.config import DEFAULT, Settings
from uwledger.functions import count_where, normalize_name, zero_sum
from uwledger.operators.earning import restated_ri_comm
from uwledger.operators.segments import gross_claim_expr
from uwledger.schemas import SUM_MONEY


def equipment_class_mix(segments: DataFrame) -> DataFrame:
    """In-scope segments, GWP and gross claims per snapshot, year and
    equipment class."""
    return segments.groupBy("as_of_date", "uw_year", "equipment_class").agg(
        F.count(F.lit(1)).alias("segments"),
        zero_sum(F.col("premium") - F.col("discount")).cast(SUM_MONEY).alias("gwp"),
        zero_sum("gross_claim").cast(SUM_MONEY).alias("gross_claim"),
    )


def channel_and_term(segments: DataFrame) -> DataFrame:
    """In-scope segments and premium per snapshot, channel, underwriting year
    and month, and term class."""
    return (
        segments.withColumnRenamed("reclass_tob", "channel")
        .groupBy("as_of_date", "channel", "uw_year", "uw_month", "term_class")
        .agg(
            F.count(F.lit(1)).alias("segments"),
            zero_sum("premium").cast(SUM_MONEY).alias("premium"),
        )
    )


def ri_commission_restatement(segments: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Effect of the RI-commission restatement per snapshot, class and year."""
    new = restated_ri_comm(s)
    return segments.groupBy("as_of_date", "cob", "uw_year").agg(
        count_where(new.isNotNull()).alias("restated"),
        zero_sum("ri_comm").cast("double").alias("ri_comm_before"),
        zero_sum(F.coalesce(new, F.col("ri_comm").cast("double"))).alias("ri_comm_after"),
    )


def top_claim_policies(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The k policies with the largest gross claims per snapshot and class.

    Ranked with row_number over (snapshot, class); the filter on the rank
    lets Spark keep only the top k of each group inside every task before
    the shuffle, so a class with millions of policies ships k rows per task.
    """
    per_policy = ledger.groupBy("as_of_date", "cob", "policy_no").agg(
        F.sum(gross_claim_expr()).cast(SUM_MONEY).alias("gross_claim")
    )
    w = Window.partitionBy("as_of_date", "cob").orderBy(
        F.desc("gross_claim"), F.asc("policy_no")
    )
    return (
        per_policy.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("as_of_date", "cob", "rank", "policy_no", "gross_claim")
    )


def approx_insured_count(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct normalised insured names per snapshot and branch
    (HyperLogLog++ sketches, merged across tasks)."""
    return ledger.groupBy("as_of_date", "branch").agg(
        F.approx_count_distinct(normalize_name("insured_name"), rsd).alias("insured")
    )


def premium_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of positive line premium per
    snapshot and class; rank error at most n/accuracy."""
    p = F.col("our_premium").cast("double")
    q = F.percentile_approx(p, [0.5, 0.99], accuracy)
    return (
        ledger.where(F.col("our_premium") > 0)
        .groupBy("as_of_date", "cob")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("lines"))
        .select("as_of_date", "cob", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"), "lines")
    )


def snapshot_movement(segments: DataFrame, new_date, old_date) -> DataFrame:
    """Premium and gross claims per class and year in two snapshots, and the
    change in premium. A missing side counts as 0."""
    is_new = F.col("as_of_date") == F.lit(new_date)
    is_old = F.col("as_of_date") == F.lit(old_date) if old_date is not None else F.lit(False)
    zero = F.lit(0).cast(SUM_MONEY)

    def side(test, c):
        return F.coalesce(F.sum(F.when(test, F.col(c))), zero).cast(SUM_MONEY)

    return (
        segments.groupBy("cob", "uw_year")
        .agg(
            side(is_new, "premium").alias("premium_new"),
            side(is_old, "premium").alias("premium_old"),
            side(is_new, "gross_claim").alias("claim_new"),
            side(is_old, "gross_claim").alias("claim_old"),
        )
        .withColumn(
            "premium_change",
            (F.col("premium_new") - F.col("premium_old")).cast("decimal(31,4)"),
        )
    )
