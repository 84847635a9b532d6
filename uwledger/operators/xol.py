"""Excess-of-loss recoveries.

Claims of the in-scope segments of policies with excess-of-loss terms are
summed per snapshot, policy and insured; the recovery is what the insurer
keeps above its retention. Recoveries are then attached to segments on
snapshot and policy, so a policy with several insured names repeats its
segments and each segment receives its policy's whole recovery. The jobs keep
that behaviour; `xol_fanout` shows its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uwledger.functions import zero_sum
from uwledger.schemas import SUM_MONEY

RECOVERY_KEYS = ("as_of_date", "policy_no")


def xol_segments(segments: DataFrame, terms: DataFrame) -> DataFrame:
    """Segments of policies that have excess-of-loss terms."""
    return segments.join(terms.select("policy_no"), "policy_no", "left_semi")


def xol_claims(segments: DataFrame, terms: DataFrame) -> DataFrame:
    """Gross, ceded and net claims per snapshot, policy and insured."""
    return (
        xol_segments(segments, terms)
        .groupBy("as_of_date", "policy_no", "insured_name")
        .agg(
            zero_sum("gross_claim").cast(SUM_MONEY).alias("gross_claim"),
            zero_sum("ri_claim").cast(SUM_MONEY).alias("ri_claim"),
        )
        .withColumn("net_claim", (F.col("gross_claim") - F.col("ri_claim")).cast(SUM_MONEY))
    )


def xol_recovery(claims: DataFrame, terms: DataFrame) -> DataFrame:
    """Retained loss and recovery per snapshot, policy and insured.

    'cap': the insurer keeps the net claim up to the retention. 'share': it
    keeps a fixed share of the retention whatever the loss, so the recovery
    can be negative. Any other kind keeps nothing. No floor, no rescaling.
    """
    t = terms.select("policy_no", "kind", "retention", "share")
    net = F.col("net_claim").cast("double")
    retained = (
        F.when(F.col("kind") == "cap", F.least(net, F.col("retention")))
        .when(F.col("kind") == "share", F.col("share") * F.col("retention"))
        .otherwise(F.lit(0.0))
    )
    return (
        claims.join(t, "policy_no", "left")
        .withColumn("retained", retained)
        .select(
            "as_of_date",
            "policy_no",
            "insured_name",
            "retained",
            ((F.col("gross_claim") - F.col("ri_claim")).cast("double") - F.col("retained")).alias(
                "xol_amount"
            ),
        )
    )


def allocate_recovery(facts: DataFrame, recovery: DataFrame) -> DataFrame:
    """Spread each recovery over the rows of its snapshot, policy and insured
    in proportion to their net claims (equally when those sum to 0).

    The rows of a recovery receive exactly the recovery in total, and no row
    is repeated. Totals come from an aggregate over the excess-of-loss rows
    only, joined back on the recovery key.
    """
    keys = ("as_of_date", "policy_no", "insured_name")
    net = F.col("gross_claim") - F.col("ri_claim")
    r = recovery.select(*[F.col(k).alias(f"x_{k}") for k in keys], F.col("xol_amount").alias("x_recovery"))

    def on(left: DataFrame, right: DataFrame, prefix: str):
        cond = left["as_of_date"] == right[f"{prefix}as_of_date"]
        cond = cond & (left["policy_no"] == right[f"{prefix}policy_no"])
        return cond & left["insured_name"].eqNullSafe(right[f"{prefix}insured_name"])

    rows = facts.join(r, on(facts, r, "x_"), "left_semi")
    totals = rows.groupBy(*keys).agg(
        F.sum(net).alias("t_net"), F.count(F.lit(1)).alias("t_rows")
    ).select(*[F.col(k).alias(f"t_{k}") for k in keys], "t_net", "t_rows")
    joined = facts.join(r, on(facts, r, "x_"), "left").join(totals, on(facts, totals, "t_"), "left")
    share = F.when(F.col("t_net") != 0, net.cast("double") / F.col("t_net").cast("double")).otherwise(F.lit(1.0) / F.col("t_rows"))
    return joined.withColumn("xol_amount", F.col("x_recovery") * share).drop(
        *[f"x_{k}" for k in keys], "x_recovery", *[f"t_{k}" for k in keys], "t_net", "t_rows"
    )


def attach_recovery(facts: DataFrame, recovery: DataFrame) -> DataFrame:
    """Attach recoveries on snapshot and policy (not insured): one row per
    matching recovery row, and 0 where the policy has none."""
    r = recovery.select(
        F.col("as_of_date").alias("x_as_of_date"),
        F.col("policy_no").alias("x_policy_no"),
        "xol_amount",
    )
    cond = (facts["as_of_date"] == r["x_as_of_date"]) & (facts["policy_no"] == r["x_policy_no"])
    return facts.join(r, cond, "left").drop("x_as_of_date", "x_policy_no")


def attach_mean_recovery(facts: DataFrame, recovery: DataFrame) -> DataFrame:
    """Attach one row per snapshot and policy: the number of its recoveries as
    `recoveries` (1 where there is none) and their mean as `xol_amount`.

    A row then stands for the rows that `attach_recovery` would make of it;
    measures times `recoveries` have the same sums.
    """
    r = recovery.groupBy(*RECOVERY_KEYS).agg(
        F.avg(F.coalesce("xol_amount", F.lit(0.0))).alias("xol_amount"), F.count(F.lit(1)).cast("int").alias("recoveries")
    )
    joined = facts.join(r, list(RECOVERY_KEYS), "left")
    return joined.withColumn("recoveries", F.coalesce("recoveries", F.lit(1)))


def xol_fanout(segments: DataFrame, recovery: DataFrame, terms: DataFrame) -> DataFrame:
    """Per snapshot and policy: segments, rows after the recovery join, and the
    recovery those rows carry in total. Computed from counts, not by joining."""
    seg = xol_segments(segments, terms).groupBy(*RECOVERY_KEYS).agg(
        F.count(F.lit(1)).alias("segments")
    )
    rec = recovery.groupBy(*RECOVERY_KEYS).agg(
        F.count(F.lit(1)).alias("r"), F.sum("xol_amount").alias("recovery")
    )
    j = seg.join(rec, list(RECOVERY_KEYS), "left")
    r = F.coalesce("r", F.lit(1))
    return j.select(
        *RECOVERY_KEYS,
        "segments",
        (F.col("segments") * r).cast("bigint").alias("rows_out"),
        (F.col("segments") * F.coalesce("recovery", F.lit(0.0))).alias("recovery_applied"),
    )
