"""What happens to a policy over time: cover in force, claims against a limit,
changes, and who held it when.

One policy may hold a large share of all lines. Orders within a policy are therefore
worked out day by day first. Only what a day hands on to the next one, a row for
each day, is ordered over the whole life of the policy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uwledger.config import DEFAULT, Settings
from uwledger.functions import zero_sum
from uwledger.operators.segments import SEGMENT_KEYS, classify_lines, gross_claim_expr, in_scope
from uwledger.schemas import SUM_MONEY

POLICY = ("as_of_date", "policy_no")
INSURED = ("as_of_date", "insured_name")
LINE_ORDER = ("booked_at", "row_seq")


def peak_cover(segments: DataFrame) -> DataFrame:
    """The largest premium in force on one day for each snapshot and insured party,
    the first such day, and the policies then in force.

    `segments` are in scope, so each has a premium. A segment is in force from its
    first to its last day. Its premium is added on the first and taken off after
    the last; these changes are summed per day, so an insured party has a row for
    each day at most, however many segments it has.
    """
    covers = segments.where("insured_name is not null and exp_date >= eff_date")
    change = lambda day, amount: F.struct(day.alias("day"), amount.cast(SUM_MONEY).alias("change"))
    changes = F.array(change(F.col("eff_date"), F.col("premium")), change(F.date_add("exp_date", 1), -F.col("premium")))
    days = covers.select(*INSURED, F.inline(changes)).groupBy(*INSURED, "day").agg(F.sum("change").cast(SUM_MONEY).alias("change"))
    running = F.sum("change").over(Window.partitionBy(*INSURED).orderBy("day")).cast(SUM_MONEY)
    totals = days.select(*INSURED, "day", running.alias("premium"))
    # The first of the days with the largest premium.
    peak = totals.groupBy(*INSURED).agg(F.max(F.struct("premium", (-F.unix_date("day")).alias("first"))).alias("peak"))
    peak = peak.select(*INSURED, F.col("peak.premium").alias("peak_premium"), F.date_from_unix_date(-F.col("peak.first")).alias("peak_day"))
    then = covers.join(peak, list(INSURED)).where("peak_day between eff_date and exp_date")
    return then.groupBy(*INSURED, "peak_premium", "peak_day").agg(F.count_distinct("policy_no").alias("policies"))


def day_of(moment: str = "booked_at") -> Column:
    return F.to_date(moment).alias("day")


def carried_over(days: DataFrame, keys: tuple[str, ...], value: Column, name: str) -> DataFrame:
    """Add `name`: `value` over all earlier days of the same keys."""
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn(name, value.over(earlier))


def holder_at_claim(ledger: DataFrame) -> DataFrame:
    """Each claim line with the account on the policy's latest premium line booked
    strictly before it (`holder` and `held_line`, null if there is none).

    A re-sent line counts once. Of premium lines booked at one moment, the one with
    the highest row_seq holds. Refunds and lines without premium hold nothing.
    """
    lines = ledger.select(
        "row_seq", *POLICY, "booked_at", "account_name", day_of(), gross_claim_expr().cast("decimal(24,4)").alias("gross_claim"),
        F.when(F.col("our_premium") > 0, F.struct("booked_at", "row_seq", "account_name")).alias("held"),
    )
    lines = lines.where("gross_claim <> 0 or held is not null").dropDuplicates(["row_seq"])
    days = carried_over(lines.groupBy(*POLICY, "day").agg(F.max("held").alias("held")), POLICY, F.max("held"), "before")
    moment = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', booked_at)")
    earlier = Window.partitionBy(*POLICY, "day").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("moment", moment).withColumn("today", F.max("held").over(earlier))
    joined = lines.where("gross_claim <> 0").join(days.select(*POLICY, "day", "before"), [*POLICY, "day"])
    held = F.coalesce("today", "before")
    return joined.select(
        "row_seq", *POLICY, "gross_claim", F.col("account_name").alias("claim_account"),
        held["account_name"].alias("holder"), held["row_seq"].alias("held_line"),
    )


def change_history(ledger: DataFrame) -> DataFrame:
    """Versions of each policy: successive lines, in booking order, with the same
    branch, class and account, and the time from which to which they are valid.

    A re-sent line counts once. A combination that returns after another opens a
    new version; the last version is valid without an end.
    """
    terms = F.struct("branch", "cob", "account_name")
    lines = ledger.select(*POLICY, *LINE_ORDER, day_of(), terms.alias("terms")).dropDuplicates(["row_seq"])
    within = Window.partitionBy(*POLICY, "day").orderBy(*LINE_ORDER)
    previous = F.lag("terms").over(within)
    lines = lines.withColumn("changes", (previous.isNotNull() & ~previous.eqNullSafe(F.col("terms"))).cast("int"))
    lines = lines.withColumn("first_of_day", previous.isNull())

    order = F.struct(*LINE_ORDER)
    days = lines.groupBy(*POLICY, "day").agg(
        F.min_by("terms", order).alias("first"), F.max_by("terms", order).alias("last"), F.sum("changes").alias("changes")
    )
    by_day = Window.partitionBy(*POLICY).orderBy("day")
    days = days.withColumn("opens", (~F.lag("last").over(by_day).eqNullSafe(F.col("first"))).cast("int"))
    # The version of the first line of each day.
    begins = F.sum(F.col("opens") + F.col("changes")).over(by_day) - F.col("changes")
    days = days.select(*POLICY, "day", "opens", begins.alias("begins"))

    lines = lines.join(days, [*POLICY, "day"])
    lines = lines.withColumn("version", (F.col("begins") + F.sum("changes").over(within)).cast("int"))
    # A line that opens a version also ends the one before it.
    opener = (F.col("changes") == 1) | (F.col("first_of_day") & (F.col("opens") == 1))
    none = lambda c: F.lit(None).cast(lines.schema[c].dataType)
    own = F.struct("version", "terms", F.col("booked_at").alias("valid_from"), none("booked_at").alias("valid_to"), F.lit(1).alias("lines"))
    ended = F.struct((F.col("version") - 1).alias("version"), none("terms").alias("terms"), none("booked_at").alias("valid_from"), F.col("booked_at").alias("valid_to"), F.lit(0).alias("lines"))
    parts = F.when(opener & (F.col("version") > 1), F.array(own, ended)).otherwise(F.array(own))
    versions = lines.select(*POLICY, F.inline(parts)).groupBy(*POLICY, "version").agg(
        F.max("terms").alias("terms"), F.min("valid_from").alias("valid_from"), F.min("valid_to").alias("valid_to"), F.sum("lines").alias("lines")
    )
    return versions.select(*POLICY, "version", "terms.branch", "terms.cob", "terms.account_name", "valid_from", "valid_to", "lines")


def limit_use(ledger: DataFrame, terms: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """How claims use up the retention of policies with capped excess-of-loss cover,
    for each insured party and day with a claim.

    Claims are net of reinsurance, on the lines of segments in scope, re-sent copies
    counted. The insurer retains what has been claimed to date up to the retention;
    reinsurers pay the rest. Claims that fall again free the limit.

    Lines are summed per segment and day before anything is ordered.
    """
    caps = terms.where("kind = 'cap'").select("policy_no", "retention")
    lines = classify_lines(ledger.join(caps, "policy_no", "left_semi"), s, "booked_at")
    claim = F.col("gross_claim") - F.col("ri_claim")
    days = lines.groupBy(*SEGMENT_KEYS, F.to_date("booked_at").alias("booked_day")).agg(
        zero_sum("premium").cast(SUM_MONEY).alias("premium"), F.sum(claim).cast(SUM_MONEY).alias("claim"),
        F.max(claim != 0).alias("claimed"), F.min("eff_date").alias("eff_date"),
    )
    segment = Window.partitionBy(*SEGMENT_KEYS)
    days = days.withColumns({"premium": F.sum("premium").over(segment), "eff_date": F.min("eff_date").over(segment)})
    key = (*POLICY, "insured_name")
    days = days.where(in_scope(s)).groupBy(*key, "booked_day").agg(
        F.sum("claim").cast(SUM_MONEY).alias("claim"), F.max("claimed").alias("claimed")
    )
    to_date = F.sum("claim").over(Window.partitionBy(*key).orderBy("booked_day")).cast(SUM_MONEY)
    used = days.where("claimed").withColumn("claim_to_date", to_date).join(caps, "policy_no")
    total = F.col("claim_to_date").cast("double")
    used = used.withColumn("retained", F.least(total, "retention"))
    return used.select(
        *key, "booked_day", "claim", "claim_to_date", "retained", (total - F.col("retained")).alias("recovery"),
        (total >= F.col("retention")).alias("used_up"),
    )
