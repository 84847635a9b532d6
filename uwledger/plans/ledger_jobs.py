"""Jobs over the raw ledger and the side tables: loading, validation,
segment roll-up and scope, classifications, lookups and audits.

Every function takes a Spark session and the folder holding the input tables
and returns a DataFrame; jobs that store a table write it first and return
what they stored (or its summary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uwledger.operators import (
    analytics,
    corrections,
    development,
    exposure,
    frequency,
    ledger_checks,
    override,
    parties,
    policy_events,
    xol,
)
from uwledger.operators.segments import SEGMENT_COLUMNS, build_segments, line_measures, rollup_segments, scope_counts
from uwledger.plans import pipeline
from uwledger.sources import read_date_fixes, read_prior_study, replace_snapshots, snapshots_of
from uwledger.workspace import cut_lineage, table_folder

# ------------------------------------------------------------------ loading


def load_ledger_snapshots(ledger: DataFrame, table: str) -> DataFrame:
    """Store the ledger partitioned by snapshot date, replacing only the
    snapshots present, and summarise what the table now holds for them."""
    return ledger_checks.snapshot_load_summary(replace_snapshots(ledger, table, snapshots_of(ledger)))


def ledger_snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the ledger with its declared schema into a snapshot-partitioned table."""
    table = table_folder(spark, "ledger", tables_dir)
    return load_ledger_snapshots(pipeline.ledger(spark, tables_dir), table)


def snapshot_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot dates present, which name each report output."""
    return ledger_checks.snapshot_dates(pipeline.ledger(spark, tables_dir))


def ledger_line_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incurred gross and ceded claims, ceded premium and commission per line."""
    return line_measures(pipeline.ledger(spark, tables_dir))


def ledger_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside lines that cannot be placed in a quarantine table, and store the
    others unchanged in a table of valid lines. Returns the former.

    Both tables then hold the lines of this ledger only: one that was put right
    moves from the first to the second."""
    ledger = pipeline.ledger(spark, tables_dir)
    good, bad = ledger_checks.split_quarantine(ledger)
    dates = snapshots_of(ledger)
    replace_snapshots(good, table_folder(spark, "valid_ledger", tables_dir), dates)
    stored = replace_snapshots(bad, table_folder(spark, "ledger_quarantine", tables_dir), dates)
    return stored.select("row_seq", "as_of_date", "policy_no", "reason")


def resent_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines delivered more than once, per snapshot and policy."""
    return ledger_checks.resent_lines(pipeline.ledger(spark, tables_dir))


def insured_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insured names written in several spellings that merge once normalised."""
    return ledger_checks.insured_name_variants(pipeline.ledger(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness of ledger lines per booking month."""
    return ledger_checks.late_arrival_profile(pipeline.ledger(spark, tables_dir))


def hot_policy_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies holding more than 1% of a snapshot's lines."""
    return ledger_checks.hot_policies(pipeline.ledger(spark, tables_dir))


# ------------------------------------------------------------------ segments


def segment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines rolled up to policy segments."""
    return pipeline.all_segments(spark, tables_dir).select(*SEGMENT_COLUMNS)


def segment_scope_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments per snapshot before and after the scope rule."""
    return scope_counts(pipeline.all_segments(spark, tables_dir))


def segment_channel_and_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope segments by channel, underwriting year and month, and term."""
    return analytics.channel_and_term(pipeline.segments(spark, tables_dir))


def equipment_class_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope business split by equipment class, per snapshot and year."""
    return analytics.equipment_class_mix(pipeline.segments(spark, tables_dir))


def calendar_exposure_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cover days per calendar year (valuation year split), summed by class."""
    return exposure.exposure_by_class(pipeline.segments(spark, tables_dir))


def ri_commission_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effect of restating RI commission of fronting LB and MS business."""
    return analytics.ri_commission_restatement(pipeline.segments(spark, tables_dir))


def merge_segment_snapshots(ledger: DataFrame, table: str) -> DataFrame:
    """Merge the segments of the snapshots in `ledger` into the segments table:
    their snapshots are replaced whole, other snapshots are left untouched.
    Returns the whole table."""
    segments = rollup_segments(ledger).select(*SEGMENT_COLUMNS)
    replace_snapshots(segments, table, snapshots_of(ledger))
    return ledger.sparkSession.read.schema(segments.schema).parquet(table).select(*SEGMENT_COLUMNS)


def segment_snapshot_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one current segments table: every snapshot in the input replaces
    its own partition, other snapshots stay as they are.

    Snapshots are merged one at a time, each from its own ledger lines, so a
    stop leaves whole snapshots and a rerun replaces them.
    """
    table = table_folder(spark, "segments", tables_dir)
    ledger = pipeline.ledger(spark, tables_dir)
    # Without a snapshot, the merge of nothing leaves an empty table to read.
    for part in [ledger.where(F.col("as_of_date") == F.lit(d)) for d in snapshots_of(ledger)] or [ledger]:
        merged = merge_segment_snapshots(part, table)
    return merged


def policy_segments_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope segments with classifications and calendar exposure, stored
    per snapshot."""
    segs = exposure.add_exposure(pipeline.segments(spark, tables_dir))
    dates = snapshots_of(pipeline.ledger(spark, tables_dir))
    return replace_snapshots(segs, table_folder(spark, "policy_segments", tables_dir), dates)


def snapshot_movement_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in segment premium and claims between the two latest snapshots."""
    led = pipeline.ledger(spark, tables_dir)
    latest = [
        r[0]
        for r in led.select("as_of_date").distinct().orderBy(F.desc("as_of_date")).limit(2).collect()
    ]
    new = latest[0] if latest else None
    old = latest[1] if len(latest) > 1 else None
    # Filtering the lines (not the segments) lets every scan of the ledger
    # skip the other snapshots.
    lines = led.where(F.col("as_of_date").isin(*[d for d in (new, old) if d is not None]))
    return analytics.snapshot_movement(build_segments(lines), new, old)


def top_claim_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 policies per snapshot and class by gross claims."""
    return analytics.top_claim_policies(pipeline.ledger(spark, tables_dir), 20)


def claim_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims of each class and underwriting year by age, projected to their ultimate amount."""
    return development.claim_triangle(development.claim_movements(pipeline.ledger(spark, tables_dir)))


def approx_insured_count_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct insured parties per snapshot and branch."""
    return analytics.approx_insured_count(pipeline.ledger(spark, tables_dir))


def premium_quantiles_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of positive line premium."""
    return analytics.premium_quantiles(pipeline.ledger(spark, tables_dir))


# ------------------------------------------------------------------ policies and parties


def peak_cover_by_insured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest premium in force on one day per insured party: where risk accumulates."""
    return policy_events.peak_cover(pipeline.segments(spark, tables_dir))


def insured_party_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insured names that are probably one party, misspellings included."""
    return parties.similar_names(pipeline.ledger(spark, tables_dir))


def intermediary_at_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intermediary that held the policy when each claim was booked."""
    return policy_events.holder_at_claim(pipeline.ledger(spark, tables_dir))


def policy_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the branch, class or intermediary of a policy changed."""
    return policy_events.change_history(pipeline.ledger(spark, tables_dir))


def claim_frequency_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effect of class, branch and term on the number of claims, the others held equal."""
    return frequency.frequency_factors(frequency.claim_cells(pipeline.ledger(spark, tables_dir)))


def aggregate_limit_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day, how claims use up the retention of capped excess-of-loss policies."""
    return policy_events.limit_use(pipeline.ledger(spark, tables_dir), pipeline.xol_terms(spark, tables_dir))


def insured_counts_any_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct insured parties for any mix of snapshot, branch, class and type.

    The summaries are stored per snapshot. Those of a new snapshot are added to the
    table from its own lines, and every level is answered from the table alone."""
    ledger, table = pipeline.ledger(spark, tables_dir), table_folder(spark, "insured_summaries", tables_dir)
    stored = replace_snapshots(parties.insured_summaries(ledger), table, snapshots_of(ledger))
    return parties.insured_counts(stored)


# ------------------------------------------------------------------ lookups


def prior_study_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-text prior study with typed year and amounts."""
    return override.type_prior_study(read_prior_study(spark, tables_dir))


def override_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Override-commission ratios per year, source, class, group flag and package."""
    return pipeline.ratios(spark, tables_dir)


def override_ratio_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments matched to override ratios on five null-safe keys."""
    segs = pipeline.segments(spark, tables_dir)
    return override.ratio_match_counts(
        segs, override.attach_override_ratio(segs, pipeline.ratios(spark, tables_dir))
    )


def date_fix_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies listed more than once in the date-correction register."""
    return corrections.fix_conflicts(read_date_fixes(spark, tables_dir), pipeline.ledger(spark, tables_dir))


def date_correction_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the date-correction join per snapshot."""
    return corrections.correction_fanout(
        pipeline.segments(spark, tables_dir), read_date_fixes(spark, tables_dir)
    )


def earned_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy period, earned and unearned days on the corrected cover."""
    segs = pipeline.segments(spark, tables_dir)
    fixed = corrections.apply_date_corrections(segs, read_date_fixes(spark, tables_dir))
    return corrections.earned_periods(fixed).select(
        "as_of_date",
        "policy_no",
        "cob",
        "eff_date",
        "exp_date",
        F.col("policy_period").cast("int"),
        F.col("earned_period").cast("int"),
        F.col("unearned_period").cast("int"),
    )


def xol_policy_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims of excess-of-loss policies per snapshot, policy and insured."""
    terms = pipeline.xol_terms(spark, tables_dir)
    return xol.xol_claims(pipeline.xol_policy_segments(spark, tables_dir), terms)


def xol_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Excess-of-loss recovery per snapshot, policy and insured."""
    terms = pipeline.xol_terms(spark, tables_dir)
    return pipeline.recovery(pipeline.xol_policy_segments(spark, tables_dir), terms)


def xol_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How joining recoveries on policy alone repeats segments and amounts."""
    terms = pipeline.xol_terms(spark, tables_dir)
    segs = cut_lineage(pipeline.xol_policy_segments(spark, tables_dir), "xol_segments")
    return xol.xol_fanout(segs, pipeline.recovery(segs, terms), terms)
