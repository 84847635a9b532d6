"""Shared steps of the jobs: from the input folder to segments and facts.

Each job reads the tables it needs from one folder holding
`ledger_entries.parquet`, `prior_study.parquet`, `policy_date_fixes.parquet`
and `xol_terms.parquet`, and builds the same segments and facts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from uwledger.config import DEFAULT, Settings
from uwledger.operators.earning import EARNED_FROM, RATIO_COLUMNS, build_facts, restate_ri_commission, write_premium
from uwledger.operators.override import attach_override_ratio, override_ratios, type_prior_study
from uwledger.operators.segments import build_corrected_segments, build_segments, rollup_segments
from uwledger.operators.xol import xol_claims, xol_recovery
from uwledger.sources import read_date_fixes, read_ledger, read_prior_study, read_xol_terms
from uwledger.workspace import cut_lineage


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ledger(spark, tables_dir)


def all_segments(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Every segment, before the scope rule."""
    return rollup_segments(read_ledger(spark, tables_dir), s)


def segments(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """In-scope, classified segments."""
    if s.correct_dates_first:
        return corrected_segments(spark, tables_dir, s)
    return build_segments(read_ledger(spark, tables_dir), s)


def corrected_segments(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """In-scope, classified segments on the register's dates, set before the
    scope rule (the date-correction option)."""
    return build_corrected_segments(read_ledger(spark, tables_dir), read_date_fixes(spark, tables_dir), s)


def xol_policy_segments(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """In-scope segments of the policies that have excess-of-loss terms.

    The policy is a segment key, so the ledger is cut down to those policies
    with a semi join before the roll-up: only their lines are shuffled.
    """
    lines = read_ledger(spark, tables_dir).join(
        xol_terms(spark, tables_dir).select("policy_no"), "policy_no", "left_semi"
    )
    return build_segments(lines, s)


def xol_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Excess-of-loss terms.

    No broadcast hint: the planner broadcasts the terms when their files are
    under `spark.sql.autoBroadcastJoinThreshold`, a bound it reads from the
    file sizes, and joins them by shuffle otherwise.
    """
    return read_xol_terms(spark, tables_dir)


def ratios(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    return override_ratios(type_prior_study(read_prior_study(spark, tables_dir)), s)


def recovery(segs: DataFrame, terms: DataFrame) -> DataFrame:
    return xol_recovery(xol_claims(segs, terms), terms)


def facts(
    spark: SparkSession,
    tables_dir: str,
    s: Settings = DEFAULT,
    with_exposure: bool = True,
    with_ratios: bool = True,
    with_recovery: bool = True,
    segs: DataFrame | None = None,
    for_sums: bool = False,
    group_by: Sequence[str] | None = None,
) -> DataFrame:
    """Policy facts: enriched, earned segments with their underwriting result.

    Reports that need only written premium and claims can leave out the
    override ratios, and those about premium only the recoveries; their tables
    are then not read. `segs` are in-scope segments to start from, such as the
    table that `policy_segments_build` stores; else the ledger is rolled up.
    `for_sums` keeps one row where several recoveries would repeat a segment,
    with the sums of those rows. A report that only adds up measures by year, class
    and the segment columns `group_by` names these, and the facts have no others.

    The roll-up feeds both the facts and the recoveries, so it is stored once, with
    the columns that are used.
    """
    columns = None
    if group_by is not None:
        columns = dict.fromkeys([*EARNED_FROM, *(RATIO_COLUMNS if with_ratios else ()), *group_by])
    segs = base_segments(spark, tables_dir, s, with_recovery, columns) if segs is None else segs
    fixes = read_date_fixes(spark, tables_dir) if not s.correct_dates_first else None
    r = ratios(spark, tables_dir, s) if with_ratios else None
    back = recovery(segs, xol_terms(spark, tables_dir)) if with_recovery else None
    return build_facts(segs, r, fixes, back, s, with_exposure=with_exposure, for_sums=for_sums)


def base_segments(
    spark: SparkSession, tables_dir: str, s: Settings, reused: bool, columns: Iterable[str] | None = None
) -> DataFrame:
    """In-scope segments with all or the given columns, stored if they are read more than once."""
    segs = segments(spark, tables_dir, s)
    segs = segs if columns is None else segs.select(*columns)
    return cut_lineage(segs, "segments") if reused else segs


def written_premium(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """In-scope segments, one row each, with override and net written premium."""
    priced = attach_override_ratio(segments(spark, tables_dir, s), ratios(spark, tables_dir, s))
    return write_premium(restate_ri_commission(priced, s))
