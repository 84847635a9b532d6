"""Jobs over policy facts: the facts table, portfolio summary, KPIs, control
totals, yearly statements, the agent-channel pack and spreadsheet exports.

Every function takes a Spark session and the folder holding the input tables
and returns a DataFrame. Jobs that produce several outputs from the same
facts store the facts once (as Parquet in the shared folder) instead of
recomputing the roll-up and joins per output.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uwledger.config import DEFAULT, Settings
from uwledger.operators import corrections, exposure, reports
from uwledger.plans import pipeline
from uwledger.sources import export_bundle, export_csv, read_date_fixes, read_export, replace_snapshots, snapshots_of
from uwledger.workspace import cut_lineage, run_folder, table_folder

# Columns by which the agent-channel reports select and group.
AGENT_KEYS = ("reclass_tob", "branch", "account_name_proxy")

# ------------------------------------------------------------------ facts


def policy_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.facts(spark, tables_dir)


def policy_facts_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the policy facts and store them per snapshot."""
    dates = snapshots_of(pipeline.ledger(spark, tables_dir))
    return replace_snapshots(policy_facts(spark, tables_dir), table_folder(spark, "policy_facts", tables_dir), dates)


def net_written_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment: override amount and net written premium."""
    f = pipeline.written_premium(spark, tables_dir)
    return f.select(
        "as_of_date", "uw_year", "policy_no", "insured_name", "cob", "sob_group", "pckg_desc",
        "premium", "discount", "commission", "override_ratio", "override_amount",
        "ri_premium", "ri_comm", "nwp",
    )


def earned_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment: earned gross premium, commission and reinsurance."""
    f = pipeline.facts(spark, tables_dir, with_exposure=False, with_recovery=False)
    return f.select(
        "as_of_date", "uw_year", "policy_no", "insured_name", "cob", "lob", "is_credit",
        "eff_date", "exp_date", "policy_period", "earned_period", "unearned_period",
        "gwp_earned", "comm_earned", "ri_earned",
    )


def unearned_reserve_and_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment: reserve, net claims, expense loading and result."""
    f = pipeline.facts(spark, tables_dir, with_exposure=False)
    return f.select(
        "as_of_date", "uw_year", "policy_no", "insured_name", "cob", "is_fronting",
        "nwp", "upr", "gross_claim", "ri_claim", "xol_amount", "net_claim", "opex", "uw_result",
    )


def claim_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim totals per snapshot and the check gross - ceded - XOL = net."""
    f = pipeline.facts(spark, tables_dir, with_exposure=False, with_ratios=False, for_sums=True, group_by=())
    return reports.claim_control_totals(f)


# ------------------------------------------------------------------ portfolio


def portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.portfolio_summary(pipeline.facts(spark, tables_dir, with_exposure=False, for_sums=True))


def portfolio_summary_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio summary, stored per snapshot and exported for spreadsheets."""
    root = table_folder(spark, "portfolio", tables_dir)
    dates = snapshots_of(pipeline.ledger(spark, tables_dir))
    stored = replace_snapshots(portfolio(spark, tables_dir), root + "/portfolio_summary", dates)
    export_csv(stored, run_folder(spark, "portfolio") + "/portfolio_summary")
    return stored


def uw_result_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result for the KPI years: overall, non-fronting and partnership."""
    f = pipeline.facts(spark, tables_dir, with_exposure=False, for_sums=True, group_by=("reclass_tob",))
    return reports.result_kpis(f)


# ------------------------------------------------------------------ statements


def uw_statement_by_class(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Signed 13-line statement per snapshot, year and class."""
    f = pipeline.facts(spark, tables_dir, s, with_exposure=False, for_sums=True, group_by=())
    return reports.uw_statement(f, s.statement_years)


def uw_statement_matrix(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """The statement transposed: 13 metric rows by class."""
    return reports.statement_matrix(uw_statement_by_class(spark, tables_dir, s), s)


def _manifest(spark: SparkSession, sheets: Mapping[str, DataFrame], paths: Mapping[str, str]) -> DataFrame:
    """Rows per sheet and snapshot, counted in the written files, with the sheet's folder."""
    parts = [
        read_export(spark, paths[name], df.columns)
        .groupBy("as_of_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("sheet"), "as_of_date", "rows", F.lit(paths[name]).alias("path"))
        for name, df in sheets.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def statement_sheets(facts: DataFrame, s: Settings = DEFAULT) -> dict[str, DataFrame]:
    """For each statement year the year's detail and its statement matrix, then
    the total result of every year."""
    statement = reports.uw_statement(facts, s.statement_years)
    matrix = reports.statement_matrix(statement, s)
    sheets: dict[str, DataFrame] = {}
    for y in s.statement_years:
        sheets[f"detail_{y}"] = reports.detail_order(facts.where(F.col("uw_year") == F.lit(y)))
        sheets[f"statement_{y}"] = matrix.where(F.col("uw_year") == F.lit(y)).orderBy("as_of_date", "line_no")
    sheets["total_results"] = reports.statement_results(statement).orderBy("as_of_date", "uw_year")
    return sheets


def uw_statement_bundle(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Write each statement year's detail and matrix; return what was written."""
    facts = cut_lineage(pipeline.facts(spark, tables_dir, s))
    sheets = statement_sheets(facts, s)
    paths = export_bundle(sheets, run_folder(spark, "uw_statement") + "/sheets")
    return _manifest(spark, sheets, paths)


# ------------------------------------------------------------------ agent pack


def channel_detail(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """The agent channel's report-year segments with GWP and result."""
    return reports.channel_detail(pipeline.facts(spark, tables_dir, s), s)


def _agent_detail(spark: SparkSession, tables_dir: str, s: Settings, with_ratios: bool) -> DataFrame:
    f = pipeline.facts(spark, tables_dir, s, with_exposure=False, with_ratios=with_ratios, for_sums=True, group_by=AGENT_KEYS)
    return reports.channel_rows(f, s.report_year, s.report_year, s)


def _agent_history(spark: SparkSession, tables_dir: str, s: Settings) -> DataFrame:
    f = pipeline.facts(spark, tables_dir, s, with_exposure=False, with_ratios=False, for_sums=True, group_by=AGENT_KEYS)
    return reports.channel_rows(f, s.trend_first_year, None, s)


def production_by_class(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Agent-channel report-year GWP per class."""
    return reports.production_by_class(_agent_detail(spark, tables_dir, s, False))


def production_by_branch(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Agent-channel GWP by branch and class, with the branch total."""
    return reports.production_by_branch(_agent_detail(spark, tables_dir, s, False))


def production_by_intermediary(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Agent-channel GWP by reporting intermediary and class, with its total."""
    return reports.production_by_intermediary(_agent_detail(spark, tables_dir, s, False))


def result_by_intermediary(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Agent-channel underwriting result by reporting intermediary and class."""
    return reports.result_by_intermediary(_agent_detail(spark, tables_dir, s, True))


def claim_trend_by_intermediary(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Agent-channel GWP and gross claims per year, by reporting intermediary."""
    return reports.claim_trend(_agent_history(spark, tables_dir, s), "account_name_proxy")


def claim_trend_by_branch(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Agent-channel GWP and gross claims per year, by branch."""
    return reports.claim_trend(_agent_history(spark, tables_dir, s), "branch")


def agent_sheets(facts: DataFrame, s: Settings = DEFAULT) -> dict[str, DataFrame]:
    """The seven sheets of the agent-channel pack, in order.

    `facts` is a stored table, so the report year's classes, which name the
    columns of the crosstabs, are read from it first.
    """
    detail = reports.channel_rows(facts, s.report_year, s.report_year, s)
    history = reports.channel_rows(facts, s.trend_first_year, None, s)
    present = [r[0] for r in detail.select("cob").distinct().collect()]
    classes = [c for c in reports.ordered_classes(present, s) if c in present]

    def sheet(row_key: str, value: Column) -> DataFrame:
        return reports.largest_first(reports.wide_crosstab(detail, row_key, value, classes), "total", row_key)

    return {
        "data": reports.detail_order(reports.channel_detail(facts, s)),
        "by_cob": reports.largest_first(reports.production_by_class(detail), "gwp", "cob"),
        "by_branch": sheet("branch", reports.gwp_expr()),
        "by_production": sheet("account_name_proxy", reports.gwp_expr()),
        "by_uw_result": sheet("account_name_proxy", F.col("uw_result")),
        "claim_trend_intermediary": reports.wide_trend(
            reports.claim_trend(history, "account_name_proxy"), "account_name_proxy", s.report_year
        ),
        "claim_trend_branch": reports.wide_trend(
            reports.claim_trend(history, "branch"), "branch", s.report_year
        ),
    }


def agent_channel_pack(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Write the agent-channel pack; return what was written."""
    facts = cut_lineage(pipeline.facts(spark, tables_dir, s))
    sheets = agent_sheets(facts, s)
    paths = export_bundle(sheets, run_folder(spark, "agent_pack") + "/sheets")
    return _manifest(spark, sheets, paths)


def report_csv_export(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Export the portfolio summary, the yearly statements and the agent pack
    as CSV for spreadsheet users: one folder per sheet and snapshot, numbers
    in plain notation."""
    facts = cut_lineage(pipeline.facts(spark, tables_dir, s))
    sheets: dict[str, DataFrame] = {"portfolio_summary": reports.portfolio_summary(facts)}
    sheets.update(statement_sheets(facts, s))
    sheets.update({f"agent_{k}": v for k, v in agent_sheets(facts, s).items()})
    paths = export_bundle(sheets, run_folder(spark, "export") + "/sheets")
    return _manifest(spark, sheets, paths)


def loss_ratio_by_class(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Earned premium, incurred claims and loss ratios per year and class."""
    return reports.loss_ratios(pipeline.facts(spark, tables_dir, s, with_exposure=False))


def unearned_reserve_by_class(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Unearned premium reserve per class and expiry year.

    Every segment counts once: recoveries, which would repeat it, are left out, and
    a policy that the register lists with differing dates keeps its own."""
    once = replace(s, date_fix_listings="reject")
    return reports.unearned_reserve_by_expiry(
        pipeline.facts(spark, tables_dir, once, with_exposure=False, with_recovery=False)
    )


def premium_by_calendar_year(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Written premium, commission and reinsurance by the calendar period they are for."""
    return exposure.premium_by_period(pipeline.facts(spark, tables_dir, s, with_exposure=False, for_sums=True), s)


def uw_result_without_repeats(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """The underwriting result with every segment counted once and every recovery
    shared out, beside the result as reported.

    Policies that the register lists with differing dates keep their own dates; a
    CSV sheet in the run's folder lists them, for the register to be put right.
    """
    once = replace(s, date_fix_listings="reject", allocate_xol=True)
    differing = corrections.differing_fixes(read_date_fixes(spark, tables_dir))
    export_csv(differing, run_folder(spark, "uw_result_without_repeats") + "/differing_date_fixes")
    segs = pipeline.base_segments(spark, tables_dir, s, reused=True)
    reported = pipeline.facts(spark, tables_dir, s, with_exposure=False, segs=segs, for_sums=True)
    restated = pipeline.facts(spark, tables_dir, once, with_exposure=False, segs=segs)
    return reports.result_comparison(reported, restated)
