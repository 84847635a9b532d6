"""Reports over policy facts: portfolio summary, KPIs, control totals,
yearly statements and the agent-channel pack.

Every report groups by snapshot date as well, so an input holding several
snapshots yields one report per snapshot instead of adding them together.
Pivot values are passed explicitly; the only values brought to the driver
are the few class codes of a pivot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uwledger.config import DEFAULT, Settings
from uwledger.functions import count_where, strict_sum, zero_sum
from uwledger.workspace import cut_lineage

# ---------------------------------------------------------------- portfolio

PORTFOLIO_KEYS = (
    "as_of_date",
    "uw_year",
    "uw_month",
    "insured_name",
    "account_name",
    "account_name_proxy",
    "reclass_tob",
    "sob_group",
    "cob",
    "lob",
    "tob",
    "branch",
    "marketing_group",
    "is_fronting",
    "term_class",
    "equipment_class",
    "override_ratio",
)

# (output name, facts column)
PORTFOLIO_SUMS = (
    ("premium", "premium"),
    ("discount", "discount"),
    ("commission", "commission"),
    ("override_amount", "override_amount"),
    ("ri_premium", "ri_premium"),
    ("ri_comm", "ri_comm"),
    ("nwp", "nwp"),
    ("upr", "upr"),
    ("gross_ep", "gwp_earned"),
    ("comm_earned", "comm_earned"),
    ("ri_ep", "ri_earned"),
    ("opex", "opex"),
    ("gross_claim", "gross_claim"),
    ("ri_claim", "ri_claim"),
    ("xol_amount", "xol_amount"),
    ("net_claim", "net_claim"),
)


def uw_result_of(nwp: Column, upr: Column, opex: Column, net_claim: Column) -> Column:
    return F.coalesce(nwp - upr - opex - net_claim, F.lit(0.0))


def portfolio_summary(facts: DataFrame) -> DataFrame:
    """Facts summed by the 17 portfolio keys, with the underwriting result."""
    sums = [zero_sum(F.col(src).cast("double")).alias(out) for out, src in PORTFOLIO_SUMS]
    return (
        facts.groupBy(*PORTFOLIO_KEYS)
        .agg(*sums)
        .withColumn(
            "uw_result",
            uw_result_of(F.col("nwp"), F.col("upr"), F.col("opex"), F.col("net_claim")),
        )
    )


def result_kpis(facts: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Result per snapshot for the KPI years: overall, non-fronting, partnership.

    A null fronting flag counts as not non-fronting.
    """
    r = F.col("uw_result")
    return (
        facts.where(F.col("uw_year").isin(*s.kpi_years))
        .groupBy("as_of_date", "uw_year")
        .agg(
            zero_sum(r).alias("uw_result"),
            zero_sum(F.when(F.col("is_fronting") == F.lit(s.non_fronting), r)).alias(
                "uw_result_non_fronting"
            ),
            zero_sum(F.when(F.col("reclass_tob") == F.lit(s.partnership_channel), r)).alias(
                "uw_result_partnership"
            ),
        )
    )


def claim_control_totals(facts: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Grand totals of the claim measures per snapshot, and whether
    gross - ceded - XOL = net holds within the tolerance."""
    t = facts.groupBy("as_of_date").agg(
        zero_sum(F.col("gross_claim").cast("double")).alias("gross_claim"),
        zero_sum(F.col("ri_claim").cast("double")).alias("ri_claim"),
        zero_sum("xol_amount").alias("xol_amount"),
        zero_sum("net_claim").alias("net_claim"),
    )
    diff = F.col("gross_claim") - F.col("ri_claim") - F.col("xol_amount") - F.col("net_claim")
    # Sums of doubles carry rounding that grows with their size.
    scale = F.greatest(F.abs("gross_claim"), F.abs("ri_claim"), F.abs("xol_amount"), F.abs("net_claim"))
    return t.withColumns(
        {"difference": diff, "balanced": F.abs(diff) <= F.lit(tolerance) + F.lit(1e-12) * scale}
    )


# ---------------------------------------------------------------- statements

# Statement lines in output order: (line number, metric). Income is positive,
# cost negative.
STATEMENT_LINES = (
    (1, "gwp"),
    (2, "ri_premium"),
    (3, "net_written_premium"),
    (4, "upr"),
    (5, "net_premium_income"),
    (6, "commission"),
    (7, "override_amount"),
    (8, "ri_comm"),
    (9, "net_commission"),
    (10, "gross_claim"),
    (11, "net_claim"),
    (12, "opex"),
    (13, "uw_result"),
)


def uw_statement(facts: DataFrame, years: tuple[int, ...] | None = None) -> DataFrame:
    """Signed 13-line statement per snapshot, underwriting year and class.

    One aggregate serves every year; `years` restricts the years reported.
    """
    d = facts if years is None else facts.where(F.col("uw_year").isin(*years))

    def neg(c: str) -> Column:
        return -zero_sum(F.col(c).cast("double"))

    s = d.groupBy("as_of_date", "uw_year", "cob").agg(
        (zero_sum(F.col("premium").cast("double")) - zero_sum(F.col("discount").cast("double"))).alias(
            "gwp"
        ),
        neg("ri_premium").alias("ri_premium"),
        zero_sum("ri_comm").alias("ri_comm"),
        neg("commission").alias("commission"),
        neg("override_amount").alias("override_amount"),
        neg("upr").alias("upr"),
        neg("gross_claim").alias("gross_claim"),
        neg("net_claim").alias("net_claim"),
        neg("opex").alias("opex"),
    )
    s = s.withColumn("net_written_premium", F.col("gwp") + F.col("ri_premium"))
    s = s.withColumn("net_premium_income", F.col("net_written_premium") + F.col("upr"))
    s = s.withColumn(
        "net_commission", F.col("commission") + F.col("override_amount") + F.col("ri_comm")
    )
    s = s.withColumn(
        "uw_result",
        F.col("net_premium_income")
        + F.col("net_commission")
        + F.col("net_claim")
        + F.col("opex"),
    )
    return s.select("as_of_date", "uw_year", "cob", *[m for _, m in STATEMENT_LINES])


def statement_results(statement: DataFrame) -> DataFrame:
    """Total result of each yearly statement: all classes added up."""
    return statement.groupBy("as_of_date", "uw_year").agg(zero_sum("uw_result").alias("uw_result"))


def ordered_classes(present: list[str], s: Settings = DEFAULT) -> list[str]:
    """The configured classes in their order, then any other class found."""
    extra = sorted(c for c in present if c is not None and c not in s.statement_cobs)
    return list(s.statement_cobs) + extra


def statement_matrix(statement: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Transpose the statement: 13 metric rows per snapshot and year, one
    column per class (configured classes first, then extra ones; a class
    with no business is a null column)."""
    metrics = [m for _, m in STATEMENT_LINES]
    # The statement is tiny; materialise it so that reading its classes does
    # not compute it twice.
    statement = cut_lineage(statement)
    long = statement.unpivot(["as_of_date", "uw_year", "cob"], metrics, "metric", "value")
    line_no = F.create_map(*[x for n, m in STATEMENT_LINES for x in (F.lit(m), F.lit(n))])
    present = [r[0] for r in statement.select("cob").distinct().collect()]
    classes = ordered_classes(present, s)
    return (
        long.withColumn("line_no", line_no[F.col("metric")])
        .groupBy("as_of_date", "uw_year", "line_no", "metric")
        .pivot("cob", classes)
        .agg(F.first("value"))
    )


# ---------------------------------------------------------------- agent pack


def channel_rows(facts: DataFrame, first_year: int, last_year: int | None, s: Settings = DEFAULT) -> DataFrame:
    """Facts of the agent channel (exact label) within the year range."""
    test = (F.col("reclass_tob") == F.lit(s.agent_channel)) & (F.col("uw_year") >= F.lit(first_year))
    if last_year is not None:
        test = test & (F.col("uw_year") <= F.lit(last_year))
    return facts.where(test)


def channel_detail(facts: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The agent channel's report-year facts with GWP and result, without
    exposure columns."""
    d = channel_rows(facts, s.report_year, s.report_year, s)
    d = d.withColumn("gwp", (F.col("premium") - F.col("discount")).cast("decimal(31,4)"))
    cols = [c for c in d.columns if not c.startswith("days_") and c != "gwp"]
    at = cols.index("discount") + 1
    return d.select(*cols[:at], "gwp", *cols[at:])


def gwp_expr() -> Column:
    """Written premium after discount, exact."""
    return (F.col("premium") - F.col("discount")).cast("decimal(31,4)")


def production_by_class(detail: DataFrame) -> DataFrame:
    """GWP per snapshot and class; null if a summed value is null."""
    return detail.groupBy("as_of_date", "cob").agg(strict_sum(gwp_expr()).cast("double").alias("gwp"))


def crosstab(detail: DataFrame, row_key: str, value: Column, value_name: str) -> DataFrame:
    """Long-form crosstab of `value` by row key and class, per snapshot.

    One row for every row key and every class of its snapshot, 0 where the row
    has no business in the class, plus the row's total. A cell whose sum is null
    (a summed value was null) stays null, and so does its row's total.

    The sums, a few for each row key, are stored and read twice, so the facts are
    built once. The cells of a row are gathered in an array and spread over the
    classes of the snapshot. Those are one row per snapshot date with its few class
    codes, so they are broadcast.
    """
    sums = cut_lineage(detail.groupBy("as_of_date", row_key, "cob").agg(strict_sum(value).alias("v")), "crosstab")
    rows = sums.groupBy("as_of_date", row_key).agg(
        F.collect_list(F.struct("cob", "v")).alias("cells"), strict_sum("v").cast("double").alias("total")
    )
    classes = sums.select("as_of_date", "cob").distinct()
    classes = classes.groupBy("as_of_date").agg(F.collect_list(F.struct("cob")).alias("classes"))
    spread = rows.join(F.broadcast(classes), "as_of_date").withColumn("class", F.explode("classes"))
    cell = F.get(F.filter("cells", lambda c: c["cob"].eqNullSafe(F.col("class.cob"))), F.lit(0))
    return spread.withColumn("cell", cell).select(
        "as_of_date",
        row_key,
        F.col("class.cob").alias("cob"),
        F.when(F.col("cell").isNull(), F.lit(0.0)).otherwise(F.col("cell.v").cast("double")).alias(value_name),
        "total",
    )


def wide_crosstab(detail: DataFrame, row_key: str, value: Column, classes: list[str]) -> DataFrame:
    """The crosstab as a sheet: per snapshot and row key the total, then one
    column for each of `classes`, 0 where the row has no business in it."""

    def cell(name: str) -> Column:
        inside = F.when(F.col("cob") == F.lit(name), value)
        known = count_where(F.col("cob") == F.lit(name)) == F.count(inside)
        return F.when(known, zero_sum(inside)).cast("double").alias(name)

    return detail.groupBy("as_of_date", row_key).agg(
        strict_sum(value).cast("double").alias("total"), *[cell(c) for c in classes]
    )


def production_by_branch(detail: DataFrame) -> DataFrame:
    return crosstab(detail, "branch", gwp_expr(), "gwp")


def production_by_intermediary(detail: DataFrame) -> DataFrame:
    return crosstab(detail, "account_name_proxy", gwp_expr(), "gwp")


def result_by_intermediary(detail: DataFrame) -> DataFrame:
    return crosstab(detail, "account_name_proxy", F.col("uw_result"), "uw_result")


def claim_trend(history: DataFrame, row_key: str) -> DataFrame:
    """GWP and gross claims per snapshot, row key and underwriting year."""
    return history.groupBy("as_of_date", row_key, "uw_year").agg(
        strict_sum(gwp_expr()).cast("double").alias("gwp"),
        strict_sum("gross_claim").cast("double").alias("gross_claim"),
    )


def wide_trend(trend: DataFrame, row_key: str, sort_year: int) -> DataFrame:
    """The trend spread as gwp_<year> and gross_claim_<year> columns for every
    year present, absent cells 0, largest claims of the sort year first (for
    spreadsheets). The trend is small (row keys times years); it is stored
    once so that reading its years does not compute it twice."""
    trend = cut_lineage(trend, "trend")
    years = sorted(r[0] for r in trend.select("uw_year").distinct().collect() if r[0] is not None)
    if not years:
        return trend.select("as_of_date", row_key)
    w = trend.groupBy("as_of_date", row_key).pivot("uw_year", years).agg(
        F.first("gwp").alias("gwp"), F.first("gross_claim").alias("gross_claim"), F.count(F.lit(1)).alias("n")
    )
    out = ["as_of_date", row_key]
    for m in ("gwp", "gross_claim"):
        for y in years:
            # Absent cells are 0; a null sum stays null.
            absent = F.col(f"{y}_n").isNull()
            out.append(F.when(absent, F.lit(0.0)).otherwise(F.col(f"{y}_{m}")).alias(f"{m}_{y}"))
    res = w.select(*out)
    key = f"gross_claim_{sort_year}"
    if key in res.columns:
        res = res.orderBy("as_of_date", F.desc_nulls_last(key), F.asc_nulls_last(row_key))
    return res


# ---------------------------------------------------------------- sheet order


def detail_order(df: DataFrame) -> DataFrame:
    """Detail sheets: per snapshot, underwriting year ascending, then the
    largest premium first; the segment keys break ties."""
    ties = [c for c in ("policy_no", "insured_name", "cob", "branch", "account_name") if c in df.columns]
    return df.orderBy(
        "as_of_date", F.asc_nulls_last("uw_year"), F.desc_nulls_last("premium"), *[F.asc_nulls_last(c) for c in ties]
    )


def largest_first(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Report sheets: per snapshot, the largest value of `measure` first."""
    return df.orderBy("as_of_date", F.desc_nulls_last(measure), *[F.asc_nulls_last(k) for k in keys])


# ---------------------------------------------------------------- loss ratios


def loss_ratios(facts: DataFrame) -> DataFrame:
    """Earned premium, incurred claims and loss ratios per snapshot,
    underwriting year and class. Like the claims and premium, `fact_rows` counts a
    segment once for each of its policy's recoveries and register listings.

    gross_loss_ratio = gross claims / earned gross premium; net_loss_ratio =
    net claims (after reinsurance and excess of loss) / earned premium net of
    reinsurance. A ratio over no earned premium is null.
    """
    t = facts.groupBy("as_of_date", "uw_year", "cob").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        zero_sum("gwp_earned").alias("gross_earned"),
        zero_sum(F.col("gwp_earned") - F.col("ri_earned")).alias("net_earned"),
        zero_sum(F.col("gross_claim").cast("double")).alias("gross_claim"),
        zero_sum("net_claim").alias("net_claim"),
    )
    return t.withColumns(
        {
            "gross_loss_ratio": F.when(F.col("gross_earned") != 0, F.col("gross_claim") / F.col("gross_earned")),
            "net_loss_ratio": F.when(F.col("net_earned") != 0, F.col("net_claim") / F.col("net_earned")),
        }
    )


# ---------------------------------------------------------------- reserve


def unearned_reserve_by_expiry(facts: DataFrame) -> DataFrame:
    """Unearned premium reserve per snapshot, class and year in which the
    (corrected) cover ends: the reserve that runs off in each future year.
    Covers without an end date form their own row."""
    return facts.groupBy("as_of_date", "cob", F.year("exp_date").alias("expiry_year")).agg(
        F.count(F.lit(1)).alias("segments"),
        zero_sum("nwp").alias("nwp"),
        zero_sum("upr").alias("upr"),
        zero_sum(F.col("unearned_period").cast("bigint")).alias("unearned_days"),
    )


# ---------------------------------------------------------------- restatement


def result_comparison(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Underwriting result of two sets of facts side by side, per snapshot,
    underwriting year and class. `restated` has every segment once."""
    nothing = F.lit(0.0)
    keys = ("as_of_date", "uw_year", "cob")
    old = reported.select(*keys, F.col("uw_result").alias("reported"), nothing.alias("restated"), F.lit(0).alias("segment"))
    new = restated.select(*keys, nothing.alias("reported"), F.col("uw_result").alias("restated"), F.lit(1).alias("segment"))
    sums = old.unionByName(new).groupBy(*keys).agg(
        F.sum("segment").alias("segments"),
        F.sum("reported").alias("reported_result"),
        F.sum("restated").alias("restated_result"),
    )
    return sums.withColumn("difference", F.col("restated_result") - F.col("reported_result"))
