"""Declared schemas of the input tables.

Inputs are always read with these schemas, never inferred, so that a changed
extract fails loudly at the scan instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 4)
SUM_MONEY = T.DecimalType(30, 4)

LEDGER_MONEY_COLUMNS = (
    "our_premium",
    "our_discount",
    "our_commission",
    "premium_fac",
    "premium_treaty",
    "comm_fac",
    "comm_ri",
    "claim_os",
    "claim_paid",
    "claim_salvage",
    "claim_vatx",
    "claim_os_ri",
    "claim_paid_ri",
    "claim_salvage_ri",
)

LEDGER = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("as_of_date", T.DateType()),
        T.StructField("policy_no", T.StringType()),
        T.StructField("insured_name", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("account_name_proxy", T.StringType()),
        T.StructField("marketing_name", T.StringType()),
        T.StructField("marketing_group", T.StringType()),
        T.StructField("pckg_desc", T.StringType()),
        T.StructField("reclass_tob", T.StringType()),
        T.StructField("cob", T.StringType()),
        T.StructField("lob", T.StringType()),
        T.StructField("tob", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("is_fronting", T.StringType()),
        T.StructField("is_group", T.StringType()),
        T.StructField("eff_date", T.DateType()),
        T.StructField("exp_date", T.DateType()),
    ]
    + [T.StructField(c, MONEY) for c in LEDGER_MONEY_COLUMNS]
    + [
        T.StructField("booked_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# The prior profitability study arrives as a spreadsheet export: every cell is text.
PRIOR_STUDY_TEXT_COLUMNS = (
    "uw_year",
    "marketing_name",
    "account_name",
    "cob",
    "is_group",
    "pckg_desc",
    "premium",
    "disc",
    "gwp",
    "comm",
    "ri_prem",
    "ri_comm",
    "ovr_idr",
    "gross_ep",
)

PRIOR_STUDY = T.StructType(
    [T.StructField("sheet_row", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in PRIOR_STUDY_TEXT_COLUMNS]
)

POLICY_DATE_FIXES = T.StructType(
    [
        T.StructField("policy_no", T.StringType()),
        T.StructField("tanggal_mulai", T.TimestampNTZType()),
        T.StructField("tanggal_berakhir", T.TimestampNTZType()),
    ]
)

XOL_TERMS = T.StructType(
    [
        T.StructField("policy_no", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("retention", T.DoubleType()),
        T.StructField("share", T.DoubleType()),
    ]
)

TABLES = {
    "ledger_entries": LEDGER,
    "prior_study": PRIOR_STUDY,
    "policy_date_fixes": POLICY_DATE_FIXES,
    "xol_terms": XOL_TERMS,
}
