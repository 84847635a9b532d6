"""Comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

INPUTS = ("ledger_entries", "prior_study", "policy_date_fixes", "xol_terms")


def duck_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return v
    if hasattr(v, "item"):
        return _cell(v.item())
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]

    def key(r):
        return tuple(
            (0, "") if v is None else (1, f"{round(v, 2):.2f}" if isinstance(v, float) else str(v))
            for v in r
        )

    return sorted(rows, key=key)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, and the same rows as a multiset (doubles within `rel`)."""
    assert list(spark_df.columns) == list(duck_df.columns), (list(spark_df.columns), list(duck_df.columns))
    a, b = _rows(spark_df), _rows(duck_df)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    for ra, rb in zip(a, b):
        assert all(_same(x, y, rel) for x, y in zip(ra, rb)), f"\nspark: {ra}\nsql:   {rb}"
