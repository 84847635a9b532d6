"""Readers of the input tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uwledger import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from `<tables_dir>/<name>.parquet` with its schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium and claim ledger: one row per ledger line; re-sent lines repeat."""
    return read_table(spark, tables_dir, "ledger_entries")


def read_prior_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier profitability study, every cell as text."""
    return read_table(spark, tables_dir, "prior_study")


def read_date_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected cover dates from the digital-policy register."""
    return read_table(spark, tables_dir, "policy_date_fixes")


def read_xol_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Excess-of-loss terms per policy."""
    return read_table(spark, tables_dir, "xol_terms")
