"""Writers for stored tables and spreadsheet exports.

Stored tables are Parquet partitioned by snapshot date. A rerun replaces exactly
the snapshots of its input, also those that have no rows any more, and leaves
every other snapshot in place: a job that stops half way can simply be run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT = "as_of_date"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_snapshots(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = (SNAPSHOT,), fmt: str = "parquet"
) -> str:
    """Write `df` partitioned by snapshot, replacing only the partitions present.

    A task keeps the files of up to four partitions open, so it need not sort its
    rows, which would spill large ones; it only sorts when it meets more."""
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "4")
    try:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .format(fmt)
            .save(path)
        )
    finally:
        conf.set(OPEN_FILES, before)
    return path


def snapshots_of(ledger: DataFrame) -> list[dt.date]:
    """The snapshot dates of a ledger: a handful, however many lines it has."""
    return sorted(r[0] for r in ledger.select(SNAPSHOT).distinct().collect())


def replace_snapshots(df: DataFrame, path: str, snapshots: Sequence[dt.date]) -> DataFrame:
    """Make the table at `path` hold exactly the rows of `df` for `snapshots`, which
    cover them all, and return these rows as stored.

    An overwrite leaves a partition as it was when there are no new rows for it, so
    the rows of each snapshot are counted while they are written, and a snapshot
    without any gets an empty file in place of its old ones.
    """
    spark, written = df.sparkSession, Observation()
    counts = [F.count_if(F.col(SNAPSHOT) == F.lit(d)).alias(d.isoformat()) for d in snapshots]
    write_snapshots(df.observe(written, *counts) if counts else df, path)
    for date in snapshots:
        if not written.get[date.isoformat()]:
            rows = T.StructType([f for f in df.schema if f.name != SNAPSHOT])
            write = spark.createDataFrame([], rows).write.mode("overwrite")
            write.parquet(f"{path}/{SNAPSHOT}={date.isoformat()}")
    stored = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    return stored.where(F.col(SNAPSHOT).isin(*snapshots))


def plain_number(c: Column) -> Column:
    """A double in plain notation with all its digits (3e9 becomes '3000000000').

    Digits after the twentieth decimal are lost; a number too large for that
    many is written with fewer.

    Zero and numbers of usual size take short ways to the same text: from 1e-3 to
    1e7 a double's own text has no exponent, and from there on its 17 digits leave
    at most ten decimals."""
    size, text = F.abs(c), c.cast("string")
    short = F.when(F.endswith(text, F.lit(".0")), F.substring_index(text, ".", 1)).otherwise(text)
    large = F.rtrim(F.rtrim(text.try_cast(T.DecimalType(28, 10)).cast("string"), F.lit("0")), F.lit("."))
    decimal = F.coalesce(*[text.try_cast(T.DecimalType(38, scale)).cast("string") for scale in (20, 4, 0)])
    other = F.regexp_replace(F.regexp_replace(decimal, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    usual = F.when(c == 0, F.lit("0")).when((size >= 1e-3) & (size < 1e7), short)
    return usual.when((size >= 1e7) & (size < 1e17), large).otherwise(other)


def plain_text_columns(df: DataFrame) -> DataFrame:
    """Turn numbers into plain text, so spreadsheets never see an exponent.

    Doubles keep all their digits, decimals their scale; other columns are left
    as they are.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = plain_number(c)
        elif isinstance(f.dataType, T.DecimalType):
            c = c.cast("string")
        out.append(c.alias(f.name))
    return df.select(*out)


def export_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = (SNAPSHOT,)) -> str:
    """Export a report table as CSV with a header, one folder per snapshot."""
    keep = tuple(c for c in partition_by if c in df.columns)
    (
        plain_text_columns(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy(*keep)
        .csv(path)
    )
    return path


def read_export(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """An exported report table with the given columns, every value as text but the snapshot date."""
    fields = [T.StructField(c, T.StringType()) for c in columns if c != SNAPSHOT]
    schema = T.StructType([*fields, T.StructField(SNAPSHOT, T.DateType())])
    return spark.read.schema(schema).option("header", True).option("multiLine", True).csv(path)


def export_bundle(sheets: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Export named tables together, one folder per sheet under `root`."""
    return {name: export_csv(df, f"{root.rstrip('/')}/{name}") for name, df in sheets.items()}
