"""Helpers shared by the document operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table.

    Python workers on this machine then import this package from where it lies;
    a cluster gets it by --py-files."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`; a local session without one gets a new one."""
    folder = spark.conf.get(CHECKPOINT_DIR, None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_DIR} is not set: name a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="documents-")
        spark.conf.set(CHECKPOINT_DIR, folder)
    return folder.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to the shared folder and continue from the files,
    so that a lost executor costs its own tasks and no earlier step."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text of an Arrow column; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def arrow_batches(batches: Iterator[pa.RecordBatch], limit: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes at most (one row at least)."""
    for batch in batches:
        parts = max(1, min(batch.num_rows, -(-batch.nbytes // limit)))
        rows = -(-batch.num_rows // parts)
        for start in range(0, batch.num_rows, max(1, rows)):
            yield batch.slice(start, rows)


def schema_with(df: DataFrame, kept: Sequence[str], added: str) -> StructType:
    """Schema of the columns `kept` of `df` followed by the DDL columns `added`."""
    return StructType([df.schema[c] for c in kept] + StructType.fromDDL(added).fields)


def running_sum(df: DataFrame, keys: list[str], bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over the rows before this one, per `keys`
    in the order of `bucket` and then `order`.

    Sums per bucket are added up first, so only the rows of one bucket of one
    key ever meet in a task. Keys and buckets must not be null.
    """
    before, inner = Window.partitionBy(*keys).orderBy(bucket), Window.partitionBy(*keys, bucket).orderBy(*order)
    earlier = lambda column, w: F.coalesce(F.sum(column).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_sum"))
    sums = sums.select(*keys, bucket, earlier("_sum", before).alias("_before"))
    return df.join(sums, [*keys, bucket]).withColumn(name, F.col("_before") + earlier(value, inner)).drop("_before")


def components(links: DataFrame) -> DataFrame:
    """Connected components of `links` (columns a, b) as rows (node, root), where
    root is the smallest node of the component; a node without links has no row.

    Each round ties every node's larger neighbours to its smallest one, then
    every node and its smaller neighbours to the smallest of them, until only
    stars are left. Rounds grow with the logarithm of the longest chain, and no
    step gathers a component in one place.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, seen = stored(edges, "links"), None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        tied = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = tied.groupBy("u").agg(F.min("v").alias("low"))
        rest = tied.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(rest.unionByName(lowest.withColumnRenamed("low", "v")).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
