"""Key-based upsert of micro-batch results into a Parquet table.

A streaming aggregation in update mode emits, per micro-batch, the new
totals of the keys the batch changed. This sink merges them into a table
partitioned by one column (say the snapshot date) and a hash bucket of the
key: it reads only the partitions the batch touches, replaces the rows of the
updated keys, and rewrites those partitions with dynamic partition overwrite.

The merge is idempotent: the rows carry totals, not increments, so replaying
a micro-batch after a restart writes the same partitions again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from uwledger.sources import write_snapshots

BUCKET = "key_bucket"


def with_bucket(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def _existing(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return None


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to `folder` has ended, by the mark that Spark leaves there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def upsert(
    updates: DataFrame,
    table: str,
    keys: Sequence[str],
    partition: str,
    buckets: int,
    staging: str,
) -> None:
    """Merge `updates` (one row per key) into the table at `table`.

    The merged partitions are first written to `staging`, a folder for this
    batch alone, and then replace those of the table. A job that stops between
    the two may leave the table without some partitions; when the batch comes
    again, its complete staged merge is found and written to the table.
    """
    spark = updates.sparkSession
    if is_complete(spark, staging):
        write_snapshots(spark.read.parquet(staging), table, (partition, BUCKET))
        return
    new = with_bucket(updates, keys, buckets)
    parts = (partition, BUCKET)
    current = _existing(spark, table)
    if current is None:
        write_snapshots(new.repartition(*parts), table, parts)
        return
    # The partitions a batch touches number at most snapshots x buckets, so
    # they are listed and turned into a filter on the partition columns: only
    # those folders are read.
    touched = [tuple(r) for r in new.select(*parts).distinct().collect()]
    in_touched = F.lit(False)
    for value, bucket in touched:
        in_touched = in_touched | ((F.col(partition) == F.lit(value)) & (F.col(BUCKET) == F.lit(bucket)))
    kept = (
        current.where(in_touched)
        .join(new.select(*keys), list(keys), "left_anti")
        .select(*new.columns)
    )
    # Materialise before overwriting: the merged rows are read from the very
    # partitions the write replaces. Rows of one partition meet in one task, so
    # that it gets one file and not one from every task.
    kept.unionByName(new).repartition(*parts).write.mode("overwrite").parquet(staging)
    write_snapshots(spark.read.parquet(staging), table, parts)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The upserted table without its bucket column."""
    return spark.read.parquet(table).drop(BUCKET)
