"""Where jobs keep what they write, and how they cut long lineages.

Stored tables and checkpoints go to the shared folder the cluster names in
`spark.checkpoint.dir`. A local session without that setting (a laptop or a
test) gets a fresh folder of its own; a cluster without it is refused, since a
machine-local folder would be lost with the executor that wrote it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
TABLE_ROOT = "spark.uwledger.tableRoot"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables."""
    d = spark.conf.get(CHECKPOINT_DIR, None)
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR} is not set: name a folder that every executor can reach"
        )
    d = tempfile.mkdtemp(prefix="uwledger-")
    spark.sparkContext.setCheckpointDir(d)
    spark.conf.set(CHECKPOINT_DIR, d)
    return d


def table_root(spark: SparkSession) -> str:
    """Root of the stored tables: `spark.uwledger.tableRoot`, else the shared folder."""
    root = spark.conf.get(TABLE_ROOT, None)
    return (root or shared_dir(spark) + "/uwledger").rstrip("/")


def table_folder(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The lasting folder of a stored table, one for each folder of inputs, so
    that a rerun replaces what it wrote before."""
    key = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{table_root(spark)}/tables/{key}/{name}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, so runs never overwrite each other."""
    return f"{table_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise a result that several outputs reuse, as a Parquet table in
    the shared folder, and continue from the stored copy.

    The result is computed once, stored columnar and compressed, and survives
    the loss of the executors that computed it. Later reads get column
    pruning, and the planner sees the real file sizes when it chooses join
    strategies. (A reliable RDD checkpoint of an unpersisted result would
    compute it twice.)
    """
    spark = df.sparkSession
    return spark.read.parquet(store(df, name))


def store(df: DataFrame, name: str) -> str:
    """Write a result as Parquet to a new folder in the shared folder; return the folder."""
    path = f"{table_root(df.sparkSession)}/stages/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return path
