"""Streaming jobs over ledger files as they land.

Ledger lines arrive as Parquet files in a landing folder, roughly in order of
`loaded_at`, some of them months after they were booked, and some of them
twice (a re-sent line has the `row_seq` of one already delivered).

Both jobs drop re-sent lines with keyed streaming state on `row_seq`, then
keep running totals with a streaming aggregation in update mode, and upsert
each micro-batch's changed totals into a Parquet table. No watermark bounds
either state: a copy or a late line may come at any time and must neither
count twice nor be dropped. The de-duplication state grows with the number
of distinct lines, so both jobs keep it in the RocksDB state store: on local
disk, with only its changes written to the shared folder.

A micro-batch takes all files that have landed since the last one. Each merge
rewrites the parts of the table that it changes, which a large batch does once
and many small ones again and again.

Progress (file offsets and state) lives in the checkpoint folder, so a job
stopped at any point resumes where it stopped, and a replayed micro-batch
rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from uwledger.functions import zero_sum
from uwledger.schemas import LEDGER, SUM_MONEY
from uwledger.streaming.upsert import read_table, upsert

POLICY_KEYS = ("as_of_date", "policy_no")
DAY_KEYS = ("booked_day", "cob")

# Where the state lives, unless the session says otherwise.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of ledger lines from the landing folder, with the declared schema."""
    lines = spark.readStream.schema(LEDGER)
    if files_per_batch is not None:
        lines = lines.option("maxFilesPerTrigger", files_per_batch)
    return lines.parquet(landing_dir)


def first_delivery(lines: DataFrame) -> DataFrame:
    """Each ledger line once: later copies of a `row_seq` are dropped."""
    return lines.dropDuplicates(["row_seq"])


def policy_totals(lines: DataFrame) -> DataFrame:
    """Running totals per snapshot and policy: distinct lines, premium,
    outstanding and paid claims (exact decimals, 0 when all are null)."""
    return (
        first_delivery(lines)
        .groupBy(*POLICY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            zero_sum("our_premium").cast(SUM_MONEY).alias("premium"),
            zero_sum("claim_os").cast(SUM_MONEY).alias("gross_os"),
            zero_sum("claim_paid").cast(SUM_MONEY).alias("paid"),
        )
    )


def daily_booked_premium(lines: DataFrame) -> DataFrame:
    """Running totals per booking day and class: distinct lines and premium.

    A late line updates its own booking day, however late it arrives.
    """
    return (
        first_delivery(lines)
        .withColumn("booked_day", F.to_date("booked_at"))
        .groupBy(*DAY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            zero_sum("our_premium").cast(SUM_MONEY).alias("premium"),
        )
    )


def _start(
    totals: DataFrame,
    table: str,
    checkpoint: str,
    keys: tuple[str, ...],
    partition: str,
    buckets: int,
    available_now: bool,
) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times by the merge; keep it rather than
        # run the stateful plan again for each read.
        batch.persist()
        try:
            upsert(batch, table, keys, partition, buckets, f"{checkpoint}-merges/{batch_id}")
        finally:
            batch.unpersist()

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A query keeps the settings that its session has when it starts.
    conf = totals.sparkSession.conf
    added = {k: v for k, v in STATE_STORE.items() if k not in conf.getAll}
    for k, v in added.items():
        conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k in added:
            conf.unset(k)


def start_policy_totals(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    buckets: int = 16,
) -> StreamingQuery:
    """Start the per-policy totals stream; returns the running query.

    The totals table is partitioned by snapshot date and `buckets` hash
    buckets of the policy, so a micro-batch rewrites only the buckets it
    changed.
    """
    totals = policy_totals(read_landing(spark, landing_dir, files_per_batch))
    return _start(totals, table, checkpoint, POLICY_KEYS, "as_of_date", buckets, available_now)


def start_daily_premium(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the daily booked premium stream; returns the running query.

    The day table is small (days times classes), so it is partitioned by
    booking month only: a late line rewrites the month it belongs to.
    """
    totals = daily_booked_premium(read_landing(spark, landing_dir, files_per_batch)).withColumn(
        "booked_month", F.trunc("booked_day", "month")
    )
    return _start(totals, table, checkpoint, DAY_KEYS, "booked_month", 1, available_now)


def read_policy_totals(spark: SparkSession, table: str) -> DataFrame:
    return read_table(spark, table).select(*POLICY_KEYS, "lines", "premium", "gross_os", "paid")


def read_daily_premium(spark: SparkSession, table: str) -> DataFrame:
    return read_table(spark, table).select(*DAY_KEYS, "lines", "premium")
