"""Streams over landed ledger files, on made-up lines."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from uwledger.schemas import LEDGER
from uwledger.streaming import ledger_streams


def test_backlog_is_merged_once(spark, tmp_path):
    """However many files wait, the table is written once, with one file in each part."""
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    made = {
        "row_seq": F.col("id"),
        "as_of_date": F.lit("2026-01-31"),
        "policy_no": F.concat(F.lit("P"), F.col("id") % 40),
        "our_premium": F.lit(2),
    }

    def run(first: int, last: int) -> None:
        lines = spark.range(first, last, 1, 20)
        lines.select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LEDGER]).write.mode("append").parquet(landing)
        query = ledger_streams.start_policy_totals(spark, landing, table, checkpoint, buckets=2)
        query.awaitTermination()
        assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
        assert len(glob.glob(f"{table}/*/*/*.parquet")) == 2

    run(0, 200)
    run(160, 400)  # forty lines come again
    totals = ledger_streams.read_policy_totals(spark, table).collect()
    assert len(totals) == 40 and {(r.lines, r.premium) for r in totals} == {(10, 20)}
