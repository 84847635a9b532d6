"""The key-based upsert behind the streaming jobs, on invented totals."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from uwledger.sources import write_snapshots
from uwledger.streaming.upsert import BUCKET, read_table, upsert, with_bucket

SCHEMA = "as_of_date date, policy_no string, lines bigint, premium decimal(30,4)"
D1, D2 = dt.date(2025, 12, 31), dt.date(2026, 1, 31)


def _table(spark, rows):
    return sorted(tuple(r) for r in read_table(spark, rows).select("as_of_date", "policy_no", "lines", "premium").collect())


def test_upsert_replaces_keys_and_replays_cleanly(spark):
    root = tempfile.mkdtemp(prefix="uwledger-test-")
    table, staging = root + "/totals", root + "/staging"
    keys = ("as_of_date", "policy_no")

    def batch(rows):
        return spark.createDataFrame(rows, SCHEMA)

    first = [(D1, "P1", 1, Decimal("10")), (D1, "P2", 2, Decimal("20")), (D2, "P1", 1, Decimal("5"))]
    upsert(batch(first), table, keys, "as_of_date", 4, f"{staging}/1")
    assert _table(spark, table) == sorted(first)

    # A later batch carries new totals for one key and a new key.
    second = [(D1, "P2", 3, Decimal("25")), (D1, "P3", 1, Decimal("7"))]
    upsert(batch(second), table, keys, "as_of_date", 4, f"{staging}/2")
    want = sorted([(D1, "P1", 1, Decimal("10")), (D1, "P2", 3, Decimal("25")), (D1, "P3", 1, Decimal("7")),
                   (D2, "P1", 1, Decimal("5"))])
    assert _table(spark, table) == want

    # Replaying the same batch after a restart leaves the table as it is.
    upsert(batch(second), table, keys, "as_of_date", 4, f"{staging}/3")
    assert _table(spark, table) == want


def test_staged_merge_is_finished_after_a_stop(spark, tmp_path):
    """A job that stopped after its merge was staged, before the table had it."""
    row = "DATE'2026-01-31' AS as_of_date, '{}' AS policy_no, {} AS lines"
    one, both = (spark.sql(q) for q in (f"SELECT {row.format('A', 1)}", f"SELECT {row.format('A', 3)} UNION ALL SELECT {row.format('B', 1)}"))
    keys, table, staging = ["as_of_date", "policy_no"], str(tmp_path / "table"), str(tmp_path / "merges")
    upsert(both, table, keys, "as_of_date", 1, f"{staging}/0")
    with_bucket(both, keys, 1).write.parquet(f"{staging}/1")
    write_snapshots(with_bucket(one, keys, 1), table, ("as_of_date", BUCKET))  # what the stop left behind
    upsert(one, table, keys, "as_of_date", 1, f"{staging}/1")
    assert {(r.policy_no, r.lines) for r in read_table(spark, table).collect()} == {("A", 3), ("B", 1)}
