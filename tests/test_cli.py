"""The command line runs a job and writes its result."""

from __future__ import annotations

import tempfile

from uwledger.__main__ import main


def test_cli_writes_result(spark, tiny):
    out = tempfile.mkdtemp(prefix="uwledger-test-") + "/scope"
    assert main(["segment_scope_counts", tiny, "--output", out]) == 0
    assert spark.read.parquet(out).count() >= 1
