"""Run one job from the command line.

    spark-submit --py-files uwledger.zip uwledger/__main__.py JOB TABLES_DIR [--output PATH] [--show N]
    python -m uwledger JOB TABLES_DIR [--output PATH] [--show N]

JOB is the name of a function in `uwledger.plans.ledger_jobs` or
`uwledger.plans.report_jobs`; TABLES_DIR the folder holding the input tables.
With --output the result is written as Parquet to PATH (a new folder);
with --show its first N rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from uwledger.plans import ledger_jobs, report_jobs


def find_job(name: str):
    for module in (ledger_jobs, report_jobs):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="uwledger", description="Run one underwriting-result job.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"uwledger {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
