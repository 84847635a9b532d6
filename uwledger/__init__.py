"""uwledger: underwriting results of a general insurer, computed with Spark.

From a ledger of premiums and claims the jobs roll lines up to policy
segments, attach override commissions, corrected cover dates and
excess-of-loss recoveries, earn premium to the snapshot date and report the
underwriting result by portfolio, class, channel, branch and intermediary.

Layout:
    functions/  column expressions (names, text cells, cover dates, sums)
    operators/  DataFrame -> DataFrame steps
    sources/    input readers and table/export writers
    plans/      complete jobs: (spark, tables_dir) -> DataFrame
    streaming/  incremental jobs over a landing folder of ledger files
"""

from uwledger.config import DEFAULT, Settings

__all__ = ["DEFAULT", "Settings"]
