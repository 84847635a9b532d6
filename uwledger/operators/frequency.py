"""Claim frequency: how class, branch and term each affect the number of claims."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uwledger.config import DEFAULT, Settings
from uwledger.functions import inclusive_days, zero_sum
from uwledger.operators.segments import build_segments

DIMENSIONS = ("cob", "branch", "term_class")
FACTORS = "as_of_date date, dimension string, value string, claims bigint, exposure bigint, factor double"
ROUNDS = 5000


def claim_cells(ledger: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Claims and exposure of in-scope segments per snapshot, class, branch and term.

    Claims are distinct ledger lines with a positive gross claim; exposure is the
    days of cover up to the snapshot date."""
    claims = F.count_distinct(F.when(F.col("gross_claim") > 0, F.col("row_seq"))).alias("claims")
    days = inclusive_days(F.col("eff_date"), F.least("exp_date", "as_of_date"))
    segments = build_segments(ledger, s, claims).where("exp_date is not null").withColumn("exposure", days)
    cells = segments.where("exposure > 0").groupBy("as_of_date", *DIMENSIONS)
    return cells.agg(zero_sum("claims").alias("claims"), zero_sum(F.col("exposure").cast("bigint")).alias("exposure"))


def frequency_factors(cells: DataFrame) -> DataFrame:
    """The factor of each class, branch and term on claims a day, the others held
    equal, relative to the value of its dimension with most claims.

    A snapshot has one cell for each combination of a few codes, so each is fitted
    in one task. Snapshots without claims have no rows.

    Python workers on this machine import this package from where it lies; a cluster
    gets it by --py-files.
    """
    cells.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return cells.groupBy("as_of_date").applyInPandas(fit_factors, FACTORS)


def fit_factors(cells: pd.DataFrame) -> pd.DataFrame:
    """Poisson regression by proportional fitting: each dimension's factors in turn
    are scaled until expected claims equal actual ones for each of its values. This
    ends at the most likely factors."""
    claims, exposure = cells.claims.to_numpy(float), cells.exposure.to_numpy(float)
    if not claims.sum():
        return pd.DataFrame(columns=["as_of_date", "dimension", "value", "claims", "exposure", "factor"])
    codes = {d: pd.factorize(cells[d], sort=True) for d in DIMENSIONS}
    factors = {d: np.ones(len(values)) for d, (_, values) in codes.items()}
    actual = {d: np.bincount(code, claims) for d, (code, _) in codes.items()}
    for _ in range(ROUNDS):
        moved = 0.0
        for d, (code, _) in codes.items():
            expected = np.bincount(code, exposure * np.prod([factors[x][c] for x, (c, _) in codes.items()], axis=0))
            scale = np.divide(actual[d], expected, out=np.ones_like(expected), where=expected > 0)
            factors[d] = factors[d] * scale
            moved = max(moved, np.abs(scale[actual[d] > 0] - 1).max())
        if moved < 1e-13:
            break
    parts = []
    for d, (code, values) in codes.items():
        columns = {"value": values, "claims": actual[d].astype(int), "exposure": np.bincount(code, exposure).astype(int)}
        parts.append(pd.DataFrame({"dimension": d, **columns, "factor": factors[d] / factors[d][actual[d].argmax()]}))
    return pd.concat(parts).assign(as_of_date=cells.as_of_date.iloc[0])[["as_of_date", "dimension", "value", "claims", "exposure", "factor"]]
