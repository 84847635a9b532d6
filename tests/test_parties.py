"""Sketched counts of insured parties and claim factors against exact answers."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from uwledger.functions import normalize_name
from uwledger.operators.frequency import DIMENSIONS, claim_cells, fit_factors
from uwledger.operators.parties import LEVEL_COLUMNS, comparison_keys, similar_names
from uwledger.plans import ledger_jobs
from uwledger.sources import read_ledger


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_insured_counts_at_every_level(spark, request, tables):
    d = request.getfixturevalue(tables)
    lines = read_ledger(spark, d).select(*LEVEL_COLUMNS, normalize_name("insured_name").alias("name")).distinct().toPandas()
    got = {tuple(r)[:4]: r.insured for r in ledger_jobs.insured_counts_any_level(spark, d).collect()}
    exact = {(None,) * 4: lines.name.nunique()}
    for size in range(1, 5):
        for level in combinations(LEVEL_COLUMNS, size):
            for values, n in lines.groupby(list(level)).name.nunique().items():
                found = dict(zip(level, values if size > 1 else [values]))
                exact[tuple(found.get(c) for c in LEVEL_COLUMNS)] = n
    assert got.keys() == exact.keys()
    assert np.mean([abs(got[k] - n) <= 0.05 * n for k, n in exact.items()]) >= 0.95


def test_expected_claims_add_up(spark, tiny):
    cells = claim_cells(read_ledger(spark, tiny)).toPandas()
    rows = ledger_jobs.claim_frequency_factors(spark, tiny).toPandas()
    assert len(rows)
    for date, part in cells.groupby("as_of_date"):
        factors = rows[rows.as_of_date == date].set_index(["dimension", "value"]).factor
        expected = part.exposure * np.prod([[factors[d, v] for v in part[d]] for d in DIMENSIONS], axis=0)
        expected *= part.claims.sum() / expected.sum()
        for d in DIMENSIONS:
            assert expected.groupby(part[d]).sum().to_numpy() == pytest.approx(part.claims.groupby(part[d]).sum().to_numpy(), rel=1e-6, abs=1e-6)


def test_planted_factors_are_found(spark):
    """Made-up cells whose claims are exactly a rate times three factors."""
    factor = {"cob": {"FR": 1.0, "MV": 2.0, "PA": 0.0}, "branch": {"A": 1.0, "B": 3.0}, "term_class": {"LT": 0.5, "ST": 1.0}}
    rows = [("2026-01-31", c, b, t, 1000 * (1 + len(b + c) + (c == "MV")), x * y * z) for c, x in factor["cob"].items() for b, y in factor["branch"].items() for t, z in factor["term_class"].items()]
    rows = [(*r[:5], int(r[4] * r[5] / 100)) for r in rows]
    cells = spark.createDataFrame(rows, "as_of_date string, cob string, branch string, term_class string, exposure long, claims long").toPandas()
    got = fit_factors(cells).set_index(["dimension", "value"]).factor
    for dimension, values in factor.items():
        most = cells.groupby(dimension).claims.sum().idxmax()
        for value, f in values.items():
            assert got[dimension, value] == pytest.approx(f / values[most])


def test_similar_names_share_few_keys(spark):
    """Made-up names of 3 to 110 characters from few syllables, some with a letter changed."""
    draw = np.random.default_rng(3)
    syllables = ["KA", "RI", "MA", "SO", "TU", "BEN", "GAN", "LI"]
    names = [("PT " * (i % 2) + "".join(draw.choice(syllables, 2 + i % 9 + 40 * (i % 50 == 0))))[:110] for i in range(700)]
    names += [n[: len(n) // 2] + "X" + n[len(n) // 2 + 1 :] for n in names[::3]] + ["ABC", "ABCD", "ABCDE"]
    lines = {n: 1 + i % 3 for i, n in enumerate(dict.fromkeys(names)) if len(n) > 2}
    pieces = {n: {n[i : i + 3] for i in range(len(n) - 2)} for n in lines}
    ranked, expected = sorted(lines, key=lambda n: (-lines[n], n)), {}
    for i, n in enumerate(ranked):
        alike = [(-len(pieces[n] & pieces[m]) / len(pieces[n] | pieces[m]), k, m) for k, m in enumerate(ranked[:i])]
        if alike and -min(alike)[0] >= 0.7:
            expected[n] = (min(alike)[2], -min(alike)[0])
    ledger = spark.createDataFrame([(n,) for n, k in lines.items() for _ in range(k)], "insured_name string")
    assert {r.insured_name: (r.match, r.similarity) for r in similar_names(ledger).collect()} == expected

    keys = comparison_keys(spark.createDataFrame([*lines.items()], "name string, lines long"), 0.7)
    shared = keys.groupBy("key", F.least("size", "other"), F.greatest("size", "other")).count()
    assert shared.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] < len(lines) ** 2 / 20
