"""Property tests on generated covers: day counts add up whatever the dates."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from uwledger.operators.corrections import earned_periods
from uwledger.operators.exposure import add_exposure, exposure_years

START, END = dt.date(2022, 1, 1), dt.date(2030, 12, 31)
dates = st.dates(min_value=START, max_value=END)
covers = st.lists(st.tuples(dates, dates, dates), min_size=1, max_size=60)


@settings(max_examples=6, deadline=None)
@given(covers)
def test_exposure_adds_up(spark, rows):
    data = [(a, min(b, c), max(b, c)) for a, b, c in rows]
    df = add_exposure(spark.createDataFrame(data, "as_of_date date, eff_date date, exp_date date"))
    total = sum((F.col(f"days_{y}") for y in exposure_years()), F.lit(0))
    val_year = F.coalesce(*[F.when(F.year("as_of_date") == y, F.col(f"days_{y}")) for y in exposure_years()])
    bad = df.where(
        (total != F.datediff("exp_date", "eff_date") + 1)
        | (F.col("days_valuation_1") + F.col("days_valuation_2") != val_year)
        | (F.col("days_valuation_1") < 0)
        | (F.col("days_valuation_2") < 0)
    )
    assert bad.count() == 0


@settings(max_examples=6, deadline=None)
@given(covers)
def test_earned_days_bounds(spark, rows):
    df = earned_periods(spark.createDataFrame(rows, "as_of_date date, eff_date date, exp_date date"))
    positive = F.col("policy_period") > 0
    bad = df.where(
        (F.col("earned_period") + F.col("unearned_period") != F.col("policy_period"))
        | (positive & ((F.col("earned_period") < 0) | (F.col("earned_period") > F.col("policy_period"))))
    )
    assert bad.count() == 0
