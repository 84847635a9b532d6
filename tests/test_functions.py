"""Column functions and single-rule operators on small invented rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from uwledger import schemas
from uwledger.functions import normalize_name, overlap_days, parse_number, parse_whole_number, strict_sum
from uwledger.operators.segments import in_scope, rollup_segments, term_class

D = dt.date


def one(spark, expr, data, ddl):
    return [r[0] for r in spark.createDataFrame(data, ddl).select(expr.alias("v")).collect()]


def test_parse_number(spark):
    cells = ["1234.50", "1,234.50", "1.234500e+03", " 1234 ", "n/a", "-", "-7", "1.5d", "Infinity", "", None]
    got = one(spark, parse_number(F.col("c")), [(c,) for c in cells], "c string")
    assert got == [1234.5, None, 1234.5, 1234.0, None, None, -7.0, None, None, None, None]


def test_parse_whole_number(spark):
    cells = ["2024", "2024.0", " 2024", "2024.5", "", "x"]
    got = one(spark, parse_whole_number(F.col("c")), [(c,) for c in cells], "c string")
    assert got == [2024, 2024, 2024, None, None, None]


def test_normalize_name(spark):
    names = [" acme\t", "ACME\r\n", "Ac me", None]
    got = one(spark, normalize_name(F.col("c")), [(c,) for c in names], "c string")
    assert got == ["ACME", "ACME", "AC ME", None]


def test_overlap_days_null_guard(spark):
    data = [(D(2024, 1, 1), D(2024, 12, 31)), (D(2024, 6, 1), None), (D(2025, 1, 1), D(2024, 1, 1))]
    expr = overlap_days(F.col("e"), F.col("x"), F.lit(D(2024, 1, 1)), F.lit(D(2024, 12, 31)))
    assert one(spark, expr, data, "e date, x date") == [366, None, 0]


def test_term_class(spark):
    data = [
        (D(2023, 1, 1), D(2024, 1, 2)),  # 367 days, no leap day: long
        (D(2024, 1, 1), D(2025, 1, 1)),  # 367 days across 2024-02-29: short
        (D(2024, 1, 1), D(2025, 1, 2)),  # 368 days across the leap day: long
        (D(2028, 1, 1), D(2029, 1, 1)),  # only the listed leap day counts
        (D(2024, 1, 1), None),
    ]
    got = one(spark, term_class(F.col("e"), F.col("x")), data, "e date, x date")
    assert got == ["LT", "ST", "LT", "LT", "ST"]


def test_scope_premium_floor(spark):
    data = [
        (D(2025, 1, 31), D(2025, 1, 1), Decimal("0.99")),
        (D(2025, 1, 31), D(2025, 1, 1), Decimal("1.00")),
        (D(2025, 1, 31), D(2025, 1, 31), Decimal("5")),  # starts on the snapshot date
        (D(2025, 1, 31), None, Decimal("5")),
        (D(2025, 1, 31), D(2021, 12, 31), Decimal("5")),
    ]
    got = one(spark, in_scope(), data, "as_of_date date, eff_date date, premium decimal(30,4)")
    assert got == [False, True, True, False, False]


def test_strict_sum(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 2)], "k string, v int")
    got = dict(df.groupBy("k").agg(strict_sum("v").alias("s")).collect())
    assert got == {"a": None, "b": 2}


def _ledger(spark, rows):
    full = []
    for r in rows:
        d = {f.name: None for f in schemas.LEDGER.fields}
        d.update(r)
        full.append(tuple(d[f.name] for f in schemas.LEDGER.fields))
    return spark.createDataFrame(full, schemas.LEDGER)


def test_rollup_rules(spark):
    # Invented lines: two spellings of one insured, a null last marketing
    # group, a line with no amounts and the key account's package.
    base = dict(as_of_date=D(2025, 1, 31), policy_no="P1", account_name="X", account_name_proxy=" x ",
                cob="EA", lob="heavy equipment", tob="T", branch="B", is_group="G", marketing_name="General",
                eff_date=D(2025, 1, 1), exp_date=D(2025, 12, 31))
    rows = [
        dict(base, row_seq=2, insured_name=" acme\t", marketing_group="Retail", our_premium=Decimal("10")),
        dict(base, row_seq=9, insured_name="ACME", marketing_group=None),
        dict(base, row_seq=3, insured_name="Acme", marketing_group="Partnership", eff_date=None),
        dict(base, row_seq=4, insured_name="K", marketing_name="Kalvoran Group", pckg_desc="PKG", cob="FR",
             lob="CONSTRUCTION PLANT"),
        dict(base, row_seq=5, insured_name="N", marketing_name=None, pckg_desc="PKG"),
    ]
    segs = {r.insured_name: r for r in rollup_segments(_ledger(spark, rows)).collect()}
    acme = segs["ACME"]
    assert acme.marketing_group is None  # from row_seq 9, the last line
    assert acme.eff_date == D(2025, 1, 1)
    assert acme.premium == Decimal("10") and acme.discount == Decimal("0")
    assert acme.sob_group == "X"
    assert acme.equipment_class == "NON HE"  # matching is case-sensitive
    assert acme.pckg_desc is None
    k = segs["K"]
    assert (k.sob_group, k.pckg_desc, k.equipment_class) == ("KALVORAN GROUP", "PKG", "other COB (non EA)")
    n = segs["N"]
    assert (n.sob_group, n.pckg_desc) == (None, None)


@pytest.mark.parametrize("n", [1, 3])
def test_rollup_independent_of_partitioning(spark, tiny, n):
    from uwledger.sources import read_ledger

    ledger = read_ledger(spark, tiny)
    a = rollup_segments(ledger).exceptAll(rollup_segments(ledger.repartition(n * 7)))
    assert a.count() == 0
