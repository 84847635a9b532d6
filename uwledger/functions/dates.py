"""Column functions for cover periods and day counts.

Every function here returns null when one of its dates is null, the way a
vectorised minimum or maximum would, instead of silently skipping the null
the way Spark's `least` and `greatest` do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _all_present(cols: tuple[Column, ...]) -> Column:
    test = cols[0].isNotNull()
    for c in cols[1:]:
        test = test & c.isNotNull()
    return test


def strict_least(*cols: Column) -> Column:
    """Smallest value; null if any input is null."""
    return F.when(_all_present(cols), F.least(*cols))


def strict_greatest(*cols: Column) -> Column:
    """Largest value; null if any input is null."""
    return F.when(_all_present(cols), F.greatest(*cols))


def inclusive_days(start: Column, end: Column) -> Column:
    """Days from start to end with both ends counted."""
    return F.datediff(end, start) + F.lit(1)


def overlap_days(eff: Column, exp: Column, start: Column, end: Column) -> Column:
    """Days shared by the cover [eff, exp] and the period [start, end], at least 0."""
    return strict_greatest(
        F.lit(0), inclusive_days(strict_greatest(eff, start), strict_least(exp, end))
    )


def year_start(year: int) -> Column:
    return F.lit(dt.date(year, 1, 1))


def year_end(year: int) -> Column:
    return F.lit(dt.date(year, 12, 31))


# Layouts a date cell may be written in, year first, tried in this order.
DATE_LAYOUTS = ("yyyy-MM-dd", "yyyy/MM/dd", "yyyyMMdd", "yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm:ss")


def parse_date(c: Column | str, layouts: tuple[str, ...] = DATE_LAYOUTS) -> Column:
    """Date written in one of the year-first layouts; anything else gives null.

    Edge white space is ignored and a time of day is dropped.
    """
    text = F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" \t\r\n"))
    return F.to_date(F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in layouts]))


def includes_any_day(eff: Column, exp: Column, days: tuple[dt.date, ...]) -> Column:
    """True when one of the given days lies within [eff, exp]."""
    test = F.lit(False)
    for d in days:
        test = test | F.lit(d).between(eff, exp)
    return test
