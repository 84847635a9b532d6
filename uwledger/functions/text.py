"""Column functions for names and text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of names and text cells: space, tab, CR, LF.
EDGE_WHITESPACE = " \t\r\n"

# Plain or scientific notation, optional sign, no thousands separators.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing space, tab, CR and LF."""
    return F.btrim(_col(c), F.lit(EDGE_WHITESPACE))


def normalize_name(c: Column | str) -> Column:
    """Name key: edges stripped, then upper-cased; null stays null."""
    return F.upper(strip_edges(c))


def clean_cell(c: Column | str) -> Column:
    """Spreadsheet cell: edges stripped, and an empty cell becomes null."""
    return F.nullif(strip_edges(c), F.lit(""))


def parse_number(c: Column | str) -> Column:
    """Number written in plain or scientific notation, else null.

    Thousands separators, words such as 'n/a' and a lone '-' give null; the
    pattern check keeps suffixes like '1.5d' or words like 'Infinity', which a
    bare cast would accept, out as well.
    """
    s = clean_cell(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_whole_number(c: Column | str) -> Column:
    """Integer cell ('2024', '2024.0', ' 2024'); a fractional value gives null."""
    x = parse_number(c)
    ok = (x == F.floor(x)) & (F.abs(x) <= F.lit(2147483647.0))
    return F.when(ok, x.cast("int"))


def contains_any(c: Column | str, phrases: tuple[str, ...]) -> Column:
    """Case-sensitive test that the text contains one of the phrases.

    A null text gives null, which a `when` chain treats as "no match".
    """
    col = _col(c)
    test = col.contains(phrases[0])
    for p in phrases[1:]:
        test = test | col.contains(p)
    return test
