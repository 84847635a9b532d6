"""Column-level helpers: text cells, cover dates and summing rules."""

from uwledger.functions.aggregates import count_where, strict_sum, zero_sum
from uwledger.functions.dates import (
    includes_any_day,
    inclusive_days,
    overlap_days,
    parse_date,
    strict_greatest,
    strict_least,
    year_end,
    year_start,
)
from uwledger.functions.text import (
    clean_cell,
    contains_any,
    normalize_name,
    parse_number,
    parse_whole_number,
    strip_edges,
)

__all__ = [
    "clean_cell",
    "contains_any",
    "count_where",
    "includes_any_day",
    "inclusive_days",
    "normalize_name",
    "overlap_days",
    "parse_date",
    "parse_number",
    "parse_whole_number",
    "strict_greatest",
    "strict_least",
    "strict_sum",
    "strip_edges",
    "year_end",
    "year_start",
    "zero_sum",
]
