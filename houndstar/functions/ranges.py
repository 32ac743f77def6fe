"""Parsing of free-text measurement ranges and the bands built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from houndstar.functions.text import as_column

# A range's minimum is the leading run of ASCII digits; its maximum the run
# that ends the text ("22.5 - 27.5" gives 22 and 5, digit runs not numbers).
LEADING_DIGITS = r"^([0-9]+)"
TRAILING_DIGITS = r"([0-9]+)\z"
# A life span's maximum is the first digit run followed by optional ASCII
# white space and "year", "years" or "Years", matched case-sensitively.
YEARS_MAXIMUM = r"([0-9]+)[ \t\n\x0B\f\r]*(?:years?|Years)"


def extract_bigint(col: Column | str, pattern: str) -> Column:
    """First capture group of a regex as a bigint; NULL when absent or out of range."""
    return F.regexp_extract(as_column(col), pattern, 1).try_cast("bigint")


def range_min(col: Column | str) -> Column:
    return extract_bigint(col, LEADING_DIGITS)


def range_max(col: Column | str) -> Column:
    return extract_bigint(col, TRAILING_DIGITS)


def unit_range_max(col: Column | str, pattern: str = YEARS_MAXIMUM) -> Column:
    """Maximum of a range that must name its unit, such as a life span in years."""
    return extract_bigint(col, pattern)


def midpoint(lo: Column | str, hi: Column | str) -> Column:
    """(lo + hi) / 2 as a double; NULL when either bound is NULL.

    The sum is taken in double so that no pair of 64-bit bounds can overflow.
    """
    return (as_column(lo).cast("double") + as_column(hi).cast("double")) / F.lit(2.0)


def bucket_below(col: Column | str, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the first exclusive upper bound the value is below.

    ``labels`` has one more entry than ``bounds``: the last label takes every
    other value, NULL included.
    """
    c = as_column(col)
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(c < F.lit(bound), F.lit(label)) if expr is None else expr.when(c < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_at_least(col: Column | str, floors: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the first inclusive floor the value reaches; the last label otherwise."""
    c = as_column(col)
    expr = None
    for floor, label in zip(floors, labels):
        expr = F.when(c >= F.lit(floor), F.lit(label)) if expr is None else expr.when(c >= F.lit(floor), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def threshold_flag(col: Column | str, at_least: float) -> Column:
    """True when the value is at least the threshold; never NULL."""
    return F.coalesce(as_column(col) >= F.lit(at_least), F.lit(False))
