"""Lenient number parsing and half-even rounding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: sign, digits with one optional point, optional
# exponent, white space around. Spark's own cast also accepts '1d', 'NaN' or
# 'Infinity'; the pattern keeps those out.
PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_plain_number(col: Column) -> Column:
    """Text read as a plain decimal number, else null. Commas are not handled."""
    return F.when(col.rlike(PLAIN_NUMBER), F.trim(col).try_cast("double"))


def parse_decimal_comma(col: Column) -> Column:
    """Text with a decimal comma ('610100,5') as a number; a thousands
    separator makes two points and gives null."""
    return parse_plain_number(F.translate(col, ",", "."))


def parse_number_or_zero(col: Column) -> Column:
    """Plain number, with every failure (null, blank, 'NA', '1,5') as 0."""
    return F.coalesce(parse_plain_number(col), F.lit(0.0))


def round_half_even(col: Column, places: int) -> Column:
    """Scale, round half to even, unscale: the float rounding NumPy applies."""
    factor = float(10 ** places)
    return F.rint(col * F.lit(factor)) / F.lit(factor)
