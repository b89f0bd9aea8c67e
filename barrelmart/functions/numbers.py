"""Numeric checks, parsing and division, with the same results whether ANSI mode is on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelmart.functions import ColumnOrName, as_column
from barrelmart.functions.text import matches

DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def is_finite(value: ColumnOrName) -> Column:
    """True unless null, NaN or infinite. Uses a range check to allow Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_finite_positive(value: ColumnOrName) -> Column:
    """True for a finite number above zero. Excludes NaN, which Spark sorts above infinity."""
    value = as_column(value)
    return (value > 0.0) & (value < math.inf)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse ``text`` as a double, ignoring surrounding whitespace. Return null if invalid.

    Stricter than a cast, which would also accept ``NaN``, ``inf`` and ``1.5d``.
    """
    text = as_column(text)
    return F.when(matches(text, rf"\s*{DECIMAL_NUMBER}\s*"), text.try_cast("double"))


def relative_change(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the fractional change from ``baseline``; null if it is 0 or either input is null."""
    baseline = as_column(baseline)
    return F.try_divide(as_column(value) - baseline, baseline)


def divide_or_fail(
    value: ColumnOrName, divisor: ColumnOrName, divisor_name: str
) -> Column:
    """Divide by ``divisor``. A zero divisor indicates invalid data and fails the job."""
    divisor = as_column(divisor)
    error = F.raise_error(f"cannot divide: {divisor_name} is zero")
    return F.when(divisor == 0, error).otherwise(F.try_divide(value, divisor))
