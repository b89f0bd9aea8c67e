"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelmart.functions import ColumnOrName, as_column
from barrelmart.functions.text import matches

_YEAR_MONTH = r"\s*\d{4}-(?:0?[1-9]|1[0-2])\s*"


def try_parse_period(text: ColumnOrName) -> Column:
    """Parse ``2025-01`` or ``2025-1`` as the first day of that month. Return null if invalid."""
    return F.when(matches(text, _YEAR_MONTH), as_column(text).try_cast("date"))


def parse_period(text: ColumnOrName) -> Column:
    """Like :func:`try_parse_period`, but invalid input fails the job. Null stays null."""
    text = as_column(text)
    error = F.raise_error(F.concat(F.lit("not a year and month: "), text))
    return F.when(~matches(text, _YEAR_MONTH), error).otherwise(text.try_cast("date"))


def make_period(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the given year and month. A month outside 1-12 fails the job."""
    month = as_column(month)
    error = F.raise_error(F.concat(F.lit("not a month: "), month.cast("string")))
    return F.when(~month.between(1, 12), error).otherwise(
        F.make_date(year, month, F.lit(1))
    )


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def month_number(timestamp: ColumnOrName) -> Column:
    """Return the months since year 0, so that consecutive months are consecutive integers."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds between two timezone-naive timestamps, ignoring DST."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
