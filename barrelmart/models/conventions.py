"""Codes, key columns and row filters shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart import settings
from barrelmart.functions import ColumnOrName, as_column
from barrelmart.functions.geo import is_on_globe
from barrelmart.functions.numbers import is_finite, is_finite_positive

# The source has no station id and addresses are not unique, so the key uses coordinates.
STATION_KEYS = ("idempresa", "latitud", "longitud")
SERIES_KEYS = (*STATION_KEYS, "idproducto", "idtipohorario")
REPORT_KEYS = (*SERIES_KEYS, "fecha_vigencia")

# Fuel codes mapped to their column names, and rate codes.
FUELS = {2: "nafta_2", 3: "nafta_3", 4: "gasoil_2", 5: "gasoil_3", 6: "gnc"}
REGULAR_PETROL = 2
DAY_RATE, NIGHT_RATE = 1, 2

# The province value that marks the national total rows in the source.
NATIONAL_TOTAL = "Estado Nacional"


def history_years(spark: SparkSession) -> tuple[int, int]:
    """Return the first and last year of the price history. Years outside this range are typos."""
    return settings.FIRST_YEAR.get(spark), settings.LAST_YEAR.get(spark)


def is_history_year(spark: SparkSession, year: ColumnOrName = "anio") -> Column:
    """True for a year within :func:`history_years`."""
    return as_column(year).between(*history_years(spark))


def filter_history_years(history: DataFrame) -> DataFrame:
    """Keep the price reports whose reporting year is within :func:`history_years`."""
    return history.filter(is_history_year(history.sparkSession))


def effective_year() -> Column:
    """Return the year a price took effect, which is the partition key of stored reports."""
    return F.year("fecha_vigencia")


def has_valid_month() -> Column:
    """True if the reporting month is between 1 and 12."""
    return F.col("mes").between(1, 12)


def has_coordinates() -> Column:
    """True if both coordinates are finite, as required to distinguish an operator's stations."""
    return is_finite("latitud") & is_finite("longitud")


def has_valid_coordinates() -> Column:
    """True for in-range coordinates other than (0, 0), the placeholder for an unknown location."""
    is_placeholder = (F.col("latitud") == 0) & (F.col("longitud") == 0)
    return is_on_globe("latitud", "longitud") & ~is_placeholder


def has_valid_price() -> Column:
    """True for a finite, positive price."""
    return is_finite_positive("precio")
