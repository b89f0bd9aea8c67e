"""Staging models: cast and rename raw columns, and drop rows that are not observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelmart.functions.numbers import parse_decimal
from barrelmart.functions.periods import parse_period
from barrelmart.functions.text import title_case
from barrelmart.models.conventions import NATIONAL_TOTAL, filter_history_years

VOLUME = "produccion_promedio_dia_m3"


def parse_output_periods(raw: DataFrame, producer_col: str) -> DataFrame:
    """Parse ``periodo`` from ``indice_tiempo``, which is preferred over ``anio`` and ``mes``."""
    return raw.select(
        parse_period("indice_tiempo").alias("periodo"),
        "anio",
        "mes",
        producer_col,
        F.col("produccion_petroleo_promedio_dia_m3").alias(VOLUME),
    )


def province_output(raw: DataFrame) -> DataFrame:
    """Stage output by province, excluding the national total to avoid double counting."""
    return parse_output_periods(
        raw.filter(F.col("provincia") != NATIONAL_TOTAL), "provincia"
    )


def company_output(raw: DataFrame) -> DataFrame:
    """Stage output by company. This source has no total row, so all rows are kept."""
    return parse_output_periods(raw, "empresa")


def brent_quotes(raw: DataFrame) -> DataFrame:
    """Stage daily Brent quotes, dropping missing values (``.`` or empty in the source)."""
    quotes = raw.select(
        F.col("observation_date").alias("fecha"),
        parse_decimal("dcoilbrenteu").alias("precio_usd_barril"),
    )
    return quotes.filter(F.col("precio_usd_barril").isNotNull())


def snapshot_prices(raw: DataFrame) -> DataFrame:
    """Stage current pump prices, dropping ``geojson`` because it duplicates the coordinates."""
    operator_cols = (
        "idempresa",
        "cuit",
        "empresa",
        F.col("empresabandera").alias("bandera"),
    )
    location_cols = (
        "direccion",
        "localidad",
        title_case("provincia").alias("provincia"),
        "region",
    )
    product_cols = ("idproducto", "producto", "idtipohorario", "tipohorario", "precio")
    return raw.select(
        "fecha_vigencia",
        "indice_tiempo",
        *operator_cols,
        *location_cols,
        *product_cols,
        "latitud",
        "longitud"
    )


def history_prices(raw: DataFrame) -> DataFrame:
    """Stage historical pump prices, dropping rows with an out-of-range reporting year."""
    renamed_df = filter_history_years(raw).withColumnRenamed(
        "empresabandera", "bandera"
    )
    return renamed_df.withColumn("provincia", title_case("provincia"))
