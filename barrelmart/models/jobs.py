"""Job entry points that each build a single model from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from barrelmart.models.graph import build_models
from barrelmart.sources.warehouse import Warehouse


def build_model(
    spark: SparkSession, data_dir: str, name: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create one staging view or overwrite one mart table, and return it as a DataFrame."""
    return build_models(Warehouse(spark, warehouse_dir), data_dir, [name])[name]


def stg_produccion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of monthly crude output by province, excluding the national total.

    Rows with a null province are also dropped. ``periodo`` is parsed from ``indice_tiempo``; an
    invalid month fails the query that reads it.
    """
    return build_model(spark, data_dir, "stg_produccion")


def stg_produccion_empresa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of monthly crude output by company.

    All rows are kept, since this source has no total row.
    """
    return build_model(spark, data_dir, "stg_produccion_empresa")


def stg_precios_surtidor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of current pump prices, with normalised province names.

    All rows are kept. The brand is renamed to ``bandera``, and its id and ``geojson`` are dropped.
    """
    return build_model(spark, data_dir, "stg_precios_surtidor")


def stg_precios_historicos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of the price history, with valid years and normalised province names.

    Rows are filtered on ``anio`` only; see ``history_year_quarantine`` for the rejected rows.
    """
    return build_model(spark, data_dir, "stg_precios_historicos")


def stg_brent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of daily Brent quotes, parsed as numbers.

    Days with a missing or non-numeric quote, such as ``.``, are dropped.
    """
    return build_model(spark, data_dir, "stg_brent")


def fct_produccion(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build monthly crude output by province, with reliable-month flags, share and rank.

    One row per staged row. The latest month is published incomplete, so only earlier months are
    flagged reliable. Despite its name, ``participacion_pct`` is a fraction.
    """
    return build_model(spark, data_dir, "fct_produccion", warehouse_dir)


def fct_produccion_empresa(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build monthly crude output by company, with reliable-month flags.

    One row per staged row. The last reliable month is the table's second latest, the same for every
    company; if the table has only one month, both flags are null.
    """
    return build_model(spark, data_dir, "fct_produccion_empresa", warehouse_dir)


def fct_precios_surtidor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fact table of current pump prices with coordinates, used by the map.

    ``precio_id`` is a surrogate key over operator, coordinates, fuel, rate and effective time.
    Duplicate source rows are kept and share a key, which ``check_mart_keys`` reports.
    """
    return build_model(spark, data_dir, "fct_precios_surtidor", warehouse_dir)


def fct_nafta_mensual(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the national monthly mean price of regular petrol, with its year-over-year change.

    One row per reporting month; the mean is unweighted. The change is a fraction computed with a
    12-row lag, which spans more than a year if a month is missing.
    """
    return build_model(spark, data_dir, "fct_nafta_mensual", warehouse_dir)


def fct_brent_actual(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the daily Brent series with the latest quote flagged.

    One row per day with a quote. ``es_ultimo_dato`` flags the value for the spot-price card.
    """
    return build_model(spark, data_dir, "fct_brent_actual", warehouse_dir)


def fct_brent_mensual(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the monthly mean Brent price, with its year-over-year change.

    One row per month with a quote, including the current partial month. The change is a fraction
    computed with a 12-row lag.
    """
    return build_model(spark, data_dir, "fct_brent_mensual", warehouse_dir)


def fct_comparativa_mensual(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the monthly comparison of national crude output, Brent and regular petrol.

    One row per month present in any series, with nulls where a series has no value. Output is
    summed across provinces for reliable months only.
    """
    return build_model(spark, data_dir, "fct_comparativa_mensual", warehouse_dir)


def fct_indices_comparativos(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build base-100 indices of national crude output and Brent.

    One row per month present in both series. The earliest is the base, so they can share an axis.
    """
    return build_model(spark, data_dir, "fct_indices_comparativos", warehouse_dir)


def fct_indices_nafta_brent(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build base-100 indices of regular petrol and Brent.

    One row per month present in both series. Petrol is priced in pesos and Brent in dollars, so
    most of the gap between the indices is inflation.
    """
    return build_model(spark, data_dir, "fct_indices_nafta_brent", warehouse_dir)


def fct_posicion_historica(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the positions of Brent and national output within their historical ranges.

    One row per series, with its latest value, minimum, maximum, and position from 0 (the monthly
    minimum) to 100 (the monthly maximum).
    """
    return build_model(spark, data_dir, "fct_posicion_historica", warehouse_dir)
