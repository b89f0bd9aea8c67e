"""Intermediate transformations of the raw tables, shared by reports and analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelmart.functions.periods import make_period
from barrelmart.functions.text import fold_name
from barrelmart.models import staging
from barrelmart.models.conventions import (
    FUELS,
    REPORT_KEYS,
    SERIES_KEYS,
    STATION_KEYS,
    has_valid_month,
    has_coordinates,
    has_valid_price,
    filter_history_years,
)
from barrelmart.operators.groups import max_per_key
from barrelmart.operators.ordered import deduplicate_by_key_and_time
from barrelmart.operators.series import latest_period
from barrelmart.workspace import broadcast_if_within_limit


def filed_prices(history: DataFrame) -> DataFrame:
    """Return valid prices with their reporting month as ``periodo``. Coordinates are optional."""
    valid_df = filter_history_years(history).filter(
        has_valid_month() & has_valid_price()
    )
    return valid_df.withColumn("periodo", make_period("anio", "mes"))


def dashboard_prices(snapshot: DataFrame) -> DataFrame:
    """Return the prices shown on the dashboard. Zeros and outliers are kept, as in the mart."""
    return snapshot.filter(
        "latitud IS NOT NULL AND longitud IS NOT NULL AND precio IS NOT NULL"
    )


def station_prices(history: DataFrame) -> DataFrame:
    """Return valid prices that have station coordinates, including duplicates."""
    return (
        filter_history_years(history)
        .filter(has_coordinates() & has_valid_price())
        .select(*REPORT_KEYS, "precio")
    )


def deduplicate_reports(prices: DataFrame, *, split: bool) -> DataFrame:
    """Deduplicate reports by series and effective time, keeping the highest price."""
    return deduplicate_by_key_and_time(
        prices, SERIES_KEYS, "fecha_vigencia", "precio", highest=True, split=split
    )


def latest_prices(prices: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return the latest price per key, breaking ties by highest price."""
    return max_per_key(prices, keys, ["fecha_vigencia", "precio"])


def latest_price_per_fuel() -> list[Column]:
    """Return one aggregate per fuel for its latest price, breaking ties by highest price."""
    report = F.struct("fecha_vigencia", "precio")
    return [
        F.max(F.when(F.col("idproducto") == fuel_id, report))["precio"].alias(name)
        for fuel_id, name in FUELS.items()
    ]


def price_total_aggs() -> list[Column]:
    """Return partial aggregates of ``precio`` that :func:`price_rollup_aggs` can merge."""
    return [
        F.count("precio").alias("n_prices"),
        F.sum("precio").alias("price_sum"),
        F.min("precio").alias("min_price"),
        F.max("precio").alias("max_price"),
    ]


def price_rollup_aggs() -> list[Column]:
    """Return aggregates that roll :func:`price_total_aggs` up to a coarser grain."""
    return [
        F.sum("n_prices").alias("n_prices"),
        F.sum("price_sum").alias("price_sum"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


def mean_price() -> Column:
    """Compute the unweighted mean price from the pre-aggregated sum and count."""
    return F.try_divide("price_sum", "n_prices").alias("mean_price")


def company_months(raw: DataFrame) -> DataFrame:
    """Sum output by company and month; ``volume_m3_dia`` is null if all input volumes are null."""
    staged = staging.company_output(raw)
    return staged.groupBy("empresa", "periodo").agg(
        F.sum(staging.VOLUME).alias("volume_m3_dia")
    )


def reliable_company_months(raw: DataFrame) -> DataFrame:
    """Return non-null monthly company volumes, excluding the table's partial latest month."""
    partial_month = latest_period(staging.company_output(raw), "periodo")
    return company_months(raw).filter(
        (F.col("periodo") < partial_month) & F.col("volume_m3_dia").isNotNull()
    )


def with_jurisdiction(df: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Add ``jurisdiccion_id`` and ``nombre`` by looking up ``provincia``; null if unmatched.

    Matching ignores case, accents and spacing, but does not expand abbreviations. The lookup is
    deduplicated by name, keeping the lowest id, so the join preserves the row count.
    """
    catalogue = jurisdictions.groupBy(fold_name("nombre").alias("_name")).agg(
        F.min("jurisdiccion_id").alias("jurisdiccion_id"),
        F.min_by("nombre", "jurisdiccion_id").alias("nombre"),
    )
    keyed_df = df.withColumn("_name", fold_name("provincia"))
    lookup = broadcast_if_within_limit(catalogue, jurisdictions.count())
    return keyed_df.join(lookup, "_name", "left").drop("_name")


def declared_provinces(snapshot: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Return each geolocated station's distinct declared provinces and their ``declared_id``."""
    station_provinces = (
        snapshot.filter(has_coordinates()).select(*STATION_KEYS, "provincia").distinct()
    )
    return with_jurisdiction(station_provinces, jurisdictions).select(
        *STATION_KEYS, "provincia", F.col("jurisdiccion_id").alias("declared_id")
    )
