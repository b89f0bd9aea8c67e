"""Conformed dimensions shared by both price tables: rates, fuels, brands and provinces."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.models.conventions import REPORT_KEYS, filter_history_years
from barrelmart.models.intermediate import with_jurisdiction
from barrelmart.operators.groups import most_frequent
from barrelmart.sources.schemas import HISTORY, JURISDICTIONS, SNAPSHOT
from barrelmart.sources.tables import read_table
from barrelmart.sources.warehouse import Warehouse
from barrelmart.workspace import checkpoint, run_concurrently

NORMALISED_PRICES_TABLE = "normalised_prices"
UNMATCHED_PROVINCES_TABLE = "unmatched_provinces"

# Dimension name -> (id column, label column).
DIMENSIONS = {
    "tipo_horario": ("idtipohorario", "tipohorario"),
    "tipo_combustible": ("idproducto", "producto"),
    "bandera": ("idempresabandera", "empresabandera"),
}


def _count_labels(prices: DataFrame) -> DataFrame:
    """Count rows per label in one pass, for every dimension whose id column is present."""
    present_dims = {
        name: cols for name, cols in DIMENSIONS.items() if cols[0] in prices.columns
    }
    member_structs = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.col(id_col).alias("id"),
            F.col(label_col).alias("label"),
        )
        for name, (id_col, label_col) in present_dims.items()
    ]
    counts = prices.groupBy(
        *[column for cols in present_dims.values() for column in cols]
    ).count()
    unpivoted = counts.select(F.inline(F.array(*member_structs)), "count")
    return unpivoted.withColumnRenamed("id", "member_id")


def build_dimension_members(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per dimension and id, with the most frequent of its hand-entered labels."""
    return (
        _count_labels(snapshot)
        .unionByName(_count_labels(filter_history_years(history)))
        .filter(F.col("member_id").isNotNull())
        .groupBy("dimension", "member_id", "label")
        .agg(F.sum("count").alias("count"))
        .groupBy("dimension", "member_id")
        .agg(
            most_frequent("label", "count").alias("label"),
            F.count("label").alias("n_labels"),
            F.sum("count").alias("n_rows"),
        )
    )


def prices_by_jurisdiction(snapshot: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Join each current price to the catalogue entry for its reported province."""
    return with_jurisdiction(
        snapshot.select(*REPORT_KEYS, "precio", "provincia"), jurisdictions
    )


def count_unmatched_provinces(normalised_prices: DataFrame) -> DataFrame:
    """Count the prices for each province spelling that has no match in the catalogue."""
    unmatched = normalised_prices.filter(F.col("jurisdiccion_id").isNull())
    return unmatched.groupBy("provincia").agg(F.count("*").alias("n_rows"))


def conformed_dimensions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the rate, fuel and brand dimension tables and return their members.

    Writes ``dim_tipo_horario``, ``dim_tipo_combustible`` and ``dim_bandera``. Each id is assigned
    its most frequent label, so that names are consistent across both price tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    snapshot = read_table(spark, data_dir, SNAPSHOT)
    history = read_table(spark, data_dir, HISTORY)
    members = checkpoint(build_dimension_members(snapshot, history))

    def write_dimension(dimension: str) -> None:
        dimension_members = members.filter(F.col("dimension") == dimension).drop(
            "dimension"
        )
        warehouse.replace(f"dim_{dimension}", dimension_members)

    run_concurrently(
        spark, [partial(write_dimension, dimension) for dimension in DIMENSIONS]
    )
    return members


def normalise_provinces(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match current prices to the province catalogue and record unmatched spellings.

    Writes and returns ``normalised_prices``, one row per current price. Matching ignores case,
    accents and whitespace. Abbreviations are not resolved and appear in ``unmatched_provinces``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    jurisdictions = read_table(spark, data_dir, JURISDICTIONS)
    enriched_prices = prices_by_jurisdiction(
        read_table(spark, data_dir, SNAPSHOT), jurisdictions
    )
    normalised_prices = warehouse.replace(NORMALISED_PRICES_TABLE, enriched_prices)
    warehouse.replace(
        UNMATCHED_PROVINCES_TABLE, count_unmatched_provinces(normalised_prices)
    )
    return normalised_prices
