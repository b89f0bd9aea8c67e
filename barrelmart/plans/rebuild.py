"""Rebuild every model from the raw tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.periods import day_of
from barrelmart.models.graph import MODELS, build_models
from barrelmart.sources.warehouse import Warehouse

# Candidate event time columns, in order of preference.
_DATE_COLUMNS = ("periodo", "fecha", "fecha_vigencia")


def row_time(df: DataFrame) -> Column:
    """Return the table's event time column as ``timestamp_ntz``, or null if it has none."""
    time_col = next(
        (column for column in _DATE_COLUMNS if column in df.columns), "NULL"
    )
    return F.expr(f"{time_col}::timestamp_ntz")


def _tag_rows(table_idx: int, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table_idx), row_time(df), F.lit(1)).toDF(
        "number", "time", "row"
    )


def describe_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model or raw table with its layer, row count and date range.

    All tables are scanned in a single stage that feeds one small aggregation.
    """
    layers = [MODELS[name].layer if name in MODELS else "raw" for name in tables]
    # An uncounted placeholder row per table keeps empty tables in the result.
    placeholders = spark.range(len(tables), numPartitions=1).selectExpr(
        "int(id)", "NULL", "NULL"
    )
    tagged_dfs = [
        _tag_rows(table_idx, df) for table_idx, df in enumerate(tables.values())
    ]
    return (
        reduce(DataFrame.union, [*tagged_dfs, placeholders])
        .groupBy("number")
        .agg(
            F.get(F.lit(list(tables)), "number").alias("name"),
            F.get(F.lit(layers), "number").alias("layer"),
            F.count("row").alias("n_rows"),
            day_of(F.min("time")).alias("first_date"),
            day_of(F.max("time")).alias("last_date"),
        )
        .drop("number")
    )


def rebuild_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the five staging views and the ten mart tables, and summarise each.

    Returns one row per model with its row count and its first and last date. If a model fails, it
    and its downstream models keep their previous tables, and the job raises after the remaining
    models finish.
    """
    return describe_tables(
        spark, build_models(Warehouse(spark, warehouse_dir), data_dir)
    )
