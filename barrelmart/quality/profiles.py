"""Column profiling: row counts, null counts, cardinality and value ranges."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.numbers import is_finite
from barrelmart.functions.periods import day_of
from barrelmart.sources.schemas import LINE_TABLE_BY_SOURCE, HISTORY
from barrelmart.sources.tables import read_table

# Each unpivoted value is stored losslessly in the struct field (slot) matching its column's type.
_SLOT_TYPES = {
    "whole": "bigint",
    "real": "double",
    "time": "timestamp_ntz",
    "text": "string",
}
_WIDER_TYPES = {"int": "bigint", "date": "timestamp_ntz"}


def _cell_struct(column_index: int, column: str, dtype: str) -> Column:
    widened_type = _WIDER_TYPES.get(dtype, dtype)
    slots = (
        (F.col(column) if slot_type == widened_type else F.lit(None))
        .cast(slot_type)
        .alias(slot)
        for slot, slot_type in _SLOT_TYPES.items()
    )
    return F.struct(
        F.lit(column_index).alias("number"),
        F.col(column).isNull().alias("missing"),
        *slots
    )


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one profile row per column, using one scan per table and map-side aggregation."""
    columns = [
        (source, *column) for source, df in tables.items() for column in df.dtypes
    ]

    def unpivot_table(source: str) -> DataFrame:
        cell_structs = [
            _cell_struct(i, name, dtype)
            for i, (table, name, dtype) in enumerate(columns)
            if table == source
        ]
        return tables[source].select(F.inline(F.array(*cell_structs)))

    is_null = F.col("missing")
    numeric_value = F.coalesce(
        F.col("whole").cast("double"), F.when(is_finite("real"), F.col("real"))
    )
    column_stats = (
        reduce(DataFrame.union, map(unpivot_table, tables))
        .groupBy("number", "missing", *_SLOT_TYPES)
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_null, F.col("count"))).alias("n_nulls"),
            F.count_if(~is_null).alias("n_distinct"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            day_of(F.min("time")).alias("first_date"),
            day_of(F.max("time")).alias("last_date"),
            F.min("text").alias("min_text"),
            F.max("text").alias("max_text"),
        )
    )
    sources, column_names, _ = map(list, zip(*columns))
    column_metadata = spark.range(len(columns), numPartitions=1).select(
        F.col("id").alias("number"),
        F.get(F.lit(sources), "id").alias("source"),
        F.get(F.lit(column_names), "id").alias("column_name"),
    )
    profiles = column_metadata.join(column_stats, "number", "left").drop("number")
    return profiles.fillna(0, ["n_rows", "n_nulls", "n_distinct"])


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five raw tables, without cleaning or sampling.

    Returns one row per table and column with row, null and distinct counts, and the minimum and
    maximum of its finite numbers, dates or strings.
    """
    raw_tables = {
        name: read_table(spark, data_dir, name)
        for name in (*LINE_TABLE_BY_SOURCE, HISTORY)
    }
    return profile_tables(spark, raw_tables)
