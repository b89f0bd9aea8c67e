"""Publish the marts to the Spark catalog so that SQL clients can query them by name."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart import settings
from barrelmart.functions.numbers import is_finite
from barrelmart.functions.periods import day_of
from barrelmart.models.graph import MARTS, build_models
from barrelmart.plans.rebuild import row_time
from barrelmart.plans.refresh import refresh
from barrelmart.sources.warehouse import Warehouse
from barrelmart.workspace import checkpoint


def published_name(spark: SparkSession, mart: str) -> str:
    """Return the mart's qualified table name in the configured database."""
    return f"`{settings.DATABASE.get(spark)}`.`{mart}`"


def publish(warehouse: Warehouse) -> None:
    """Create or update an external table for each mart, pointing at its current Parquet folder.

    No data is moved, and each table switches atomically: readers see the old or the new version.
    """
    spark = warehouse.spark
    folders = {
        mart: warehouse.folder.uri(*warehouse.current(mart).folders) for mart in MARTS
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{settings.DATABASE.get(spark)}`")
    for mart, folder in folders.items():
        name = published_name(spark, mart)
        location = folder.replace("'", r"\'")
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        else:
            schema_ddl = warehouse.read(mart).schema.toDDL()
            spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}) USING parquet LOCATION '{location}'"
            )


def describe_published(spark: SparkSession) -> DataFrame:
    """Query each published mart via SQL for its columns, row count, control total and last date."""

    def describe_mart(mart: str) -> DataFrame:
        df = spark.sql(f"SELECT * FROM {published_name(spark, mart)}")
        measure = next(name for name, dtype in df.dtypes if dtype == "double")
        return df.agg(
            F.lit(mart).alias("name"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.count("*").alias("n_rows"),
            F.sum(F.when(is_finite(measure), F.col(measure))).alias("control_total"),
            day_of(F.max(row_time(df))).alias("last_date"),
        )

    return checkpoint(reduce(DataFrame.union, map(describe_mart, MARTS)))


def publish_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register the ten marts in the catalog, then refresh them in place.

    Edition 1 is built from the existing raw tables so that dashboards have data immediately.
    Edition 2 is built by the weekday refresh and replaces edition 1 under the same table names; the
    superseded files are then removed. Returns one row per edition and mart, queried via SQL.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def publish_edition(edition: int) -> DataFrame:
        publish(warehouse)
        return describe_published(spark).select(F.lit(edition).alias("edition"), "*")

    build_models(warehouse, data_dir, ignore_loads=True)
    initial_summary = publish_edition(1)
    refresh(warehouse, data_dir)
    refreshed_summary = publish_edition(2)
    warehouse.remove_superseded()
    return initial_summary.union(refreshed_summary)
