"""Read input tables by name."""

from pyspark.sql import DataFrame, SparkSession

from barrelmart.sources.schemas import SCHEMAS
from barrelmart.sources.warehouse import NoSuchTable, Warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    A warehouse table in that directory takes precedence over a plain ``<name>.parquet`` extract.
    """
    warehouse = Warehouse(spark, data_dir)
    extract_path = f"{name}.parquet"
    if warehouse.has(name):
        return warehouse.read(name)
    if not warehouse.folder.exists(extract_path):
        raise NoSuchTable(f"no table {name} and no {extract_path} in {data_dir}")
    return spark.read.schema(SCHEMAS[name]).parquet(warehouse.folder.path(extract_path))


def read_newest(warehouse: Warehouse, data_dir: str, name: str) -> DataFrame:
    """Read the current table from ``warehouse``, falling back to ``data_dir`` if never loaded."""
    if warehouse.has(name):
        return warehouse.read(name)
    return read_table(warehouse.spark, data_dir, name)
