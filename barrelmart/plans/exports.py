"""Export the monthly marts as CSV files sorted by month."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.csv_grammar import split_record, parse_typed_fields
from barrelmart.models.graph import build_models
from barrelmart.sources.warehouse import Warehouse
from barrelmart.workspace import run_concurrently

MONTHLY_MARTS = (
    "fct_comparativa_mensual",
    "fct_indices_comparativos",
    "fct_indices_nafta_brent",
)


def export_mart(warehouse: Warehouse, mart: str) -> str:
    """Write a stored monthly mart to ``exports/<mart>.csv`` and return the file's path."""
    folder = warehouse.folder
    staging_dir = folder.new_subfolder("exports")
    target_path = f"exports/{mart}.csv"
    sorted_df = warehouse.read(mart).repartition(1).sortWithinPartitions("periodo")
    sorted_df.write.option("maxRecordsPerFile", 0).csv(
        folder.path(staging_dir), header=True
    )
    (part_file,) = (name for name in folder.names(staging_dir) if name.endswith(".csv"))
    folder.put_in_place(f"{staging_dir}/{part_file}", target_path)
    folder.remove_own(staging_dir)
    return folder.path(target_path)


def _exported_records(warehouse: Warehouse, mart: str) -> DataFrame:
    text = warehouse.spark.read.text(export_mart(warehouse, mart), wholetext=True)
    lines = text.select(F.posexplode(F.split("value", "\n")).alias("row_no", "line"))
    values = parse_typed_fields(
        split_record("line"), warehouse.read(mart).schema
    ).values()
    records = lines.filter((F.col("row_no") > 0) & (F.col("line") != ""))
    return records.select(F.lit(mart).alias("name"), "row_no", *values)


def export_monthly_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the three monthly comparison marts and export each as one CSV file sorted by month.

    Files are written to the warehouse's ``exports`` directory with stable names across runs.
    Returns the records read back from the files, each with its mart name and row number.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    build_models(warehouse, data_dir, MONTHLY_MARTS)
    export_tasks = [
        partial(_exported_records, warehouse, mart) for mart in MONTHLY_MARTS
    ]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, run_concurrently(spark, export_tasks))
