"""Release checks that the marts' surrogate keys are unique and not null."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.models.graph import build_models
from barrelmart.models.staging import VOLUME
from barrelmart.sources.warehouse import Warehouse

RESULTS_TABLE = "key_checks"

# Key column per mart. These marts inherit their grain from the source, so bad data can violate it.
CHECKED_KEYS = {
    "fct_produccion": "produccion_id",
    "fct_produccion_empresa": "produccion_empresa_id",
    "fct_precios_surtidor": "precio_id",
}
_MEASURES = (VOLUME, "precio")


class ChecksFailed(Exception):
    """At least one key check did not pass."""


def check_primary_key(model: str, df: DataFrame, key: str) -> DataFrame:
    """Count duplicated key values and null-key rows in one pass, returning one row per check."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("copies"))
    is_null = F.col(key).isNull()
    failures = key_counts.agg(
        F.count_if(~is_null & (F.col("copies") > 1)).alias("unique"),
        F.coalesce(F.sum(F.when(is_null, F.col("copies"))), F.lit(0)).alias("not_null"),
    )
    return failures.unpivot([], ["unique", "not_null"], "test_name", "failures").select(
        F.lit(model).alias("model"),
        "test_name",
        F.lit(key).alias("key_column"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def find_key_violations(model: str, df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate or null key with the minimum and maximum of the mart's measure."""
    (measure,) = set(_MEASURES) & set(df.columns)
    return (
        df.groupBy(F.lit(model).alias("model"), F.col(key).alias("key"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
        )
        .filter((F.col("n_rows") > 1) | F.col("key").isNull())
        .withColumn("is_conflict", ~F.col("min_value").eqNullSafe(F.col("max_value")))
    )


def record_key_checks(
    marts: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Run every check, whether or not others fail, and store the results."""
    results = [
        check_primary_key(model, marts[model], key)
        for model, key in CHECKED_KEYS.items()
    ]
    return warehouse.replace(RESULTS_TABLE, reduce(DataFrame.unionByName, results))


def require_passed(results: DataFrame) -> None:
    """Raise :class:`ChecksFailed` listing the failed checks, if there are any."""
    failure_messages = [
        f"{check.model}.{check.key_column} {check.test_name}: {check.failures}"
        for check in results.filter(~F.col("passed")).collect()
    ]
    if failure_messages:
        raise ChecksFailed("; ".join(sorted(failure_messages)))


def check_mart_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the three keyed marts and check that their keys are unique and not null.

    Writes and returns ``key_checks``: two rows per mart, counting duplicated key values and rows
    with a null key. On the command line, a failed check results in exit status 1.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    marts = build_models(warehouse, data_dir, CHECKED_KEYS)
    return record_key_checks(marts, warehouse)


def mart_key_violations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the three keyed marts and list their duplicate or null keys.

    Returns one row per mart and offending key, with its row count and its minimum and maximum
    volume or price. ``is_conflict`` distinguishes conflicting values from plain duplicates.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    marts = build_models(warehouse, data_dir, CHECKED_KEYS)
    violations = [
        find_key_violations(model, marts[model], key)
        for model, key in CHECKED_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, violations)
