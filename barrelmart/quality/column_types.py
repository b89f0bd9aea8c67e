"""Infer the column types of each downloaded file, independently of its declared schema.

All records are scanned rather than sampled, since a single ``.`` in a price column would break a
typed load. One pass maps each field to its type, so only per-column counts are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.csv_grammar import (
    BYTE_ORDER_MARK,
    VALUE_PATTERNS,
    is_record,
    split_record,
    unquote,
)
from barrelmart.functions.text import matches
from barrelmart.sources.deliveries import read_all_lines, was_downloaded
from barrelmart.sources.schemas import DELIVERIES
from barrelmart.sources.tables import read_table

# Regex for each detectable type, narrowest type first.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d{1,18}",
    "double": VALUE_PATTERNS["double"],
    "date": VALUE_PATTERNS["date"],
    "timestamp": VALUE_PATTERNS["timestamp_ntz"],
}


def _profile_columns(lines: DataFrame) -> DataFrame:
    """Count values and flag the types that fit them all, per file, field count and position."""
    value, value_type = F.col("value"), F.col("kind")
    type_cases = [
        F.when(matches(value, pattern), name)
        for name, pattern in _TYPE_PATTERNS.items()
    ]
    inferred_type = F.coalesce(*type_cases)
    type_checks = {name: value_type.eqNullSafe(name) for name in _TYPE_PATTERNS}
    type_checks["double"] |= type_checks["bigint"]
    return (
        lines.withColumn("fields", F.when(is_record("texto"), split_record("texto")))
        .select(
            "entrega_id", F.size("fields").alias("width"), F.posexplode_outer("fields")
        )
        .withColumn("value", unquote("col"))
        .filter(value != "")
        .groupBy(
            "entrega_id",
            "width",
            F.col("pos").alias("position"),
            inferred_type.alias("kind"),
        )
        .count()
        .groupBy("entrega_id", "width", "position")
        .agg(
            F.sum("count").alias("n_values"),
            *[F.bool_and(check).alias(name) for name, check in type_checks.items()],
        )
    )


def infer_column_types(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value in each column of each downloaded file.

    Records whose field count differs from the file's header are ignored.
    """
    header = F.regexp_replace("encabezado", f"^{BYTE_ORDER_MARK}", "")
    files = deliveries.filter(
        was_downloaded() & F.col("encabezado").isNotNull()
    ).select("entrega_id", F.split(header, ",").alias("names"))
    narrowest_type = F.coalesce(
        *[F.when(F.col(name), name) for name in _TYPE_PATTERNS], F.lit("string")
    )
    return (
        files.withColumn("width", F.size("names"))
        .select(
            "entrega_id",
            "width",
            F.posexplode("names").alias("position", "column_name"),
        )
        .join(_profile_columns(lines), ["entrega_id", "width", "position"], "left")
        .select(
            "entrega_id",
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            F.coalesce("n_values", F.lit(0)).alias("n_values"),
            narrowest_type.alias("detected_type"),
        )
    )


def detect_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the column types of each downloaded file, to reveal schema drift before a load.

    Returns one row per delivery and header column, with its number of values and the first of
    bigint, double, date, timestamp and string that fits them all.
    """
    return infer_column_types(
        read_table(spark, data_dir, DELIVERIES), read_all_lines(spark, data_dir)
    )
