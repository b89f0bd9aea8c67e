"""Validate downloaded files and quarantine their bad lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.csv_grammar import record_defect
from barrelmart.sources.deliveries import read_all_lines, refusal
from barrelmart.sources.schemas import LINE_TABLE_BY_SOURCE, DELIVERIES, SCHEMAS
from barrelmart.sources.tables import read_table
from barrelmart.sources.warehouse import Warehouse
from barrelmart.workspace import broadcast_if_within_limit, checkpoint

BAD_LINES_TABLE = "quarantine_delivery_lines"


def _line_rejection_reason() -> Column:
    """Return the reason a line is invalid, or null.

    Expects lines joined to their delivery. Lines of rejected deliveries are not validated.
    """
    source = F.when(F.col("refusal").isNull(), F.col("fuente"))
    reasons = [
        F.when(source == table, record_defect("texto", SCHEMAS[table]))
        for table in LINE_TABLE_BY_SOURCE
    ]
    return F.coalesce(*reasons)


def audit(deliveries: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the status of each delivery, and the bad lines with their rejection reasons.

    Lines are scanned once, and valid lines are aggregated to a count before the shuffle.
    """
    prechecked_deliveries = deliveries.select(
        "entrega_id", "fuente", refusal().alias("refusal")
    )
    lookup = broadcast_if_within_limit(prechecked_deliveries, deliveries.count())
    is_bad = F.col("reason").isNotNull()
    bad_line = F.when(is_bad, F.struct("linea_id", "texto")).alias("line")
    checked_lines = lines.join(lookup, "entrega_id").withColumn(
        "reason", _line_rejection_reason()
    )
    line_results = checkpoint(
        checked_lines.groupBy("entrega_id", "reason", bad_line).count()
    )
    line_counts = line_results.groupBy("entrega_id").agg(
        F.sum("count").alias("n_lines"),
        F.sum(F.when(is_bad, F.col("count"))).alias("n_bad"),
    )
    content_status = F.when(F.col("n_bad") > 0, "bad_lines").otherwise("good")
    statuses = (
        prechecked_deliveries.join(line_counts, "entrega_id", "left")
        .fillna(0, ["n_lines", "n_bad"])
        .select(
            "entrega_id",
            "fuente",
            F.coalesce("refusal", content_status).alias("status"),
            "n_lines",
            F.when(F.col("refusal").isNull(), F.col("n_bad")).alias("n_bad_lines"),
        )
    )
    return statuses, line_results.filter(is_bad).select(
        "entrega_id", "line.*", "reason"
    )


def audit_deliveries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the validation status of every delivery and quarantine its bad lines.

    Returns one row per delivery, whose status is ``not_downloaded``, ``unknown_source``,
    ``bad_header``, ``bad_lines`` or ``good``. Each bad line is written with its reason to
    ``quarantine_delivery_lines``.
    """
    deliveries = read_table(spark, data_dir, DELIVERIES)
    statuses, bad_lines = audit(deliveries, read_all_lines(spark, data_dir))
    Warehouse(spark, warehouse_dir).replace(BAD_LINES_TABLE, bad_lines)
    return statuses
