"""Report the outcome of each weekday run and the freshness of the published data after it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelmart.functions.periods import day_of
from barrelmart.plans.refresh import REQUIRED_SOURCES
from barrelmart.quality.delivered_files import audit
from barrelmart.sources.deliveries import read_all_lines
from barrelmart.sources.schemas import BRENT, LINE_TABLE_BY_SOURCE, DELIVERIES
from barrelmart.sources.tables import read_table


def _running_latest_day(day: Column) -> Column:
    """Return the running maximum of ``day``.

    The unpartitioned window is safe because the input has only one row per day.
    """
    return F.max(day).over(Window.orderBy("run_date"))


def run_outcomes(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the run outcome for each day with deliveries, using the weekday refresh rules."""
    statuses, _bad_lines = audit(deliveries, lines)
    is_valid = F.col("status") == "good"
    source_flags = [
        F.bool_or(is_valid & (F.col("fuente") == name)).alias(name)
        for name in LINE_TABLE_BY_SOURCE
    ]
    failed_sources = F.concat_ws(
        ",", *[F.when(~F.col(name), name) for name in sorted(LINE_TABLE_BY_SOURCE)]
    )
    run_date = F.col("run_date")
    succeeded = F.col("succeeded")
    return (
        statuses.join(deliveries.select("entrega_id", "recibido"), "entrega_id")
        .groupBy(day_of("recibido").alias("run_date"))
        .agg(*source_flags)
        .withColumn("succeeded", F.least(*REQUIRED_SOURCES))
        .withColumn(
            "newest_brent_file", _running_latest_day(F.when(F.col(BRENT), run_date))
        )
        .select(
            "run_date",
            "succeeded",
            F.nullif(failed_sources, F.lit("")).alias("failed_sources"),
            _running_latest_day(F.when(succeeded, run_date)).alias("marts_as_of"),
            _running_latest_day(F.when(succeeded, F.col("newest_brent_file"))).alias(
                "brent_as_of"
            ),
        )
        .withColumn("marts_age_days", F.datediff(run_date, "marts_as_of"))
        .withColumn("brent_age_days", F.datediff(run_date, "brent_as_of"))
    )


def refresh_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which weekday runs succeeded and how stale the dashboard was after each.

    A failed download is not retried before the next run. Returns one row per run date with the
    failed sources, plus the download date and age of the marts and Brent quotes being served after
    that run.
    """
    return run_outcomes(
        read_table(spark, data_dir, DELIVERIES), read_all_lines(spark, data_dir)
    )
