"""Repair of price reports filed with an invalid year.

If the report's effective timestamp has a plausible year, that year is used. Otherwise its month,
day and time are combined with every year of the history, and each is scored on three signals:

- the station has another report with the same timestamp, as it usually reprices all fuels at once;
- the price is near the station's expected price that month, which varies widely with inflation;
- the station has any report in that year.

A row stays unrepaired unless the best year has both a minimum score and a clear lead over the rest.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelmart.functions.periods import month_of
from barrelmart.models.conventions import (
    REPORT_KEYS,
    STATION_KEYS,
    has_valid_price,
    history_years,
    filter_history_years,
    is_history_year,
)
from barrelmart.quality.price_reports import find_mistyped_years
from barrelmart.sources.schemas import HISTORY
from barrelmart.sources.tables import read_table
from barrelmart.workspace import broadcast_if_small, checkpoint

SAME_MOMENT_POINTS = 4.0
PRICE_POINTS = 2.0
SAME_YEAR_POINTS = 0.5
# The price score falls to zero at this distance from the expected price, in natural log units.
PRICE_TOLERANCE = 0.4
MIN_SCORE, MIN_LEAD = 1.0, 0.25


def _generate_candidate_times(reports: DataFrame) -> DataFrame:
    """Generate a ``candidate`` timestamp per report and year in which its month and day exist."""
    first_year, last_year = history_years(reports.sparkSession)
    reported_time = F.col("fecha_vigencia")
    candidate_time = reported_time + F.make_ym_interval(
        F.col("year") - F.year(reported_time)
    )
    return (
        reports.withColumn(
            "year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
        )
        .withColumn("candidate", candidate_time)
        .filter(F.day("candidate") == F.day(reported_time))
        .withColumn("periodo", month_of("candidate"))
    )


def _with_evidence(candidates: DataFrame, valid_reports: DataFrame) -> DataFrame:
    """Add the ``same_moment`` and ``same_year`` flags (true or null) and expected ``log_price``.

    The expected value is the fuel's monthly mean log price plus the station's average premium.
    """
    month_keys = ["idproducto", "periodo"]
    log_price = F.when(has_valid_price(), F.ln("precio"))
    reports = valid_reports.withColumn("periodo", month_of("fecha_vigencia"))
    levels = broadcast_if_small(
        reports.groupBy(*month_keys).agg(F.avg(log_price).alias("level"))
    )
    stations = broadcast_if_small(candidates.select("station").distinct())
    premium = log_price - F.col("level")
    price_updates = checkpoint(
        reports.join(stations, "station", "left_semi")
        .join(levels, month_keys)
        .groupBy("station", F.col("fecha_vigencia").alias("candidate"))
        .agg(F.avg(F.when(F.abs(premium) < PRICE_TOLERANCE, premium)).alias("premium"))
    )
    update_times = price_updates.select(
        "station", "candidate", F.lit(True).alias("same_moment")
    )
    active_years = price_updates.select(
        "station", F.year("candidate").alias("year")
    ).distinct()
    premiums = price_updates.groupBy("station").agg(F.avg("premium").alias("premium"))
    return (
        candidates.join(levels, month_keys, "left")
        .join(update_times, ["station", "candidate"], "left")
        .join(
            active_years.withColumn("same_year", F.lit(True)),
            ["station", "year"],
            "left",
        )
        .join(premiums, "station", "left")
        .withColumn("log_price", F.col("level") + F.coalesce("premium", F.lit(0.0)))
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Return each report's top candidate and evidence, if it meets the minimum score and lead."""
    distance = F.abs(F.ln("precio") - F.col("log_price"))
    price_similarity = F.when(has_valid_price(), 1 - distance / PRICE_TOLERANCE)
    score = (
        F.when(F.col("same_moment"), SAME_MOMENT_POINTS).otherwise(0.0)
        + F.when(F.col("same_year"), SAME_YEAR_POINTS).otherwise(0.0)
        + F.greatest(price_similarity, F.lit(0.0)) * PRICE_POINTS
    )
    rank_window = Window.partitionBy("row").orderBy(F.desc("score"), "year")
    margin = F.col("score") - F.lead("score", default=0.0).over(rank_window)
    evidence = F.when(F.col("same_moment"), "same_moment").otherwise("price_level")
    return (
        candidates.withColumn("score", score)
        .withColumns({"place": F.row_number().over(rank_window), "lead": margin})
        .filter(
            (F.col("place") == 1)
            & (F.col("score") >= MIN_SCORE)
            & (F.col("lead") >= MIN_LEAD)
        )
        .select("row", "candidate", evidence.alias("evidence"))
    )


def repair_years(history: DataFrame) -> DataFrame:
    """Return the rows with a mistyped year, adding the repaired year, timestamp and ``evidence``.

    The evidence is ``effective_time``, ``same_moment``, ``price_level`` or ``unresolved``.
    """
    # A struct join key is null-safe, so stations without coordinates still match.
    reports = history.select(
        *REPORT_KEYS, "precio", "anio", "mes", F.struct(*STATION_KEYS).alias("station")
    )
    row_id = F.monotonically_increasing_id()
    mistyped = checkpoint(find_mistyped_years(reports).withColumn("row", row_id))
    has_valid_time = is_history_year(history.sparkSession, F.year("fecha_vigencia"))
    candidates = _with_evidence(
        _generate_candidate_times(mistyped.filter(~has_valid_time)),
        filter_history_years(reports),
    )
    repaired_time = F.when(has_valid_time, F.col("fecha_vigencia")).otherwise(
        F.col("candidate")
    )
    evidence = F.coalesce(
        F.when(has_valid_time, "effective_time"), "evidence", F.lit("unresolved")
    )
    return mistyped.join(_select_best_candidates(candidates), "row", "left").select(
        *REPORT_KEYS,
        "precio",
        "anio",
        "mes",
        F.year(repaired_time).alias("repaired_anio"),
        repaired_time.alias("repaired_fecha_vigencia"),
        evidence.alias("evidence"),
    )


def repair_mistyped_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the intended date of the history rows that the year filter drops.

    Returns each such row with its repaired year and timestamp and the supporting evidence. A row
    without a clear match stays ``unresolved``. The history table is not modified.
    """
    return repair_years(read_table(spark, data_dir, HISTORY))
