"""Price change timing and duration: streaks, daily changes and time-weighted means."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions import ColumnOrName, as_column
from barrelmart.functions.numbers import relative_change
from barrelmart.functions.periods import day_of, month_of, seconds_between
from barrelmart.models.conventions import SERIES_KEYS, STATION_KEYS
from barrelmart.models.intermediate import deduplicate_reports, station_prices
from barrelmart.operators.ordered import (
    detect_skewed_groups,
    collapse_runs,
    scan_in_order,
    apply_with_skew_split,
)
from barrelmart.operators.series import latest_period
from barrelmart.sources.schemas import HISTORY
from barrelmart.sources.tables import read_table
from barrelmart.workspace import checkpoint


def _build_streaks(prices: DataFrame, *, split: bool) -> DataFrame:
    reports = deduplicate_reports(prices, split=split)
    return collapse_runs(
        reports, SERIES_KEYS, "fecha_vigencia", "precio", split=split
    ).select(
        *SERIES_KEYS,
        F.col("run_id").alias("streak_id"),
        "valid_from",
        "valid_to",
        "precio",
        F.col("n_rows").alias("n_reports"),
        relative_change("precio", "previous").alias("variation"),
    )


def compute_price_streaks(history: DataFrame) -> DataFrame:
    """Return one row per run of equal prices in a series, with the change from the previous run."""
    return apply_with_skew_split(
        _build_streaks,
        station_prices(history),
        detect_skewed_groups(history, STATION_KEYS),
    )


def _with_previous_price(prices: DataFrame, *, split: bool) -> DataFrame:
    reports = deduplicate_reports(prices, split=split)
    lag_cols = {"previous_price": "precio"}
    return scan_in_order(
        reports, SERIES_KEYS, ["fecha_vigencia"], split=split, previous=lag_cols
    )


def compute_daily_price_changes(history: DataFrame) -> DataFrame:
    """Count price changes and compute their geometric mean per day and fuel."""
    skewed_groups = detect_skewed_groups(history, STATION_KEYS)
    price = F.col("precio")
    previous_price = F.col("previous_price")
    return (
        apply_with_skew_split(
            _with_previous_price, station_prices(history), skewed_groups
        )
        .filter(price != previous_price)
        .groupBy(day_of("fecha_vigencia").alias("fecha"), "idproducto")
        .agg(
            F.count_if(price > previous_price).alias("n_raised"),
            F.count_if(price < previous_price).alias("n_cut"),
            F.count_distinct("idempresa").alias("n_operators"),
            F.expm1(F.avg(F.ln(price) - F.ln(previous_price))).alias("typical_change"),
        )
    )


def _with_next_report(prices: DataFrame, *, split: bool) -> DataFrame:
    reports = deduplicate_reports(prices, split=split)
    lead_cols = {"next_report": "fecha_vigencia"}
    return scan_in_order(
        reports, SERIES_KEYS, ["fecha_vigencia"], split=split, following=lead_cols
    )


def _midnight(date_col: ColumnOrName) -> Column:
    return as_column(date_col).cast("timestamp_ntz")


def _aggregate_spells_by_month(history: DataFrame, max_days: int) -> DataFrame:
    """Aggregate price spells (validity intervals) by fuel, start month and end month.

    ``head`` and ``tail`` are a spell's duration in seconds within its first and last month. Any
    months in between are fully covered.
    """
    skewed_groups = detect_skewed_groups(history, STATION_KEYS)
    reports = apply_with_skew_split(
        _with_next_report, station_prices(history), skewed_groups
    )
    start = F.col("fecha_vigencia")
    end = F.col("end")
    price = F.col("precio")
    first_month = F.col("first_month")
    last_month = F.col("last_month")
    expiry = start + F.make_dt_interval(F.lit(max_days))
    head_end = F.when(first_month == last_month, end).otherwise(
        _midnight(F.add_months(first_month, 1))
    )
    tail_seconds = F.when(first_month == last_month, 0.0).otherwise(
        seconds_between(_midnight(last_month), end)
    )
    # A series has one final spell per month it covers, so counting them gives the series count.
    is_final = F.coalesce(month_of("next_report") > last_month, F.lit(True))
    return (
        reports.withColumn("end", F.least("next_report", expiry))
        .withColumns({"first_month": month_of(start), "last_month": month_of(end)})
        .withColumns({"head": seconds_between(start, head_end), "tail": tail_seconds})
        .groupBy("idproducto", first_month, last_month)
        .agg(
            F.count("*").alias("n_spells"),
            F.count_if(
                is_final & ((first_month == last_month) | (F.col("tail") > 0))
            ).alias("n_final"),
            F.sum(price).alias("price_sum"),
            F.sum("head").alias("head_seconds"),
            F.sum("tail").alias("tail_seconds"),
            F.sum(price * F.col("head")).alias("head_value"),
            F.sum(price * F.col("tail")).alias("tail_value"),
        )
    )


def compute_time_weighted_means(history: DataFrame, max_days: int = 90) -> DataFrame:
    """Compute the monthly mean price per fuel, weighted by how long each price was in effect.

    A price is valid until the next report in its series. Validity is capped at ``max_days``,
    because closed stations never withdraw their last price, and at the last month of the history.
    Spells are aggregated before being exploded into months to avoid fanning out the price rows.
    """
    spells = checkpoint(_aggregate_spells_by_month(history, max_days))
    month = F.col("periodo")
    first_month = F.col("first_month")
    last_month = F.col("last_month")
    month_seconds = seconds_between(_midnight(month), _midnight(F.add_months(month, 1)))

    def sum_for_month(head_col: str, tail_col: str, per_second_col: str) -> Column:
        partial_month = F.when(month == first_month, F.col(head_col)).when(
            month == last_month, F.col(tail_col)
        )
        return F.sum(partial_month.otherwise(F.col(per_second_col) * month_seconds))

    weighted_sum = sum_for_month("head_value", "tail_value", "price_sum")
    total_seconds = sum_for_month("head_seconds", "tail_seconds", "n_spells")
    n_series = F.sum(
        F.when(month == last_month, F.col("n_final")).otherwise(F.col("n_spells"))
    )
    return (
        spells.withColumn(
            "periodo",
            F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))),
        )
        .filter(month <= latest_period(spells, "first_month"))
        .groupBy("idproducto", "periodo")
        .agg(
            F.try_divide(weighted_sum, total_seconds).alias("mean_price"),
            n_series.alias("n_series"),
        )
        .filter(F.col("n_series") > 0)
    )


def pump_price_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each station's price series into streaks of consecutive equal prices.

    Stations resubmit unchanged prices, which would otherwise appear as zero changes. Returns one
    row per station, fuel, rate and streak, with its validity interval and the change from the
    previous streak.
    """
    return compute_price_streaks(read_table(spark, data_dir, HISTORY))


def repricing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the number and size of pump price changes by day.

    Price increases cluster on certain days, which a monthly mean hides. Returns one row per day and
    fuel with a change: the counts of increases, decreases and operators, and the geometric mean
    change.
    """
    return compute_daily_price_changes(read_table(spark, data_dir, HISTORY))


def time_weighted_monthly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted monthly fuel prices to avoid bias towards stations that report often.

    Returns one row per fuel and month. Each price is weighted by how long it was in effect, up to
    90 days, so even a month with no reports can have a mean.
    """
    return compute_time_weighted_means(read_table(spark, data_dir, HISTORY))
