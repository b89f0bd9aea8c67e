"""Brent reports: scorecards, daily price changes and correlation with national output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.numbers import relative_change
from barrelmart.models import marts, staging
from barrelmart.operators.regression import fit_line
from barrelmart.operators.series import with_streaks
from barrelmart.reports.output import national_monthly_output
from barrelmart.sources.schemas import BRENT, HISTORY, PROVINCE_OUTPUT
from barrelmart.sources.tables import read_table


def _monthly_scorecard(
    indicator: str, monthly_mart: DataFrame, mean_col: str
) -> DataFrame:
    return monthly_mart.filter("es_ultimo_periodo").select(
        F.lit(indicator).alias("indicador"),
        F.col("periodo").alias("as_of"),
        F.col(mean_col).alias("latest_value"),
        F.col("variacion_interanual_pct").alias("yoy_change"),
    )


def scorecards(brent: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest row from each of the daily Brent, monthly Brent and monthly petrol marts."""
    quotes = staging.brent_quotes(brent)
    petrol = marts.monthly_petrol(staging.history_prices(history))
    latest_quote = marts.daily_brent(quotes).filter("es_ultimo_dato")
    spot_card = latest_quote.select(
        F.lit("brent_spot").alias("indicador"),
        F.col("fecha").alias("as_of"),
        F.col("precio_usd_barril").alias("latest_value"),
        F.lit(None).cast("double").alias("yoy_change"),
    )
    brent_card = _monthly_scorecard(
        "brent_mensual", marts.monthly_brent(quotes), marts.BRENT_MEAN
    )
    petrol_card = _monthly_scorecard("nafta_mensual", petrol, marts.PETROL_MEAN)
    return spot_card.unionByName(brent_card).unionByName(petrol_card)


def regress_output_on_brent(province_output: DataFrame, brent: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least-squares fit of monthly output on monthly Brent."""
    monthly_brent = marts.monthly_brent(staging.brent_quotes(brent))
    output_with_brent = national_monthly_output(province_output).join(
        monthly_brent, "periodo"
    )
    regression = fit_line(
        output_with_brent, [], marts.BRENT_MEAN, marts.NATIONAL_OUTPUT, min_pairs=2
    )
    return regression.withColumnRenamed("n_pairs", "n_months")


def moves_since_last_change(brent: DataFrame) -> DataFrame:
    """Compare each quote with the last different price, so flat days repeat the last change."""
    streaks = with_streaks(staging.brent_quotes(brent), "fecha", "precio_usd_barril")
    return streaks.select(
        "fecha",
        "precio_usd_barril",
        "streak_id",
        F.col("previous").alias("previous_price"),
        relative_change("precio_usd_barril", "previous").alias("variation"),
    )


def price_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest Brent quote, and the latest monthly Brent and petrol prices with YoY change.

    Returns one row per scorecard: ``brent_spot``, ``brent_mensual`` and ``nafta_mensual``.
    """
    return scorecards(
        read_table(spark, data_dir, BRENT), read_table(spark, data_dir, HISTORY)
    )


def brent_production_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and trend line of national crude output against Brent.

    Returns one row for the scatter plot, fitted on the reliable months that have both values.
    """
    province_output = read_table(spark, data_dir, PROVINCE_OUTPUT)
    return regress_output_on_brent(province_output, read_table(spark, data_dir, BRENT))


def brent_streak_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily Brent change relative to the last different price.

    Returns one row per quote with the ID of its streak of equal prices. Days with an unchanged
    price carry the last change forward instead of showing zero.
    """
    return moves_since_last_change(read_table(spark, data_dir, BRENT))
