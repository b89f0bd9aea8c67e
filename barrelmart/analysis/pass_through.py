"""Pass-through of Brent price changes to pump prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.periods import day_of
from barrelmart.models import marts, staging
from barrelmart.models.conventions import REPORT_KEYS, filter_history_years
from barrelmart.models.intermediate import filed_prices
from barrelmart.operators.asof import asof_join
from barrelmart.operators.regression import fit_line
from barrelmart.operators.series import lag_months
from barrelmart.sources.schemas import BRENT, HISTORY
from barrelmart.sources.tables import read_table


def join_prior_brent_quote(history: DataFrame, brent: DataFrame) -> DataFrame:
    """As-of join each price report to the latest Brent quote before its effective date.

    Same-day quotes are excluded because they are published later.
    """
    reports = filter_history_years(history).select(*REPORT_KEYS, "precio")
    quotes = staging.brent_quotes(brent).withColumnRenamed("fecha", "brent_date")
    effective_date = day_of("fecha_vigencia")
    joined = asof_join(reports, effective_date, quotes, "brent_date")
    return joined.withColumn("age_days", F.datediff(effective_date, "brent_date"))


def _log_change(value_col: str, keys: Sequence[str] = ()) -> Column:
    lagged = lag_months(value_col, "periodo", 1, keys)
    return F.when(
        (F.col(value_col) > 0) & (lagged > 0), F.ln(F.try_divide(value_col, lagged))
    )


def compute_lagged_correlations(
    history: DataFrame, brent: DataFrame, max_lag: int = 6
) -> DataFrame:
    """Compute the correlation and slope of each fuel's monthly change against lagged Brent changes.

    Uses log changes because price levels would be dominated by inflation.
    """
    prices = filed_prices(history)
    monthly_means = prices.groupBy("idproducto", "periodo").agg(
        F.avg("precio").alias("mean")
    )
    fuel_changes = (
        monthly_means.withColumn("fuel_change", _log_change("mean", ["idproducto"]))
        .withColumn("lag_months", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .withColumn("brent_month", F.add_months("periodo", -F.col("lag_months")))
    )
    brent_changes = marts.monthly_brent(staging.brent_quotes(brent)).select(
        F.col("periodo").alias("brent_month"),
        _log_change(marts.BRENT_MEAN).alias("brent_change"),
    )
    joined = fuel_changes.join(brent_changes, "brent_month", "left")
    keys = ["idproducto", "lag_months"]
    return fit_line(joined, keys, "brent_change", "fuel_change", min_pairs=3).select(
        *keys,
        F.col("n_pairs").alias("n_months"),
        "correlation",
        F.when(F.col("correlation").isNotNull(), F.col("slope")).alias("pass_through"),
    )


def pump_price_brent_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pump price report to the latest Brent quote available on its effective date.

    Returns one row per report with the quote, its date and its age. Same-day quotes are excluded
    because they are published later.
    """
    history = read_table(spark, data_dir, HISTORY)
    return join_prior_brent_quote(history, read_table(spark, data_dir, BRENT))


def brent_pump_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged correlation between Brent and pump price changes for each fuel.

    Returns one row per fuel and lag of 0 to 6 months. A ``pass_through`` of 0.3 means that a 10%
    change in Brent is associated with a 3% change in the pump price.
    """
    history = read_table(spark, data_dir, HISTORY)
    return compute_lagged_correlations(history, read_table(spark, data_dir, BRENT))
