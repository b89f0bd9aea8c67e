"""Nowcast of each company's full output for the partially loaded latest month, with a backtest.

One ridge regression, pooled across companies, predicts how far a month's log volume deviates from
the company's trailing 12-month mean, given recent momentum and seasonality. Spark aggregates the
regression's cross products per month. Each target month is then fitted separately from the sums of
earlier months, so the backtest has no look-ahead bias.
"""

import logging
import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelmart.functions.numbers import is_finite
from barrelmart.functions.periods import month_number
from barrelmart.models import staging
from barrelmart.models.intermediate import company_months
from barrelmart.operators.series import MONTHS_PER_YEAR, latest_period
from barrelmart.sources.schemas import COMPANY_OUTPUT
from barrelmart.sources.tables import read_table
from barrelmart.sources.warehouse import Warehouse
from barrelmart.workspace import checkpoint

log = logging.getLogger(__name__)

NOWCAST_TABLE = "company_nowcast"
BACKTEST_TABLE = "company_nowcast_backtest"
BACKTEST_MONTHS = 12
MIN_PRODUCING_MONTHS = 12
MAX_INACTIVE_MONTHS = 3

# Momentum is the mean log volume of the last N producing months minus that of the last twelve.
_MOMENTUM_SPANS = {f"momentum_{span}": span for span in (1, 3, 6, 24)}
_FEATURES = ("constant", "season_sine", "season_cosine", *_MOMENTUM_SPANS)
# Log differences are clipped, so that a duplicate row or a shut-in well cannot dominate the fit.
_CLIP = 0.25
_RIDGE = 1.0


def _clip(difference: Column) -> Column:
    return F.greatest(
        F.least(F.coalesce(difference, F.lit(0.0)), F.lit(_CLIP)), F.lit(-_CLIP)
    )


def _build_history_features(monthly_output: DataFrame) -> DataFrame:
    """Build features and the next observed volume per established company and producing month."""
    company_window = Window.partitionBy("empresa").orderBy("month")
    volume = F.col("volume_m3_dia")

    def rolling_mean(span: int) -> Column:
        return F.avg("log_volume").over(company_window.rowsBetween(1 - span, 0))

    return (
        monthly_output.filter((volume > 0) & ~F.isnan(volume))
        .withColumn("log_volume", F.when(is_finite(volume), F.ln(volume)))
        .withColumns(
            {
                "n_producing": F.row_number().over(company_window),
                "level": rolling_mean(MONTHS_PER_YEAR),
                "next_month": F.lead("month").over(company_window),
                "next_log_volume": F.lead("log_volume").over(company_window),
                **{name: rolling_mean(span) for name, span in _MOMENTUM_SPANS.items()},
            }
        )
        .filter(F.col("n_producing") >= MIN_PRODUCING_MONTHS)
        .withColumns(
            {name: _clip(F.col(name) - F.col("level")) for name in _MOMENTUM_SPANS}
        )
        .drop("n_producing", "log_volume")
    )


def _with_target_month(features: DataFrame, target: Column) -> DataFrame:
    """Add the ``target`` month to predict, its seasonal features and the intercept term."""
    angle = F.col("target") * (2 * math.pi / MONTHS_PER_YEAR)
    return features.withColumn("target", target).withColumns(
        {
            "constant": F.lit(1.0),
            "season_sine": F.sin(angle),
            "season_cosine": F.cos(angle),
        }
    )


def _fit_per_month(features: DataFrame, targets: range) -> list[list[float]]:
    """Fit ridge coefficients for each target month, training only on earlier months."""
    terms = [*_FEATURES, "outcome"]
    cross_products = [
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    ]
    # Group all months before the first target together, so only one row per target is collected.
    monthly_sums = (
        _with_target_month(features, F.col("next_month"))
        .filter(
            F.col("target")
            <= F.least(F.col("month") + MAX_INACTIVE_MONTHS, F.lit(targets[-2]))
        )
        .filter(F.col("next_log_volume").isNotNull())
        .withColumn("outcome", _clip(F.col("next_log_volume") - F.col("level")))
        .groupBy(F.greatest("target", F.lit(targets[0] - 1)))
        .agg(F.expr(f"array({', '.join(cross_products)})"))
        .collect()
    )
    upper_indices = np.triu_indices(len(terms))
    coefficients = []
    for target in targets:
        moments = np.zeros((len(terms), len(terms)))
        training_sums = sum(
            np.array(sums) for month, sums in monthly_sums if month < target
        )
        moments[upper_indices] = moments.T[upper_indices] = training_sums
        gram = moments[:-1, :-1] + _RIDGE * np.eye(len(_FEATURES))
        coefficients.append(np.linalg.solve(gram, moments[:-1, -1]).tolist())
    return coefficients


def nowcast(company_output: DataFrame) -> DataFrame:
    """Predict each established company's volume for the latest month and the previous twelve."""
    staged = staging.company_output(company_output)
    latest_month = staged.agg(month_number(F.max("periodo"))).first()[0] or 0
    targets = range(latest_month - BACKTEST_MONTHS, latest_month + 1)
    monthly_output = company_months(company_output).withColumn(
        "month", month_number("periodo")
    )
    features = checkpoint(_build_history_features(monthly_output))
    coefficients = F.lit(_fit_per_month(features, targets))[
        F.col("target") - targets[0]
    ]

    # Each row predicts every month through the next producing one, up to MAX_INACTIVE_MONTHS ahead.
    month = F.col("month")
    forecast_months = F.sequence(
        month + 1, F.least("next_month", month + MAX_INACTIVE_MONTHS)
    )
    recent_features = features.filter(month >= targets[0] - MAX_INACTIVE_MONTHS)
    reported = monthly_output.filter(month >= targets[0]).select(
        "empresa",
        month.alias("target"),
        F.col("volume_m3_dia").alias("reported_m3_dia"),
    )
    deviation = sum(
        F.col(name) * F.col("coefficients")[i] for i, name in enumerate(_FEATURES)
    )
    return (
        _with_target_month(recent_features, F.explode(forecast_months))
        .filter(F.col("target").between(targets[0], targets[-1]))
        .join(reported, ["empresa", "target"], "left")
        .withColumn("coefficients", coefficients)
        .select(
            "empresa",
            F.add_months("periodo", F.col("target") - month).alias("periodo"),
            "reported_m3_dia",
            F.col("volume_m3_dia").alias("last_m3_dia"),
            F.coalesce(F.exp(F.col("level") + deviation), F.lit(0.0)).alias(
                "predicted_m3_dia"
            ),
        )
    )


def backtest(predictions: DataFrame, company_output: DataFrame) -> DataFrame:
    """Return one row with the median relative error of the model and of a last-value baseline."""
    partial_month = latest_period(staging.company_output(company_output), "periodo")

    def median_relative_error(estimate_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(estimate_col) / F.col("reported_m3_dia") - 1), 0.5
        )

    scored = predictions.filter(
        (F.col("reported_m3_dia") > 0) & (F.col("periodo") < partial_month)
    )
    return scored.agg(
        F.count("*").alias("n_scored"),
        median_relative_error("predicted_m3_dia").alias("model_error"),
        median_relative_error("last_m3_dia").alias("last_value_error"),
    )


def nowcast_company_production(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each company's full output for the latest month, which arrives incomplete.

    Writes and returns ``company_nowcast``: the reported, last observed and predicted volumes for
    that month and the previous twelve. Covers companies with a year of output, including some in
    the last three months. The error over those twelve months is logged and written to
    ``company_nowcast_backtest``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    company_output = read_table(spark, data_dir, COMPANY_OUTPUT)
    predictions = warehouse.replace(NOWCAST_TABLE, nowcast(company_output))
    metrics = warehouse.replace(BACKTEST_TABLE, backtest(predictions, company_output))
    log.info("nowcast back-test: %s", metrics.first().asDict())
    return predictions
