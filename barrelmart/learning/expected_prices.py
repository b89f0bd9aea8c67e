"""Expected values for current prices, given the fuel, month, province and brand.

The model is a median polish of log prices: a baseline per fuel and month, from the history and the
snapshot, plus the current province premium and then the brand premium. Medians make the model
robust to the data entry errors it is meant to detect.

Operators are assigned to folds, and each fold is predicted by a model fitted on the others, so an
operator's own prices never leak into its estimates. All models share the same passes over the data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.periods import month_number
from barrelmart.functions.text import fold_name
from barrelmart.models.conventions import (
    REPORT_KEYS,
    has_valid_price,
    filter_history_years,
)
from barrelmart.operators.ordered import weighted_median
from barrelmart.operators.series import nearest_non_null
from barrelmart.sources.schemas import HISTORY, SNAPSHOT
from barrelmart.sources.tables import read_table
from barrelmart.workspace import broadcast_if_small, checkpoint

FOLDS = 5
FACTORS = ("province", "brand")

# Log prices are binned in steps of 0.25%, so medians come from a histogram whose size does not
# depend on the number of rows.
_STEPS_PER_UNIT = 400
# Shrinkage prior: a premium based on this many rows (about one station) is halved.
_PRIOR_ROWS = 8
# Exponents are clamped to this bound so that exp() returns a finite positive double.
_MAX_EXPONENT = 700.0


def _operator_fold(current: DataFrame, all_prices: DataFrame) -> Column:
    """Hash operators into folds. The min and max IDs get separate folds, so no fold holds all."""
    id_bounds = F.min("idempresa"), F.max("idempresa")
    min_id, max_id = current.agg(*id_bounds).first()
    if min_id == max_id:
        min_id, max_id = all_prices.agg(*id_bounds).first()
    operator_id = F.col("idempresa")
    hashed_fold = F.pmod(F.xxhash64(operator_id), F.lit(FOLDS))
    return (
        F.when(operator_id == min_id, 0)
        .when(operator_id == max_id, 1)
        .otherwise(hashed_fold)
    )


def _expand_per_model(counts: DataFrame) -> DataFrame:
    """Replicate each row per ``model``, with its count as ``weight``, or 0 where it is held out."""
    replicated = counts.withColumn(
        "model", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))
    )
    is_held_out = F.col("fold") == F.col("model")
    return replicated.withColumn(
        "weight", F.when(is_held_out, 0).otherwise(F.col("count"))
    )


def _compute_baseline_prices(prices: DataFrame) -> DataFrame:
    """Compute the median binned log price per model, fuel and month.

    Falls back to the fuel's nearest month, then to the average of the other fuels' medians.
    """
    histogram = _expand_per_model(
        prices.groupBy("fold", "idproducto", "month", "steps").count()
    )
    keys = ["model", "idproducto", "month"]
    medians = checkpoint(
        weighted_median(histogram, keys, "steps", "weight", split=False)
    )
    monthly_avg = medians.groupBy("model", "month").agg(
        F.avg("median").alias("overall")
    )
    fallback = monthly_avg.withColumn(
        "overall", nearest_non_null("overall", "month", ["model"])
    )
    fuel_median = nearest_non_null("median", "month", ["model", "idproducto"])
    return medians.join(fallback, ["model", "month"]).select(
        *keys, F.coalesce(fuel_median, "overall").alias("estimate")
    )


def _apply_factor_premium(df: DataFrame, factor: str) -> DataFrame:
    """Add the median residual of each ``factor`` level, shrunk towards zero, to ``estimate``."""
    residuals = df.withColumn("rest", F.rint(F.col("steps") - F.col("estimate")))
    medians = weighted_median(
        residuals, ["model", factor], "rest", "weight", split=False
    )
    shrinkage_factor = F.col("weight") / (F.col("weight") + _PRIOR_ROWS)
    premium = F.coalesce(F.col("median") * shrinkage_factor, F.lit(0.0)).alias(
        "premium"
    )
    return (
        df.join(
            broadcast_if_small(medians.select("model", factor, premium)),
            ["model", factor],
        )
        .withColumn("estimate", F.col("estimate") + F.col("premium"))
        .drop("premium")
    )


def estimate_expected_prices(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Return valid current prices with ``expected_price`` and the actual-to-expected ``ratio``."""
    current = snapshot.filter(has_valid_price())
    past = filter_history_years(history).filter(has_valid_price())
    prices = current.select(*REPORT_KEYS, "precio").unionByName(
        past.select(*REPORT_KEYS, "precio")
    )
    base_cols = {
        "fold": _operator_fold(current, prices),
        "month": month_number("fecha_vigencia"),
        "steps": F.rint(F.ln("precio") * _STEPS_PER_UNIT),
    }
    factor_cols = {
        "province": F.coalesce(fold_name("provincia"), F.lit("")),
        "brand": F.coalesce(F.upper("empresabandera"), F.lit("")),
    }
    baselines = broadcast_if_small(
        _compute_baseline_prices(prices.withColumns(base_cols))
    )
    features = current.withColumns({**base_cols, **factor_cols, "count": F.lit(1)})
    fitted = _expand_per_model(features).join(
        baselines, ["model", "idproducto", "month"]
    )
    for factor in FACTORS:
        fitted = _apply_factor_premium(fitted, factor)

    exponent = F.col("estimate") / _STEPS_PER_UNIT
    expected = F.exp(
        F.signum(exponent) * F.least(F.abs(exponent), F.lit(_MAX_EXPONENT))
    )
    return (
        fitted.filter(F.col("fold") == F.col("model"))
        .select(*REPORT_KEYS, "precio", expected.alias("expected_price"))
        .withColumn("ratio", F.col("precio") / F.col("expected_price"))
    )


def learn_expected_pump_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each current price from other operators' prices, to detect high or mistyped ones.

    Returns each current price above zero with the price expected for its fuel, month, province and
    brand. A ``ratio`` near 10 or 0.1 suggests a misplaced decimal point.
    """
    snapshot = read_table(spark, data_dir, SNAPSHOT)
    return estimate_expected_prices(snapshot, read_table(spark, data_dir, HISTORY))
