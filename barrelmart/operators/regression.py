"""Correlation and simple linear regression that return null where the result is undefined."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Means of equal values can differ by floating-point error. Variation within this tolerance is
# treated as constant.
_RELATIVE_TOLERANCE = 1e-12


def _has_variance(value: Column) -> Column:
    magnitude = F.greatest(F.max(F.abs(value)), F.lit(1.0))
    return F.max(value) - F.min(value) > magnitude * _RELATIVE_TOLERANCE


def fit_line(
    df: DataFrame, keys: Sequence[str], x: str, y: str, min_pairs: int
) -> DataFrame:
    """Regress ``y`` on ``x`` per group by least squares, ignoring rows where either is null.

    Returns ``n_pairs``, ``correlation``, ``slope`` and ``intercept``. The last three are null below
    ``min_pairs`` or if ``x`` is constant; the correlation is also null if ``y`` is constant.
    """
    is_complete = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(is_complete, F.col(x))
    ys = F.when(is_complete, F.col(y))
    can_fit = (F.count(xs) >= min_pairs) & _has_variance(xs)
    slope = F.try_divide(F.covar_pop(xs, ys), F.var_pop(xs))
    correlation = F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
    return df.groupBy(*keys).agg(
        F.count(xs).alias("n_pairs"),
        F.when(can_fit & _has_variance(ys), correlation).alias("correlation"),
        F.when(can_fit, slope).alias("slope"),
        F.when(can_fit, F.avg(ys) - slope * F.avg(xs)).alias("intercept"),
    )
