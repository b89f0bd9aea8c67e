"""Time series operators.

The flag functions and the monthly mean accept any DataFrame. The others expect at most one row per
key and day or month, so window size is bounded by the number of periods regardless of the size of
the source table. For unbounded groups, see :mod:`barrelmart.operators.ordered`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelmart.functions.numbers import divide_or_fail, relative_change
from barrelmart.functions.periods import month_number, month_of

MONTHS_PER_YEAR = 12


def latest_period(df: DataFrame, period_col: str) -> Column:
    """Return the maximum of ``period_col`` as a scalar subquery."""
    return df.select(F.max(period_col)).scalar()


def flag_latest(df: DataFrame, period_col: str, flag: str) -> DataFrame:
    """Add a ``flag`` column that is true for rows in the latest period."""
    return df.withColumn(flag, F.col(period_col) == latest_period(df, period_col))


def last_reliable_period(
    df: DataFrame, period_col: str, n_unreliable: int = 1
) -> Column:
    """Return the latest period excluding the last ``n_unreliable``, or null if none remains."""
    periods = df.select(period_col).distinct().orderBy(F.desc(period_col))
    return periods.offset(n_unreliable).limit(1).scalar()


def flag_reliable(
    df: DataFrame, period_col: str, last_flag: str, flag: str, n_unreliable: int = 1
) -> DataFrame:
    """Add ``last_flag`` for the :func:`last_reliable_period`, and ``flag`` for it and earlier."""
    cutoff = last_reliable_period(df, period_col, n_unreliable)
    return df.withColumns(
        {last_flag: F.col(period_col) == cutoff, flag: F.col(period_col) <= cutoff}
    )


def monthly_mean(
    df: DataFrame,
    time_col: str,
    value: str,
    period_col: str,
    mean_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Average ``value`` per key and month with data, using the month's first day as the period."""
    return df.groupBy(*keys, month_of(time_col).alias(period_col)).agg(
        F.avg(value).alias(mean_col)
    )


def change_over_rows(
    value: str,
    period_col: str,
    keys: Sequence[str] = (),
    lag_rows: int = MONTHS_PER_YEAR,
) -> Column:
    """Return the relative change from ``lag_rows`` rows earlier. Gaps lengthen the time span."""
    lagged = F.lag(value, lag_rows).over(Window.partitionBy(*keys).orderBy(period_col))
    return relative_change(value, lagged)


def lag_months(
    value: str, period_col: str, months: int, keys: Sequence[str] = ()
) -> Column:
    """Return the value exactly ``months`` calendar months ago, or null if that month is missing."""
    window = Window.partitionBy(*keys).orderBy(month_number(period_col))
    return F.first(value).over(window.rangeBetween(-months, -months))


def year_over_year_change(
    value: str, period_col: str, keys: Sequence[str] = ()
) -> Column:
    """Return the relative change from the same calendar month of the previous year."""
    return relative_change(value, lag_months(value, period_col, MONTHS_PER_YEAR, keys))


def trailing_mean(
    value: str, period_col: str, months: int, keys: Sequence[str] = ()
) -> Column:
    """Return the mean over ``months`` calendar months ending at the current row, ignoring gaps."""
    window = Window.partitionBy(*keys).orderBy(month_number(period_col))
    return F.avg(value).over(window.rangeBetween(1 - months, 0))


def is_last_of_series(period_col: str, keys: Sequence[str] = ()) -> Column:
    """Return true for the latest row of each series."""
    return (
        F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col)).isNull()
    )


def align_series(series: Sequence[DataFrame], period_col: str) -> DataFrame:
    """Combine the series with a full outer join on ``period_col``."""
    return reduce(
        lambda left, right: left.join(right, period_col, "full_outer"), series
    )


def fill_missing_months(series: DataFrame, period_col: str) -> DataFrame:
    """Add a row of nulls for each month missing from a single series."""
    next_period = F.lead(period_col).over(Window.orderBy(period_col))
    fill_end = F.coalesce(F.add_months(next_period, -1), F.col(period_col))
    months = F.explode(
        F.sequence(period_col, "_last_covered", F.expr("INTERVAL 1 MONTH"))
    )
    is_observed = F.col("_month") == F.col(period_col)
    values = [
        F.when(is_observed, F.col(name)).alias(name)
        for name in series.drop(period_col).columns
    ]
    return (
        series.withColumn("_last_covered", fill_end)
        .withColumn("_month", months)
        .select(F.col("_month").alias(period_col), *values)
    )


def nearest_non_null(value: str, order_col: str, keys: Sequence[str] = ()) -> Column:
    """Return the nearest non-null value by numeric ``order_col``; ties use the earlier value."""
    window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    observation = F.when(F.col(value).isNotNull(), F.struct(order_col, value))
    before = F.last(observation, ignorenulls=True).over(window.orderBy(order_col))
    after = F.last(observation, ignorenulls=True).over(
        window.orderBy(F.desc(order_col))
    )
    after_is_closer = (
        after[order_col] - F.col(order_col) < F.col(order_col) - before[order_col]
    )
    return F.when(before.isNull() | after_is_closer, after[value]).otherwise(
        before[value]
    )


def with_base_index(
    series: DataFrame,
    period_col: str,
    indices: Mapping[str, str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add index columns rebased to 100 in each series' first period.

    ``indices`` maps each index column to its source value column. A zero base value fails the job;
    a null base value makes the whole index null.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)

    def rebase(value: str) -> Column:
        base = F.first(value).over(window)
        return divide_or_fail(value, base, f"the base of {value}") * 100

    return series.withColumns(
        {index: rebase(value) for index, value in indices.items()}
    )


def range_position(
    series: DataFrame, keys: Sequence[str], period_col: str, value: str
) -> DataFrame:
    """Min-max scale the latest value of each series to 0-100 over its historical range.

    Null values are ignored, and the position is null for a constant series.
    """
    earliest_peak_order = F.struct(value, -F.unix_date(period_col))
    stats = (
        series.filter(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(
            F.max(period_col).alias(period_col),
            F.max_by(value, period_col).alias("valor_actual"),
            F.min(value).alias("valor_minimo"),
            F.max(value).alias("valor_maximo"),
            F.max_by(period_col, earliest_peak_order).alias("peak_period"),
        )
    )
    min_value = F.col("valor_minimo")
    position = F.try_divide(
        F.col("valor_actual") - min_value, F.col("valor_maximo") - min_value
    )
    return stats.withColumn("pct_posicion_historica", position * 100)


def with_streaks(
    series: DataFrame, period_col: str, value: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a ``streak_id`` per run of equal values, and the prior run's value as ``previous``."""
    window = Window.partitionBy(*keys).orderBy(period_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_start = ~F.col("previous").eqNullSafe(F.col(value))
    return series.withColumn("previous", F.lag(value).over(window)).withColumns(
        {
            "streak_id": F.count_if(is_start).over(running_window),
            "previous": F.last(
                F.when(is_start, F.col("previous")), ignorenulls=True
            ).over(running_window),
        }
    )
