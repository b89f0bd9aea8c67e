"""Tests for daily and monthly time series operators."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barrelmart.operators import series
from barrelmart.operators.asof import asof_join
from barrelmart.operators.regression import fit_line
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def monthly(frame):
    """Return a factory that builds a monthly series from ``{months since January 2020: value}``."""

    def make_series(values, value_col="value"):
        rows = [
            (date(2020 + n // 12, n % 12 + 1, 1), value) for n, value in values.items()
        ]
        return frame(f"month date, {value_col} double", rows)

    return make_series


def values_by_month(df, column):
    return [value for _month, value in collect_sorted_rows(df, "month", column)]


def test_row_lag_and_calendar_lag_differ_after_gap(monthly):
    df = monthly({n: float(n + 1) for n in range(14) if n != 5})
    assert values_by_month(df, series.change_over_rows("value", "month"))[-2:] == [
        None,
        13.0,
    ]
    assert values_by_month(df, series.year_over_year_change("value", "month"))[-2:] == [
        12.0,
        6.0,
    ]


def test_trailing_mean_uses_calendar_months_and_skips_gaps(monthly):
    df = monthly({0: 2.0, 1: None, 2: 4.0, 5: 9.0})
    assert values_by_month(df, series.trailing_mean("value", "month", 3)) == [
        2.0,
        2.0,
        3.0,
        9.0,
    ]


def test_all_rows_in_latest_period_are_flagged(monthly):
    df = monthly({0: 1.0, 1: 2.0}).union(monthly({1: 3.0}))
    assert values_by_month(series.flag_latest(df, "month", "flag"), "flag") == [
        False,
        True,
        True,
    ]


def test_align_series_keeps_month_missing_from_first_series(monthly):
    series_dfs = [
        monthly({0: 1.0}, "a"),
        monthly({1: 2.0}, "b"),
        monthly({1: 3.0}, "c"),
    ]
    assert collect_sorted_rows(series.align_series(series_dfs, "month")) == [
        (date(2020, 1, 1), 1.0, None, None),
        (date(2020, 2, 1), None, 2.0, 3.0),
    ]


def test_missing_months_are_filled_with_nulls(monthly):
    filled_df = series.fill_missing_months(monthly({10: 1.0, 13: 2.0}), "month")
    assert values_by_month(filled_df, "value") == [1.0, None, None, 2.0]


def test_nearest_non_null_prefers_earlier_value_on_tie(frame):
    df = frame(
        "month int, value double", [(0, None), (1, 1.0), (3, None), (4, None), (5, 5.0)]
    )
    assert values_by_month(df, series.nearest_non_null("value", "month")) == [
        1.0,
        1.0,
        1.0,
        5.0,
        5.0,
    ]


def test_index_uses_first_period_as_base(monthly):
    def compute_index(values):
        return values_by_month(
            series.with_base_index(monthly(values), "month", {"i": "value"}), "i"
        )

    assert compute_index({3: 4.0, 4: None, 9: 5.0}) == [100.0, None, 125.0]
    assert compute_index({3: None, 9: 5.0}) == [None, None]
    with pytest.raises(PySparkException, match="base of value is zero"):
        compute_index({3: 0.0, 9: 5.0})


def test_range_position_uses_latest_non_null_value_and_first_peak(monthly):
    df = monthly({0: 10.0, 1: 50.0, 2: 50.0, 3: 20.0, 4: None}).withColumn(
        "key", F.lit(1)
    )
    assert collect_sorted_rows(
        series.range_position(df, ["key"], "month", "value")
    ) == [(1, date(2020, 4, 1), 20.0, 10.0, 50.0, date(2020, 2, 1), 25.0)]


def test_non_consecutive_repeat_starts_new_streak(monthly):
    streaks_df = series.with_streaks(
        monthly({0: 1.0, 1: 2.0, 5: 2.0, 6: 1.0}), "month", "value"
    )
    assert values_by_month(streaks_df, "streak_id") == [1, 2, 2, 3]
    assert values_by_month(streaks_df, "previous") == [None, 1.0, 1.0, 2.0]


def test_asof_join_uses_latest_value_strictly_before_event_date(frame):
    daily_df = frame(
        "day date, value int", [(date(2020, 1, 3), 3), (date(2020, 1, 7), 7)]
    )
    expected = {
        date(2020, 1, 3): None,
        date(2020, 1, 4): 3,
        date(2020, 1, 7): 3,
        None: None,
    }
    expected |= {date(2020, 1, 8): 7, date(6202, 1, 1): 7}
    events_df = frame("happened date", [(day,) for day in expected])
    joined_df = asof_join(events_df, F.col("happened"), daily_df, "day")
    assert dict(collect_sorted_rows(joined_df, "happened", "value")) == expected


def test_fit_line_returns_null_for_undefined_statistics(frame):
    points = {
        "line": [(1.0, 3.0), (2.0, 5.0), (4.0, 9.0), (None, 1.0)],
        "single": [(1.0, 3.0)],
        "upright": [(0.1 + 0.2, 3.0), (0.3, 5.0)],
        "flat": [(1.0, 3.0), (2.0, 3.0)],
    }
    rows = [(name, x, y) for name, pairs in points.items() for x, y in pairs]
    fitted_df = fit_line(
        frame("name string, x double, y double", rows), ["name"], "x", "y", 2
    )
    assert {name: tuple(stats) for name, *stats in fitted_df.collect()} == {
        "line": pytest.approx((3, 1.0, 2.0, 1.0)),
        "single": (1, None, None, None),
        "upright": (2, None, None, None),
        "flat": (2, None, 0.0, 3.0),
    }
