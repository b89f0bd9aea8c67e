"""Tests for reports and analyses against hand-calculated results."""

import math
from datetime import date, datetime
from itertools import accumulate

import pytest

from barrelmart.analysis.pass_through import brent_pump_lag_correlation
from barrelmart.analysis.price_levels import operator_price_index
from barrelmart.analysis.price_spells import (
    repricing_calendar,
    time_weighted_monthly_price,
)
from barrelmart.reports.output import company_share_ranking
from barrelmart.stations.timelines import (
    station_brand_history,
    station_reporting_cadence,
)
from tests.support.builders import month_range, output, make_price_row, make_quote_row
from tests.support.compare import assert_same_rows, collect_sorted_rows


def test_price_is_weighted_by_days_in_effect_and_expires_after_90_days(spark, tables):
    history = [
        make_price_row("2023-04-01", 100.0),
        make_price_row("2023-04-21", 160.0),
        make_price_row("2023-09-30", 500.0, idempresa=2),
    ]
    expected_means = {4: 120.0, 5: 160.0, 6: 160.0, 7: 160.0, 9: 500.0}
    assert collect_sorted_rows(
        time_weighted_monthly_price(spark, tables(history=history))
    ) == [(2, date(2023, month, 1), mean, 1) for month, mean in expected_means.items()]


def test_repricing_calendar_excludes_unchanged_prices(spark, tables):
    first_day = [
        make_price_row("2024-01-01", 100.0, idempresa=operator_id)
        for operator_id in range(3)
    ]
    prices = enumerate([100.0, 200.0, 72.0])
    second_day = [
        make_price_row("2024-01-02", price, idempresa=operator_id)
        for operator_id, price in prices
    ]
    calendar_df = repricing_calendar(spark, tables(history=first_day + second_day))
    assert_same_rows(calendar_df.collect(), [(date(2024, 1, 2), 2, 1, 1, 2, 0.2)])


def test_synthetic_pass_through_is_detected_at_expected_lag(spark, tables):
    log_prices = list(accumulate([0.1, -0.2, 0.05, 0.3, -0.1, 0.02, 0.2, -0.3]))
    months = month_range(2020, len(log_prices) + 2)
    data_dir = tables(
        brent=[
            make_quote_row(f"{month}-01", repr(math.exp(x)))
            for month, x in zip(months, log_prices)
        ],
        history=[
            make_price_row(f"{month}-01", math.exp(x / 2))
            for month, x in zip(months[2:], log_prices)
        ],
    )
    row = brent_pump_lag_correlation(spark, data_dir).filter("lag_months = 2").first()
    assert (row.n_months, row.correlation, row.pass_through) == pytest.approx(
        (7, 1.0, 0.5)
    )


def test_national_index_is_rebased_to_operator_first_month(spark, tables):
    reports = [(1, 1, 50.0), (1, 2, 100.0), (1, 3, 170.0), (2, 2, 300.0), (2, 3, 330.0)]
    history = [
        make_price_row(idempresa=operator_id, mes=month, precio=price)
        for operator_id, month, price in reports
    ]
    new_operator_df = operator_price_index(spark, tables(history=history)).filter(
        "idempresa = 2"
    )
    indices = collect_sorted_rows(new_operator_df, "price_index", "national_index")
    assert_same_rows(indices, [(100.0, 100.0), (110.0, 125.0)])


def test_floating_point_error_does_not_affect_tie_breaking(spark, tables):
    volumes = [("A", 0.3), ("B", 0.1), ("B", 0.2), ("C", 0.4)]
    companies = [
        *(output("2020-01", *row) for row in volumes),
        output("2020-02", "A", 1.0),
    ]
    ranking_df = company_share_ranking(spark, tables(companies=companies))
    assert_same_rows(
        collect_sorted_rows(ranking_df, "volume_rank", "empresa", "cumulative_share"),
        [(1, "C", 0.4), (2, "A", 0.7), (3, "B", 1.0)],
    )


def test_reverting_to_previous_brand_starts_new_validity_period(spark, tables):
    brand_reports = [
        (1, "FARO"),
        (2, "FARO"),
        (2, "SOL"),
        (3, "SOL"),
        (4, None),
        (5, "FARO"),
    ]
    history = [
        make_price_row(datetime(2024, 1, day), empresabandera=brand)
        for day, brand in brand_reports
    ]
    periods_df = station_brand_history(spark, tables(history=history))
    assert collect_sorted_rows(
        periods_df, "valid_from", "valid_to", "bandera", "n_times"
    ) == [
        (datetime(2024, 1, 1), datetime(2024, 1, 3), "FARO", 2),
        (datetime(2024, 1, 3), datetime(2024, 1, 5), "SOL", 1),
        (datetime(2024, 1, 5), None, "FARO", 1),
    ]


def test_median_gap_averages_two_middle_values(spark, tables):
    history = [
        make_price_row(datetime(2024, 1, 1, hour)) for hour in (0, 1, 1, 3, 8, 23)
    ]
    history.append(make_price_row("2024-01-04", None, idempresa=2))
    cadence_df = station_reporting_cadence(spark, tables(history=history))
    assert collect_sorted_rows(
        cadence_df, "n_times", "median_gap_hours", "max_gap_hours", "silent_days"
    ) == [
        (1, None, None, 0),
        (5, 3.5, 15.0, 3),
    ]
