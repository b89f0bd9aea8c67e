"""Tests for reports and analyses on small datasets with hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from barrelmart.catalogue import JOBS
from barrelmart.sources.schemas import (
    BRENT,
    COMPANY_OUTPUT,
    HISTORY,
    PROVINCE_OUTPUT,
    SNAPSHOT,
)
from tests.support.builders import (
    make_delivery,
    month_range,
    output,
    make_price_row,
    make_quote_row,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

JANUARY, FEBRUARY, MARCH, APRIL = (date(2020, month, 1) for month in (1, 2, 3, 4))

# Production totals 40, 60 and 50 in the first three months. The latest month, April, is partial.
OUTPUT = [
    *(
        output(month, "A", volume)
        for month, volume in zip(month_range(2020, 4), (30.0, 40.0, 10.0, 1.0))
    ),
    *(
        output(month, "B", volume)
        for month, volume in zip(month_range(2020, 3), (10.0, 20.0, 40.0))
    ),
]
# Monthly mean Brent prices are 20, 40 and 60.
QUOTES = [
    make_quote_row("2020-01-02", "20"),
    make_quote_row("2020-01-03", "."),
    make_quote_row("2020-02-03", "20.0"),
    make_quote_row("2020-02-04", "60"),
    make_quote_row("2020-03-02", "60"),
]


@pytest.fixture
def expect(spark, tables):
    """Run a job on the input tables and assert its output rows, optionally on selected columns."""

    def assert_job_output(job_name, expected, columns="", where="true", **input_tables):
        result_df = JOBS[job_name](spark, tables(**input_tables)).filter(where)
        assert_same_rows(collect_sorted_rows(result_df, *columns.split()), expected)

    return assert_job_output


def test_rebuild_reports_row_count_and_date_range_per_model(expect):
    expected = [
        ("stg_produccion", "staging", 7, JANUARY, APRIL),
        ("stg_brent", "staging", 4, date(2020, 1, 2), date(2020, 3, 2)),
        ("fct_produccion", "mart", 7, JANUARY, APRIL),
        ("fct_brent_actual", "mart", 4, date(2020, 1, 2), date(2020, 3, 2)),
        ("fct_brent_mensual", "mart", 3, JANUARY, MARCH),
        ("fct_comparativa_mensual", "mart", 3, JANUARY, MARCH),
        ("fct_indices_comparativos", "mart", 3, JANUARY, MARCH),
        ("fct_posicion_historica", "mart", 2, None, None),
    ]
    expect(
        "rebuild_marts", expected, where="n_rows > 0", provinces=OUTPUT, brent=QUOTES
    )


def test_petrol_yoy_uses_12_row_lag_despite_missing_month(expect):
    months = [month for month in month_range(2020, 14) if month != "2020-06"]
    history = [
        make_price_row(f"{month}-09", 100.0 + 5 * i) for i, month in enumerate(months)
    ]
    latest_month = date(2021, 2, 1)
    columns = "periodo variacion_interanual_pct es_ultimo_periodo"
    has_yoy = "variacion_interanual_pct IS NOT NULL"
    expect(
        "fct_nafta_mensual",
        [(latest_month, 0.6, True)],
        columns,
        has_yoy,
        history=history,
    )
    expected_scorecards = [
        ("brent_spot", date(2020, 3, 2), 60.0, None),
        ("brent_mensual", MARCH, 60.0, None),
        ("nafta_mensual", latest_month, 160.0, 0.6),
    ]
    expect("price_scorecards", expected_scorecards, history=history, brent=QUOTES)


def test_indices_start_at_first_month_with_both_series(expect):
    expected = [
        (FEBRUARY, 60.0, 40.0, 100.0, 100.0),
        (MARCH, 50.0, 60.0, 250 / 3, 150.0),
    ]
    expect("fct_indices_comparativos", expected, provinces=OUTPUT, brent=QUOTES[1:])


def test_national_trend_and_latest_breakdown(expect):
    expected_trend = [
        (JANUARY, 40.0, 2, 40.0),
        (FEBRUARY, 60.0, 2, 50.0),
        (MARCH, 50.0, 2, 50.0),
    ]
    expect("national_production_trend", expected_trend, provinces=OUTPUT)
    expected_breakdown = [(MARCH, "B", 40.0, 0.8, 1), (MARCH, "A", 10.0, 0.2, 2)]
    expect("province_breakdown_latest", expected_breakdown, provinces=OUTPUT)


def test_provinces_outside_top_five_are_grouped_into_one_band(expect):
    volumes = dict(zip("ABCDEFG", (40.0, 20.0, 15.0, 10.0, 8.0, 4.0, 3.0)))
    provinces = [
        *(output("2020-01", *item) for item in volumes.items()),
        output("2020-02", "G", 9.0),
    ]
    expected = [
        (1, "A", 0.4),
        (2, "B", 0.2),
        (3, "C", 0.15),
        (4, "D", 0.1),
        (5, "E", 0.08),
    ]
    expected.append((6, None, 0.07))
    expect(
        "province_output_bands", expected, "band provincia share", provinces=provinces
    )


def test_production_correlation_with_brent(expect):
    expect(
        "brent_production_correlation",
        [(3, 0.5, 0.25, 40.0)],
        provinces=OUTPUT,
        brent=QUOTES,
    )
    expected = [("A", 3, -math.sqrt(3 / 7), -0.5), ("B", 3, math.sqrt(27 / 28), 0.75)]
    expect("company_brent_correlation", expected, companies=OUTPUT, brent=QUOTES)


def test_brent_variation_uses_previous_distinct_price(expect):
    expected = [(20.0, 1, None, None)] * 2 + [(60.0, 2, 20.0, 2.0)] * 2
    columns = "precio_usd_barril streak_id previous_price variation"
    expect("brent_streak_variation", expected, columns, brent=QUOTES)


def test_totals_are_reconciled(expect):
    expect(
        "national_total_reconciliation",
        [
            (JANUARY, 30.0, 32.0, 40.0, 2.0, 10.0),
            (FEBRUARY, 40.0, None, None, None, None),
        ],
        provinces=[*OUTPUT[:2], output("2020-1", "Estado Nacional", 32.0)],
        companies=[OUTPUT[0], OUTPUT[4]],
    )


def test_company_position_within_historical_production_range(expect):
    expected = [
        ("A", MARCH, 10.0, 10.0, 40.0, FEBRUARY, 0.0),
        ("B", MARCH, 40.0, 10.0, 40.0, MARCH, 100.0),
    ]
    expect("company_range_position", expected, companies=OUTPUT)


def test_calendar_and_row_based_yoy_differ_after_missing_month(expect):
    companies = [
        output(month, "A", 10.0 * (i + 1))
        for i, month in enumerate(month_range(2020, 15))
    ]
    del companies[5]
    expected = [(130.0, 12.0, None), (140.0, 6.0, 13.0)]
    columns = "volume_m3_dia yoy_calendar yoy_rows"
    expect(
        "company_calendar_yoy",
        expected,
        columns,
        "year(periodo) = 2021",
        companies=companies,
    )


def test_source_freshness_reports_lag_per_source(expect):
    expected = [
        (PROVINCE_OUTPUT, APRIL, 9, 0),
        (COMPANY_OUTPUT, None, None, 0),
        (SNAPSHOT, date(2020, 4, 11), -1, 0),
        (HISTORY, MARCH, 40, 0),
        (BRENT, date(2020, 1, 2), 99, 1),
    ]
    expect(
        "source_freshness",
        expected,
        provinces=OUTPUT,
        snapshot=[make_price_row("2020-04-11 23:00")],
        history=[make_price_row(MARCH), make_price_row("6202-01-01")],
        brent=QUOTES[:2],
        deliveries=[make_delivery(1, BRENT, "2020-04-10 11:00", estado_http=None)],
    )


def test_brands_and_provinces_are_ranked_by_price_descending(expect):
    snapshot = [
        make_price_row(precio=100.0, provincia="A=B"),
        make_price_row(precio=200.0, provincia="a=b"),
        make_price_row(precio=300.0, provincia=None, empresabandera=None),
        make_price_row(precio=900.0, latitud=None),
    ]
    expected_brands = [(2, None, 1, 300.0, 1.5, 1), (2, "FARO", 2, 150.0, 0.75, 2)]
    expect("brand_price_ranking", expected_brands, snapshot=snapshot)
    expected_provinces = [(2, None, 1, 300.0, 1), (2, "A=b", 2, 150.0, 2)]
    expect("province_price_ranking", expected_provinces, snapshot=snapshot)


def test_monthly_reports_capitalise_province_names_after_punctuation(expect):
    history = [
        make_price_row("2019-03-05", 80.0, provincia="SIERRA–LUMBRE"),
        make_price_row("2020-03-05", 100.0, provincia="sierra–lumbre"),
        make_price_row("2020-03-06", 200.0, provincia="a=b"),
    ]
    expected_page = [
        (MARCH, 2, "national", None, 2, 150.0, 100.0, 200.0),
        (MARCH, 2, "brand", "FARO", 2, 150.0, 100.0, 200.0),
        (MARCH, 2, "province", "A=B", 1, 200.0, 200.0, 200.0),
        (MARCH, 2, "province", "Sierra–Lumbre", 1, 100.0, 100.0, 100.0),
    ]
    expect(
        "price_page_by_month",
        expected_page,
        where="year(periodo) = 2020",
        history=history,
    )
    expected_series = [
        ("A=B", 2, MARCH, 1, 200.0, None, True),
        ("Sierra–Lumbre", 2, date(2019, 3, 1), 1, 80.0, None, False),
        ("Sierra–Lumbre", 2, MARCH, 1, 100.0, 0.25, True),
    ]
    expect("province_fuel_monthly", expected_series, history=history)


def test_three_cheapest_stations_are_ranked_by_latest_price(expect):
    prices = {1: 40.0, 2: 20.0, 3: 20.0, 4: 30.0}
    snapshot = [
        make_price_row(precio=price, idempresa=n, provincia="a=b")
        for n, price in prices.items()
    ]
    snapshot.append(make_price_row("2020-01-01", 1.0, provincia="A=B"))
    expected = [("A=B", 1, 2, 20.0, 4), ("A=B", 2, 3, 20.0, 4), ("A=B", 3, 4, 30.0, 4)]
    columns = "provincia price_rank idempresa precio n_stations"
    expect("cheapest_stations_by_locality", expected, columns, snapshot=snapshot)


def test_grain_audit_flags_address_with_multiple_positions(expect):
    snapshot = [
        make_price_row(),
        make_price_row(),
        make_price_row(latitud=-38.0, longitud=-62.25),
        make_price_row(direccion="OTRA"),
    ]
    expected = [("snapshot", 1, "RUTA 1 KM 5", 2, 3, 0.5, 0.25)]
    expect(
        "address_grain_audit", expected, snapshot=snapshot, history=[make_price_row()]
    )


def test_station_prices_are_pivoted_by_fuel(expect):
    reports = [
        make_price_row("2020-03-01", 500.0),
        make_price_row("2020-03-09", 100.0),
        make_price_row("2020-03-02", 125.0, idproducto=3),
        make_price_row("2020-03-20", 7.0, idtipohorario=2),
        make_price_row("2020-04-01", 50.0, idproducto=6, empresabandera="NUEVA"),
    ]
    expected = [(MARCH, 100.0, 125.0, None, 1.25), (APRIL, None, None, 50.0, None)]
    columns = "periodo nafta_2 nafta_3 gnc premium_ratio"
    expect("station_fuels_aligned", expected, columns, history=reports)
    expected_map_row = (datetime(2020, 4, 1), "NUEVA", 100.0, 125.0, None, 50.0)
    columns = "last_report bandera nafta_2 nafta_3 gasoil_2 gnc"
    expect("station_price_map", [expected_map_row], columns, snapshot=reports)


def test_night_rates_are_paired_with_day_rates(expect):
    night_prices = {"2020-03-01": 90.0, "2020-03-02": 120.0}
    history = [
        make_price_row(day, price, idtipohorario=2)
        for day, price in night_prices.items()
    ]
    history += [make_price_row(day) for day in (*night_prices, "2020-03-03")]
    expect("night_rate_gap", [(2, MARCH, 2, 1, 1, 1, 1.05)], history=history)


def test_competitors_are_other_operators_within_two_kilometres(expect):
    # 0.01 degrees of latitude is 1,112 metres.
    stations = [
        (1, 10.0, -38.50),
        (2, 20.0, -38.51),
        (3, 40.0, -38.52),
        (3, 80.0, -38.53),
    ]
    snapshot = [
        make_price_row(precio=price, idempresa=n, latitud=lat)
        for n, price, lat in stations
    ]
    expected = [(10.0, 1, 20.0, 20.0), (20.0, 2, 10.0, 25.0), (40.0, 1, 20.0, 20.0)]
    columns = "precio n_rivals rival_min_price rival_mean_price"
    expect(
        "nearby_competitor_prices",
        [*expected, (80.0, 0, None, None)],
        columns,
        snapshot=snapshot,
    )


def test_key_violations_distinguish_conflicts_from_exact_duplicates(expect):
    provinces = [output("2020-01", "A", 1.0), output("2020-01", "A", 2.0), OUTPUT[4]]
    expected = [
        ("fct_produccion", 2, 1.0, 2.0, True),
        ("fct_precios_surtidor", 3, 100.0, 100.0, False),
    ]
    columns = "model n_rows min_value max_value is_conflict"
    expect(
        "mart_key_violations",
        expected,
        columns,
        provinces=provinces,
        snapshot=[make_price_row()] * 3,
    )


def test_profiles_each_column_type(expect):
    history = [
        make_price_row("0202-01-01", 0.0, idempresa=2**60, provincia=""),
        make_price_row("2020-03-01 23:59", -0.0, idempresa=2**60 + 1, provincia="Ñ"),
        make_price_row(MARCH, math.nan, provincia="a"),
        make_price_row(MARCH, math.inf, provincia=None),
        make_price_row(MARCH, None, provincia="a"),
    ]
    expected = [
        (HISTORY, "precio", 5, 1, 3, 0.0, 0.0, None, None, None, None),
        (HISTORY, "idempresa", 5, 0, 3, 1.0, 2.0**60, None, None, None, None),
        (
            HISTORY,
            "fecha_vigencia",
            5,
            0,
            3,
            None,
            None,
            date(202, 1, 1),
            MARCH,
            None,
            None,
        ),
        (HISTORY, "provincia", 5, 1, 3, None, None, None, None, "", "Ñ"),
    ]
    predicate = (
        f"source = '{HISTORY}' AND column_name IN {tuple(row[1] for row in expected)}"
    )
    expect("profile_raw_tables", expected, where=predicate, history=history)
    expect(
        "profile_raw_tables",
        [(0, 0, 0, None)] * 47,
        "n_rows n_nulls n_distinct max_text",
    )
