"""Tests for data quality audits against hand-calculated results. Corrupt values are synthetic."""

from datetime import date

from barrelmart.maintenance.change_feeds import (
    production_revisions,
    snapshot_change_feed,
)
from barrelmart.quality.column_types import detect_column_types
from barrelmart.quality.freshness import stale_price_exposure
from barrelmart.quality.output_totals import production_month_completeness
from barrelmart.quality.positions import geojson_consistency_check
from barrelmart.quality.price_reports import (
    history_key_conflicts,
    price_outlier_reports,
)
from barrelmart.sources.schemas import BRENT, COMPANY_OUTPUT, SNAPSHOT
from tests.support.builders import make_delivery, output, make_price_row
from tests.support.compare import collect_sorted_rows


def test_single_trailing_record_can_change_inferred_column_type(spark, tables):
    typical_lines = ['7,1,2020-01-01,"2020-01-01 10:00:00",3.5,'] * 300
    trailing_lines = ["-7,1e3,2021-02-29,,.,", "x,too,few", '"x,x,x,x,x,x']
    delivery = make_delivery(
        1, BRENT, "2026-07-20", typical_lines + trailing_lines, encabezado="a,b,c,d,e,f"
    )
    types_df = detect_column_types(spark, tables(deliveries=[delivery]))
    assert collect_sorted_rows(
        types_df, "column_name", "n_values", "detected_type"
    ) == [
        ("a", 301, "bigint"),
        ("b", 301, "double"),
        ("c", 301, "string"),
        ("d", 300, "timestamp"),
        ("e", 301, "string"),
        ("f", 0, "string"),
    ]


def test_month_after_gap_is_compared_with_last_reported_month(spark, tables):
    companies = [
        output("2020-01", "A", 10.0),
        output("2020-01", "B", 30.0),
        output("2020-03", "A", 20.0),
        output("2020-03", "B", None),
        output("2020-03", "C", 0.0),
    ]
    assert collect_sorted_rows(
        production_month_completeness(spark, tables(companies=companies))
    ) == [
        (date(2020, 1, 1), 2, 40.0, None, None),
        (date(2020, 2, 1), 0, None, 2, None),
        (date(2020, 3, 1), 2, 20.0, 1, 0.5),
    ]


def test_price_at_threshold_is_not_an_outlier(spark, tables):
    prices = [0.0, 24.0, 25.0, 90.0, 110.0, 400.0, 401.0]
    outliers_df = price_outlier_reports(
        spark, tables(history=[make_price_row(precio=price) for price in prices])
    )
    assert collect_sorted_rows(outliers_df, "precio", "median_price", "reason") == [
        (0.0, 100.0, "not_positive"),
        (24.0, 100.0, "too_low"),
        (401.0, 100.0, "too_high"),
    ]


def test_duplicate_key_with_null_price_is_not_a_conflict(spark, tables):
    prices_by_key = {1: [5.0], 2: [5.0, 5.0, None], 3: [5.0, 6.0]}
    history = [
        make_price_row(idempresa=key, precio=price)
        for key, prices in prices_by_key.items()
        for price in prices
    ]
    duplicates_df = history_key_conflicts(spark, tables(history=history))
    assert collect_sorted_rows(duplicates_df, "idempresa", "n_rows", "is_conflict") == [
        (2, 3, False),
        (3, 2, True),
    ]


def test_geojson_consistency_check_assigns_each_status(spark, tables):
    def make_point(coordinates):
        return f'{{"type":"Point","coordinates":[{coordinates}]}}'

    cases = {
        "missing": make_price_row(geojson=""),
        "unreadable": make_price_row(geojson=make_point("-62.5,-38.5") + "}"),
        "only_geojson": make_price_row(geojson=make_point("1,2"), latitud=None),
        "match": make_price_row(geojson=make_point("-62.5000004,-38.5")),
        "swapped": make_price_row(geojson=make_point("-38.5,-62.5")),
        "differs": make_price_row(geojson=make_point("-62.500001,-38.5")),
    }
    result_df = geojson_consistency_check(spark, tables(snapshot=cases.values()))
    expected = {status: row["geojson"] for status, row in cases.items()}
    assert dict(collect_sorted_rows(result_df, "status", "geojson")) == expected


def test_stale_price_exposure_reports_impact_on_mean(spark, tables):
    snapshot = [
        *[make_price_row("2026-06-01", 1000.0)] * 3,
        make_price_row("2025-07-31", 200.0),
    ]
    assert collect_sorted_rows(
        stale_price_exposure(spark, tables(snapshot=snapshot))
    ) == [
        (2, "current", 3, 1000.0, 0.75, 800.0),
        (2, "stale", 1, 200.0, 0.25, 800.0),
    ]


def test_snapshot_change_feed_classifies_each_change_type(spark, tables):
    existing = [make_price_row(idempresa=operator_id) for operator_id in (1, 2, 3, 4)]
    incoming = [
        make_price_row(idempresa=1),
        make_price_row("2020-01-01", 5.0, idempresa=1),
        make_price_row(idempresa=2, precio=101.0),
        make_price_row("2026-01-01", idempresa=3),
        make_price_row(idempresa=5),
    ]
    data_dir = tables(
        snapshot=existing,
        deliveries=[make_delivery(1, SNAPSHOT, "2026-07-20", incoming)],
    )
    changes = collect_sorted_rows(
        snapshot_change_feed(spark, data_dir), "idempresa", "change"
    )
    assert changes == [(2, "repriced"), (3, "redated"), (4, "removed"), (5, "added")]


def test_production_revisions_distinguish_partial_from_reliable_months(spark, tables):
    existing = [
        output("2020-01", "A", 9.0),
        output("2020-01", "B", 1.0),
        output("2020-02", "A", 3.0),
    ]
    incoming = [output("2020-1", "A", 9.0000001), output("2020-02", "A", 9.0)]
    delivery = make_delivery(1, COMPANY_OUTPUT, "2026-07-20", incoming)
    assert collect_sorted_rows(
        production_revisions(spark, tables(companies=existing, deliveries=[delivery]))
    ) == [
        (date(2020, 1, 1), "B", "withdrawn", 1.0, None, True),
        (date(2020, 2, 1), "A", "revised", 3.0, 9.0, False),
    ]
