"""Tests for neighbour searches in dense station clusters against brute-force all-pairs SQL."""

import random

import pytest

from barrelmart.crosscheck import render_duckdb_sql
from barrelmart.sources.schemas import HISTORY, SNAPSHOT
from barrelmart.sources.tables import read_table
from barrelmart.stations.borders import station_province_check
from barrelmart.stations.competition import compare_competitor_prices
from barrelmart.stations.identity import group_into_sites
from tests.support.builders import make_jurisdiction_row, make_price_row, write_tables
from tests.support.compare import assert_matches_sql, collect_sorted_rows

DEGREES_PER_METRE = 1 / 111_195


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write station clusters from about 1 m to 3 km wide, including one across the antimeridian."""
    rng = random.Random(5)
    clusters = [
        (-38.5, -62.5, 1),
        (-38.501, -62.5, 15),
        (-38.5, -62.5, 1500),
        (5.0, 180.0, 200),
    ]
    rows = []
    for latitude, longitude, max_offset_m in clusters * 60:
        lat_offset, lon_offset = (
            rng.uniform(-max_offset_m, max_offset_m) * DEGREES_PER_METRE
            for _ in range(2)
        )
        position = {
            "latitud": latitude + lat_offset,
            "longitud": (longitude + lon_offset + 180) % 360 - 180,
        }
        operator_id, price = rng.choice([1, 1, 2, 3]), float(rng.randrange(90, 110))
        rows.append(make_price_row(precio=price, idempresa=operator_id, **position))
    rows += [make_price_row(idempresa=operator_id) for operator_id in range(30)]
    return write_tables(tmp_path_factory.mktemp("crowded"), snapshot=rows, history=rows)


def test_competitor_prices_are_exact_with_preaggregated_grid_cells(spark, crowded_dir):
    competitors_df = compare_competitor_prices(
        read_table(spark, crowded_dir, SNAPSHOT), cube_capacity=16
    )
    assert_matches_sql(
        competitors_df, render_duckdb_sql("nearby_competitor_prices"), crowded_dir
    )


def test_sites_are_exact_when_dense_areas_are_pruned(spark, crowded_dir):
    sites_df = group_into_sites(
        read_table(spark, crowded_dir, HISTORY), cube_capacity=16
    )
    assert_matches_sql(
        sites_df, render_duckdb_sql("station_identity_resolution"), crowded_dir
    )


@pytest.mark.parametrize("gap, n_sites", [(99.9, 1), (100.1, 2)])
def test_dense_clusters_merge_only_when_closest_pair_is_within_threshold(
    spark, tables, gap, n_sites
):
    offsets_m = [step / 4 + start for start in (0, 20 + gap) for step in range(81)]
    history = [
        make_price_row(latitud=-38.5 + offset * DEGREES_PER_METRE)
        for offset in offsets_m
    ]
    sites_df = group_into_sites(read_table(spark, tables(history=history), HISTORY))
    assert sites_df.select("site_latitud").distinct().count() == n_sites


def test_positions_are_grouped_transitively_until_gap_exceeds_threshold(spark, tables):
    offsets_m = [0, 99, 198, 297, 398]
    history = [
        make_price_row(latitud=offset * DEGREES_PER_METRE, longitud=0.0)
        for offset in offsets_m
    ]
    sites_df = group_into_sites(read_table(spark, tables(history=history), HISTORY))
    assert [
        size for _, size in collect_sorted_rows(sites_df, "latitud", "n_positions")
    ] == [4, 4, 4, 4, 1]


def test_point_in_polygon_concavity_is_outside_province(spark, tables):
    concave_province = make_jurisdiction_row(
        1, "Río Claro", [(0, 0), (4, 0), (4, 4), (2, 1), (0, 4)]
    )
    positions = [(0.5, 2.0), (1.0, 1.0), (3.0, 2.0)]
    snapshot = [make_price_row(latitud=lat, longitud=lon) for lat, lon in positions]
    result_df = station_province_check(
        spark, tables(snapshot=snapshot, jurisdictions=[concave_province])
    )
    statuses = collect_sorted_rows(result_df, "latitud", "status")
    assert statuses == [(0.5, "match"), (1.0, "match"), (3.0, "outside")]
