"""Tests for sketches and the fitted price index against exact computations."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from barrelmart.analysis import sketches
from barrelmart.analysis.price_levels import like_for_like_price_index
from barrelmart.crosscheck import render_duckdb_sql
from tests.support.builders import make_price_row
from tests.support.compare import (
    assert_same_rows,
    run_duckdb_query,
    collect_sorted_rows,
)


def test_approx_quantiles_are_within_rank_error(spark, large_sample_dir):
    _, groups = run_duckdb_query(
        f"""SELECT idproducto, periodo, list(precio ORDER BY precio)
            FROM ({render_duckdb_sql("filed_prices")}) GROUP BY ALL""",
        large_sample_dir,
    )
    prices_by_group = {(fuel, month): values for fuel, month, values in groups}
    quantile_rows = sketches.approx_price_quantiles(spark, large_sample_dir).collect()
    assert len(quantile_rows) == len(prices_by_group)
    for row in quantile_rows:
        values = prices_by_group[row.idproducto, row.periodo]
        assert row.n_prices == len(values)
        for name, probability in sketches.PRICE_QUANTILES.items():
            assert (
                bisect_left(values, row[name])
                <= (probability + 0.001) * len(values) + 1
            )
            assert (
                bisect_right(values, row[name])
                >= (probability - 0.001) * len(values) - 1
            )


def test_approx_station_counts_are_within_tolerance_at_every_rollup_level(
    spark, large_sample_dir
):
    _, exact_rows = run_duckdb_query(
        f"""SELECT idproducto, anio, mes, count(*), count(DISTINCT (idempresa, latitud, longitud))
            FROM ({render_duckdb_sql("history_in_years")})
            WHERE mes BETWEEN 1 AND 12 AND isfinite(latitud) AND isfinite(longitud)
            GROUP BY idproducto, ROLLUP (anio, mes)""",
        large_sample_dir,
    )
    approx_rows = collect_sorted_rows(
        sketches.approx_active_stations(spark, large_sample_dir)
    )
    estimates = {row[:-1]: row[-1] for row in approx_rows}
    assert len(estimates) == len(exact_rows)
    for *group, n_stations in exact_rows:
        assert abs(estimates[tuple(group)] - n_stations) <= max(0.03 * n_stations, 1)


def test_stored_sketches_can_be_reaggregated_by_quarter(spark, tables, warehouse):
    reports = [(1, 1), (2, 1), (3, 2), (4, 1)]
    history = [
        make_price_row(mes=month, idempresa=operator_id)
        for month, operator_id in reports
    ]
    sketches.approx_active_stations(
        spark, tables(history=history), warehouse.folder.root
    )
    sketches_df = warehouse.read(sketches.STATION_SKETCHES_TABLE)
    with_quarter_df = sketches_df.withColumn("quarter", F.ceil(F.col("mes") / 3))
    counts_df = sketches.count_stations(with_quarter_df, ["quarter"])
    assert collect_sorted_rows(counts_df, "quarter", "n_stations") == [
        (None, 2),
        (1, 2),
        (2, 1),
    ]


def test_new_high_priced_station_does_not_shift_index(spark, tables):
    history = [
        make_price_row("2024-01-31", 100.0),
        make_price_row("2024-02-01", 999.0),
        make_price_row("2024-02-20", 110.0),
        make_price_row("2024-02-20", 105.0),
        make_price_row("2024-02-01", 500.0, idempresa=2),
        make_price_row("2024-03-01", 600.0, idempresa=2),
        make_price_row("2024-05-01", 700.0, idempresa=3),
    ]
    index_df = like_for_like_price_index(spark, tables(history=history))
    expected = [(1, 1, 100.0), (2, 2, 110.0), (3, 1, 132.0), (5, 1, None)]
    assert_same_rows(
        index_df.collect(),
        [(2, date(2024, m, 1), n, level) for m, n, level in expected],
    )


def test_index_matches_two_way_fixed_effects_regression(spark, sample_dir):
    _, closing_log_prices = run_duckdb_query(
        f"""SELECT idproducto, date_trunc('month', fecha_vigencia)::DATE,
                   concat_ws(' ', idempresa, latitud, longitud, idtipohorario),
                   ln(arg_max(precio, fecha_vigencia))
            FROM ({render_duckdb_sql("station_reports")}) GROUP BY ALL""",
        sample_dir,
    )
    by_fuel = defaultdict(list)
    for fuel, *observation in closing_log_prices:
        by_fuel[fuel].append(observation)
    expected = []
    for fuel, observations in by_fuel.items():
        months, series, log_prices = zip(*observations)
        unique_months, month_idx, counts = np.unique(
            months, return_inverse=True, return_counts=True
        )
        unique_series, series_idx = np.unique(series, return_inverse=True)
        design = np.hstack(
            [
                np.eye(len(unique_months))[month_idx, 1:],
                np.eye(len(unique_series))[series_idx],
            ]
        )
        effects = [0.0, *np.linalg.solve(design.T @ design, design.T @ log_prices)]
        expected += [
            (fuel, m, n, 100 * math.exp(e))
            for m, n, e in zip(unique_months, counts, effects)
        ]
    assert_same_rows(like_for_like_price_index(spark, sample_dir).collect(), expected)
