"""Tests that the models are accurate on held-out data and free of data leakage."""

import math
import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from barrelmart.crosscheck import render_duckdb_sql
from barrelmart.learning import nowcast
from barrelmart.learning.expected_prices import (
    estimate_expected_prices,
    learn_expected_pump_price,
)
from barrelmart.learning.provinces import learn_province_from_coordinates
from barrelmart.sources.schemas import COMPANY_OUTPUT, HISTORY, SNAPSHOT
from barrelmart.sources.tables import read_table
from tests.support.builders import make_jurisdiction_row, make_price_row
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)

VOLUME = "produccion_petroleo_promedio_dia_m3"


def test_expected_price_median_error_is_within_tolerance(spark, sample_dir):
    rows = learn_expected_pump_price(spark, sample_dir).collect()
    assert (
        statistics.median(abs(row.expected_price / row.precio - 1) for row in rows)
        <= 0.025
    )


def test_operator_prices_do_not_leak_into_own_predictions(spark, awkward_dir):
    def predict_with_scaled_prices(factor):
        scaled_price = F.col("precio") * F.when(
            F.col("idempresa") == 1, factor
        ).otherwise(1.0)
        raw_dfs = (read_table(spark, awkward_dir, name) for name in (SNAPSHOT, HISTORY))
        result_df = estimate_expected_prices(
            *(df.withColumn("precio", scaled_price) for df in raw_dfs)
        )
        return collect_sorted_rows(result_df.filter("idempresa = 1"), "expected_price")

    baseline = predict_with_scaled_prices(1.0)
    valid_df = read_table(spark, awkward_dir, SNAPSHOT).filter(
        "idempresa = 1 AND precio > 0"
    )
    assert len(baseline) == valid_df.count()
    assert all(0 < price < math.inf for (price,) in baseline)
    assert_same_rows(predict_with_scaled_prices(50.0), baseline)


def test_single_old_price_of_another_fuel_is_sufficient_training_data(spark, tables):
    single_operator_df = learn_expected_pump_price(
        spark, tables(snapshot=[make_price_row()], history=[make_price_row()])
    )
    assert collect_sorted_rows(single_operator_df, "expected_price", "ratio") == [
        (None, None)
    ]
    training_row = make_price_row("2019-01-01", 50.0, idempresa=2, idproducto=6)
    predictions_df = learn_expected_pump_price(
        spark, tables(snapshot=[make_price_row()], history=[training_row])
    )
    assert predictions_df.first().ratio == pytest.approx(2, rel=0.01)


def test_province_prediction_accuracy_meets_threshold(spark, sample_dir):
    labelled_df = learn_province_from_coordinates(spark, sample_dir).dropna(
        subset="declared_id"
    )
    matches = [row.predicted_id == row.declared_id for row in labelled_df.collect()]
    assert statistics.mean(matches) >= 0.9


def test_province_prediction_excludes_labels_from_same_operator(spark, tables):
    jurisdictions = [
        make_jurisdiction_row(1, "Río Claro"),
        make_jurisdiction_row(2, "Capital"),
    ]
    operator_rows = [
        make_price_row(provincia="CAPITAL", latitud=-38.5 + step / 1000)
        for step in range(3)
    ]
    other_rows = [
        make_price_row(idempresa=2),
        make_price_row(idempresa=3),
        make_price_row(idempresa=4, provincia=None),
    ]
    columns = ("idempresa", "predicted_id", "is_suspect")

    predictions_df = learn_province_from_coordinates(
        spark, tables(snapshot=operator_rows + other_rows, jurisdictions=jurisdictions)
    )
    assert collect_sorted_rows(predictions_df, *columns) == [(1, 1, True)] * 3 + [
        (n, 1, False) for n in (2, 3, 4)
    ]
    single_operator_df = learn_province_from_coordinates(
        spark, tables(snapshot=operator_rows, jurisdictions=jurisdictions)
    )
    assert collect_sorted_rows(single_operator_df, *columns) == [(1, None, False)] * 3


def test_province_is_predicted_for_every_geolocated_station_regardless_of_distance(
    spark, awkward_dir
):
    predictions_df = learn_province_from_coordinates(spark, awkward_dir).dropna(
        subset="predicted_id"
    )
    province_check_sql = render_duckdb_sql("station_province_check")
    stations_sql = f"SELECT * EXCLUDE (located_id, status) FROM ({province_check_sql})"
    assert_matches_sql(
        predictions_df.drop("predicted_id", "is_suspect"), stations_sql, awkward_dir
    )


def test_nowcast_outperforms_last_value_baseline(spark, large_sample_dir, warehouse):
    nowcast_df = nowcast.nowcast_company_production(
        spark, large_sample_dir, warehouse.folder.root
    )
    latest_month = nowcast_df.agg(F.max("periodo")).first()[0]
    backtest_rows = nowcast_df.filter(
        (F.col("reported_m3_dia") > 0) & (F.col("periodo") < latest_month)
    ).collect()
    model_error, baseline_error = (
        statistics.median(
            abs(row[prediction_col] / row.reported_m3_dia - 1) for row in backtest_rows
        )
        for prediction_col in ("predicted_m3_dia", "last_m3_dia")
    )
    assert model_error <= 0.95 * baseline_error
    stored_metrics = tuple(warehouse.read(nowcast.BACKTEST_TABLE).first())
    assert stored_metrics == pytest.approx(
        (len(backtest_rows), model_error, baseline_error), rel=0.01
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_nowcast_covers_exactly_the_companies_with_sufficient_history(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    nowcast_df = nowcast.nowcast(read_table(spark, data_dir, COMPANY_OUTPUT))
    targets_df = nowcast_df.filter(F.col("predicted_m3_dia").between(0, 1e12)).drop(
        "predicted_m3_dia"
    )
    assert_matches_sql(targets_df, render_duckdb_sql("nowcast_targets"), data_dir)


def test_nowcast_has_no_leakage_from_target_or_future_months(spark, sample_dir):
    def collect_predictions(df):
        nowcast_df = nowcast.nowcast(df).filter(F.col("periodo") <= date(2026, 1, 1))
        return collect_sorted_rows(nowcast_df, "empresa", "periodo", "predicted_m3_dia")

    production_df = read_table(spark, sample_dir, COMPANY_OUTPUT)
    scale_factor = F.when(F.col("indice_tiempo").contains("2026"), 3.0).otherwise(1.0)
    scaled_df = production_df.withColumn(VOLUME, F.col(VOLUME) * scale_factor)
    assert_same_rows(collect_predictions(scaled_df), collect_predictions(production_df))
