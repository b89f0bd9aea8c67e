"""Tests for staging view and mart logic, using small hand-verifiable datasets."""

from datetime import date

import pytest

from barrelmart import settings
from barrelmart.models import jobs
from barrelmart.models.graph import MODELS, TIERS, BuildFailed, build_models
from barrelmart.sources.schemas import SCHEMAS
from tests.support.builders import month_range, output, make_price_row, make_quote_row
from tests.support.compare import collect_sorted_rows

FLAGS = ("es_ultimo_periodo_confiable", "es_periodo_confiable")


def test_share_and_rank_exclude_national_total_row(spark, tables):
    volumes = {"Sur": 25.0, "Este": 25.0, "Norte": 50.0, "Ala": None, None: 7.0}
    rows = [output("2020-1", name, volume) for name, volume in volumes.items()]
    data_dir = tables(provinces=[*rows, output("2020-01", "Estado Nacional", 100.0)])
    fact_df = jobs.fct_produccion(spark, data_dir)
    assert collect_sorted_rows(
        fact_df, "ranking_periodo", "provincia", "participacion_pct"
    ) == [
        (1, "Norte", 0.5),
        (2, "Este", 0.25),
        (3, "Sur", 0.25),
        (4, "Ala", None),
    ]
    assert set(collect_sorted_rows(fact_df, *FLAGS)) == {(None, None)}


def test_latest_month_in_table_is_flagged_unreliable(spark, tables):
    rows = [
        output("2020-01", "A", 1.0),
        output("2020-9", "A", 1.0),
        output("2020-12", "B", None),
    ]
    fact_df = jobs.fct_produccion_empresa(spark, tables(companies=rows))
    assert collect_sorted_rows(fact_df, "periodo", *FLAGS) == [
        (date(2020, 1, 1), False, True),
        (date(2020, 9, 1), True, True),
        (date(2020, 12, 1), False, False),
    ]


def test_price_key_distinguishes_stations_at_same_address(spark, tables):
    rows = [
        make_price_row(),
        make_price_row(precio=9.0),
        make_price_row(latitud=-38.6),
        make_price_row(longitud=None),
    ]
    fact_df = jobs.fct_precios_surtidor(spark, tables(snapshot=rows))
    assert collect_sorted_rows(fact_df.groupBy("precio_id").count(), "count") == [
        (1,),
        (2,),
    ]


def test_history_year_range_is_configurable(spark, tables, configure):
    data_dir = tables(
        history=[make_price_row(anio=year) for year in (2015, 2016, 2026, 2027)]
    )
    jobs.stg_precios_historicos(spark, data_dir)
    assert collect_sorted_rows(
        spark.sql("SELECT anio FROM stg_precios_historicos")
    ) == [(2016,), (2026,)]
    configure(settings.LAST_YEAR.key, 2027)
    assert jobs.stg_precios_historicos(spark, data_dir).count() == 3


def test_latest_brent_price_skips_day_without_quote(spark, tables):
    data_dir = tables(
        brent=[
            make_quote_row("2020-01-01", " 71.30 "),
            make_quote_row("2020-01-02", "."),
        ]
    )
    assert collect_sorted_rows(jobs.fct_brent_actual(spark, data_dir)) == [
        (date(2020, 1, 1), 71.3, True)
    ]


def test_yearly_change_lags_twelve_rows_across_gap(spark, tables):
    quotes = [
        make_quote_row(f"{month}-05", str(10 + i))
        for i, month in enumerate(month_range(2020, 14))
    ]
    del quotes[5]
    monthly_df = jobs.fct_brent_mensual(spark, tables(brent=quotes)).dropna()
    assert collect_sorted_rows(monthly_df.drop("brent_mensual_id")) == [
        (date(2021, 2, 1), 23.0, 1.3, True)
    ]


def test_historical_position_includes_current_month_for_brent_only(spark, tables):
    months = month_range(2020, 3)
    data_dir = tables(
        provinces=[
            output(month, "Sur", volume)
            for month, volume in zip(months, (5.0, 5.0, 1.0))
        ],
        brent=[
            make_quote_row(f"{month}-05", price)
            for month, price in zip(months, ("10", "40", "30"))
        ],
    )
    assert collect_sorted_rows(jobs.fct_posicion_historica(spark, data_dir)) == [
        ("brent", 30.0, 10.0, 40.0, 66.67),
        ("produccion_nacional", 5.0, 5.0, 5.0, None),
    ]


def test_index_is_empty_when_series_do_not_overlap(spark, tables):
    data_dir = tables(
        history=[make_price_row("2024-01-01")],
        brent=[make_quote_row("2020-01-01", "1")],
    )
    assert jobs.fct_indices_nafta_brent(spark, data_dir).collect() == []


@pytest.mark.parametrize(
    "model, rows, complaint",
    [
        (
            "fct_produccion",
            {"provinces": [output("2020-01", "Sur", 0.0)]},
            "output is zero",
        ),
        ("fct_produccion_empresa", {"companies": [output("enero", "A", 1.0)]}, "enero"),
        ("fct_nafta_mensual", {"history": [make_price_row(mes=13)]}, "not a month"),
        (
            "fct_comparativa_mensual",
            {"history": [make_price_row(mes=0)]},
            "not a month",
        ),
        (
            "fct_indices_nafta_brent",
            {
                "history": [make_price_row("2020-01-01")],
                "brent": [make_quote_row("2020-01-01", "0")],
            },
            "base of .* is zero",
        ),
    ],
)
def test_invalid_data_fails_model_build(spark, tables, model, rows, complaint):
    with pytest.raises(BuildFailed, match=complaint):
        jobs.build_model(spark, tables(**rows), model)


def test_failed_model_keeps_previous_version_and_skips_only_downstream_models(
    spark, tables, warehouse
):
    def build(**rows):
        targets = ["fct_nafta_mensual", "fct_brent_mensual", "fct_indices_nafta_brent"]
        build_models(warehouse, tables(**rows), targets)

    build(
        history=[make_price_row("2020-01-01")],
        brent=[make_quote_row("2020-01-01", "1")],
    )
    old_versions = {name: warehouse.current(name) for name in warehouse.tables()}
    with pytest.raises(BuildFailed) as exc_info:
        build(
            history=[make_price_row(mes=13)], brent=[make_quote_row("2020-01-01", "2")]
        )
    assert list(exc_info.value.errors) == ["fct_nafta_mensual"]
    assert exc_info.value.skipped == ["fct_indices_nafta_brent"]
    replaced = [
        name
        for name, version in old_versions.items()
        if warehouse.current(name) != version
    ]
    assert replaced == ["fct_brent_mensual"]


def test_every_model_reads_only_raw_tables_and_earlier_tiers():
    available = set(SCHEMAS)
    for tier in TIERS:
        assert all(set(model.inputs) <= available for model in tier)
        available |= {model.name for model in tier}
    assert len(MODELS) == 15
