"""Tests for publishing marts to the catalog and exporting them to CSV."""

from datetime import date
from pathlib import Path

import pytest

from barrelmart import settings
from barrelmart.cli import main
from barrelmart.plans.exports import export_monthly_marts
from barrelmart.plans.publication import publish_marts
from barrelmart.sources.schemas import COMPANY_OUTPUT, PROVINCE_OUTPUT, SNAPSHOT
from tests.support.builders import make_delivery, output, make_quote_row
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def database(spark, configure, tmp_path):
    configure(settings.DATABASE.key, "oil")
    spark.sql(f"CREATE DATABASE oil LOCATION '{tmp_path / 'catalog'}'")
    yield
    spark.sql("DROP DATABASE oil CASCADE")


def test_second_edition_replaces_first_under_same_table_name(
    spark, tables, warehouse, database
):
    new_rows = [output("2020-01", "A", 5.0), output("2020-02", "A", 7.0)]
    rows_by_table = {PROVINCE_OUTPUT: new_rows, COMPANY_OUTPUT: [], SNAPSHOT: []}
    deliveries = [
        make_delivery(i, table, "2026-07-20", rows_by_table[table])
        for i, table in enumerate(rows_by_table)
    ]
    data_dir = tables(provinces=[output("2020-01", "A", 1.0)], deliveries=deliveries)
    for _ in range(2):
        report_df = publish_marts(spark, data_dir, warehouse.folder.root)
        assert collect_sorted_rows(
            report_df.filter("n_rows > 0").drop("column_names")
        ) == [
            (1, "fct_produccion", 1, 1.0, date(2020, 1, 1)),
            (2, "fct_comparativa_mensual", 1, 5.0, date(2020, 1, 1)),
            (2, "fct_posicion_historica", 1, 5.0, None),
            (2, "fct_produccion", 2, 12.0, date(2020, 2, 1)),
        ]
    empty_mart_row = (
        2,
        "fct_brent_actual",
        "fecha,precio_usd_barril,es_ultimo_dato",
        0,
        None,
        None,
    )
    assert len(
        collect_sorted_rows(report_df)
    ) == 20 and empty_mart_row in collect_sorted_rows(report_df)
    assert main(["publish", "--warehouse", warehouse.folder.root]) == 0
    assert collect_sorted_rows(
        spark.table("oil.fct_produccion"), "produccion_promedio_dia_m3"
    ) == [(5,), (7,)]
    # Each run deletes its first edition, so only the earlier run's final edition is left unused.
    assert len(warehouse.unused_folders("fct_produccion")) == 1


def test_exports_are_complete_sorted_and_overwritten(spark, tables, warehouse, capsys):
    root = warehouse.folder.root
    export_monthly_marts(spark, tables(brent=[make_quote_row("1999-01-01", "1")]), root)
    years = range(2025, 1999, -1)
    brent_rows = [
        make_quote_row(f"{year}-03-09", "0.30000000000000004") for year in years
    ]
    exported_df = export_monthly_marts(spark, tables(brent=brent_rows), root)
    expected = [(year - 1999, date(year, 3, 1)) for year in sorted(years)]
    assert collect_sorted_rows(exported_df, "row_no", "periodo") == expected

    lines_by_mart = {
        path.stem: path.read_text().splitlines()
        for path in Path(root).glob("exports/[!.]*")
    }
    assert sorted(map(len, lines_by_mart.values())) == [1, 1, 27]
    assert lines_by_mart["fct_comparativa_mensual"][:2] == [
        "periodo,produccion_nacional_m3_dia,precio_promedio_usd_barril,precio_promedio_ars_litro",
        "2000-03-01,,0.30000000000000004,",
    ]
    main(["months", "fct_comparativa_mensual", "--warehouse", root])
    printed_years = [
        line[1:5]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|2")
    ]
    assert printed_years == sorted(map(str, years))
