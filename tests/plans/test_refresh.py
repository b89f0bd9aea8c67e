"""Tests for the weekday refresh: delivery selection and handling of missing deliveries."""

from datetime import date
from unittest.mock import patch

import pytest

from barrelmart.plans import refresh
from barrelmart.plans.key_checks import (
    RESULTS_TABLE,
    ChecksFailed,
    check_primary_key,
    require_passed,
)
from barrelmart.plans.run_log import refresh_run_log
from barrelmart.sources.csv_files import LoadFailed
from barrelmart.sources.deliveries import DeliveryLog
from barrelmart.sources.loads import stage_delivery
from barrelmart.sources.schemas import BRENT, COMPANY_OUTPUT, PROVINCE_OUTPUT, SNAPSHOT
from tests.support.builders import make_delivery, output, make_price_row, make_quote_row
from tests.support.compare import collect_sorted_rows
from tests.support.stops import stopped_before_commit


def make_daily_deliveries(day, timed_out=(), copies=1):
    """Build the four deliveries for a day in July 2026, with IDs starting at ``10 * day``."""
    production_rows = [output(month, "Sur", 1.0) for month in ("2026-04", "2026-05")]
    rows_by_table = {
        PROVINCE_OUTPUT: production_rows,
        COMPANY_OUTPUT: production_rows,
        SNAPSHOT: [make_price_row()] * copies,
        BRENT: [make_quote_row("2026-04-01", str(day))],
    }
    return [
        make_delivery(
            10 * day + i,
            table,
            f"2026-07-{day} 14:0{i}",
            rows,
            estado_http=None if table in timed_out else 200,
        )
        for i, (table, rows) in enumerate(rows_by_table.items())
    ]


@pytest.fixture
def rough_week(tables):
    """Build inputs where only July 20 and 22 have all required sources, and July 22 lacks Brent."""
    deliveries = [
        *make_daily_deliveries(20),
        *make_daily_deliveries(21, timed_out=[SNAPSHOT]),
        *make_daily_deliveries(22, timed_out=[BRENT], copies=3),
        *make_daily_deliveries(23, timed_out=[COMPANY_OUTPUT]),
    ]
    return tables(deliveries=deliveries, history=[make_price_row()])


def patch_staging_failure(table):
    def stage_or_fail(warehouse, deliveries, delivery):
        if delivery.table == table:
            raise LoadFailed(table)
        return stage_delivery(warehouse, deliveries, delivery)

    return patch.object(refresh, "stage_delivery", stage_or_fail)


def test_run_falls_back_to_earlier_brent_delivery_not_later(spark, rough_week):
    run = refresh.find_latest_successful_run(DeliveryLog(spark, rough_week))
    assert run.day == date(2026, 7, 22)
    assert [delivery.entrega_id for delivery in run.deliveries] == [220, 221, 222, 213]


def test_run_log_reports_daily_status_and_missing_sources(spark, rough_week):
    run_log_df = refresh_run_log(spark, rough_week).drop("marts_as_of", "brent_as_of")
    assert collect_sorted_rows(run_log_df) == [
        (date(2026, 7, 20), True, None, 0, 0),
        (date(2026, 7, 21), False, SNAPSHOT, 1, 1),
        (date(2026, 7, 22), True, BRENT, 0, 1),
        (date(2026, 7, 23), False, COMPANY_OUTPUT, 1, 2),
    ]


def test_refresh_recovers_after_crash_and_records_failed_checks(
    spark, rough_week, warehouse
):
    with stopped_before_commit("fct_produccion"), pytest.raises(
        Exception, match="fct_produccion"
    ):
        refresh.weekday_refresh(spark, rough_week, warehouse.folder.root)
    report_df = refresh.weekday_refresh(spark, rough_week, warehouse.folder.root)

    report_by_table = {name: tuple(fields) for name, *fields in report_df.collect()}
    run_date = date(2026, 7, 22)
    assert len(report_by_table) == 19
    assert report_by_table[SNAPSHOT] == ("raw", run_date, 3, None)
    assert report_by_table["stg_precios_historicos"] == ("staging", run_date, 1, None)
    assert report_by_table["fct_produccion"] == ("mart", run_date, 2, 0)
    assert report_by_table["fct_precios_surtidor"] == ("mart", run_date, 3, 1)
    assert collect_sorted_rows(warehouse.read("fct_comparativa_mensual")) == [
        (date(2024, 3, 1), None, None, 100.0),
        (date(2026, 4, 1), 1.0, 21.0, None),
    ]
    with pytest.raises(
        ChecksFailed, match="^fct_precios_surtidor.precio_id unique: 1$"
    ):
        require_passed(warehouse.read(RESULTS_TABLE))
    with pytest.raises(
        LoadFailed, match="2026-07-23 failed; the marts hold 2026-07-22"
    ):
        refresh.require_latest_run(report_df, DeliveryLog(spark, rough_week))


def test_refresh_falls_back_to_input_tables_without_successful_run(spark, tables):
    data_dir = tables(
        deliveries=make_daily_deliveries(20, [PROVINCE_OUTPUT]),
        snapshot=[make_price_row()] * 5,
    )
    report_by_table = {
        row.name: row for row in refresh.weekday_refresh(spark, data_dir).collect()
    }
    assert {row.run_date for row in report_by_table.values()} == {None}
    assert (report_by_table[SNAPSHOT].n_rows, report_by_table[BRENT].n_rows) == (5, 0)


def test_failed_required_load_publishes_nothing(spark, rough_week, warehouse):
    with patch_staging_failure(SNAPSHOT), pytest.raises(LoadFailed):
        refresh.weekday_refresh(spark, rough_week, warehouse.folder.root)
    assert warehouse.tables() == []


def test_failed_brent_load_does_not_block_required_sources(
    spark, rough_week, warehouse
):
    delivery_log = DeliveryLog(spark, rough_week)
    with patch_staging_failure(BRENT):
        refresh.load_run(
            warehouse, delivery_log, refresh.find_latest_successful_run(delivery_log)
        )
    assert warehouse.tables() == sorted(refresh.REQUIRED_SOURCES)


def test_primary_key_check_counts_duplicate_keys_and_null_rows(frame):
    keys_df = frame("id string", [(key,) for key in ("a", "a", "a", "b", None, None)])
    assert collect_sorted_rows(
        check_primary_key("mart", keys_df, "id"), "test_name", "failures", "passed"
    ) == [
        ("not_null", 2, False),
        ("unique", 1, False),
    ]
