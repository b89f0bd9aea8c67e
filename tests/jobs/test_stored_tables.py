"""Tests for the warehouse tables that jobs write, including crash recovery and idempotency."""

from datetime import date

import pytest

from barrelmart import settings
from barrelmart.maintenance import dimensions, keyed_history, monthly_totals
from barrelmart.quality import delivered_files, price_reports
from barrelmart.sources.schemas import BRENT, HISTORY
from barrelmart.sources.tables import read_table
from tests.support.builders import make_delivery, make_jurisdiction_row, make_price_row
from tests.support.compare import collect_sorted_rows
from tests.support.stops import SimulatedCrash, stopped_before_commit
from tests.support.writes import count_shuffled_rows, count_stored_rows


@pytest.fixture
def run(spark, warehouse):
    return lambda job, data_dir: job(spark, data_dir, warehouse.folder.root)


def test_merge_recovers_from_crash_and_is_idempotent(run, tables, warehouse):
    def make_rows(prices_by_operator):
        return [
            make_price_row(precio=price, idempresa=operator_id)
            for operator_id, price in prices_by_operator.items()
        ]

    job = keyed_history.merge_snapshot_into_history
    table_name = keyed_history.OVERLAY.name
    history = make_rows({1: 10.0, 2: 20.0, 3: 30.0})
    data_dir = tables(history=history, snapshot=make_rows({2: 20.0, 3: 29.0, 4: 40.0}))
    with stopped_before_commit(table_name, after=1), pytest.raises(SimulatedCrash):
        run(job, data_dir)
    assert (
        collect_sorted_rows(keyed_history.read_merged(warehouse), "outcome")
        == [("kept",)] * 3
    )

    assert collect_sorted_rows(
        run(job, data_dir), "precio", "history_price", "outcome"
    ) == [
        (10.0, 10.0, "kept"),
        (20.0, 20.0, "confirmed"),
        (29.0, 30.0, "updated"),
        (40.0, None, "inserted"),
    ]
    committed_version = warehouse.current(table_name)
    run(job, data_dir)
    assert warehouse.current(table_name) == committed_version

    updated_df = run(job, tables(history=history, snapshot=make_rows({4: 41.0})))
    assert collect_sorted_rows(updated_df, "precio", "outcome")[2:] == [
        (29.0, "updated"),
        (41.0, "inserted"),
    ]


def test_merge_writes_only_snapshot_rows(run, tables, warehouse):
    history = [
        make_price_row(f"{2016 + i % 10}-01-01", idempresa=i) for i in range(20_000)
    ]
    run(keyed_history.merge_snapshot_into_history, tables(history=history))
    counts_before = count_stored_rows(warehouse)
    merged_df = run(
        keyed_history.merge_snapshot_into_history, tables(snapshot=history[:60])
    )
    assert collect_sorted_rows(merged_df.groupBy("outcome").count()) == [
        ("confirmed", 60),
        ("kept", 19_940),
    ]
    assert count_stored_rows(warehouse) - counts_before == {
        keyed_history.OVERLAY.name: 60
    }


def test_merge_shuffles_history_once_when_snapshot_is_too_large_to_broadcast(
    spark, run, tables, configure
):
    configure(settings.MAX_BROADCAST_ROWS.key, 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    history = [
        make_price_row(f"{2016 + i % 10}-01-01", idempresa=i) for i in range(10_000)
    ]
    data_dir = tables(history=history, snapshot=history[:100])
    rows = []

    def run_merge():
        rows.extend(
            collect_sorted_rows(
                run(keyed_history.merge_snapshot_into_history, data_dir), "outcome"
            )
        )

    assert count_shuffled_rows(spark, run_merge) < 1.1 * len(history)
    assert rows == [("confirmed",)] * 100 + [("kept",)] * 9_900


def test_history_is_deduplicated_across_write_tasks(run, tables, monkeypatch):
    monkeypatch.setattr(keyed_history, "REPORTS_PER_TASK", 20)
    history = [
        make_price_row(f"{2016 + i % 3}-01-01", price, idempresa=i)
        for price in (1.0, 3.0, 2.0)
        for i in range(40)
    ]
    merged_df = run(keyed_history.merge_snapshot_into_history, tables(history=history))
    assert collect_sorted_rows(merged_df, "idempresa", "precio") == [
        (i, 3.0) for i in range(40)
    ]


def test_late_arriving_reports_for_processed_year_are_counted(run, tables, warehouse):
    job = monthly_totals.incremental_monthly_prices
    january_row = make_price_row("2026-01-05", 10.0)
    run(job, tables(history=[january_row, make_price_row("2020-01-01")]))
    new_rows = [
        make_price_row("2026-02-05", 20.0),
        make_price_row("2025-12-30", 5.0, anio=2026),
    ]
    updated_dir = tables(history=[january_row, *new_rows])
    assert collect_sorted_rows(
        run(job, updated_dir), "periodo", "n_prices", "mean_price"
    ) == [
        (date(2025, 12, 1), 1, 5.0),
        (date(2026, 1, 1), 1, 10.0),
        (date(2026, 2, 1), 1, 20.0),
    ]
    committed_version = warehouse.current(monthly_totals.TABLE)
    run(job, updated_dir)
    assert warehouse.current(monthly_totals.TABLE) == committed_version


def test_monthly_totals_resume_without_skipping_or_double_counting(
    run, tables, warehouse
):
    late_row = make_price_row("2020-12-30", 30.0, anio=2021)
    data_dir = tables(
        history=[
            make_price_row("2020-12-01", 10.0),
            late_row,
            make_price_row("2022-01-01", 5.0),
        ]
    )
    with stopped_before_commit(monthly_totals.TABLE, after=2), pytest.raises(
        SimulatedCrash
    ):
        run(monthly_totals.incremental_monthly_prices, data_dir)
    assert monthly_totals.applied_batches(warehouse) == [2020]
    for _ in range(2):
        assert collect_sorted_rows(
            run(monthly_totals.incremental_monthly_prices, data_dir)
        ) == [
            (2, date(2020, 12, 1), 2, 20.0, 10.0, 30.0, 2, 2021),
            (2, date(2022, 1, 1), 1, 5.0, 5.0, 5.0, 1, 2022),
        ]


def test_apply_batch_is_idempotent(spark, tables, warehouse):
    totals_df = monthly_totals.batch_totals(
        read_table(spark, tables(history=[make_price_row()]), HISTORY)
    )
    for _ in range(2):
        monthly_totals.apply_batch(warehouse, totals_df, 2024)
    assert collect_sorted_rows(warehouse.read(monthly_totals.TABLE), "n_prices") == [
        (1,)
    ]


def test_year_quarantine_stores_full_rows_and_is_idempotent(
    spark, run, tables, warehouse
):
    data_dir = tables(
        history=[make_price_row(), make_price_row(anio=6202), make_price_row(anio=6202)]
    )
    for _ in range(2):
        run(price_reports.history_year_quarantine, data_dir)
    rejected_df = read_table(spark, data_dir, HISTORY).filter("anio = 6202")
    assert collect_sorted_rows(
        warehouse.read(price_reports.MISTYPED_YEARS_TABLE)
    ) == collect_sorted_rows(rejected_df)


def test_audit_quarantines_each_bad_line_with_its_reason(run, tables, warehouse):
    # The malformed lines are synthetic test data.
    lines = ["2026-07-01,1", "2026-02-30,1", "2026-02-30,1", "2026-07-02"]
    data_dir = tables(deliveries=[make_delivery(7, BRENT, "2026-07-20", lines)])
    run(delivered_files.audit_deliveries, data_dir)
    assert collect_sorted_rows(warehouse.read(delivered_files.BAD_LINES_TABLE)) == [
        (7, 2, "2026-02-30,1", "observation_date is not a valid date"),
        (7, 3, "2026-02-30,1", "observation_date is not a valid date"),
        (7, 4, "2026-07-02", "wrong number of fields"),
    ]


def test_each_dimension_is_written_to_its_own_table(run, tables, warehouse):
    history = [make_price_row(producto="Nafta súper")] * 2
    run(
        dimensions.conformed_dimensions,
        tables(snapshot=[make_price_row()], history=history),
    )
    assert {
        name: collect_sorted_rows(warehouse.read(name)) for name in warehouse.tables()
    } == {
        "dim_bandera": [(1, "FARO", 1, 1)],
        "dim_tipo_combustible": [(2, "Nafta súper", 2, 3)],
        "dim_tipo_horario": [(1, "Diurno", 1, 3)],
    }


def test_unmatched_province_spellings_are_listed(run, tables, warehouse):
    snapshot = [
        make_price_row(provincia=name) for name in (" río claro", "R.C.", "R.C.", None)
    ]
    data_dir = tables(
        snapshot=snapshot, jurisdictions=[make_jurisdiction_row(1, "Río Claro")]
    )
    run(dimensions.normalise_provinces, data_dir)
    assert collect_sorted_rows(
        warehouse.read(dimensions.UNMATCHED_PROVINCES_TABLE)
    ) == [(None, 1), ("R.C.", 2)]
