"""Tests for streaming ingestion of pump-price snapshots. The malformed lines are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from barrelmart import settings
from barrelmart.functions.csv_grammar import BROKEN_QUOTING, WRONG_FIELD_COUNT
from barrelmart.sources.deliveries import BAD_HEADER
from barrelmart.sources.schemas import BULK_LINES, DELIVERIES, SNAPSHOT
from barrelmart.streaming import snapshot_ingest
from tests.support.builders import (
    to_csv_line,
    make_delivery,
    get_csv_header,
    make_price_row,
)
from tests.support.compare import collect_sorted_rows
from tests.support.stops import stopped_before_commit


def make_snapshot_delivery(day, lines, **overrides):
    return make_delivery(day, SNAPSHOT, f"2026-07-{day}", lines, **overrides)


@pytest.fixture
def ingest(spark, tables, warehouse):
    def run(*deliveries):
        data_dir = tables(deliveries=deliveries)
        return snapshot_ingest.stream_snapshot_ingest(
            spark, data_dir, warehouse.folder.root
        )

    return run


def test_malformed_lines_and_invalid_headers_are_quarantined(ingest, warehouse):
    facts_df = ingest(
        make_snapshot_delivery(20, ['"left open', make_price_row(), "too,few"]),
        make_snapshot_delivery(
            21,
            [get_csv_header(SNAPSHOT), make_price_row(idempresa=2)],
            encabezado="<html>",
        ),
    )
    assert collect_sorted_rows(facts_df, "idempresa") == [(1,)]
    quarantine_df = warehouse.read(snapshot_ingest.BAD_LINES_TABLE)
    assert collect_sorted_rows(quarantine_df, "entrega_id", "texto", "reason") == [
        (20, '"left open', BROKEN_QUOTING),
        (20, "too,few", WRONG_FIELD_COUNT),
        (21, "<html>", BAD_HEADER),
    ]


def test_records_with_special_characters_are_not_dropped(ingest):
    addresses = ["two\nlines", "a\r\nb", "\uffff", "\0"]
    rows = [
        make_price_row(idempresa=i, direccion=address)
        for i, address in enumerate(addresses)
    ]
    assert ingest(make_snapshot_delivery(20, rows)).count() == len(addresses)


def test_late_delivery_does_not_overwrite_newer_data(ingest, warehouse):
    newer = make_snapshot_delivery(22, [make_price_row(precio=None)])
    older = make_snapshot_delivery(
        20, [make_price_row(precio=7.0), make_price_row(precio=8.0), "bad"]
    )
    ingest(newer)
    with stopped_before_commit(snapshot_ingest.TABLE), pytest.raises(
        StreamingQueryException
    ):
        ingest(newer, older)
    assert collect_sorted_rows(
        ingest(newer, older), "precio", "first_seen", "last_seen", "n_deliveries"
    ) == [(None, datetime(2026, 7, 20), datetime(2026, 7, 22), 2)]
    assert warehouse.read(snapshot_ingest.BAD_LINES_TABLE).count() == 1


def test_running_stream_ingests_newly_logged_deliveries(
    spark, tables, warehouse, configure, tmp_path
):
    def log_delivery(day):
        staging_dir = Path(
            tables(
                deliveries=[
                    make_snapshot_delivery(day, [make_price_row(idempresa=day)])
                ]
            )
        )
        for name in (f"{BULK_LINES}.parquet", f"{DELIVERIES}.parquet"):
            (tmp_path / name).mkdir(exist_ok=True)
            (staging_dir / name).rename(tmp_path / name / f"{day}.parquet")

    def wait_for_batches(n_batches):
        deadline = time.monotonic() + 120
        table = snapshot_ingest.TABLE
        while not (
            warehouse.has(table) and len(warehouse.current(table).folders) == n_batches
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    configure(settings.STREAM_INTERVAL.key, "1 second")
    log_delivery(20)
    with ThreadPoolExecutor() as pool:
        job = snapshot_ingest.stream_snapshot_ingest
        future = pool.submit(job, spark, str(tmp_path), warehouse.folder.root)
        try:
            wait_for_batches(1)
            log_delivery(21)
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result(), "idempresa") == [(20,), (21,)]


def test_delivery_split_across_tasks_and_batches_is_counted_once(
    spark, tables, warehouse, configure
):
    configure(settings.FILES_PER_BATCH.key, 1)
    configure("spark.sql.files.maxPartitionBytes", 2000)
    lines = [to_csv_line(SNAPSHOT, make_price_row(idempresa=i)) for i in range(60)]
    for part_file in ("20.csv/part-0", "20.csv/part-1"):
        snapshot_ingest.inbox(warehouse).create_text(
            part_file, "\n".join([get_csv_header(SNAPSHOT), *lines])
        )
    facts_df = snapshot_ingest.ingest_landed_files(
        warehouse, tables(deliveries=[make_snapshot_delivery(20, [])])
    )
    assert collect_sorted_rows(facts_df, "idempresa", "n_deliveries") == [
        (i, 1) for i in range(60)
    ]
