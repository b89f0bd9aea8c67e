"""Tests for station report streams: out-of-order data, arbitrary batching and crash recovery."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barrelmart import settings
from barrelmart.crosscheck import render_duckdb_sql
from barrelmart.sources.loads import backfill_history
from barrelmart.sources.schemas import HISTORY, JURISDICTIONS
from barrelmart.sources.warehouse import NoSuchTable, Warehouse
from barrelmart.streaming import daily_prices, jump_alerts, petrol_months, price_board
from barrelmart.streaming.runner import REPORT_INBOX, HistoryReplaced
from tests.support import awkward
from tests.support.builders import (
    to_csv_line,
    get_csv_header,
    make_price_row,
    write_parquet,
)
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.stops import stopped_before_commit
from tests.support.writes import count_stored_rows

STREAMS = {
    price_board.stream_current_prices: price_board.TABLE,
    petrol_months.stream_nafta_monthly: petrol_months.TABLE,
    daily_prices.stream_daily_province_prices: daily_prices.TABLE,
    jump_alerts.stream_price_jump_alerts: jump_alerts.TABLE,
}


class HistoryFileFeed:
    """A source directory that receives price history one file at a time."""

    def __init__(self, folder):
        self.folder = folder
        self.n_files = 0
        write_parquet(
            folder / f"{JURISDICTIONS}.parquet", JURISDICTIONS, awkward.JURISDICTIONS
        )

    def send(self, rows):
        self.n_files += 1
        path = self.folder / f"{HISTORY}.parquet" / f"{self.n_files}.parquet"
        staging_path = path.with_name(f".{path.name}")
        write_parquet(staging_path, HISTORY, rows)
        return staging_path.rename(path)


@pytest.fixture
def feed(tmp_path):
    return HistoryFileFeed(tmp_path / "feed")


@pytest.fixture
def catch_up(spark, feed, warehouse, configure):
    configure(settings.FILES_PER_BATCH.key, 1)
    return lambda job: job(spark, str(feed.folder), warehouse.folder.root)


@pytest.mark.parametrize("job", STREAMS)
def test_out_of_order_batches_with_restart_match_batch_sql(
    job, feed, catch_up, awkward_dir
):
    history = pq.read_table(Path(awkward_dir) / f"{HISTORY}.parquet").to_pylist()
    feed.send(history[0::3])
    catch_up(job)
    feed.send(history[1::3])
    feed.send(history[2::3])
    with stopped_before_commit(STREAMS[job]), pytest.raises(StreamingQueryException):
        catch_up(job)
    assert_matches_sql(catch_up(job), render_duckdb_sql(job.__name__), awkward_dir)


@pytest.mark.parametrize("job", STREAMS)
def test_run_without_new_files_writes_nothing(job, feed, catch_up, warehouse):
    feed.send([make_price_row()])
    catch_up(job)
    version_before = warehouse.current(STREAMS[job])
    catch_up(job)
    assert warehouse.current(STREAMS[job]) == version_before


def test_alerts_span_batches_and_late_reports_correct_them(feed, catch_up):
    def send_and_collect_alerts(*reports):
        feed.send(
            [make_price_row(datetime(2024, 1, day), price) for day, price in reports]
        )
        alerts = collect_sorted_rows(
            catch_up(jump_alerts.stream_price_jump_alerts), "fecha_vigencia", "ratio"
        )
        return {timestamp.day: ratio for timestamp, ratio in alerts}

    assert send_and_collect_alerts((1, 100.0), (3, 400.0)) == {3: 4.0}
    assert send_and_collect_alerts((5, 100.0)) == {3: 4.0, 5: 0.25}
    assert send_and_collect_alerts((2, 200.0)) == {5: 0.25}
    assert send_and_collect_alerts((5, 300.0)) == {}


@pytest.mark.parametrize("job", STREAMS)
def test_stream_reads_backfill_then_inbox(spark, job, feed, tables, tmp_path):
    data_dir = str(feed.folder)
    csv_path = tmp_path / "dump.csv"
    reports = [make_price_row("2023-05-01", 10.0)]
    csv_path.write_text(
        f"{get_csv_header(HISTORY)}\n{to_csv_line(HISTORY, reports[0])}\n"
    )
    backfill_history(Warehouse(spark, data_dir), str(csv_path))
    job(spark, data_dir, data_dir)
    write_parquet(
        feed.folder / REPORT_INBOX / "new.parquet", HISTORY, [make_price_row()]
    )
    combined_dir = tables(
        history=[*reports, make_price_row()], jurisdictions=awkward.JURISDICTIONS
    )
    assert_matches_sql(
        job(spark, data_dir, data_dir), render_duckdb_sql(job.__name__), combined_dir
    )

    backfill_history(Warehouse(spark, data_dir), str(csv_path))
    with pytest.raises(HistoryReplaced):
        job(spark, data_dir, data_dir)


def make_bulk_reports():
    return [
        make_price_row(f"{year}-06-01", idempresa=i)
        for year in range(2016, 2026)
        for i in range(1000)
    ]


@pytest.mark.parametrize("job", STREAMS)
def test_small_batch_writes_few_rows_into_large_tables(job, feed, catch_up, warehouse):
    feed.send(make_bulk_reports())
    catch_up(job)
    counts_before = count_stored_rows(warehouse)
    feed.send([make_price_row("2026-06-01", 900.0, idempresa=i) for i in range(60)])
    catch_up(job)
    assert 0 < max((count_stored_rows(warehouse) - counts_before).values()) <= 60


@pytest.mark.parametrize(
    "job, memory, n_written",
    [
        (jump_alerts.stream_price_jump_alerts, jump_alerts.ARCHIVE_TABLE, 2),
        (daily_prices.stream_daily_province_prices, daily_prices.SEEN_TABLE, 1),
    ],
)
def test_late_report_prunes_state_partitions_and_writes_few_rows(
    job, memory, n_written, feed, catch_up, warehouse, monkeypatch
):
    feed.send(make_bulk_reports())
    catch_up(job)
    counts_before = count_stored_rows(warehouse)
    scanned_files = set()
    original_read = Warehouse.read

    def spy_read(self, table, partitions=None):
        df = original_read(self, table, partitions)
        scanned_files.update(df.inputFiles() if table == memory else [])
        return df

    monkeypatch.setattr(Warehouse, "read", spy_read)
    feed.send([make_price_row("2024-06-01", 900.0)])
    catch_up(job)
    assert 0 < len(scanned_files) <= len(warehouse.current(memory).folders) / 5
    assert (count_stored_rows(warehouse) - counts_before)[STREAMS[job]] == n_written


def test_new_file_with_old_modification_time_is_processed(feed, catch_up):
    feed.send([make_price_row()])
    catch_up(price_board.stream_current_prices)
    old_timestamp = datetime(2016, 1, 1).timestamp()
    os.utime(feed.send([make_price_row(idempresa=2)]), (old_timestamp, old_timestamp))
    assert catch_up(price_board.stream_current_prices).count() == 2


def test_stream_keeps_running_with_trigger_interval(spark, feed, catch_up, configure):
    configure(settings.STREAM_INTERVAL.key, "1 second")
    feed.send([make_price_row()])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(catch_up, petrol_months.stream_nafta_monthly)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            feed.send([make_price_row()])
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "n_prices") == [(2,)]


def test_missing_source_raises_no_such_table(catch_up):
    with pytest.raises(NoSuchTable, match=HISTORY):
        catch_up(price_board.stream_current_prices)
