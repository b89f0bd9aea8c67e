"""Tests for shuffle volume and report deduplication in the daily price stream."""

from datetime import date
from itertools import count

import pytest

from barrelmart.sources.schemas import HISTORY, JURISDICTIONS
from barrelmart.streaming.daily_prices import stream_daily_province_prices
from tests.support.builders import make_jurisdiction_row, make_price_row, write_parquet
from tests.support.writes import count_shuffled_rows


@pytest.fixture
def send(spark, tmp_path, warehouse):
    """Provide a function that streams one batch of reports and returns the daily aggregates."""
    source_dir, batch_ids = tmp_path / "feed", count()
    write_parquet(
        source_dir / f"{JURISDICTIONS}.parquet",
        JURISDICTIONS,
        [make_jurisdiction_row(1, "Río Claro")],
    )

    def send_batch(reports):
        write_parquet(
            source_dir / f"{HISTORY}.parquet" / f"{next(batch_ids)}.parquet",
            HISTORY,
            reports,
        )
        return stream_daily_province_prices(
            spark, str(source_dir), warehouse.folder.root
        )

    return send_batch


def test_subsequent_batch_is_deduplicated_only_once(spark, send, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    reports = [
        make_price_row(f"2024-0{1 + n % 3}-01", idempresa=n) for n in range(3000)
    ]
    first_batch = reports[:1000]
    second_batch = reports[1000:]
    send(first_batch)
    assert (
        0
        < count_shuffled_rows(spark, lambda: send(second_batch))
        < len(first_batch) + 3.1 * len(second_batch)
    )


def test_deduplicates_reports_with_nulls_nan_and_signed_zero(send):
    reports = [
        *(
            make_price_row(latitud=latitude)
            for latitude in (None, 0.0, -0.0, float("nan"))
        ),
        make_price_row(latitud=None, longitud=None, provincia=" río  claro"),
        make_price_row(latitud=None, longitud=None),
        make_price_row(provincia=None),
        make_price_row(provincia="unknown"),
        make_price_row(precio=None),
        make_price_row(fecha_vigencia=None),
    ]
    expected = {(date(2024, 3, 5), 1, 4), (date(2024, 3, 5), None, 1)}
    for batch in (2 * reports, reports, [make_price_row(precio=0.0)], []):
        daily_counts = (
            send(batch).select("fecha", "jurisdiccion_id", "n_reports").collect()
        )
        assert len(daily_counts) == 2 and set(map(tuple, daily_counts)) == expected
