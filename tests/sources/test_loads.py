"""Tests for loading deliveries and CSV files. The corrupt files are synthetic."""

import math
from collections import Counter
from datetime import date
from itertools import product

import pytest

from barrelmart import settings
from barrelmart.maintenance.change_feeds import (
    production_revisions,
    snapshot_change_feed,
)
from barrelmart.sources import csv_files
from barrelmart.sources.csv_files import LoadFailed, read_csv_strictly
from barrelmart.sources.loads import backfill_history, load_brent_daily, load_csv
from barrelmart.sources.schemas import BRENT, COMPANY_OUTPUT, HISTORY, SCHEMAS, SNAPSHOT
from barrelmart.sources.tables import read_table
from barrelmart.sources.warehouse import Warehouse
from tests.support.builders import (
    to_csv_line,
    make_delivery,
    get_csv_header,
    output,
    make_price_row,
    make_quote_row,
)
from tests.support.compare import collect_sorted_rows
from tests.support.stops import SimulatedCrash, stopped_before_commit
from tests.support.writes import get_stage_ids

BRENT_HEADER = get_csv_header(BRENT)


def make_brent_delivery(delivery_id, day, quote, **overrides):
    return make_delivery(
        delivery_id, BRENT, f"2026-07-{day} 10:00", [f"2026-07-01,{quote}"], **overrides
    )


def collect_quotes(df):
    return [quote for (quote,) in collect_sorted_rows(df, "dcoilbrenteu")]


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(text, filename="extract.csv"):
        (tmp_path / filename).write_bytes(text.encode())
        return str(tmp_path / filename)

    return write_csv


def test_loads_latest_valid_delivery_and_logs_rejections(
    spark, tables, warehouse, caplog
):
    caplog.set_level("INFO", "barrelmart")
    deliveries = [
        make_brent_delivery(9, 20, "older"),
        make_brent_delivery(1, 21, "tied"),
        make_brent_delivery(2, 21, "winner"),
        make_brent_delivery(3, 22, "one,field too many"),
        make_brent_delivery(4, 23, "page", encabezado="<html>"),
        make_brent_delivery(5, 24, "timeout", estado_http=None),
    ]
    loaded_df = load_brent_daily(
        spark, tables(deliveries=deliveries), warehouse.folder.root
    )
    assert collect_quotes(loaded_df) == ["winner"]
    for message in ("not_downloaded", "bad_header", "1 bad lines", "loaded 1 rows"):
        assert message in caplog.text


def test_table_is_unchanged_without_valid_delivery(spark, tables, warehouse):
    failed_data_dir = tables(
        brent=[make_quote_row("2026-06-01", "given")],
        deliveries=[make_brent_delivery(2, 21, "x", estado_http=503)],
    )
    assert collect_quotes(
        load_brent_daily(spark, failed_data_dir, warehouse.folder.root)
    ) == ["given"]
    load_brent_daily(
        spark,
        tables(deliveries=[make_brent_delivery(1, 20, "loaded")]),
        warehouse.folder.root,
    )
    assert collect_quotes(
        load_brent_daily(spark, failed_data_dir, warehouse.folder.root)
    ) == ["loaded"]


def test_interrupted_load_preserves_table_and_retry_is_idempotent(
    spark, tables, warehouse
):
    root = warehouse.folder.root
    load_brent_daily(
        spark, tables(deliveries=[make_brent_delivery(1, 20, "old")]), root
    )
    new_data_dir = tables(deliveries=[make_brent_delivery(2, 21, "new")])
    with stopped_before_commit(BRENT), pytest.raises(SimulatedCrash):
        load_brent_daily(spark, new_data_dir, root)
    assert collect_quotes(warehouse.read(BRENT)) == ["old"]
    assert collect_quotes(load_brent_daily(spark, new_data_dir, root)) == ["new"]

    loaded_version = warehouse.current(BRENT)
    load_brent_daily(spark, new_data_dir, root)
    assert warehouse.current(BRENT) == loaded_version


def test_header_only_delivery_empties_table(spark, tables):
    empty_delivery = make_delivery(1, BRENT, "2026-07-20 10:00", [""])
    data_dir = tables(
        brent=[make_quote_row("2026-06-01", "1")], deliveries=[empty_delivery]
    )
    assert load_brent_daily(spark, data_dir).collect() == []


@pytest.mark.parametrize("alphabet", ['a", \\', 'a",\n\r'])
def test_short_strings_with_special_characters_round_trip(spark, tables, alphabet):
    values = [
        "".join(chars) for n in range(1, 5) for chars in product(alphabet, repeat=n)
    ]
    delivery = make_delivery(
        1,
        BRENT,
        "2026-07-20",
        [make_quote_row("2026-07-01", value) for value in values],
    )
    assert collect_quotes(
        load_brent_daily(spark, tables(deliveries=[delivery]))
    ) == sorted(values)


def test_large_file_is_split_across_tasks_without_losing_rows(
    warehouse, csv_file, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    lines = [f'2026-07-01,"{i},"' for i in range(500)]
    assert (
        load_csv(warehouse, BRENT, csv_file("\r\n".join([BRENT_HEADER, *lines]))) == 500
    )
    assert len(warehouse.read(BRENT).inputFiles()) > 1
    assert collect_quotes(warehouse.read(BRENT)) == sorted(f"{i}," for i in range(500))


@pytest.mark.parametrize("ending, many", [("\n", 1), ("\r\n", 1000)])
def test_multiline_records_are_reassembled_across_splits(
    warehouse, csv_file, configure, ending, many
):
    configure(settings.SMALL_GROUP_ROWS.key, many)
    configure("spark.sql.files.maxPartitionBytes", 500)
    samples = [
        "plain",
        "two\nlines",
        "\n\n2026-07-02,like a record\n",
        'a\r\n"b"\r\nc',
        "x\n" * 400,
    ]
    values = [f"{i} {samples[i % len(samples)]}" for i in range(40)]
    lines = [
        BRENT_HEADER,
        *(to_csv_line(BRENT, make_quote_row("2026-07-01", value)) for value in values),
        "",
        "",
    ]
    assert load_csv(warehouse, BRENT, csv_file(ending.join(lines))) == len(values)
    assert collect_quotes(warehouse.read(BRENT)) == sorted(values)


def test_files_without_multiline_records_skip_ordered_scan(
    warehouse, csv_file, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 1500)
    monkeypatch.delattr(csv_files, "scan_in_order")
    for name in "ab":
        lines = [BRENT_HEADER, *(f'2026-07-01,"{name},{i}"' for i in range(200))]
        csv_file("\n".join(lines), f"{name}.csv")
    assert load_csv(warehouse, BRENT, str(tmp_path / "*.csv")) == 400
    assert collect_quotes(warehouse.read(BRENT)) == sorted(
        f"{stem},{n}" for stem, n in product("ab", range(200))
    )


def test_quote_characters_are_counted_once_without_multiline_records(
    spark, csv_file, capsys
):
    path = csv_file(f'{BRENT_HEADER}\n2026-07-01,"1,5"\n')
    read_csv_strictly(spark, path, SCHEMAS[BRENT]).explain()
    assert "octet_length" not in capsys.readouterr().out


def test_first_pass_is_aggregated_without_rereading(spark, csv_file, configure):
    configure("spark.sql.adaptive.enabled", False)
    path = csv_file(f"{BRENT_HEADER}\n2026-07-01,1\n")
    assert (
        len(
            get_stage_ids(spark, lambda: read_csv_strictly(spark, path, SCHEMAS[BRENT]))
        )
        <= 7
    )


@pytest.mark.parametrize("text", ["one line", "two\nlines"])
def test_keeps_null_and_duplicate_records_and_drops_empty_lines(
    warehouse, csv_file, text
):
    lines = [BRENT_HEADER, ",", "", ',""', *[f',"{text}"'] * 2, ""]
    assert load_csv(warehouse, BRENT, csv_file("\n".join(lines))) == 4
    assert Counter(warehouse.read(BRENT).collect()) == {
        (None, None): 2,
        (None, text): 2,
    }


def test_unclosed_quotes_are_detected_per_file(warehouse, csv_file, tmp_path):
    for name in "ab":
        csv_file(
            f'{BRENT_HEADER}\n2026-07-01,"two\nlines"\n2026-07-02,"cut' + "\nx" * 200,
            f"{name}.csv",
        )
    with pytest.raises(LoadFailed, match="a.csv has a stray quote"):
        load_csv(warehouse, BRENT, str(tmp_path / "*.csv"))


def test_loaded_warehouse_is_readable_as_data_dir(spark, warehouse, csv_file):
    load_csv(
        warehouse,
        BRENT,
        csv_file(f"\N{BYTE ORDER MARK}{BRENT_HEADER.upper()}\n2026-07-01,.\n"),
    )
    assert collect_sorted_rows(read_table(spark, warehouse.folder.root, BRENT)) == [
        (date(2026, 7, 1), ".")
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "\n\n",
        "<html>\n",
        "dcoilbrenteu,observation_date\n2026-07-01,1\n",
        f"{BRENT_HEADER}\n2026-07-01\n",
        f"{BRENT_HEADER}\n2026-07-01,1,2\n",
        f"{BRENT_HEADER}\n2026-02-30,1\n",
        f'{BRENT_HEADER}\n2026-07-01,"cut off',
        f'{BRENT_HEADER}\n2026-07-01,stray"quote\n',
        'wrong,header\n2026-07-01,"two\nlines"\n',
        f'{BRENT_HEADER}\n2026-07-01,"two\nlines",too many\n',
        f'{BRENT_HEADER}\n2026-07-01,"two\nlines"\nno date,1\n',
    ],
)
def test_malformed_file_is_rejected_and_table_is_unchanged(warehouse, csv_file, text):
    load_csv(
        warehouse, BRENT, csv_file(f"{BRENT_HEADER}\n2026-07-01,good\n", "good.csv")
    )
    with pytest.raises(LoadFailed):
        load_csv(warehouse, BRENT, csv_file(text))
    assert collect_quotes(warehouse.read(BRENT)) == ["good"]


def test_wrong_header_fails_even_with_ignore_corrupt_files(
    warehouse, csv_file, configure
):
    configure("spark.sql.files.ignoreCorruptFiles", True)
    with pytest.raises(LoadFailed):
        load_csv(warehouse, BRENT, csv_file("wrong,header\n2026-07-01,1\n"))


def test_missing_file_raises_load_failed(warehouse, tmp_path):
    with pytest.raises(LoadFailed):
        load_csv(warehouse, BRENT, str(tmp_path / "absent.csv"))


@pytest.mark.parametrize("cut, reason", [('"cut', "bad quoting"), ('"', "is cut off")])
def test_distant_truncated_lines_are_not_merged_into_one_record(
    warehouse, csv_file, monkeypatch, cut, reason
):
    if cut == '"':
        monkeypatch.setattr(csv_files, "MAX_FIELD_BYTES", 1000)
    lines = [
        BRENT_HEADER,
        f"2026-07-01,{cut}",
        *["2026-07-02,1"] * 500,
        f"2026-07-03,{cut}",
    ]
    with pytest.raises(LoadFailed, match=reason):
        load_csv(warehouse, BRENT, csv_file("\n".join(lines)))


@pytest.mark.parametrize("slip", [{"precio": "1.5d"}, {"fecha_vigencia": "2024"}])
def test_backfill_rejects_malformed_values_and_partitions_by_year(
    warehouse, csv_file, slip
):
    def write_history_csv(*rows):
        return csv_file(
            "\n".join(
                [get_csv_header(HISTORY), *(to_csv_line(HISTORY, row) for row in rows)]
            )
        )

    backfill_history(
        warehouse,
        write_history_csv(
            make_price_row("2023-01-01", -math.inf), make_price_row(precio=math.nan)
        ),
    )
    with pytest.raises(LoadFailed, match="bad record"):
        backfill_history(warehouse, write_history_csv(make_price_row(**slip)))
    assert collect_sorted_rows(warehouse.read(HISTORY, ["2023"]), "precio") == [
        (-math.inf,)
    ]


def test_large_delivery_log_is_searched_latest_first(spark, tables):
    deliveries = [
        make_delivery(n, BRENT, "2026-07-20 10:00", estado_http=503)
        for n in range(100_500)
    ]
    deliveries[100_000] = make_brent_delivery(100_000, 20, "found")
    assert collect_quotes(load_brent_daily(spark, tables(deliveries=deliveries))) == [
        "found"
    ]


def test_change_feeds_accept_same_characters_as_loads(spark, tables):
    unicode_text = "a\uffffb"
    price_delivery = make_delivery(
        1, SNAPSHOT, "2026-07-20", [make_price_row(direccion=unicode_text, idempresa=7)]
    )
    production_delivery = make_delivery(
        2, COMPANY_OUTPUT, "2026-07-20", [output("2020-01", unicode_text, 1.0)]
    )
    data_dir = tables(deliveries=[price_delivery, production_delivery])
    assert collect_sorted_rows(snapshot_change_feed(spark, data_dir), "idempresa") == [
        (7,)
    ]
    assert [
        unicode_text in row
        for row in collect_sorted_rows(production_revisions(spark, data_dir))
    ] == [True]


def test_backfill_is_lossless_and_idempotent(spark, warehouse, csv_file):
    rows = [
        make_price_row(
            direccion='a,"b"\\', localidad=" outer ", empresa="dos\nlíneas\r\ny\rmás"
        ),
        make_price_row(
            "0202-01-01 00:00:00.000001", 0.1 + 0.2, latitud=None, longitud=1e-300
        ),
        make_price_row(
            "2017-10-15 00:30:00", None, anio=6202, idempresa=2**63 - 1, producto="#😀"
        ),
        *[make_price_row(precio=math.pi)] * 2,
    ]
    csv_path = csv_file(
        "\n".join(
            [get_csv_header(HISTORY), *(to_csv_line(HISTORY, row) for row in rows)]
        )
    )
    for _ in range(2):
        totals_df = backfill_history(Warehouse(spark, warehouse.folder.root), csv_path)
    assert sum(month.n_rows for month in totals_df.collect()) == len(rows)
    expected = [tuple(row[name] for name in SCHEMAS[HISTORY].names) for row in rows]
    assert sorted(collect_sorted_rows(warehouse.read(HISTORY)), key=repr) == sorted(
        expected, key=repr
    )
