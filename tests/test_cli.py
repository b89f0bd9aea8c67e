"""Tests for the CLI, invoked as a scheduler would invoke it."""

import subprocess
import sys
from pathlib import Path

import pytest

import barrelmart
from barrelmart.catalogue import JOBS
from barrelmart.cli import main
from barrelmart.sources.schemas import BRENT, HISTORY, SNAPSHOT
from tests.support.builders import (
    to_csv_line,
    make_delivery,
    get_csv_header,
    make_price_row,
    make_quote_row,
)
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def command(warehouse):
    """Run a command against the test's warehouse and return its exit status."""
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.folder.root])


def test_module_lists_every_job_without_starting_spark():
    stdout = subprocess.check_output(
        [sys.executable, "-m", "barrelmart", "jobs"],
        cwd=Path(barrelmart.__file__).parents[1],
    )
    assert set(JOBS) <= set(stdout.decode().split())


def test_jobs_command_prints_full_description_of_named_job(capsys):
    assert main(["jobs", "audit_deliveries"]) == 0
    assert "quarantine_delivery_lines" in capsys.readouterr().out


def test_unknown_job_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data-dir", "anywhere"])
    assert "there is no job no_such_job" in capsys.readouterr().err


def test_built_mart_can_be_exported_listed_and_queried(
    spark, command, tables, tmp_path, capsys
):
    data_dir = tables(brent=[make_quote_row("2020-01-01", "71.5")])
    export_dir = tmp_path / "exported"
    assert (
        command(
            "run", "fct_brent_actual", "--data-dir", data_dir, "--output", export_dir
        )
        == 0
    )
    assert command("tables") == 0
    table, table_dir = capsys.readouterr().out.split()
    assert table == "fct_brent_actual"
    assert collect_sorted_rows(spark.read.parquet(table_dir)) == collect_sorted_rows(
        spark.read.parquet(str(export_dir))
    )

    query = "SELECT stg_brent.* FROM fct_brent_actual JOIN stg_brent USING (fecha)"
    assert command("sql", query, "--data-dir", data_dir) == 0
    assert "71.5" in capsys.readouterr().out


@pytest.mark.parametrize("copies, status", [(1, 0), (2, 1)])
def test_key_checks_set_the_exit_status(command, tables, copies, status):
    data_dir = tables(snapshot=[make_price_row()] * copies)
    assert command("run", "check_mart_keys", "--data-dir", data_dir) == status
    assert command("check") == status


def test_missing_input_table_name_is_logged(command, tmp_path, caplog):
    assert command("run", "fuel_scorecards", "--data-dir", tmp_path) == 1
    assert f"no table {SNAPSHOT}" in caplog.text


def test_check_fails_when_marts_are_not_built(command):
    assert command("check") == 1


def test_refresh_fails_when_latest_run_failed(command, tables):
    data_dir = tables(
        deliveries=[make_delivery(1, SNAPSHOT, "2026-07-20", estado_http=503)]
    )
    assert command("run", "weekday_refresh", "--data-dir", data_dir) == 1


def test_file_is_loaded_only_when_schema_matches(command, warehouse, tmp_path):
    csv_path = tmp_path / "history.csv"
    csv_path.write_text(
        f"{get_csv_header(HISTORY)}\n{to_csv_line(HISTORY, make_price_row())}\n"
    )
    assert command("backfill", csv_path) == 0
    assert command("load", csv_path, "--table", BRENT) == 1
    assert command("compact") == 0
    assert warehouse.tables() == [HISTORY]
