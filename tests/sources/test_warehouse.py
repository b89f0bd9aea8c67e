"""Tests for warehouse tables: replace, append, upsert and state after an interrupted write."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barrelmart import settings
from barrelmart.sources.upserts import KeyedTable
from barrelmart.sources.warehouse import NoSuchTable, Warehouse
from barrelmart.workspace import shared_folder
from tests.support.compare import collect_sorted_rows

SCHEMA = "year int, name string, value int"
MAX_VALUE_TABLE = KeyedTable(
    "facts", ["year", "name"], lambda: [F.max("value").alias("value")]
)


def test_reading_missing_table_raises(warehouse):
    assert warehouse.tables() == []
    with pytest.raises(NoSuchTable):
        warehouse.read("facts")


def test_old_version_remains_readable_after_replace(spark, warehouse):
    old_df = warehouse.replace("facts", spark.range(2))
    new_df = warehouse.replace(
        "facts", old_df.select((F.col("id") + 10).alias("id")), author="test"
    )
    assert (collect_sorted_rows(old_df), collect_sorted_rows(new_df)) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )
    assert warehouse.current("facts").notes == {"author": "test"}
    assert collect_sorted_rows(
        spark.read.parquet(*warehouse.unused_folders("facts"))
    ) == collect_sorted_rows(old_df)


def test_failed_and_uncommitted_writes_are_not_visible(spark, warehouse):
    warehouse.replace("facts", spark.range(1))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "facts", spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
        )
    warehouse.stage("facts", spark.range(5))
    assert collect_sorted_rows(warehouse.read("facts")) == [(0,)]


def test_append_adds_to_partitions(frame, warehouse):
    warehouse.append("facts", frame(SCHEMA, [(1, "a", 1)]), F.col("year"), first=1)
    warehouse.append(
        "facts", frame(SCHEMA, [(1, "b", 1), (2, "b", 1)]), F.col("year"), second=2
    )
    assert warehouse.current("facts").notes == {"first": 1, "second": 2}
    assert collect_sorted_rows(warehouse.read("facts", ["1"]), "name") == [
        ("a",),
        ("b",),
    ]
    assert collect_sorted_rows(warehouse.read("facts", ["2"]), "name") == [("b",)]
    assert collect_sorted_rows(warehouse.read("facts", ["3"])) == []


def test_compaction_merges_folders_and_preserves_rows(frame, warehouse):
    warehouse.append("facts", frame(SCHEMA, [(1, "a", 1), (2, "a", 1)]), F.col("year"))
    warehouse.append("facts", frame(SCHEMA, [(2, "a", 1)]), F.col("year"))
    old_folders = warehouse.current("facts").folders
    warehouse.compact("facts")
    assert [folder in old_folders for folder in warehouse.current("facts").folders] == [
        True,
        False,
    ]
    assert collect_sorted_rows(warehouse.read("facts", ["2"])) == [(2, "a", 1)] * 2


def test_put_partition_is_idempotent(spark, warehouse):
    for partition in ("1", "2", "2"):
        warehouse.put_partition("facts", partition, spark.range(3))
    assert warehouse.read("facts").count() == 6


def test_upserts_are_merged_on_read_and_compacted_above_threshold(
    frame, warehouse, configure
):
    configure(settings.MAX_UNMERGED.key, 2)
    MAX_VALUE_TABLE.upsert(
        warehouse, 0, frame(SCHEMA, [(2, "a", 5), (3, "a", 5), (3, "b", None)])
    )
    updates_df = frame(SCHEMA, [(2, "a", 4), (3, "a", 6), (4, "a", None)])
    for batch_id, n_stored_rows in [(1, 6), (1, 6), (2, 4), (2, 7)]:
        MAX_VALUE_TABLE.upsert(warehouse, batch_id, updates_df)
        merged_rows = collect_sorted_rows(MAX_VALUE_TABLE.read(warehouse))
        assert merged_rows == [(2, "a", 5), (3, "a", 6), (3, "b", None), (4, "a", None)]
        assert warehouse.read("facts").count() == n_stored_rows


def test_run_removes_only_its_own_superseded_versions(spark, warehouse):
    Warehouse(spark, warehouse.folder.root).replace("facts", spark.range(1))
    for n_rows in (2, 3):
        warehouse.replace("facts", spark.range(n_rows), F.col("id"))
    warehouse.remove_superseded()
    assert spark.read.parquet(*warehouse.unused_folders("facts")).count() == 1
    assert warehouse.read("facts").count() == 3
    with pytest.raises(KeyError):
        warehouse.folder.remove_own("facts")


def test_default_warehouse_root_is_unique_and_under_shared_folder(spark):
    first_root = Warehouse(spark).folder.root
    second_root = Warehouse(spark).folder.root
    assert first_root != second_root and first_root.startswith(shared_folder(spark))
