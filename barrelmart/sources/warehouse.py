"""Versioned Parquet tables that stay readable while they are being replaced.

Spark's ``overwrite`` mode deletes a table before writing the new rows, so an interrupted job loses
the data. Here every write goes to a new folder, and a small numbered JSON commit file then lists
the folders that make up the table. Readers use the latest commit. Each table supports only one
writer at a time.
"""

import json
import logging
from collections import Counter
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from barrelmart.sources.filesystem import Folder
from barrelmart.workspace import scratch_folder

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "part"


class NoSuchTable(LookupError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class TableVersion:
    """A table version: its schema, warehouse-relative folders and commit metadata (``notes``)."""

    table: str
    schema: dict
    folders: list[str]
    notes: dict = field(default_factory=dict)


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]


class Warehouse:
    """A folder of versioned tables. ``root`` defaults to a new folder in shared cluster storage.

    A ``partition`` argument is an integer column expression, such as a year. Each distinct value
    is written to its own folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or scratch_folder(spark, "warehouse"))

    def tables(self) -> list[str]:
        """Return all table names in sorted order."""
        return [name for name in self.folder.names("") if self.has(name)]

    def has(self, table: str) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._commits(table))

    def current(self, table: str) -> TableVersion:
        """Return the latest committed version of the table."""
        commits = self._commits(table)
        if not commits:
            raise NoSuchTable(f"no table {table} in {self.folder.root}")
        return TableVersion(
            **json.loads(self.folder.read_text(f"{table}/commits/{commits[-1]}"))
        )

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version of a table, optionally restricted to ``partitions``."""
        version = self.current(table)
        paths = [
            self.folder.path(folder)
            for folder in version.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        df = self.spark.read.schema(StructType.fromJson(version.schema)).parquet(*paths)
        # limit(0) marks the relation as empty, so the optimiser can eliminate joins against it.
        return df if paths else df.limit(0)

    def stage(
        self, table: str, rows: DataFrame, partition: Column | None = None
    ) -> TableVersion:
        """Write rows as a staged version that is invisible to readers until :meth:`commit`."""
        folder = self._new_folder(table)
        if partition is None:
            rows.write.parquet(self.folder.path(folder))
            return TableVersion(table, rows.schema.jsonValue(), [folder])
        output_df = rows.withColumn(_PARTITION_COLUMN, partition)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(self.folder.path(folder))
        paths = (f"{folder}/{name}" for name in self.folder.names(folder))
        return TableVersion(
            table, rows.schema.jsonValue(), list(filter(_parse_partition_value, paths))
        )

    def commit(self, version: TableVersion, **notes) -> None:
        """Atomically publish ``version`` together with its commit metadata."""
        commits = self._commits(version.table)
        commit_id = int(commits[-1].removesuffix(".json")) + 1 if commits else 1
        manifest = {**asdict(version), "notes": {**version.notes, **notes}}
        self.folder.create_text(
            f"{version.table}/commits/{commit_id:010d}.json", json.dumps(manifest)
        )
        log.info(
            "published version %d of %s in %s",
            commit_id,
            version.table,
            self.folder.root,
        )

    def create_if_missing(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self.commit(TableVersion(table, schema.jsonValue(), []))

    def replace(
        self, table: str, rows: DataFrame, partition: Column | None = None, **notes
    ) -> DataFrame:
        """Replace the entire table and return the stored result."""
        self.commit(self.stage(table, rows, partition), **notes)
        return self.read(table)

    def append(self, table: str, rows: DataFrame, partition: Column, **notes) -> None:
        """Append rows to a table, merging ``notes`` into its existing commit metadata."""
        self._commit_beside(self.stage(table, rows, partition), None, notes)

    def put_partition(self, table: str, name: str, rows: DataFrame, **notes) -> None:
        """Create or overwrite partition ``name``, so that retries do not duplicate rows."""
        folder = f"{self._new_folder(table)}/{_PARTITION_COLUMN}={name}"
        rows.write.parquet(self.folder.path(folder))
        staged = TableVersion(table, rows.schema.jsonValue(), [folder])
        self._commit_beside(staged, name, notes)

    def compact(self, table: str) -> None:
        """Rewrite each partition fragmented by appends into a single folder."""
        for name, n_folders in Counter(
            map(_parse_partition_value, self.current(table).folders)
        ).items():
            if n_folders > 1:
                self.put_partition(
                    table, name, self.read(table, [name]).hint("rebalance")
                )

    def unused_folders(self, table: str) -> list[str]:
        """List folders from superseded or uncommitted writes, for the owner's retention policy."""
        data_folders = (
            f"{table}/data/{name}" for name in self.folder.names(f"{table}/data")
        )
        active_folders = self._folders_in_use(table)
        return [
            self.folder.path(folder)
            for folder in data_folders
            if folder not in active_folders
        ]

    def remove_superseded(self) -> None:
        """Delete data folders written by this instance that no current version references.

        Folders from other runs may still have readers and are only listed by :meth:`unused_folders`.
        """
        active_folders = set().union(*map(self._folders_in_use, self.tables()))
        for folder in self.folder.own_subfolders - active_folders:
            self.folder.remove_own(folder)

    def _folders_in_use(self, table: str) -> set[str]:
        return {
            path.partition(f"/{_PARTITION_COLUMN}=")[0]
            for path in self.current(table).folders
        }

    def _commit_beside(
        self, staged: TableVersion, replaced_partition: str | None, notes: dict
    ) -> None:
        current = (
            self.current(staged.table)
            if self.has(staged.table)
            else TableVersion("", {}, [])
        )
        retained = [
            folder
            for folder in current.folders
            if _parse_partition_value(folder) != replaced_partition
        ]
        version = TableVersion(
            staged.table, staged.schema, retained + staged.folders, current.notes
        )
        self.commit(version, **notes)

    def _new_folder(self, table: str) -> str:
        return self.folder.new_subfolder(f"{table}/data")

    def _commits(self, table: str) -> list[str]:
        return [
            name
            for name in self.folder.names(f"{table}/commits")
            if name.endswith(".json")
        ]
