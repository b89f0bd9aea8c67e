"""Merge-on-read tables with one row per key, where upsert cost scales with batch size.

Parquet does not support in-place updates, and a batch's keys are spread across the whole table.
Each batch is therefore stored as its own partition, and rows are merged by key at read time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from barrelmart import settings
from barrelmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class KeyedTable:
    """A stored table, its key columns, and the aggregates that merge its non-key columns.

    The aggregates must be order-independent and idempotent, like ``max``, so that late or replayed
    batches cannot corrupt the table.
    """

    name: str
    keys: Sequence[str]
    merged: Callable[[], Sequence[Column]]

    def upsert(self, warehouse: Warehouse, batch_id: int, df: DataFrame) -> None:
        """Write a batch with one row per key, compacting once too many batches are unmerged."""
        warehouse.put_partition(self.name, str(batch_id), df, batch=batch_id)
        if len(warehouse.current(self.name).folders) > settings.MAX_UNMERGED.get(
            warehouse.spark
        ):
            self.compact(warehouse)

    def read(self, warehouse: Warehouse, keys_df: DataFrame | None = None) -> DataFrame:
        """Return one merged row per key, optionally restricted to the keys in ``keys_df``."""
        df = warehouse.read(self.name)
        if keys_df is not None:
            df = df.join(keys_df, list(self.keys), "left_semi")
        if len(warehouse.current(self.name).folders) <= 1:
            return df
        return df.groupBy(*self.keys).agg(*self.merged())

    def compact(self, warehouse: Warehouse) -> None:
        """Replace the stored batches with their merged rows."""
        version = warehouse.current(self.name)
        if len(version.folders) > 1:
            warehouse.replace(self.name, self.read(warehouse), **version.notes)
