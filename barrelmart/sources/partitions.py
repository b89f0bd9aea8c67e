"""Helpers for tables partitioned by year, month or a fixed number of buckets."""

from pyspark.sql import Column, DataFrame


def rows_per_partition(df: DataFrame, partition: Column) -> dict[str, int]:
    """Return the row count for each partition value in ``df``."""
    return {
        str(value): count for value, count in df.groupBy(partition).count().collect()
    }


def repartition_for_write(df: DataFrame, partition: Column) -> DataFrame:
    """Rebalance so each small partition is written as one file and large partitions are split."""
    return (
        df.withColumn("_target", partition).hint("rebalance", "_target").drop("_target")
    )
