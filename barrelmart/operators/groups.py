"""Per-group row selection. Each step reduces the data before shuffling it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelmart.functions import ColumnOrName, as_column


def max_per_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key with the maximum of ``value_cols``, compared from left to right."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*value_cols)).alias("_top"))
        .select(*keys, "_top.*")
    )


def most_frequent(label_col: str, count: ColumnOrName) -> Column:
    """Aggregate label counts to the most frequent non-null label, breaking ties by lowest label."""
    sort_key = F.struct(-as_column(count), label_col)
    return F.min(F.when(F.col(label_col).isNotNull(), sort_key))[label_col]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank`` and the ``group_size``.

    Each group is salted into one bucket per core, and only each bucket's top ``k`` are re-ranked.
    """
    n_buckets = df.sparkSession.sparkContext.defaultParallelism
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    bucket_window = Window.partitionBy(*keys, "_heat").orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    bucket_size = F.count("*").over(bucket_window.rowsBetween(*full_frame))
    size_on_first_row = F.when(F.col("rank") == 1, F.col("group_size"))
    group_size = F.sum(size_on_first_row).over(group_window.rowsBetween(*full_frame))
    return (
        df.withColumn("_heat", F.pmod(F.xxhash64(*order), F.lit(n_buckets)))
        .withColumns(
            {"rank": F.row_number().over(bucket_window), "group_size": bucket_size}
        )
        .filter(F.col("rank") <= k)
        .withColumns(
            {"group_size": group_size, "rank": F.row_number().over(group_window)}
        )
        .filter(F.col("rank") <= k)
        .drop("_heat")
    )
