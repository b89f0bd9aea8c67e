"""Change detection between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return inserted, updated and deleted rows. Keys must be unique and non-null in each table.

    The structs ``old`` and ``new`` hold the non-key columns, or null if that side lacks the key.
    """
    values = F.struct(*old_df.drop(*keys).columns)
    joined_df = old_df.select(*keys, values.alias("old")).join(
        new_df.select(*keys, values.alias("new")), list(keys), "full_outer"
    )
    return joined_df.filter(~F.col("old").eqNullSafe(F.col("new")))
