"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelmart.functions import ColumnOrName, as_column

_NULL_PART = "<null>"


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the lowercase hex MD5 of the columns joined by ``-``. Deterministic and never null."""
    string_cols = [
        F.coalesce(as_column(col).cast("string"), F.lit(_NULL_PART)) for col in columns
    ]
    return F.md5(F.concat_ws("-", *string_cols))


def unsigned_zero(value: ColumnOrName) -> Column:
    """Normalize -0.0 to 0.0, so that equal numbers produce the same key when cast to string."""
    return as_column(value) + 0.0
