"""Column and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
TERM_CHAR = r"[\p{L}\p{N}]"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty strings."""
    for char in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def has_word(text: Column) -> Column:
    """Check whether ``text`` contains anything other than ASCII whitespace."""
    return F.btrim(text.cast("binary"), F.lit(WHITE_SPACE.encode())) != F.lit(b"")


def distinct_terms(text: Column) -> Column:
    """Extract the distinct alphanumeric terms from ``text``, in lowercase."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(f"{TERM_CHAR}+"), 0)
    )


def row_key() -> Column:
    """Return a hash key that is stable across retries and tolerates null or duplicate ids."""
    return F.xxhash64("doc_id", "text")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def with_projection_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing each column to be evaluated exactly once.

    Without this, Spark re-evaluates a column's expression in downstream filters and for every row
    produced by a downstream ``explode``.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    temp_col = _unused_column_prefix(df)
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left-join ``lookup_df`` and add the fields of ``build_struct(row)`` (null row if unmatched)."""
    prefix = _unused_column_prefix(df)
    lookup_rows = lookup_df.select(
        F.col("key").alias(f"{prefix}key"), F.struct("*").alias(prefix)
    )
    joined = df.join(lookup_rows, join_key == F.col(f"{prefix}key"), "left")
    return with_struct_fields(joined, build_struct(F.col(prefix))).drop(
        prefix, f"{prefix}key"
    )


def _unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    prefix = "_own"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix
