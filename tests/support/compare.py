"""Compare results as multisets of rows, against each other or against a DuckDB query."""

import math
from pathlib import Path

import duckdb

from barrelmart.sources.schemas import SCHEMAS


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def run_duckdb_query(query, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, query, data_dir):
    expected_columns, expected_rows = run_duckdb_query(query, data_dir)
    assert df.columns == expected_columns, f"{df.columns} != {expected_columns}"
    assert_same_rows(df.collect(), expected_rows)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    """Return a sort key that matches Spark's ordering: nulls first, NaN last."""
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]
