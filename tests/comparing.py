"""Helpers for comparing job output with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb

from footfall.definitions import expand_includes, load_sql_definition

TABLES = (
    "feed_actions",
    "message_actions",
    "feed_posts",
    "landing_lines",
    "report_runs",
)

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir, sql):
    """Expand includes in ``sql``, run it on the tables in ``data_dir`` and return its Spark dtypes and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if (path := Path(data_dir) / f"{table}.parquet").exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        result = connection.sql(expand_includes(sql))
        types = [
            SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def sql_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_definition(df, name, data_dir):
    expected_dtypes, expected_rows = run_sql(data_dir, load_sql_definition(name))
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(rows(df), expected_rows)
