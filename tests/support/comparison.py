"""Helpers for comparing Spark results with SQL queries run in DuckDB."""

import math
from pathlib import Path

import duckdb

from rinkflow.sources.inputs import SCHEMAS
from tests.support.tables import nulls_first

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(query, data_dir):
    """Run a query on the tables in `data_dir` and return its (name, type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(query)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and small floating-point differences."""
    actual = sorted(map(tuple, actual), key=nulls_first)
    expected = sorted(map(tuple, expected), key=nulls_first)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, query, data_dir):
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
