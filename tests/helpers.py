"""Helpers for comparing Spark results against DuckDB and plain Python references."""

import contextlib
import io
from bisect import bisect_left, bisect_right
from pathlib import Path

import duckdb
import pytest

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
}


def run_duckdb_query(data_dir, sql):
    """Run a query on the Parquet tables in ``data_dir`` and return its schema and rows."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    result = connection.execute(sql)
    return [
        (column[0], str(column[1])) for column in result.description
    ], result.fetchall()


def fetch_sql_rows(data_dir, sql):
    return run_duckdb_query(data_dir, sql)[1]


def rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal ignoring order, with a tolerance for floats."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if tuple(actual_row) != tuple(expected_row):
            assert list(actual_row) == [
                _approximately(value, tolerance) for value in expected_row
            ]


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    expected_schema, expected_rows = run_duckdb_query(data_dir, sql)
    assert [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes] == expected_schema
    assert_same_rows(rows(df), expected_rows)


def pairwise_auc(labels_and_scores):
    """Compute ROC AUC as the fraction of correctly ranked pairs, counting ties as half."""
    pairs = list(labels_and_scores)
    positives = [score for label, score in pairs if label == 1]
    negatives = sorted(score for label, score in pairs if label == 0)
    if not positives or not negatives:
        return None
    concordance = sum(
        bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives
    )
    return concordance / (2 * len(positives) * len(negatives))


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextlib.contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def by_query_name(value):
    """Test ids for (query, statement) pairs."""
    return value.__name__ if callable(value) else "sql"


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 7) for value in row if isinstance(value, float)]


def _approximately(value, tolerance):
    if isinstance(value, float):
        return pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
    return value
