"""Helpers for comparing Spark results with DuckDB, and other test utilities."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np

# Small models, for tests that cover the logic around training rather than model quality.
FAST_DEMAND_HYPERPARAMETERS = {
    "boosted": {"maxIter": 4, "maxDepth": 4},
    "forest": {"numTrees": 4, "maxDepth": 6, "minInstancesPerNode": 5},
}


def records(df):
    """Collect a DataFrame as dictionaries, using Arrow to avoid time zone conversion of wall-clock timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df):
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row.values()) for row in records(df)]


def to_pandas(df):
    return df.toArrow().to_pandas()


def _connect(tables_dir):
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def query_tuples(tables_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``tables_dir`` and return the rows as tuples."""
    return _connect(tables_dir).execute(sql).fetchall()


def query_pandas(tables_dir, sql):
    return _connect(tables_dir).execute(sql).df()


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 2, [_sort_key(item) for item in value]
    if value is None or value != value:
        return int(value is None), 0
    return 2, float(f"{value:.7g}") if isinstance(value, float) else value


def _is_close(left, right):
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that two lists contain the same rows in any order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, tables_dir, sql):
    """Assert that a DataFrame has the same columns and rows as its DuckDB reference query."""
    cursor = _connect(tables_dir).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_same_rows(collect_tuples(df), cursor.fetchall())


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))
