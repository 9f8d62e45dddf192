"""Compare results as multisets of rows, with a tolerance for floating-point summation order."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from martwright.operators import joins
from martwright.session import temporary_settings
from martwright.sinks import keyed_log
from martwright.sources import csv_content, deliveries


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def _sort_key(row) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual: DataFrame | list, expected) -> None:
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir) -> None:
    expected = connect(data_dir).sql(query).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows(actual, [row.values() for row in expected.to_pylist()])


@contextmanager
def plans_for_large_input(spark: SparkSession) -> Iterator[None]:
    """Force the large-input code paths: disable broadcast joins, salt hot keys and split files into chunks."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "_MIN_PROBE_HITS", 3)
        patch.setattr(csv_content, "PIECE_LINES", 4)
        patch.setattr(deliveries, "_MOST_IDS_IN_A_FILTER", 3)
        patch.setattr(keyed_log, "_MOST_KEYS_IN_A_FILTER", 3)
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield


@contextmanager
def run_selected(
    request, spark: SparkSession, action: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Run ``action`` concurrently for the ``name`` of each selected test in a class, as one small query leaves cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    finally:
        pool.shutdown(cancel_futures=True)
