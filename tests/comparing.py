"""Helpers for comparing query results as lists of dictionaries."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from candleflow.sources.tables import TABLES


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a result as dictionaries, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(data_dir: Path, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            if (data_dir / f"{name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return collect_rows(connection.sql(sql).to_arrow_table())


def assert_same_rows(
    actual: DataFrame | Sequence[dict],
    expected: DataFrame | Sequence[dict],
    slack: float = 1e-9,
) -> None:
    """Assert that two results have the same rows, in any order, within floating-point tolerance."""
    results = [
        collect_rows(result) if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    assert len(results[0]) == len(results[1])
    sorted_results = [
        sorted(result, key=lambda row: _sort_key(tuple(row.values())))
        for result in results
    ]
    for actual_row, expected_row in zip(*sorted_results):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name], slack)
            for name in expected_row
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected, slack: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=slack)
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: tuple) -> list:
    def value_sort_key(value) -> tuple:
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.8g}"))
        return (1, value)

    return [value_sort_key(value) for value in row]
