"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.plans.specifications import load_specification

TABLES = (
    "sale_events",
    "sale_messages",
    "fact_events",
    "error_events",
    "metric_updates",
    "anomaly_insights",
    "order_reviews",
)


def run_sql(
    statement: str, data_dir: str, tables: tuple[str, ...] = TABLES
) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(statement))


def run_spec_query(name: str, data_dir: str) -> pa.Table:
    return run_sql(load_specification(name), data_dir)


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = _as_arrow(result)
    values = [
        _cast_to_utc(table[name]).to_pylist() for name in columns or table.column_names
    ]
    return sorted(
        zip(*values, strict=True), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. The tolerance for doubles is well below a cent on any total."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for got, wanted in zip(sorted_rows(actual), sorted_rows(expected), strict=True):
        assert all(map(_values_equal, got, wanted)), f"{got} != {wanted}"


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(name, _cast_to_utc(table[name]).type) for name in table.column_names]


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.11g}"))
    return (0,) if value is None else (1, value)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
