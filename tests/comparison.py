"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.sql(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return connection.sql(sql).fetchall()


def list_data_files(directory: Path | str) -> set[Path]:
    """List a directory's data files recursively. Spark uses new file names for every write."""
    return set(Path(directory).rglob("part-*"))


def _sort_key(row) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-11, abs_tol=1e-9)
    return first == second


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows match, counting duplicates and ignoring order. NaNs compare equal."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query."""
    actual_schema = [(name, DUCKDB_TYPES[data_type]) for name, data_type in df.dtypes]
    expected_schema = [column[:2] for column in run_sql(f"DESCRIBE {sql}", data_dir)]
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    assert_rows_equal(df, run_sql(sql, data_dir))
