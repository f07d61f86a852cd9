"""Helpers for comparing Spark results with DuckDB and inspecting output files."""

import gzip
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.builders import ALL_TABLES


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    connection = duckdb.connect()
    for name in ALL_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples sorted in ascending order, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    tuples = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, including duplicates, with a relative tolerance for floats."""
    actual, expected = _cast_timestamps_to_micros(actual), _cast_timestamps_to_micros(
        expected
    )
    assert actual.column_names == expected.column_names
    assert rows(actual) == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in rows(expected)
    ]


def read_text_lines(directory: str | Path) -> list[str]:
    """Read the lines of all part files under a directory, in file name order."""
    part_files = sorted(Path(directory).rglob("part-*"))
    data = (
        gzip.decompress(p.read_bytes()) if p.suffix == ".gz" else p.read_bytes()
        for p in part_files
    )
    return b"".join(data).decode().splitlines()


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for detecting changes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _cast_timestamps_to_micros(result: DataFrame | pa.Table) -> pa.Table:
    """Cast timestamps to epoch microseconds, since some overflow datetime in certain time zones."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast("int64") if pa.types.is_timestamp(c.type) else c for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)
