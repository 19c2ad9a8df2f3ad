"""Helpers for comparing a job's output with a DuckDB reference query."""

import datetime
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from quayline.sources.raw import table_path
from quayline.sources.schemas import RAW_TABLE_SCHEMAS


def surrogate_key(parts: Sequence[str | None]) -> str:
    """Compute the chained XXH64 hash of the key parts without Spark."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest((part or "").encode(), seed)
    return str(seed - (1 << 64) if seed >> 63 else seed)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the raw tables registered as views."""
    connection = duckdb.connect()
    connection.create_function("surrogate_key", surrogate_key, ["VARCHAR[]"], "VARCHAR")
    for name in RAW_TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert _normalise_schema(actual) == _normalise_schema(expected)
    assert_same_rows(_normalise_rows(actual), _normalise_rows(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _normalise_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, str(f.type).partition("[")[0].removeprefix("large_"))
        for f in table.schema
    ]


def _normalise_rows(table: pa.Table) -> list[tuple]:
    def to_naive_utc(value):
        if isinstance(value, datetime.datetime) and value.tzinfo:
            return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value

    return list(
        zip(*(map(to_naive_utc, column.to_pylist()) for column in table.columns))
    )


def _order(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (i, round(value, 5)) for i, value in enumerate(row) if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b
