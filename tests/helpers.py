"""Helpers for building small test inputs and inspecting results and query plans."""

import contextlib
import io
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from quayline.medallion import bronze, silver
from quayline.sources.raw import table_path
from quayline.sources.schemas import RAW_TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_table(columns: Mapping[str, str], records: Sequence[Mapping]) -> pa.Table:
    """Convert records to an Arrow table, filling missing columns with null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(list(records), schema)


def append_raw_file(
    data_dir: Path | str, table: str, records: Sequence[Mapping]
) -> None:
    """Append records to a raw table as a new Parquet part file."""
    table_dir = Path(table_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(to_arrow_table(RAW_TABLE_SCHEMAS[table], records), part_path)


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all raw tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in RAW_TABLE_SCHEMAS:
        append_raw_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def create_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a schema string such as ``'id bigint, name string'``."""
    columns = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(
        to_arrow_table(columns, [dict(zip(columns, row)) for row in rows])
    )


def create_raw_df(
    spark: SparkSession, table: str, records: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame from records using a raw table's schema."""
    return spark.createDataFrame(to_arrow_table(RAW_TABLE_SCHEMAS[table], records))


def create_silver_lines(spark: SparkSession, *records: Mapping) -> DataFrame:
    """Create typed silver lines from partial raw records. Ids default to the 1-based position."""
    records_with_ids = [
        {"order_item_id": i, "order_id": i, **line} for i, line in enumerate(records, 1)
    ]
    return silver.to_typed_lines(
        bronze.with_audit_columns(
            create_raw_df(spark, "order_lines", records_with_ids), "test"
        )
    )


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results as a list."""
    input_df = create_df(spark, f"value {data_type}", [[value] for value in values])
    return input_df.select(function(col("value"))).toArrow().column(0).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
