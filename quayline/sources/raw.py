"""Readers for raw input tables, each a Parquet file or directory ``<data_dir>/<name>.parquet``."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayline.session import materialise, apply_tuning_defaults
from quayline.sources import files
from quayline.sources.schemas import RAW_TABLE_SCHEMAS, to_ddl

# Limit the micro-batch size so that a backlog is processed incrementally.
MAX_BYTES_PER_TRIGGER = 256 << 30


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return read_files(spark, table, [table_path(data_dir, table)])


def read_files(spark: SparkSession, table: str, paths: Sequence[str]) -> DataFrame:
    """Read the given files of a raw table with its declared schema."""
    return (
        apply_tuning_defaults(spark)
        .read.schema(to_ddl(RAW_TABLE_SCHEMAS[table]))
        .parquet(*paths)
    )


def list_new_or_modified_files(
    spark: SparkSession, path: str, processed_df: DataFrame | None
) -> DataFrame:
    """List new or modified files under ``path``, given the earlier results in ``processed_df``.

    Only file metadata is read, so the cost doesn't depend on file contents.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(path).select("path", "length", "modificationTime")
    return materialise(
        files_df
        if processed_df is None
        else files_df.join(processed_df, files_df.columns, "anti")
    )


def collect_escaped_paths(files_df: DataFrame) -> list[str]:
    """Collect the paths from :func:`list_new_or_modified_files`, escaping glob characters."""
    return [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path)
        for row in files_df.select("path").collect()
    ]


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table as a file stream with its declared schema."""
    path = table_path(data_dir, table)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = re.sub(r"\.parquet$", "[.]parquet", path)
    reader = apply_tuning_defaults(spark).readStream.schema(
        to_ddl(RAW_TABLE_SCHEMAS[table])
    )
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER).parquet(path)
