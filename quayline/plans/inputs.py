"""Input DataFrames for jobs. Order lines stay lazy so that Spark can prune unused columns."""

from pyspark.sql import DataFrame, SparkSession

from quayline.errors import DataContractError
from quayline.medallion import silver
from quayline.medallion.bronze import INITIAL_BATCH, with_audit_columns
from quayline.medallion.changes import get_corrections_table
from quayline.medallion.star import (
    TABLE_KEYS,
    Star,
    build_star,
    without_partition_column,
)
from quayline.plans.storing import CORRECTED_TABLE
from quayline.sources import files
from quayline.sources.landing import read_csv_files
from quayline.sources.raw import read_table, table_path
from quayline.sources.schemas import RAW_TABLE_SCHEMAS
from quayline.sources.warehouse import Warehouse


def landing_path(spark: SparkSession, data_dir: str) -> str:
    """Return the landing data path: the ``landing_lines`` table or the ``landing/`` directory."""
    landing_table = table_path(data_dir, "landing_lines")
    landing_dir = f"{data_dir}/landing"
    if not files.exists(spark, landing_table):
        return landing_dir
    if files.list_names(spark, landing_dir):
        raise DataContractError(
            f"both {landing_table} and {landing_dir} hold a delivery; keep one of them"
        )
    return landing_table


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the landing CSV files, with line numbers."""
    path = landing_path(spark, data_dir)
    if path == table_path(data_dir, "landing_lines"):
        return read_table(spark, data_dir, "landing_lines")
    return read_csv_files(spark, path)


def load_bronze_lines(
    spark: SparkSession, data_dir: str, batch_id: str = INITIAL_BATCH
) -> DataFrame:
    """Return the initial load of order lines with audit columns added."""
    return with_audit_columns(read_table(spark, data_dir, "order_lines"), batch_id)


def load_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial load as typed silver order lines."""
    return silver.to_typed_lines(load_bronze_lines(spark, data_dir))


def load_current_lines(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    """Load the silver lines published at ``output``, falling back to the typed initial load."""
    published_lines = Warehouse(spark, output).find(CORRECTED_TABLE) if output else None
    if published_lines is None:
        return load_typed_lines(spark, data_dir)
    # Stored timestamps are already parsed, so drop the raw strings to avoid reading them.
    return published_lines.drop("order_ts_raw", "ship_ts_raw")


def load_current_star(spark: SparkSession, data_dir: str, output: str | None) -> Star:
    """Load the star schema stored at ``output``, or build it from the current lines if absent."""
    if stored_tables := output and Warehouse(spark, output).find_all(
        "gold", TABLE_KEYS
    ):
        return without_partition_column(stored_tables)
    return build_star(load_current_lines(spark, data_dir, output))


def load_current_corrections(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    """Load the merged corrections table at ``output``, falling back to the raw source table."""
    if (
        output
        and (
            corrections_table := get_corrections_table(Warehouse(spark, output))
        ).exists()
    ):
        return corrections_table.read().select(*RAW_TABLE_SCHEMAS["text_fixes"])
    return read_table(spark, data_dir, "text_fixes")
