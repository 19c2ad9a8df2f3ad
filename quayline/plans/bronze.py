"""Jobs that ingest source data into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from quayline.medallion import bronze, quality
from quayline.plans.inputs import load_bronze_lines, read_landing
from quayline.plans.storing import write_bronze
from quayline.sources.raw import read_table
from quayline.sources.schemas import PII_COLUMNS
from quayline.sources.warehouse import Warehouse


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_id: str = bronze.INITIAL_BATCH,
) -> DataFrame:
    """Ingest landing CSV files into bronze and return every record with its outcome.

    Fields are matched by name against each file's header. A record is 'malformed' if it isn't valid
    CSV or doesn't match its header, and 'bad_id' if it lacks an integer line id. These records are
    quarantined with their raw text, so one bad line never fails the batch.
    """
    return write_bronze(
        Warehouse(spark, output), read_landing(spark, data_dir), batch_id
    ).select(
        "file_name",
        "line_no",
        "outcome",
        "order_item_id",
        "order_id",
        "customer_id",
        "order_date_dateorders",
        "sales",
        "order_item_total",
        "order_item_quantity",
        "days_for_shipping_real",
        "order_region",
        "order_city",
        "order_zipcode",
        "product_name",
    )


def bronze_clean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each landing file's raw headers to unique snake_case column names.

    One row per file and header position, providing column lineage back to the source.
    """
    return bronze.build_column_mapping(read_landing(spark, data_dir))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected columns in the landing files, with affected record counts.

    Ingestion fills missing columns with nulls and ignores unknown ones, so without this report a
    renamed column would go unnoticed.
    """
    return bronze.detect_schema_drift(read_landing(spark, data_dir))


def bronze_unreadable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable numbers per column, which ingestion sets to null instead of rejecting."""
    return bronze.count_numeric_parse_failures(read_landing(spark, data_dir))


def bronze_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_id: str = bronze.INITIAL_BATCH,
) -> DataFrame:
    """Write the raw order lines unchanged, adding the ingestion timestamp and batch id.

    Bronze applies no rules, so all downstream tables can be rebuilt from it. A rerun overwrites it.
    """
    bronze_lines = load_bronze_lines(spark, data_dir, batch_id)
    return (
        Warehouse(spark, output)
        .overwrite("bronze.order_lines", bronze_lines)
        .drop("_ingest_ts")
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every non-PII raw column for nulls, invalid text and distinct values.

    Intended as an initial check after a load. Only the distinct count is approximate.
    """
    raw_lines = read_table(spark, data_dir, "order_lines")
    return quality.profile_columns(raw_lines.drop(*PII_COLUMNS))
