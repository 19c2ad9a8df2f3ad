"""Batch and streaming jobs that apply the daily change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayline.functions.text import is_corrupt
from quayline.medallion import changes
from quayline.medallion.star import build_dimensions
from quayline.plans.inputs import (
    load_bronze_lines,
    load_current_corrections,
    load_typed_lines,
)
from quayline.session import materialise
from quayline.sources.raw import read_table, stream_table, table_path
from quayline.sources.warehouse import Warehouse
from quayline.streaming.landing import BronzeIngest, SilverClean
from quayline.streaming.late_rate import DailyLateRate
from quayline.streaming.order_risk import OrderRisk

FEED_DIR = "order_line_feed"


def incremental_line_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the daily batches into the stored order lines, keeping the latest version of each.

    Changes are ordered by event time, not arrival time. A log of processed files makes the job
    idempotent. Returns all lines, each marked as inserted, updated or kept.
    """
    lines = changes.merge_lines(
        Warehouse(spark, output),
        load_bronze_lines(spark, data_dir),
        table_path(data_dir, FEED_DIR),
    )
    return lines.select(
        "order_item_id",
        "order_id",
        "customer_id",
        "order_date_dateorders",
        "delivery_status",
        "late_delivery_risk",
        col("order_item_total").alias("net_sales"),
        col("order_profit_per_order").alias("profit"),
        "change_id",
        "_batch_id",
        changes.merge_action("is_first_load", "change_id"),
    )


def incremental_month_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored monthly summary and report which values were restated.

    Only the current and former months of changed lines are recomputed; the result matches a full
    rebuild. One row per month and market, with the values before and after.
    """
    return changes.refresh_monthly_summary(
        Warehouse(spark, output),
        load_typed_lines(spark, data_dir),
        table_path(data_dir, FEED_DIR),
    )


def incremental_fk_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count and save the foreign keys in each daily batch that are missing from the dimensions.

    Run it before loading a batch to see which dimension members must be added first.
    """
    warehouse = Warehouse(spark, output)
    dimension_names = (
        "dim_date",
        "dim_customer",
        "dim_product",
        "dim_category",
        "dim_department",
    )
    star = warehouse.find_all("gold", dimension_names) or build_dimensions(
        load_typed_lines(spark, data_dir)
    )
    dimensions = {name: star[name] for name in dimension_names}
    key_usage = materialise(
        changes.batch_key_usage(read_table(spark, data_dir, FEED_DIR), dimensions)
    )
    orphan_keys = key_usage.filter("is_orphan").drop("is_orphan")
    warehouse.overwrite("audit.missing_keys", orphan_keys)
    return changes.batch_key_coverage(key_usage)


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest available changes into bronze exactly once and return the per-batch ingestion log.

    Replayed rows are dropped and late-arriving rows are kept. Each run resumes where the last ended.
    """
    job = BronzeIngest(
        Warehouse(spark, output), stream_table(spark, data_dir, FEED_DIR)
    )
    job.catch_up()
    return job.ingestion_log()


def stream_silver_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean available changes, write them to silver and flag labels that are still corrupt.

    One row per change, cleaned with the same rules as the batch load and with PII removed.
    """
    corrections = load_current_corrections(spark, data_dir, output)
    job = SilverClean(
        Warehouse(spark, output), stream_table(spark, data_dir, FEED_DIR), corrections
    )
    job.catch_up()
    return job.table.read().select(
        "change_id",
        "order_item_id",
        "order_ts",
        "ship_ts",
        "net_sales",
        "is_late_by_days",
        "order_region_std",
        "order_country_clean",
        "order_city_clean",
        (is_corrupt("order_country_clean") | is_corrupt("order_city_clean")).alias(
            "still_corrupt"
        ),
    )


def stream_daily_late_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each market's daily late rate and alert band from the available changes.

    Each day counts the orders reported as late or on time that day, even if a later version changes
    the status. An update that arrives weeks late still restates the day it belongs to.
    """
    job = DailyLateRate(
        Warehouse(spark, output), stream_table(spark, data_dir, FEED_DIR)
    )
    job.catch_up()
    return job.rates()


def stream_order_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the state, revenue at risk and SLA penalty of each order in the change feed.

    Only the latest version of each line is used, so a correction can clear an order's risk.
    """
    job = OrderRisk(Warehouse(spark, output), stream_table(spark, data_dir, FEED_DIR))
    job.catch_up()
    return job.orders()
