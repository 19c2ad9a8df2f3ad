"""Writers for the medallion layers, with their validation checks and audit logging."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, current_timestamp, lit

from quayline.errors import DataContractError
from quayline.functions.dates import MONTH_KEY
from quayline.functions.numbers import or_zero
from quayline.medallion import bronze, current, quality, silver
from quayline.medallion.corrections import Corrections
from quayline.medallion.dimensions import HASH_KEYS, first_purchases
from quayline.medallion.enrichment import with_promotion_flag
from quayline.medallion.star import FACTS, Star, build_dimensions, build_facts
from quayline.operators.checks import (
    require_columns_absent,
    require_equal_row_counts,
    require_string_columns,
)
from quayline.operators.joins import lookup_join
from quayline.session import run_concurrently
from quayline.sources.releases import Release
from quayline.sources.schemas import ORDER_LINES_SCHEMA, PII_COLUMNS
from quayline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DELIVERY_TABLE = "bronze.delivered_order_lines"
CORRECTED_TABLE = "silver.order_lines_corrected"
CURRENT_VIEW = "silver.order_lines_current"
GOLD_EXPORT = "export.gold"


def write_bronze(warehouse: Warehouse, landing: DataFrame, batch_id: str) -> DataFrame:
    """Overwrite bronze with the delivered records, and log the loaded and rejected row counts.

    The table is partitioned by outcome, so a single pass loads valid records and quarantines the
    rest, and queries for valid records never scan the rejected ones.
    """
    parsed = bronze.with_audit_columns(bronze.parse_records(landing), batch_id)
    records = warehouse.overwrite(DELIVERY_TABLE, parsed, partition_by=["outcome"])
    is_loaded = col("outcome") == bronze.LOADED
    counts = records.agg(
        lit(batch_id).alias("batch_id"),
        current_timestamp().alias("logged_at"),
        count_if(is_loaded).alias("loaded_rows"),
        count_if(~is_loaded).alias("rejected_rows"),
        lit(len(ORDER_LINES_SCHEMA)).alias("columns"),
    )
    warehouse.append("audit.ingestion_log", counts)
    return records


def write_silver(
    warehouse: Warehouse, table: str, lines: DataFrame, **upstream: DataFrame
) -> DataFrame:
    """Write a silver table, checking that it has no PII and matches the ``upstream`` row counts."""
    require_columns_absent(lines, PII_COLUMNS)
    stored = warehouse.overwrite(table, lines)
    log.info(
        "%s holds %d rows", table, require_equal_row_counts(**upstream, stored=stored)
    )
    return stored


def stage_lines(
    release: Release, incoming: DataFrame, fixes: Corrections, keep_repeats: bool
) -> DataFrame:
    """Merge typed lines into the current silver table, and return the full staged table.

    Only the affected month partitions are cleaned and rewritten.
    """
    if CORRECTED_TABLE not in release.tables and (
        unversioned := release.find(CORRECTED_TABLE)
    ):
        release.stage(CORRECTED_TABLE, current.with_lineage(unversioned), MONTH_KEY)
    lines, months = current.merge(release.find(CORRECTED_TABLE), incoming, keep_repeats)
    cleaned = silver.apply_corrections(
        silver.standardise_labels(lines.hint("rebalance", MONTH_KEY)), fixes
    )
    require_columns_absent(cleaned, PII_COLUMNS)
    stored = release.stage(CORRECTED_TABLE, cleaned, MONTH_KEY, months)
    require_equal_row_counts(typed=lines, stored=stored)
    return release.find(CORRECTED_TABLE)


def stage_star(release: Release, use_corrected_labels: bool) -> dict[str, DataFrame]:
    """Refresh the star schema from current silver, then validate and return the staged tables.

    Each fact table records its source silver folders, and only the month partitions whose source
    folder has changed are rewritten.
    """
    lines = release.find(CORRECTED_TABLE)
    lines = silver.promote_corrections(lines) if use_corrected_labels else lines
    label_mode = "corrected" if use_corrected_labels else "delivered"
    sources = [
        f"{label_mode}/{folder}"
        for folder in release.tables[CORRECTED_TABLE]["folders"]
    ]

    def stage_table(name: str, df: DataFrame, *partition_args) -> None:
        stored = release.stage(
            f"gold.{name}", _with_storage_columns(name, df, lines), *partition_args
        )
        require_string_columns(stored, HASH_KEYS)

    def stage_fact(name: str) -> None:
        affected_lines, months = lines, None
        if built_from := release.tables.get(f"gold.{name}", {}).get("built_from"):
            months = {
                int(folder.rpartition("=")[2]) for folder in {*built_from} ^ {*sources}
            }
            affected_lines = lines.filter(col(MONTH_KEY).isin(months))
        stage_table(name, build_facts(affected_lines)[name], MONTH_KEY, months)
        release.tables[f"gold.{name}"]["built_from"] = sources

    dimension_tasks = {
        name: partial(stage_table, name, df)
        for name, df in build_dimensions(lines).items()
    }
    run_concurrently(
        release.spark,
        {name: partial(stage_fact, name) for name in FACTS} | dimension_tasks,
    )
    star = {name: release.find(f"gold.{name}") for name in (*FACTS, *dimension_tasks)}
    _require_checks_passed(
        release.stage(
            quality.GOLD_CHECKS_TABLE, quality.run_star_checks(star, lines.count())
        )
    )
    return star


def write_gold(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    lines: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Overwrite gold tables in place, then verify that hash keys are strings in the written files.

    The customer dimension requires ``lines`` for its first-purchase columns.
    """

    def write_table(name: str) -> DataFrame:
        df = _with_storage_columns(name, tables[name], lines)
        stored = warehouse.overwrite(f"gold.{name}", df, {MONTH_KEY} & {*df.columns})
        if set(HASH_KEYS) & set(df.columns):
            require_string_columns(warehouse.read(f"gold.{name}"), HASH_KEYS)
        return stored.select(*tables[name].columns)

    return run_concurrently(
        warehouse.spark, {name: partial(write_table, name) for name in tables}
    )


def _with_storage_columns(
    name: str, df: DataFrame, lines: DataFrame | None
) -> DataFrame:
    """Add the columns that a gold table is always stored with, whichever job builds it."""
    require_columns_absent(df, PII_COLUMNS)
    if name == "dim_customer":
        return lookup_join(df, first_purchases(lines), ["customer_id"])
    if name == "fact_sales":
        df = with_promotion_flag(df)
    if name.startswith("fact_"):
        return df.withColumn(
            MONTH_KEY, or_zero(col("order_date_key") / 100).cast("int")
        )
    return df


def validate_star(
    warehouse: Warehouse, table: str, star: Star, expected_line_count: int
) -> None:
    """Write the star schema's check results to ``table``, and raise if any check fails."""
    _require_checks_passed(
        warehouse.overwrite(table, quality.run_star_checks(star, expected_line_count))
    )


def _require_checks_passed(checks: DataFrame) -> None:
    if failed := checks.filter("status = 'FAIL'").collect():
        raise DataContractError(f"the star failed its checks: {failed}")
