"""Jobs that build and validate the silver layer and maintain the label corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from quayline.errors import DataContractError
from quayline.functions.dates import MONTH_KEY
from quayline.medallion import changes, corrections, current, quality, silver
from quayline.medallion.corrections import CORRECTED_LABELS, FIX_KEY, Corrections
from quayline.medallion.dimensions import CUSTOMER_PROFILE_COLUMNS
from quayline.medallion.facts import AMOUNT_COLUMNS, LINE_ID_COLUMNS
from quayline.operators.checks import require_equal_row_counts
from quayline.plans.inputs import (
    load_bronze_lines,
    load_current_corrections,
    load_current_lines,
)
from quayline.plans.refresh import LOADED_FILES
from quayline.plans.storing import (
    CORRECTED_TABLE,
    CURRENT_VIEW,
    DELIVERY_TABLE,
    stage_lines,
    write_silver,
)
from quayline.sources.raw import read_table
from quayline.sources.releases import Release
from quayline.sources.warehouse import Warehouse

TYPED_TABLE = "silver.order_lines_typed"
STANDARDISED_TABLE = "silver.order_lines_standardised"


def _load_upstream_tables(
    warehouse: Warehouse, bronze: DataFrame, *tables: str
) -> dict[str, DataFrame]:
    """Return the initial load, plus bronze and ``tables`` if they exist, for reconciliation."""
    stored = {table: warehouse.find(table) for table in ("bronze.order_lines", *tables)}
    return {"first_load": bronze} | {name: df for name, df in stored.items() if df}


def silver_typed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write typed lines with business column names, parsed timestamps, a late flag and no PII.

    No rows are dropped. Unparseable timestamps become null, with the raw text in a separate column.
    """
    warehouse = Warehouse(spark, output)
    bronze = load_bronze_lines(spark, data_dir)
    upstream = _load_upstream_tables(warehouse, bronze)
    stored = write_silver(
        warehouse, TYPED_TABLE, silver.to_typed_lines(bronze), **upstream
    )
    return stored.select(
        *LINE_ID_COLUMNS,
        *(
            f"{event}_{suffix}"
            for suffix in ("ts_raw", "ts", "date")
            for event in ("order", "ship")
        ),
        *AMOUNT_COLUMNS,
        "quantity",
        "unit_price",
        "catalog_price",
        "days_for_shipping_real",
        "days_for_shipment_scheduled",
        "late_delivery_risk",
        "delivery_status",
        "shipping_mode",
        "order_status",
        "market",
        "order_region",
        *silver.DESTINATION_LABELS,
        "order_zipcode",
        *CUSTOMER_PROFILE_COLUMNS,
        "product_name",
        "product_category_id",
        "product_description",
        "product_status",
        "is_late_by_days",
        "_batch_id",
    )


def silver_standardise(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lines with standardised location and channel labels and their canonical keys.

    Keys ignore case, padding and punctuation, so variants of a location share a join key in gold.
    """
    warehouse = Warehouse(spark, output)
    bronze = load_bronze_lines(spark, data_dir)
    upstream = _load_upstream_tables(warehouse, bronze, TYPED_TABLE)
    lines = silver.standardise_labels(
        upstream.get(TYPED_TABLE) or silver.to_typed_lines(bronze)
    )
    stored = write_silver(warehouse, STANDARDISED_TABLE, lines, **upstream)
    added_columns = (
        f"{label}_{suffix}"
        for suffix in ("std", "key")
        for label in silver.STANDARDISED_LABELS
    )
    return stored.select("order_item_id", *added_columns)


def silver_apply_fixes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lines with corrected country and city labels, and publish the current view.

    A label changes only on an exact match in the correction table. Consumers query the current
    view, so they needn't know which silver table is the final one. Lines already merged from
    deliveries or the change feed are preserved.
    """
    warehouse = Warehouse(spark, output)
    bronze = load_bronze_lines(spark, data_dir)
    require_equal_row_counts(
        **_load_upstream_tables(warehouse, bronze, TYPED_TABLE, STANDARDISED_TABLE)
    )
    lines = _publish_first_load(
        warehouse, bronze, load_current_corrections(spark, data_dir, output)
    )
    added_columns = (
        f"{label}_{suffix}"
        for suffix in ("clean", "clean_key")
        for label in CORRECTED_LABELS
    )
    return lines.select("order_item_id", *added_columns)


def _publish_first_load(
    warehouse: Warehouse, bronze: DataFrame, fixes: DataFrame
) -> DataFrame:
    release = Release(warehouse)
    incoming = current.from_source(bronze, current.INITIAL)
    stage_lines(release, incoming, Corrections(fixes), keep_repeats=True)
    release.publish()
    return warehouse.publish_view(CURRENT_VIEW, CORRECTED_TABLE)


def silver_quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate silver row counts, grain, null keys, unparsed timestamps and corrupt labels.

    Returns one row of counts, using the stored tables if they exist. Corrupt labels are counted
    before and after correction. The job fails if a table's row count differs from the initial
    load's. Once other sources have been merged, the current table only has to contain every line
    of the initial load.
    """
    warehouse = Warehouse(spark, output)
    bronze = load_bronze_lines(spark, data_dir)
    stages = _load_upstream_tables(warehouse, bronze, TYPED_TABLE, STANDARDISED_TABLE)
    lines = warehouse.find(CORRECTED_TABLE)
    if lines is None:
        fixes = Corrections(load_current_corrections(spark, data_dir, output))
        lines = silver.apply_corrections(
            silver.standardise_labels(silver.to_typed_lines(bronze)), fixes
        )
    if not warehouse.exists(DELIVERY_TABLE) and not warehouse.exists(LOADED_FILES):
        stages[CORRECTED_TABLE] = lines
    elif missing_count := bronze.join(lines, "order_item_id", "anti").count():
        raise DataContractError(
            f"{CORRECTED_TABLE} lacks {missing_count} rows of the first load"
        )
    bronze_rows = (
        lit(require_equal_row_counts(**stages)).cast("bigint").alias("bronze_rows")
    )
    return quality.silver_quality_metrics(lines).select(bronze_rows, "*")


def correction_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge pending corrections and backfill them across all stored lines.

    Only month partitions containing a line whose correction changed are rewritten; bronze is not
    modified. Returns the labels that differ from the result of applying ``text_fixes`` alone, or
    are still corrupt, with their line and order counts.
    """
    warehouse = Warehouse(spark, output)
    seed = read_table(spark, data_dir, "text_fixes")
    if CORRECTED_TABLE not in warehouse.manifest():
        _publish_first_load(warehouse, load_bronze_lines(spark, data_dir), seed)
    merged = changes.merge_corrections(
        warehouse, seed, read_table(spark, data_dir, "text_fix_batches")
    )

    release = Release(warehouse)
    fixes = Corrections(merged)
    existing_lines = release.find(CORRECTED_TABLE)
    fix_columns = [f"{name}_fix" for name in CORRECTED_LABELS]
    restated = silver.apply_corrections(
        existing_lines.withColumn("was", array(*fix_columns)), fixes
    )
    if months := current.months_of(restated.filter(col("was") != array(*fix_columns))):
        backfill_lines = silver.apply_corrections(
            existing_lines.filter(col(MONTH_KEY).isin(months)), fixes
        )
        release.stage(CORRECTED_TABLE, backfill_lines, MONTH_KEY, months)
        require_equal_row_counts(
            before=existing_lines, after=release.find(CORRECTED_TABLE)
        )
        release.publish()
    return corrections.label_changes(
        warehouse.publish_view(CURRENT_VIEW, CORRECTED_TABLE), seed
    )


def text_fixes_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert pending batches of label corrections into the stored correction table.

    The latest entry of the latest batch takes precedence, even if it withdraws a correction.
    Returns the full table, with each label marked as inserted, updated or kept.
    """
    merged = changes.merge_corrections(
        Warehouse(spark, output),
        read_table(spark, data_dir, "text_fixes"),
        read_table(spark, data_dir, "text_fix_batches"),
    )
    action = changes.merge_action("is_seeded", "last_batch_no")
    return merged.select(*FIX_KEY, "good_value", "last_batch_no", action)


def text_fix_backlog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List corrupt labels that have no correction yet, each with a suggested spelling to review.

    The suggestion is the most frequent valid label that matches the uncorrupted characters.
    Suggestions are not applied automatically; they must be entered manually.
    """
    lines = load_current_lines(spark, data_dir, output)
    return corrections.backlog(lines, load_current_corrections(spark, data_dir, output))


def city_spelling_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group all spellings and former names of a city under one display label.

    Corrections are followed transitively in both directions. Returns one row per observed label.
    """
    lines = load_current_lines(spark, data_dir, output)
    return corrections.city_clusters(
        lines, load_current_corrections(spark, data_dir, output)
    )
