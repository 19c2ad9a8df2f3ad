"""Incremental updates to stored tables from the daily change feed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    now,
    nullifzero,
    pmod,
    when,
)
from pyspark.sql.types import StructType

from quayline.functions.dates import (
    MONTH_KEY,
    date_key,
    date_of_key,
    month_key,
    year_month,
)
from quayline.functions.numbers import or_zero, ratio
from quayline.medallion import quality, silver
from quayline.medallion.bronze import with_audit_columns
from quayline.medallion.corrections import FIX_KEY, one_fix_per_label
from quayline.medallion.star import Star
from quayline.operators.checks import require_unique
from quayline.operators.joins import Lookup, join_groups
from quayline.operators.merge import (
    ID_RANGE_COLUMN,
    MergeTable,
    deduplicate_latest,
    deduplicate_latest_sparse,
    with_id_range,
)
from quayline.semantic.groups import evaluate
from quayline.session import materialise
from quayline.sources.raw import (
    collect_escaped_paths,
    read_files,
    list_new_or_modified_files,
)
from quayline.sources.schemas import RAW_TABLE_SCHEMAS, to_ddl
from quayline.sources.warehouse import Warehouse

LINE_KEY = ("order_item_id",)
# Columns that order the versions of a line, regardless of arrival order.
VERSION_COLUMNS = ("changed_at", "change_id")

SUMMARY_KEYS = (MONTH_KEY, "market")
FIRST_LOAD_KEYS = ("first_month_key", "first_market")
SUMMARY_MEASURES = ("lines", "net_sales", "late_orders")


def build_bronze_changes(feed: DataFrame) -> DataFrame:
    """Add audit columns to the change feed, using each row's source batch id."""
    return with_audit_columns(feed, col("batch_id"))


def build_typed_changes(feed: DataFrame) -> DataFrame:
    """Convert the change feed to typed silver lines, keeping the version columns."""
    return silver.to_typed_lines(build_bronze_changes(feed), carry=VERSION_COLUMNS)


def merge_action(existed_column: str, change_column: str) -> Column:
    """Classify a merged row as inserted, updated or kept, based on its origin and last change."""
    action = when(~col(existed_column), "inserted").when(
        isnotnull(change_column), "updated"
    )
    return action.otherwise("kept").alias("action")


@contextmanager
def unapplied_changes(
    warehouse: Warehouse, job: str, feed_path: str
) -> Iterator[DataFrame | None]:
    """Yield the rows of the feed files that ``job`` hasn't applied, or None if there are none.

    Once the block succeeds, the files and their batches are recorded in the audit layer.
    """
    checkpoint_table = f"audit.{job}_files"
    applied_files = (
        warehouse.read(checkpoint_table) if warehouse.exists(checkpoint_table) else None
    )
    pending_files = list_new_or_modified_files(
        warehouse.spark, feed_path, applied_files
    )
    if not (paths := collect_escaped_paths(pending_files)):
        yield None
        return
    pending_changes = read_files(warehouse.spark, "order_line_feed", paths)
    yield pending_changes
    batches = pending_changes.groupBy("batch_id").agg(
        count_distinct("change_id").alias("changes")
    )
    warehouse.append(f"audit.{job}_batches", batches.withColumn("applied_at", now()))
    warehouse.append(checkpoint_table, pending_files)


def get_corrections_table(warehouse: Warehouse) -> MergeTable:
    """Return the corrections table: one row per label, with the entry that last updated it."""
    lineage = {
        "last_batch_no": "int",
        "last_entry_id": "bigint",
        "is_seeded": "boolean",
    }
    schema = StructType.fromDDL(
        to_ddl(RAW_TABLE_SCHEMAS["text_fixes"] | lineage | {"shard": "int"})
    )
    return MergeTable(warehouse, "silver.text_fixes", schema, "shard")


def merge_corrections(
    warehouse: Warehouse, seed: DataFrame, batches: DataFrame
) -> DataFrame:
    """Upsert correction batches into the corrections table, initialised from ``seed``."""
    shard = pmod(F.hash("field"), 8)
    seeded = one_fix_per_label(seed).withColumns(
        {
            "last_batch_no": lit(None).cast("int"),
            "last_entry_id": lit(None).cast("bigint"),
            "is_seeded": lit(True),
            "shard": shard,
        }
    )
    table = get_corrections_table(warehouse)
    entries = batches.withColumnsRenamed(
        {"batch_no": "last_batch_no", "entry_id": "last_entry_id"}
    )
    entries = entries.withColumns({"is_seeded": lit(False), "shard": shard})
    table.upsert(
        entries, FIX_KEY, ["last_batch_no", "last_entry_id"], ["is_seeded"], seeded
    )
    return table.read()


def merge_lines(
    warehouse: Warehouse, first_load: DataFrame, feed_path: str
) -> DataFrame:
    """Upsert new feed files into the lines table, initialised from the audited ``first_load``.

    All pending batches are merged in one pass, since their order doesn't matter. Only the affected
    id range partitions are read, rewritten and checked for duplicates.
    """

    def with_merge_columns(lines: DataFrame, is_first_load: bool) -> DataFrame:
        return with_id_range(
            lines.withColumn("is_first_load", lit(is_first_load)), *LINE_KEY
        )

    initial_lines = with_merge_columns(_with_initial_version(first_load), True)
    table = MergeTable(
        warehouse, "bronze.order_lines_latest", initial_lines.schema, ID_RANGE_COLUMN
    )
    seed = (
        None
        if table.exists()
        else deduplicate_latest_sparse(initial_lines, LINE_KEY, VERSION_COLUMNS)
    )
    with unapplied_changes(
        warehouse, "order_lines_latest", feed_path
    ) as pending_changes:
        if pending_changes is not None:
            changes = with_merge_columns(build_bronze_changes(pending_changes), False)
            table.upsert(
                changes,
                [ID_RANGE_COLUMN, *LINE_KEY],
                VERSION_COLUMNS,
                keep=["is_first_load"],
                seed=seed,
            )
            require_unique(
                table.near(changes) if seed is None else table.read(), *LINE_KEY
            )
        elif seed is not None:
            table.replace_partitions(seed)
            require_unique(table.read(), *LINE_KEY)
    return table.read()


def _with_initial_version(lines: DataFrame) -> DataFrame:
    """Add null version columns to first-load lines, so that any change supersedes them."""
    types = RAW_TABLE_SCHEMAS["order_line_feed"]
    return lines.withColumns(
        {name: lit(None).cast(types[name]) for name in VERSION_COLUMNS}
    )


def refresh_monthly_summary(
    warehouse: Warehouse, lines: DataFrame, feed_path: str
) -> DataFrame:
    """Recompute the months affected by new feed files and return first-load and current measures.

    The first load is read only once, into a narrow state table of each line's latest version.
    """
    initial_lines = _select_summary_columns(
        _with_initial_version(lines), is_first_load=True
    )
    state_table = MergeTable(
        warehouse, "state.summary_lines", initial_lines.schema, ID_RANGE_COLUMN
    )
    if not state_table.exists():
        state_table.replace_partitions(initial_lines.distinct())
    if not warehouse.exists("gold.monthly_summary_first_load"):
        first_summary = evaluate(state_table.read(), SUMMARY_MEASURES, SUMMARY_KEYS)
        warehouse.overwrite("gold.monthly_summary_first_load", first_summary)
    before = warehouse.read("gold.monthly_summary_first_load")
    summary_seed = before.withColumn("touched", lit(False))
    summary_table = MergeTable(
        warehouse, "gold.monthly_summary", summary_seed.schema, MONTH_KEY
    )
    if not summary_table.exists():
        summary_table.replace_partitions(summary_seed)

    with unapplied_changes(warehouse, "monthly_summary", feed_path) as pending_changes:
        if pending_changes is not None:
            changes = materialise(
                _select_summary_columns(
                    build_typed_changes(pending_changes), is_first_load=False
                )
            )
            # Update the summary first: the state upsert overwrites each line's previous month.
            summary_table.replace_partitions(
                _recompute_stale_months(summary_table, state_table, changes)
            )
            state_table.upsert(
                changes,
                [ID_RANGE_COLUMN, *LINE_KEY],
                VERSION_COLUMNS,
                keep=FIRST_LOAD_KEYS,
            )

    def add_measure_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in SUMMARY_MEASURES}
        )

    after = add_measure_suffix(summary_table.read(), "after")
    measure_columns = [
        f"{name}_{suffix}"
        for name in SUMMARY_MEASURES
        for suffix in ("before", "after")
    ]
    month = year_month(date_of_key(nullifzero(MONTH_KEY) * 100 + 1)).alias("year_month")
    return (
        join_groups(after, add_measure_suffix(before, "before"), SUMMARY_KEYS, "left")
        .select(
            month,
            "market",
            *(or_zero(name).alias(name) for name in measure_columns),
            "touched",
        )
        .filter("lines_before > 0 OR lines_after > 0")
    )


def _select_summary_columns(lines: DataFrame, is_first_load: bool) -> DataFrame:
    """Select the summary's input columns, including each line's first-load grouping keys."""
    group_keys = (or_zero(month_key("order_date")), col("market"))
    return with_id_range(lines, *LINE_KEY).select(
        *(key.alias(name) for key, name in zip(group_keys, SUMMARY_KEYS)),
        *(
            when(lit(is_first_load), key).alias(name)
            for key, name in zip(group_keys, FIRST_LOAD_KEYS)
        ),
        *(
            *LINE_KEY,
            *VERSION_COLUMNS,
            "order_id",
            "net_sales",
            "late_delivery_risk",
            ID_RANGE_COLUMN,
        ),
    )


def _recompute_stale_months(
    summary_table: MergeTable, state_table: MergeTable, changes: DataFrame
) -> DataFrame:
    """Recompute the summary for stale months. Groups with no remaining lines are kept as zeros."""
    changed_keys = Lookup(changes.select(*LINE_KEY).distinct(), LINE_KEY)
    history = materialise(
        changed_keys.join(state_table.near(changes), "semi").unionByName(changes)
    )
    stale_months = summary_table.partitions_of(history)

    # Id ranges correlate with time, so Parquet statistics skip most files from other months.
    is_stale = col(MONTH_KEY).isin(stale_months)
    was_stale = col(FIRST_LOAD_KEYS[0]).isin(stale_months)
    other_lines = changed_keys.join(
        state_table.read().filter(is_stale | was_stale), "anti"
    )
    lines = other_lines.unionByName(
        deduplicate_latest(history, LINE_KEY, VERSION_COLUMNS)
    ).filter(is_stale)
    measures = evaluate(lines, SUMMARY_MEASURES, SUMMARY_KEYS)

    is_changed = isnotnull("change_id")
    first_load_groups = (
        other_lines.filter(is_changed)
        .unionByName(history)
        .select(*FIRST_LOAD_KEYS, lit(True))
    )
    groups = (
        summary_table.read()
        .select(*SUMMARY_KEYS, lit(False).alias("touched"))
        .union(lines.select(*SUMMARY_KEYS, is_changed))
        .union(first_load_groups)
        .filter(is_stale)
        .groupBy(*SUMMARY_KEYS)
        .agg(bool_or("touched").alias("touched"))
    )
    return join_groups(groups, measures, SUMMARY_KEYS, "left").fillna(
        0, SUMMARY_MEASURES
    )


def batch_key_usage(feed: DataFrame, star: Star) -> DataFrame:
    """Count changes per batch, dimension and key, flagging keys missing from ``star``."""
    keys = build_typed_changes(feed).select(
        "change_id",
        col("_batch_id").alias("batch_id"),
        date_key("order_date").alias("order_date_key"),
        date_key("ship_date").alias("ship_date_key"),
        "customer_id",
        "product_card_id",
        "category_id",
        "department_id",
    )
    return quality.flag_orphans(
        quality.foreign_key_usage(keys.distinct(), ["batch_id"]), star
    )


def batch_key_coverage(usage: DataFrame) -> DataFrame:
    """Aggregate key usage per batch and dimension. Null keys don't reduce coverage."""
    is_orphan = col("is_orphan")
    counts = usage.groupBy("batch_id", "dimension").agg(
        F.sum("rows").alias("fact_rows"),
        quality.count_rows_where(isnull("key")).alias("null_keys"),
        quality.count_rows_where(is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("new_members"),
    )
    return counts.withColumn("coverage", 1 - ratio("orphan_rows", "fact_rows"))
