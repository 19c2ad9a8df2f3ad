"""Data quality checks for the raw load, silver and gold. Issues are reported, never repaired."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from quayline.functions.numbers import ratio
from quayline.functions.text import REPLACEMENT_CHARACTER, is_corrupt
from quayline.medallion.corrections import CORRECTED_LABELS
from quayline.medallion.star import (
    DIMENSION_KEYS,
    FACTS,
    RELATIONSHIPS,
    TABLE_KEYS,
    Star,
)
from quayline.operators.joins import join_groups
from quayline.operators.reshape import create_literal_df, explode_records, union_by_name

GOLD_CHECKS_TABLE = "audit.gold_checks"
KEY_COLUMNS = ("order_item_id", "order_id", "customer_id", "product_card_id")

# 2^14 buckets give a standard error of 0.8% in about 8 KB.
SKETCH_PRECISION = 14
SKETCH_GROUPS = 1024


def check_status(passed: Column, severity: str | Column = "FAIL") -> Column:
    """Return 'PASS' if the check passed, otherwise ``severity``."""
    return when(passed, "PASS").otherwise(severity)


def _count_nulls(column: str) -> Column:
    return count_if(isnull(column))


def _count_distinct_lines(df: DataFrame) -> Column:
    """Count distinct line ids in a subquery, to avoid shuffling the other aggregates with them."""
    return (
        df.agg(count_distinct("order_item_id")).scalar().alias("distinct_order_item_id")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column for nulls, corrupt and padded text, and approximate distinct count.

    Runs in one pass with a fixed-size HLL sketch per column, shuffling sketches rather than rows.
    Sketches are merged by task group and then by column, so no task receives all of them.
    """

    def build_profile(name: str, data_type: str) -> Column:
        quoted_name = f"`{name}`"
        corrupt_count = padded_count = max_length = "NULL"
        if data_type == "string":
            corrupt_count = f"count(1) FILTER (WHERE contains({quoted_name}, '{REPLACEMENT_CHARACTER}'))"
            padded_count = (
                f"count(1) FILTER (WHERE {quoted_name} LIKE ANY (' %', '% '))"
            )
            max_length = f"coalesce(max(length({quoted_name})), 0)"
        sketch = f"hll_sketch_agg(nvl2({quoted_name}, xxhash64({quoted_name}), NULL), {SKETCH_PRECISION})"
        metrics = (
            "count(_tasks) AS row_count",
            f"count(_tasks) - count({quoted_name}) AS null_rows",
            f"bigint({corrupt_count}) AS corrupt_rows",
            f"bigint({padded_count}) AS padded_rows",
            f"int({max_length}) AS max_length",
            f"{sketch} AS sketch",
        )
        return struct(lit(name).alias("column_name"), *map(expr, metrics))

    profiles = array(*(build_profile(name, data_type) for name, data_type in df.dtypes))
    tagged = df.withColumn("_tasks", spark_partition_id() % SKETCH_GROUPS)
    # An all-null placeholder row keeps an empty table's columns in the result and isn't counted.
    placeholder = create_literal_df(df.sparkSession, "_tasks int", [[None]])
    partial_profiles = (
        union_by_name([tagged, placeholder])
        .groupBy("_tasks")
        .agg(profiles.alias("profiles"))
    )
    count_columns = ("row_count", "null_rows", "corrupt_rows", "padded_rows")
    by_column = partial_profiles.select(inline("profiles")).groupBy("column_name")
    return by_column.agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.max("max_length").alias("max_length"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_values"),
    )


def silver_quality_metrics(silver: DataFrame) -> DataFrame:
    """Summarise corrected silver in one row: grain, null keys, unparsed timestamps, corrections."""
    counts = silver.agg(
        count("*").alias("silver_rows"),
        *(
            _count_nulls(name).alias(f"null_{name}")
            for name in (*KEY_COLUMNS, "order_zipcode")
        ),
        *(
            _count_nulls(name).alias(f"{name}_nulls")
            for name in ("order_ts", "ship_ts")
        ),
        *(
            count_if(col(name) != col(f"{name}_std")).alias(f"{name}_corrected")
            for name in ("order_region", "market", "shipping_mode")
        ),
        *(
            count_if(is_corrupt(name)).alias(f"bad_{name}")
            for name in ("order_country", "order_city")
        ),
        *(
            count_if(is_corrupt(f"{name}_clean")).alias(f"bad_{name}_after")
            for name in CORRECTED_LABELS
        ),
    )
    return counts.select(
        "silver_rows", _count_distinct_lines(silver), *counts.columns[1:]
    )


def fact_quality_metrics(sales: DataFrame, fulfilment: DataFrame) -> DataFrame:
    """Summarise both facts in one row: grain, null keys, and amount and delivery measure ranges."""
    variance = col("shipping_days_variance")
    delivery_metrics = fulfilment.agg(
        struct(
            _count_nulls("ship_date_key").alias("null_ship_date_key"),
            F.min(variance).alias("min_variance"),
            F.max(variance).alias("max_variance"),
            count_if(variance > 0).alias("late_lines"),
        )
    )
    null_keys = {
        f"null_{name}": _count_nulls(name) for name in (*KEY_COLUMNS, "order_date_key")
    }
    ranges = {
        "min_discount_rate": F.min("discount_rate"),
        "max_discount_rate": F.max("discount_rate"),
        "min_net_sales": F.min("net_sales"),
        "min_gross_sales": F.min("gross_sales"),
        "min_profit": F.min("profit"),
    }
    sales_metrics = sales.agg(
        count("*").alias("total_lines"),
        *(value.alias(name) for name, value in (null_keys | ranges).items()),
    )
    return sales_metrics.withColumn("delivery", delivery_metrics.scalar()).select(
        "total_lines",
        _count_distinct_lines(sales),
        *null_keys,
        "delivery.null_ship_date_key",
        *ranges,
        "delivery.min_variance",
        "delivery.max_variance",
        "delivery.late_lines",
    )


def check_key_uniqueness(star: Star) -> DataFrame:
    """Count rows and distinct non-null keys per table. A table passes if the counts match."""
    spark = next(iter(star.values())).sparkSession
    keys = union_by_name(
        df.select(
            lit(name).alias("table_name"),
            col(TABLE_KEYS[name]).cast("bigint").alias("key"),
            lit(1).alias("rows"),
        )
        for name, df in star.items()
    )
    # A zero-count placeholder row per table keeps empty tables in the report.
    placeholders = create_literal_df(
        spark, "table_name string, rows int", ((name, 0) for name in star)
    )
    key_counts = (
        union_by_name([keys, placeholders])
        .groupBy("table_name", "key")
        .agg(F.sum("rows").alias("rows"))
    )
    table_counts = key_counts.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"), count("key").alias("distinct_keys")
    )
    return table_counts.withColumn(
        "status", check_status(col("row_count") == col("distinct_keys"))
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate non-null keys with their row counts."""
    counts = df.dropna(subset=key).groupBy(key).agg(count("*").alias("key_rows"))
    return counts.filter("key_rows > 1")


def foreign_key_usage(fact: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count ``rows`` per ``dimension`` and ``key`` for each foreign key in the fact.

    One pass covers all relationships. Aggregating before the join means that even a heavily skewed
    key is looked up once. Every key in the star schema is a 64-bit integer or its string form.
    """
    references = (
        {"dimension": name, "key": col(foreign_key).cast("bigint")}
        for name, (foreign_key, _) in RELATIONSHIPS.items()
        if foreign_key in fact.columns
    )
    usage = explode_records(fact, group_by, references).groupBy(
        *group_by, "dimension", "key"
    )
    return usage.agg(count("*").alias("rows"))


def flag_orphans(usage: DataFrame, star: Star) -> DataFrame:
    """Add ``is_orphan`` to key usage, true for non-null keys missing from their dimension."""
    members = union_by_name(
        star[dimension].select(
            lit(name).alias("dimension"),
            col(DIMENSION_KEYS[dimension]).cast("bigint").alias("key"),
        )
        for name, (_, dimension) in RELATIONSHIPS.items()
        if dimension in star
    )
    distinct_members = members.distinct().withColumn("is_member", lit(True))
    joined = join_groups(usage, distinct_members, ["dimension", "key"], "left")
    is_orphan = isnotnull("key") & isnull("is_member")
    return joined.withColumn("is_orphan", is_orphan).drop("is_member")


def count_rows_where(condition: Column) -> Column:
    """Sum the fact row counts in key usage where ``condition`` holds."""
    return F.sum(when(condition, col("rows")).otherwise(0))


def key_coverage(star: Star, count_null_keys: bool = True) -> DataFrame:
    """Return the share of rows with a matching dimension key, per fact and relationship.

    If ``count_null_keys`` is false, null keys are reported but don't reduce coverage.
    """
    facts = {name: df for name, df in star.items() if name not in DIMENSION_KEYS}
    usage = union_by_name(
        foreign_key_usage(facts[n]).withColumn("fact_table", lit(n)) for n in facts
    )
    # A zero-count placeholder row per relationship keeps empty facts in the report.
    placeholder_rows = (
        (fact, name, 0)
        for fact, df in facts.items()
        for name, relationship in RELATIONSHIPS.items()
        if relationship.foreign_key in df.columns
    )
    schema = "fact_table string, dimension string, rows int"
    placeholders = create_literal_df(usage.sparkSession, schema, placeholder_rows)
    counts = (
        union_by_name([flag_orphans(usage, star), placeholders])
        .groupBy("fact_table", "dimension")
        .agg(
            F.sum("rows").alias("fact_rows"),
            count_rows_where(isnull("key")).alias("null_keys"),
            count_rows_where(col("is_orphan")).alias("orphan_keys"),
        )
    )
    unmatched_count = col("orphan_keys") + (col("null_keys") if count_null_keys else 0)
    return counts.withColumns(
        {
            "coverage": 1 - ratio(unmatched_count, "fact_rows"),
            "status": check_status(unmatched_count == 0),
        }
    )


def run_star_checks(star: Star, expected_lines: int) -> DataFrame:
    """Run all star schema checks and return one table of observed and expected values.

    'FAIL' indicates a build error: a fact has the wrong row count or an orphan foreign key. 'WARN'
    indicates a source data issue: duplicate lines, null keys or conflicting attributes for a
    dimension member.
    """

    def build_check(
        name: str, observed: str, expected: Column | int, severity: str
    ) -> dict:
        return {
            "check_name": name,
            "observed": col(observed),
            "expected": lit(expected).cast("bigint"),
            "status": check_status(col(observed) == expected, severity),
        }

    uniqueness = check_key_uniqueness(star).withColumnRenamed("table_name", "subject")
    table_checks = [
        build_check("row_count", "row_count", expected_lines, "FAIL"),
        build_check("unique_keys", "distinct_keys", col("row_count"), "WARN"),
    ]
    coverage = key_coverage(star).withColumn(
        "subject", concat_ws(".", "fact_table", "dimension")
    )
    foreign_key_checks = [
        build_check("orphan_keys", "orphan_keys", 0, "FAIL"),
        build_check("null_keys", "null_keys", 0, "WARN"),
    ]
    is_applicable = (col("check_name") != "row_count") | col("subject").isin(*FACTS)
    return (
        explode_records(uniqueness, ["subject"], table_checks)
        .filter(is_applicable)
        .unionByName(explode_records(coverage, ["subject"], foreign_key_checks))
    )
