"""Jobs that build and validate the gold star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayline.medallion import dimensions, facts, quality, silver
from quayline.medallion.corrections import CORRECTED_DESTINATION, Corrections
from quayline.medallion.star import DIMENSION_KEYS, FACTS, build_facts, build_star
from quayline.operators.checks import require_equal_row_counts, require_unique
from quayline.operators.joins import lookup_join
from quayline.operators.reshape import union_by_name
from quayline.plans.inputs import (
    load_current_corrections,
    load_current_lines,
    load_current_star,
)
from quayline.plans.storing import write_gold
from quayline.session import materialise
from quayline.sources.warehouse import Warehouse


def _store(
    warehouse: Warehouse, name: str, df: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    return write_gold(warehouse, {name: df}, lines)[name]


def _store_dimension(
    warehouse: Warehouse, name: str, df: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Write a dimension table and an audit table of its duplicate keys."""
    stored_df = _store(warehouse, name, df, lines)
    duplicate_keys = quality.find_duplicate_keys(stored_df, DIMENSION_KEYS[name])
    warehouse.overwrite(f"audit.{name}_repeated_keys", duplicate_keys)
    return stored_df


def gold_star_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both fact tables and all eight dimensions, and report row counts and key uniqueness.

    A table with duplicate keys is marked as failed but still written, because the source has
    conflicting attributes for some customers, products and locations.
    """
    lines = load_current_lines(spark, data_dir, output)
    return quality.check_key_uniqueness(
        write_gold(Warehouse(spark, output), build_star(lines), lines)
    )


def gold_fact_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sales fact table with date, geography, channel and discount-band keys.

    One row per source line, including duplicates, so that totals reconcile with the source.
    """
    fact = facts.fact_sales(load_current_lines(spark, data_dir, output))
    return _store(Warehouse(spark, output), "fact_sales", fact).drop(
        "market", "_ingest_ts"
    )


def gold_fact_fulfilment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fulfilment fact table with order and ship date keys and the shipping variance.

    It shares its grain and keys with the sales fact, so the same filters apply to both.
    """
    fact = facts.fact_fulfilment(load_current_lines(spark, data_dir, output))
    return _store(Warehouse(spark, output), "fact_fulfilment", fact).drop(
        "market", "_ingest_ts"
    )


def gold_fact_order_item(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the denormalised fact table with each line's sales, delivery and destination columns.

    Supports ad-hoc queries without joins. Foreign key coverage is checked, using the stored
    dimensions where they exist, and written to the audit layer.
    """
    warehouse = Warehouse(spark, output)
    lines = load_current_lines(spark, data_dir, output)
    fact = _store(warehouse, "fact_order_item", facts.fact_order_item(lines))
    require_equal_row_counts(silver=lines, fact_order_item=fact)
    star = {"fact_order_item": fact.drop("category_id", "department_id")}
    for builder in (
        dimensions.dim_customer,
        dimensions.dim_product,
        dimensions.dim_date,
    ):
        star[builder.__name__] = warehouse.find(f"gold.{builder.__name__}") or builder(
            lines
        )
    warehouse.overwrite(
        "audit.fact_order_item_key_coverage", quality.key_coverage(star)
    )
    return fact.drop("_ingest_ts")


def gold_dim_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the date dimension, covering every order and ship date.

    It has no gaps, so that days without sales still appear in a time series.
    """
    calendar = dimensions.dim_date(load_current_lines(spark, data_dir, output))
    return _store(Warehouse(spark, output), "dim_date", calendar)


def gold_dim_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the customer dimension with one row per distinct profile, excluding PII.

    A customer who moved or changed segment has multiple rows; those ids go to an audit table.
    """
    warehouse = Warehouse(spark, output)
    lines = load_current_lines(spark, data_dir, output)
    return _store_dimension(
        warehouse, "dim_customer", dimensions.dim_customer(lines), lines
    )


def gold_dim_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the product dimension with one row per distinct description, and flag duplicate ids.

    A ``key_rows`` value above 1 means that joining on that id would fan out sales rows.
    """
    products = dimensions.dim_product(load_current_lines(spark, data_dir, output))
    stored_df = _store(Warehouse(spark, output), "dim_product", products)
    return dimensions.with_key_row_count(stored_df, "product_card_id")


def gold_dim_geo(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the geography dimension: destination country, state and city with a surrogate key.

    All spelling variants are kept. Duplicate keys are written to an audit table.
    """
    destinations = dimensions.dim_geo(load_current_lines(spark, data_dir, output))
    return _store_dimension(Warehouse(spark, output), "dim_geo", destinations)


def gold_dim_geo_corrected(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corrected geography dimension with one row per ``geo_key`` in the fact tables.

    Joining a fact table to it preserves the row count. Corrupt and valid spellings of a location
    share the same labels and ``corrected_geo_key``, so their sales aggregate together.
    """
    label_cols = silver.DESTINATION_LABELS
    distinct_labels = (
        load_current_lines(spark, data_dir, output).select(*label_cols).distinct()
    )
    keyed_df = dimensions.with_hash_keys(
        distinct_labels, ["geo_key"]
    ).withColumnRenamed("geo_key", "key")
    corrections = Corrections(load_current_corrections(spark, data_dir, output))
    corrected_df = silver.promote_corrections(
        silver.apply_corrections(keyed_df, corrections, CORRECTED_DESTINATION)
    )
    rekeyed_df = dimensions.with_hash_keys(corrected_df, ["geo_key"]).select(
        "key", *label_cols, "geo_key"
    )
    destinations = materialise(
        rekeyed_df.toDF("geo_key", "country", "state", "city", "corrected_geo_key")
    )
    # Deduplication prefers a valid spelling for each key, since U+FFFD sorts after letters.
    key_mapping = dimensions.deduplicate_dimension(destinations, "geo_key")[
        "geo_key", "corrected_geo_key"
    ]
    canonical_labels = dimensions.deduplicate_dimension(
        destinations.drop("geo_key"), "corrected_geo_key"
    )
    joined_df = lookup_join(key_mapping, canonical_labels, ["corrected_geo_key"])
    return _store(Warehouse(spark, output), "dim_geo_corrected", joined_df)


def gold_dim_channel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the channel dimension: market, region and shipping mode with a surrogate key.

    All spelling variants are kept. Duplicate keys are written to an audit table.
    """
    channels = dimensions.dim_channel(load_current_lines(spark, data_dir, output))
    return _store_dimension(Warehouse(spark, output), "dim_channel", channels)


def gold_dim_lookups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the category, department, market and discount-band dimensions and list their members."""
    lines = load_current_lines(spark, data_dir, output)
    lookup_tables = {
        "dim_category": dimensions.dim_category(lines),
        "dim_department": dimensions.dim_department(lines),
        "dim_market": dimensions.dim_market(lines),
        "dim_discount_band": dimensions.dim_discount_band(spark),
    }
    output_columns = {
        "category": ("member_id", "label"),
        "department": ("member_id", "label"),
        "market": ("label",),
        "discount_band": ("member_id", "label", "rate_min", "rate_max"),
    }
    stored_tables = write_gold(Warehouse(spark, output), lookup_tables)
    return union_by_name(
        stored_tables[f"dim_{name}"]
        .toDF(*columns)
        .select(lit(name).alias("dimension"), "*")
        for name, columns in output_columns.items()
    )


def dim_customer_current(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write exactly one row per customer, using the profile from their latest order line.

    Unlike ``dim_customer``, it can be joined to a fact table without fan-out.
    """
    customers = dimensions.current_customers(
        load_current_lines(spark, data_dir, output)
    )
    stored_df = _store(Warehouse(spark, output), "dim_customer_current", customers)
    require_unique(stored_df, "customer_id")
    return stored_df


def dim_customer_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension for point-in-time sales reporting.

    A sale matches the version whose ``valid_from`` to ``valid_to`` range (inclusive) covers its date.
    """
    history = dimensions.customer_history(load_current_lines(spark, data_dir, output))
    return _store(Warehouse(spark, output), "dim_customer_history", history)


def customer_first_purchase(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the customer dimension with each customer's first purchase date and cohort.

    Uses all dated lines, including canceled ones, so cohorts don't depend on report filters.
    Returns one row per customer.
    """
    warehouse = Warehouse(spark, output)
    lines = load_current_lines(spark, data_dir, output)
    profiles = _store(warehouse, "dim_customer", dimensions.dim_customer(lines), lines)
    first_purchases = warehouse.read("gold.dim_customer").drop(
        *profiles.drop("customer_id").columns
    )
    return first_purchases.dropna(subset="customer_id").distinct()


def gold_sanity_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the grain, null keys and value ranges of both fact tables, building them if not stored.

    Returns one row of metrics for manual review; anomalous values are never modified.
    """
    stored_facts = Warehouse(spark, output).find_all("gold", FACTS)
    fact_tables = stored_facts or build_facts(
        load_current_lines(spark, data_dir, output)
    )
    return quality.fact_quality_metrics(
        fact_tables["fact_sales"], fact_tables["fact_fulfilment"]
    )


def gold_fk_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the referential integrity of the star schema, building it if not stored.

    One row per fact and relationship. Null keys come from the source; orphans indicate a bad build.
    """
    coverage = quality.key_coverage(load_current_star(spark, data_dir, output))
    return Warehouse(spark, output).overwrite("audit.key_coverage", coverage)


def gold_check_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all star schema checks and report their observed values, expected values and severity.

    The daily refresh must pass these checks before it exports anything.
    """
    expected_row_count = load_current_lines(spark, data_dir, output).count()
    checks = quality.run_star_checks(
        load_current_star(spark, data_dir, output), expected_row_count
    )
    return Warehouse(spark, output).overwrite(quality.GOLD_CHECKS_TABLE, checks)
