"""Gold dimensions, built from silver lines.

The stored dimensions contain every distinct attribute combination, so keys can be duplicated, e.g.
when a customer moves or a city has two spellings. The quality checks report these duplicates. To
join to a fact without fan-out, use :func:`current_customers` and :func:`deduplicate_dimension`.
"""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    date_sub,
    dayofweek,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    month,
    pmod,
    quarter,
    row_number,
    sequence,
    struct,
    trunc,
    unix_seconds,
    weekofyear,
    year,
)

from quayline.functions.dates import date_key, month_key, year_month
from quayline.functions.keys import DISCOUNT_BANDS, surrogate_key
from quayline.medallion.silver import (
    CHANNEL_LABELS,
    DESTINATION_LABELS,
    HOME_LABELS,
    standardise_labels,
)
from quayline.operators.joins import lookup_join
from quayline.operators.reshape import create_literal_df

CUSTOMER_PROFILE_COLUMNS = ("customer_segment", *HOME_LABELS, "latitude", "longitude")
PRODUCT_ATTRIBUTES = (
    "product_name",
    "product_category_id",
    "category_id",
    "department_id",
    "catalog_price",
    "product_description",
    "product_status",
)

# Sentinel in Unix seconds, earlier than year 1.
MIN_EPOCH_SECONDS = -(10**11)

# Maps each surrogate key to the labels whose canonical keys it hashes.
HASH_KEYS = {"geo_key": DESTINATION_LABELS, "channel_key": CHANNEL_LABELS}


def with_hash_keys(df: DataFrame, keys: Iterable[str] = tuple(HASH_KEYS)) -> DataFrame:
    """Add any missing surrogate ``keys``, computed from each row's labels."""
    for key in keys:
        if key not in df.columns:
            labels = HASH_KEYS[key]
            df = standardise_labels(df, labels).withColumn(
                key, surrogate_key(*_label_key_columns(labels))
            )
    return df


def _distinct_labels_with_key(lines: DataFrame, key: str) -> DataFrame:
    return with_hash_keys(lines.select(*HASH_KEYS[key]).distinct(), [key])


def _label_key_columns(labels: tuple[str, ...]) -> list[str]:
    return [f"{label}_key" for label in labels]


def dim_date(lines: DataFrame) -> DataFrame:
    """Return one row per day from the earliest to the latest order or ship date."""
    date_range = lines.agg(
        least(F.min("order_date"), F.min("ship_date")).alias("first"),
        greatest(F.max("order_date"), F.max("ship_date")).alias("last"),
    )
    return date_range.select(explode(sequence("first", "last")).alias("date")).select(
        date_key("date").alias("date_key"),
        "date",
        year("date").alias("year"),
        quarter("date").alias("quarter"),
        month("date").alias("month"),
        year_month("date").alias("year_month"),
        month_key("date").alias("year_month_sort"),
        weekofyear("date").alias("week_of_year"),
        date_format("date", "EEEE").alias("day_name"),
        dayofweek("date").alias("day_of_week"),
    )


def dim_customer(lines: DataFrame) -> DataFrame:
    """Return each customer's distinct profiles, with canonical address keys."""
    profiles = lines.select("customer_id", *CUSTOMER_PROFILE_COLUMNS).distinct()
    return standardise_labels(profiles, HOME_LABELS).select(
        *profiles.columns, *_label_key_columns(HOME_LABELS)
    )


def dim_product(lines: DataFrame) -> DataFrame:
    """Return each product's distinct attribute combinations."""
    return lines.select("product_card_id", *PRODUCT_ATTRIBUTES).distinct()


def dim_category(lines: DataFrame) -> DataFrame:
    """Return the distinct category id and name pairs."""
    return (
        lines.select("category_id", "category_name")
        .dropna(subset="category_id")
        .distinct()
    )


def dim_department(lines: DataFrame) -> DataFrame:
    """Return the distinct department id and name pairs."""
    departments = lines.select("department_id", "department_name")
    return departments.dropna(subset="department_id").distinct()


def dim_geo(lines: DataFrame) -> DataFrame:
    """Return each distinct spelling of a destination, with its surrogate key."""
    destinations = _distinct_labels_with_key(lines, "geo_key").select(
        "geo_key", *DESTINATION_LABELS
    )
    return destinations.toDF("geo_key", "country", "state", "city")


def dim_channel(lines: DataFrame) -> DataFrame:
    """Return each distinct spelling of market, region and shipping mode, with its surrogate key."""
    channels = _distinct_labels_with_key(lines, "channel_key")
    return channels.select(
        "channel_key", *CHANNEL_LABELS, *_label_key_columns(CHANNEL_LABELS)
    )


def dim_market(lines: DataFrame) -> DataFrame:
    """Return the distinct markets, used for row-level security."""
    return lines.select("market").dropna().distinct()


def dim_discount_band(spark: SparkSession) -> DataFrame:
    """Return the six discount bands."""
    key_label_ddl = "discount_band_key bigint, discount_band_label string"
    return create_literal_df(
        spark, f"{key_label_ddl}, rate_min double, rate_max double", DISCOUNT_BANDS
    )


def with_key_row_count(dimension: DataFrame, key: str) -> DataFrame:
    """Add ``key_rows``, the row count per key. Values above 1 indicate conflicting rows."""
    return lookup_join(
        dimension, dimension.groupBy(key).agg(count("*").alias("key_rows")), [key]
    )


def deduplicate_dimension(dimension: DataFrame, key: str) -> DataFrame:
    """Keep the first row per non-null key, sorting by attributes in column order, nulls last."""
    attributes = [name for name in dimension.columns if name != key]
    sort_key = struct(
        *(part for name in attributes for part in (isnull(name), col(name)))
    )
    member = min_by(struct(*attributes), sort_key).alias("member")
    return (
        dimension.filter(isnotnull(key))
        .groupBy(key)
        .agg(member)
        .select(key, "member.*")
    )


def current_customers(lines: DataFrame) -> DataFrame:
    """Return the profile from each customer's latest line, with their distinct profile count."""
    # Pack the timestamp and line id into one number: a struct would make Spark sort all the lines.
    id_range_size = lit(Decimal(1 << 64))
    min_id = lit(Decimal(-1 << 63))
    seconds = coalesce(unix_seconds("order_ts"), lit(MIN_EPOCH_SECONDS)).cast(
        "decimal(12)"
    )
    profiles = (
        lines.filter(isnotnull("customer_id"))
        .groupBy("customer_id", *CUSTOMER_PROFILE_COLUMNS)
        .agg(
            F.max(seconds * id_range_size + (col("order_item_id") - min_id)).alias(
                "latest"
            )
        )
    )
    source_line_id = (
        (pmod("latest", id_range_size) + min_id)
        .cast("bigint")
        .alias("source_order_item_id")
    )
    customers = profiles.groupBy("customer_id").agg(
        max_by(struct(source_line_id, *CUSTOMER_PROFILE_COLUMNS), "latest").alias(
            "current"
        ),
        count("*").alias("profiles"),
    )
    return customers.select("customer_id", "current.*", "profiles")


def customer_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer profiles. Current versions have a null ``valid_to``.

    Each day takes the profile from its latest line, so even the largest account contributes only
    one row per day to the window. Lines without an order date are excluded.
    """
    valid_lines = lines.filter(isnotnull("customer_id") & isnotnull("order_date"))
    latest_profile = max_by(
        struct(*CUSTOMER_PROFILE_COLUMNS), struct("order_ts", "order_item_id")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    return (
        valid_lines.groupBy("customer_id", col("order_date").alias("valid_from"))
        .agg(latest_profile.alias("profile"))
        .withColumn(
            "is_same", lag("profile").over(customer_window).eqNullSafe(col("profile"))
        )
        .filter("NOT is_same")
        .select(
            "customer_id",
            row_number().over(customer_window).alias("version"),
            "valid_from",
            date_sub(lead("valid_from").over(customer_window), 1).alias("valid_to"),
            "profile.*",
        )
    )


def first_purchases(lines: DataFrame) -> DataFrame:
    """Return each customer's first purchase date and cohort, computed over all lines unfiltered."""
    first_order_date = F.min("order_date")
    return (
        lines.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            first_order_date.alias("first_purchase_date"),
            trunc(first_order_date, "month").alias("cohort_month"),
            date_key(first_order_date).alias("first_order_date_key"),
            year_month(first_order_date).alias("first_purchase_year_month"),
            month_key(first_order_date).alias("first_purchase_sort"),
        )
    )
