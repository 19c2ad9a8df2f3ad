"""Gold facts. Each is a projection of silver, one row per line, built without a shuffle.

The facts include the source ``market`` alongside their keys, so that row-level security can filter
them directly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quayline.functions.dates import date_key
from quayline.functions.keys import discount_band_key
from quayline.medallion.bronze import AUDIT_COLUMNS
from quayline.medallion.dimensions import HASH_KEYS, with_hash_keys
from quayline.medallion.silver import DESTINATION_LABELS

LINE_ID_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "product_card_id",
    "category_id",
    "department_id",
)
AMOUNT_COLUMNS = (
    "gross_sales",
    "net_sales",
    "discount_amount",
    "discount_rate",
    "profit",
)


def shipping_days_variance() -> Column:
    """Return actual minus scheduled shipping days; positive when a line is late."""
    return col("days_for_shipping_real").cast("bigint") - col(
        "days_for_shipment_scheduled"
    )


def fact_sales(lines: DataFrame) -> DataFrame:
    """Build the sales fact, with quantity, revenue and profit per line."""
    return with_hash_keys(lines).select(
        *LINE_ID_COLUMNS,
        date_key("order_date").alias("order_date_key"),
        *HASH_KEYS,
        discount_band_key(col("discount_rate")).alias("discount_band_key"),
        *AMOUNT_COLUMNS,
        col("quantity").cast("bigint"),
        "unit_price",
        "order_status",
        "market",
        *AUDIT_COLUMNS,
    )


def fact_fulfilment(lines: DataFrame) -> DataFrame:
    """Build the fulfilment fact, with delivery measures and order and ship date keys per line."""
    return with_hash_keys(lines).select(
        *LINE_ID_COLUMNS,
        date_key("order_date").alias("order_date_key"),
        date_key("ship_date").alias("ship_date_key"),
        *HASH_KEYS,
        col("days_for_shipping_real").cast("bigint"),
        col("days_for_shipment_scheduled").cast("bigint"),
        shipping_days_variance().alias("shipping_days_variance"),
        col("late_delivery_risk").cast("bigint"),
        col("is_late_by_days").cast("bigint"),
        "delivery_status",
        "shipping_mode",
        "order_status",
        "order_zipcode",
        "market",
        *AUDIT_COLUMNS,
    )


def fact_order_item(lines: DataFrame) -> DataFrame:
    """Build a denormalised fact of sales, delivery and destination, for querying without joins."""
    return lines.select(
        *LINE_ID_COLUMNS,
        date_key("order_date").alias("order_date_key"),
        date_key("ship_date").alias("ship_date_key"),
        *AMOUNT_COLUMNS,
        "quantity",
        "unit_price",
        "days_for_shipping_real",
        "days_for_shipment_scheduled",
        "late_delivery_risk",
        "is_late_by_days",
        "delivery_status",
        "shipping_mode",
        "order_status",
        "market",
        "order_region",
        *DESTINATION_LABELS,
        "order_zipcode",
        *AUDIT_COLUMNS,
    )
