"""The data-trust page: volume, freshness and pass/fail quality indicators for the loaded data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from quayline.functions.alerts import exposure_status
from quayline.functions.numbers import or_zero
from quayline.operators.reshape import union_by_name
from quayline.semantic.sharing import (
    distinct_counts,
    each_audience,
    physical_group_keys,
)

FOREIGN_KEYS = ("customer_id", "product_card_id", "category_id", "department_id")


def load_indicators(
    rows: DataFrame,
    per: Sequence[str] = (),
    identity: str = "order_item_id",
    loaded_at: str = "_ingest_ts",
) -> DataFrame:
    """Compute load metrics, flagging duplicate ``identity`` values and null foreign keys as red."""
    null_key_count = sum(count_if(isnull(key)) for key in FOREIGN_KEYS)
    totals = rows.groupBy(*physical_group_keys(rows, per)).agg(
        count("*").alias("row_count"),
        null_key_count.alias("missing_keys"),
        F.max(loaded_at).alias("last_refresh"),
    )
    id_cols = {
        "order_items": "order_item_id",
        "orders": "order_id",
        "active_customers": "customer_id",
    }
    partials = union_by_name(
        [
            each_audience(totals),
            distinct_counts(rows, per, id_cols | {"unique": identity}),
        ]
    )
    counts = partials.groupBy(*per).agg(
        *(or_zero(F.sum(name)).alias(name) for name in ("row_count", *id_cols)),
        (or_zero(F.sum("row_count")) - or_zero(F.sum("unique"))).alias("repeated_rows"),
        or_zero(F.sum("missing_keys")).alias("missing_keys"),
        F.max("last_refresh").alias("last_refresh"),
    )
    return counts.withColumns(
        {
            "row_status": exposure_status(col("repeated_rows")),
            "key_status": exposure_status(col("missing_keys")),
        }
    )
