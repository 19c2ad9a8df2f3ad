"""Silver layer: cast, standardise and correct order lines. No step drops or adds rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from quayline.functions.dates import parse_source_date, parse_source_timestamp
from quayline.functions.text import USA_KEY, country_key, label_key, tidy, zipcode_key
from quayline.medallion.bronze import AUDIT_COLUMNS
from quayline.medallion.corrections import CORRECTED_LABELS, Corrections
from quayline.session import built_once
from quayline.sources.schemas import ORDER_LINES_SCHEMA, PII_COLUMNS

# Maps source column names to business names.
BUSINESS_NAMES = {
    "order_date_dateorders": "order_ts_raw",
    "shipping_date_dateorders": "ship_ts_raw",
    "sales": "gross_sales",
    "order_item_total": "net_sales",
    "order_item_discount": "discount_amount",
    "order_item_discount_rate": "discount_rate",
    "order_profit_per_order": "profit",
    "order_item_quantity": "quantity",
    "order_item_product_price": "unit_price",
    "product_price": "catalog_price",
}
SILVER_TYPES = {
    name: data_type
    for name, data_type in ORDER_LINES_SCHEMA.items()
    if name not in PII_COLUMNS
} | {"product_status": "bigint"}

CHANNEL_LABELS = ("market", "order_region", "shipping_mode")
DESTINATION_LABELS = ("order_country", "order_state", "order_city")
HOME_LABELS = (
    "customer_country",
    "customer_state",
    "customer_city",
    "customer_zipcode",
)
STANDARDISED_LABELS = (
    "order_region",
    "market",
    "shipping_mode",
    *DESTINATION_LABELS,
    "order_zipcode",
    *HOME_LABELS,
)


def to_typed_lines(bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cast and rename the source columns, parse timestamps and flag late lines.

    Columns are selected from an allowlist, which excludes PII and any columns that the source adds
    later. ``carry`` lists additional columns to pass through unchanged.
    """
    renamed = bronze.selectExpr(
        *carry,
        *(
            f"try_cast({name} AS {data_type}) AS {BUSINESS_NAMES.get(name, name)}"
            for name, data_type in SILVER_TYPES.items()
        ),
        *AUDIT_COLUMNS,
    )
    date_columns, dependent_columns = _derived_columns()
    return renamed.withColumns(date_columns).withColumns(dependent_columns)


@built_once
def _derived_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the date columns and the derived columns to add after them."""
    order_ts_raw = col("order_ts_raw")
    ship_ts_raw = col("ship_ts_raw")
    is_late = col("days_for_shipping_real") > col("days_for_shipment_scheduled")
    date_columns = {
        "order_date": parse_source_date(order_ts_raw),
        "ship_date": parse_source_date(ship_ts_raw),
    }
    return date_columns, {
        "order_ts": parse_source_timestamp(order_ts_raw, col("order_date")),
        "ship_ts": parse_source_timestamp(ship_ts_raw, col("ship_date")),
        "is_late_by_days": when(is_late, 1).otherwise(0),
    }


def standardise_labels(
    lines: DataFrame, labels: Sequence[str] = STANDARDISED_LABELS
) -> DataFrame:
    """Add ``<label>_std``, the normalised label, and ``<label>_key``, its canonical key.

    Labels that already have a key column are skipped, so gold can request the keys it needs
    without recomputing them when it reads a stored silver table.
    """
    missing = [label for label in labels if f"{label}_key" not in lines.columns]
    if not missing:
        return lines
    normalised = lines.withColumns(
        {f"{label}_std": _normalise_label(label) for label in missing}
    )
    return normalised.withColumns({f"{label}_key": _key(label) for label in missing})


@built_once
def _normalise_label(label: str) -> Column:
    return col(label) if label.endswith("_zipcode") else tidy(label)


@built_once
def _key(label: str) -> Column:
    suffix = label.rpartition("_")[2]
    key_fn = {"zipcode": zipcode_key, "country": country_key}.get(suffix, label_key)
    return key_fn(col(f"{label}_std"))


def apply_corrections(
    lines: DataFrame,
    corrections: Corrections,
    labels: Sequence[str] = tuple(CORRECTED_LABELS),
) -> DataFrame:
    """Add a nullable ``<label>_fix``, plus ``<label>_clean`` and its key, per location label.

    Each normalised label is replaced at most once, on an exact match; there is no fuzzy matching.
    """
    clean_columns = {}
    for label in labels:
        fix = col(f"{label}_fix")
        key = col(f"{label}_key")
        clean_label = clean_columns[f"{label}_clean"] = coalesce(fix, f"{label}_std")
        # Uncorrected labels reuse their key, except for the USA: clean keys don't merge its aliases.
        can_reuse_key = fix.isNull() & (key != USA_KEY)
        clean_columns[f"{label}_clean_key"] = when(can_reuse_key, key).otherwise(
            label_key(clean_label)
        )
    # Drop existing clean columns first, or Spark would unpack each row to prune them from the joins.
    return corrections.look_up(
        standardise_labels(lines.drop(*clean_columns), labels), labels
    ).withColumns(clean_columns)


def promote_corrections(lines: DataFrame) -> DataFrame:
    """Replace the original labels with their corrected values, so that gold is keyed on them."""
    labels = [label for label in CORRECTED_LABELS if f"{label}_clean" in lines.columns]
    promoted = lines.withColumns({label: col(f"{label}_clean") for label in labels})
    return standardise_labels(
        promoted.drop(*(f"{label}_key" for label in labels)), labels
    )
