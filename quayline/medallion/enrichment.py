"""Enrichment of gold tables with costs, service levels, delivery dates and trade terms."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    isnull,
    lit,
    when,
)

from quayline.functions.dates import date_of_key
from quayline.functions.keys import deterministic_uniform
from quayline.functions.numbers import or_zero, ratio
from quayline.functions.tariffs import (
    CANCELED_STATUS,
    SLA_PENALTY_RATE_PER_DAY,
    shipping_term,
)
from quayline.medallion.quality import check_status
from quayline.operators.joins import Lookup, lookup_join
from quayline.operators.reshape import explode_records

# Synthetic unit weights in kg, mapped to their probability in percent.
WEIGHT_DISTRIBUTION = {
    0.2: 8,
    0.3: 10,
    0.5: 15,
    0.8: 15,
    1.0: 15,
    1.5: 12,
    2.0: 10,
    3.0: 7,
    5.0: 4,
    8.0: 2,
    12.0: 1,
    20.0: 1,
}
CUBIC_METRES_PER_KG = 0.0015
BULK_FACTOR_RANGE = (0.7, 1.4)
PALLET_FROM_KG = 5.0

PROMOTED_ORDER_SHARE = 0.25
BRIDGE_TOLERANCE = 0.02

# Maps each delivery status to its operational stage.
DELIVERY_STAGES = {
    "Late delivery": "In Transit - Late",
    "Advance shipping": "In Transit - On Time",
    "Shipping on time": "In Transit - On Time",
    CANCELED_STATUS: "Backordered / Canceled",
}


def with_physical_attributes(products: DataFrame) -> DataFrame:
    """Add a synthetic weight, volume and storage type, deterministic per product id."""
    percentile = deterministic_uniform("unit weight", "product_card_id") * 100
    upper_bounds = zip(WEIGHT_DISTRIBUTION, accumulate(WEIGHT_DISTRIBUTION.values()))
    sampled_weight = coalesce(
        *(when(percentile < bound, kg) for kg, bound in upper_bounds)
    )
    low, high = BULK_FACTOR_RANGE
    bulk_factor = low + (high - low) * deterministic_uniform(
        "unit volume", "product_card_id"
    )
    weight = col("unit_weight_kg")
    return products.withColumn("unit_weight_kg", sampled_weight).withColumns(
        {
            "unit_volume_m3": F.round(weight * CUBIC_METRES_PER_KG * bulk_factor, 5),
            "storage_type": when(weight >= PALLET_FROM_KG, "Pallet").otherwise(
                "Carton"
            ),
        }
    )


def with_promotion_flag(sales: DataFrame) -> DataFrame:
    """Flag a deterministic 25% of orders, sampled by order id so an order's lines share a flag."""
    is_promotional = (
        deterministic_uniform("promotion", "order_id") < PROMOTED_ORDER_SHARE
    )
    return sales.withColumn("is_promotional", is_promotional.cast("int"))


def _logistics_costs() -> dict[str, Column]:
    terms = (
        "delivery_type",
        "base_freight_cost",
        "fuel_surcharge",
        "warehouse_handling_fee",
    )
    return {term: shipping_term(term) for term in terms}


def enrich_fulfilment(fulfilment: DataFrame) -> DataFrame:
    """Add logistics costs, SLA terms, expected and actual delivery dates and the delivery stage."""
    status = col("delivery_status")
    stages = (
        when(status == status_value, stage)
        for status_value, stage in DELIVERY_STAGES.items()
    )
    enriched = fulfilment.withColumns(
        {
            **_logistics_costs(),
            "sla_target_days": shipping_term("sla_target_days"),
            "sla_penalty_pct_per_day": lit(SLA_PENALTY_RATE_PER_DAY),
            "order_date": date_of_key(col("order_date_key")),
            "ship_date": date_of_key(col("ship_date_key")),
        }
    )
    delivery_date = date_add("ship_date", or_zero("days_for_shipping_real").cast("int"))
    return enriched.withColumns(
        {
            "expected_delivery_date": date_add("ship_date", "sla_target_days"),
            "actual_delivery_date": when(
                ~status.eqNullSafe(CANCELED_STATUS), delivery_date
            ),
            "delivery_stage": coalesce(*stages, lit("Unknown")),
        }
    )


def enrich_sales(sales: DataFrame, fulfilment: DataFrame) -> DataFrame:
    """Add the promotion flag, logistics cost and margin net of that cost to each line."""
    cost = shipping_term("logistics_cost")
    enriched = _with_shipping_mode(with_promotion_flag(sales), fulfilment).withColumns(
        {
            "order_date": date_of_key(col("order_date_key")),
            **_logistics_costs(),
            "gross_revenue": col("gross_sales"),
            "base_fuel_cost": shipping_term("fuel_surcharge"),
            "cost_to_serve_amount": cost,
            "net_margin": F.round(col("profit") - cost, 4),
        }
    )
    return enriched.drop("shipping_mode")


def _with_shipping_mode(sales: DataFrame, fulfilment: DataFrame) -> DataFrame:
    """Look up each line's exact shipping mode from the fulfilment fact.

    A line-level join would shuffle both facts. Since the mode is part of the channel, a small
    lookup table resolves every channel with a single spelling of the mode. Only channels with
    several spellings fall back to a line-level join.
    """
    channel_modes = fulfilment.select("channel_key", "shipping_mode").distinct()
    channel_lookup = Lookup(
        channel_modes.groupBy("channel_key").agg(
            F.max("shipping_mode").alias("channel_mode"),
            (count("*") > 1).alias("is_ambiguous"),
        ),
        ["channel_key"],
    )
    mode = col("channel_mode")
    sales = channel_lookup.join(sales)
    if not channel_lookup.table.filter("is_ambiguous").isEmpty():
        ambiguous_lines = channel_lookup.join(fulfilment, "inner").filter(
            "is_ambiguous"
        )
        line_modes = ambiguous_lines.groupBy("order_item_id").agg(
            F.max("shipping_mode").alias("line_mode")
        )
        sales = lookup_join(sales, line_modes, ["order_item_id"])
        mode = when(col("is_ambiguous"), col("line_mode")).otherwise(mode)
    return sales.withColumn("shipping_mode", mode).drop(
        "channel_mode", "is_ambiguous", "line_mode"
    )


def sales_diagnostics(sales: DataFrame) -> DataFrame:
    """Check that the amounts on enriched sales lines are plausible and reconcile."""
    gross = col("gross_sales")
    discount = col("discount_amount")
    bridge_gap = F.abs(F.round(gross - discount - col("net_sales"), 4))
    return _count_rule_violations(
        sales,
        (
            "logistics_above_sales",
            "WARN",
            F.round(col("cost_to_serve_amount") - gross, 4) > 0,
        ),
        ("negative_margin", "INFO", col("net_margin") < 0),
        ("discount_above_gross", "FAIL", F.round(discount - gross, 4) > 0),
        ("bridge", "WARN", bridge_gap > BRIDGE_TOLERANCE),
    )


def delivery_diagnostics(fulfilment: DataFrame) -> DataFrame:
    """Check that the dates on enriched fulfilment lines are chronologically consistent."""
    return _count_rule_violations(
        fulfilment,
        ("chronology", "FAIL", col("order_date") > col("expected_delivery_date")),
        (
            "ship_orphan",
            "WARN",
            isnotnull("actual_delivery_date") & isnull("ship_date"),
        ),
    )


def _count_rule_violations(df: DataFrame, *rules: tuple[str, str, Column]) -> DataFrame:
    """Count violations of each ``(name, severity, violation condition)`` rule in one pass."""
    counts = df.agg(
        count("*").alias("rows"),
        *(count_if(is_violation).alias(name) for name, _, is_violation in rules)
    )
    results = (
        {
            "check_name": name,
            "violations": col(name),
            "share": ratio(name, "rows"),
            "status": check_status(col(name) == 0, severity),
        }
        for name, severity, _ in rules
    )
    return explode_records(counts, [], results)


def count_by_delivery_stage(fulfilment: DataFrame) -> DataFrame:
    """Count the lines in each delivery stage."""
    return fulfilment.groupBy("delivery_stage").agg(count("*").alias("lines"))
