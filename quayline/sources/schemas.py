"""Schemas of the raw input tables, as mappings from column name to Spark type."""

from collections.abc import Mapping

ORDER_LINES_SCHEMA = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "customer_id": "bigint",
    "product_card_id": "bigint",
    "category_id": "bigint",
    "department_id": "bigint",
    "order_date_dateorders": "string",
    "shipping_date_dateorders": "string",
    "sales": "double",
    "order_item_total": "double",
    "order_item_discount": "double",
    "order_item_discount_rate": "double",
    "order_profit_per_order": "double",
    "order_item_quantity": "int",
    "order_item_product_price": "double",
    "product_price": "double",
    "days_for_shipping_real": "int",
    "days_for_shipment_scheduled": "int",
    "late_delivery_risk": "int",
    "delivery_status": "string",
    "shipping_mode": "string",
    "order_status": "string",
    "market": "string",
    "order_region": "string",
    "order_country": "string",
    "order_state": "string",
    "order_city": "string",
    "order_zipcode": "string",
    "customer_segment": "string",
    "customer_country": "string",
    "customer_state": "string",
    "customer_city": "string",
    "customer_zipcode": "string",
    "latitude": "double",
    "longitude": "double",
    "customer_email": "string",
    "customer_password": "string",
    "customer_street": "string",
    "customer_fname": "string",
    "customer_lname": "string",
    "product_name": "string",
    "product_category_id": "bigint",
    "product_description": "string",
    "product_status": "int",
    "category_name": "string",
    "department_name": "string",
}

# PII is restricted to bronze and must not appear in any downstream table.
PII_COLUMNS = (
    "customer_email",
    "customer_password",
    "customer_street",
    "customer_fname",
    "customer_lname",
)

RAW_TABLE_SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "order_line_feed": {
        "change_id": "bigint",
        "changed_at": "timestamp",
        "received_at": "timestamp",
        "batch_id": "string",
        **ORDER_LINES_SCHEMA,
    },
    "landing_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "text_fixes": {"field": "string", "bad_value": "string", "good_value": "string"},
    "text_fix_batches": {
        "entry_id": "bigint",
        "batch_no": "int",
        "field": "string",
        "bad_value": "string",
        "good_value": "string",
    },
    "user_markets": {"user_email": "string", "market": "string"},
    "contract_terms": {
        "customer_segment": "string",
        "tier_label": "string",
        "annual_spend_min_usd": "bigint",
        "annual_spend_max_usd": "bigint",
        "rebate_pct": "double",
        "payment_terms_days": "int",
        "sla_service_level_target_pct": "double",
        "sla_penalty_pct_per_day": "double",
        "grace_period_hours": "int",
    },
    "report_views": {
        "view_id": "bigint",
        "user_email": "string",
        "user_role": "string",
        "order_years": "array<int>",
        "markets": "array<string>",
        "categories": "array<string>",
        "shipping_modes": "array<string>",
        "segments": "array<string>",
        "freight_surcharges": "array<double>",
        "moq_thresholds": "array<int>",
        "rebate_shifts": "array<double>",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
