"""The KPI cards at the top of the sales and operations pages."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayline.functions import alerts
from quayline.operators.reshape import explode_records, union_by_name
from quayline.semantic.groups import evaluate
from quayline.semantic.measures import BASE_CASE, Scenario
from quayline.semantic.sharing import distinct_rows

# The measures that each page shows as cards.
PAGE_CARDS = {
    "executive": (
        "gross_sales",
        "net_sales",
        "revenue_at_risk",
        "true_net_profit",
        "commercial_margin_ratio",
    ),
    "revenue": ("net_sales", "profit", "gross_margin_ratio", "commercial_margin_ratio"),
    "profitability": ("cost_to_serve", "freight_cost", "cost_ratio", "handling_cost"),
    "pricing": ("discount_rate", "net_sales", "discount_amount", "gross_margin_ratio"),
    "leakage": ("net_sales", "rebate", "discount_amount"),
    "operations": (
        "late_rate",
        "revenue_at_risk",
        "avg_real_days",
        "orders",
        "sla_penalty",
    ),
    "operations_detail": (
        "avg_variance",
        "orders",
        "late_rate",
        "moq_penalty",
        "freight_cost",
    ),
}

CARD_ALERTS = {
    "late_rate": alerts.late_rate_status,
    "discount_rate": alerts.discount_rate_status,
    "cost_ratio": alerts.cost_ratio_status,
    "profit": alerts.loss_status,
    "gross_margin_ratio": alerts.loss_status,
    "commercial_margin_ratio": alerts.loss_status,
    "true_net_profit": alerts.watched_profit_status,
    "revenue_at_risk": alerts.exposure_status,
    "moq_penalty": alerts.exposure_status,
    "avg_variance": alerts.exposure_status,
}


def page_cards(
    lines: DataFrame, per: Sequence[str] = (), scenario: Scenario = BASE_CASE
) -> DataFrame:
    """Return one row per page and card, with the KPI value and its alert status, if any."""
    measures = list(dict.fromkeys(chain(*PAGE_CARDS.values())))
    # String aggregates force a sort, so compute the title separately to avoid sorting all lines.
    title = evaluate(distinct_rows(lines, [*per, "market"]), ["market_title"], per)
    totals = (
        union_by_name([evaluate(lines, measures, per, scenario=scenario), title])
        .groupBy(*per)
        .agg(*(F.max(name).alias(name) for name in (*measures, "market_title")))
    )
    cards = (
        {
            "page": page,
            "card": name,
            "value": col(name).cast("double"),
            "status": CARD_ALERTS[name](col(name)) if name in CARD_ALERTS else None,
        }
        for page, names in PAGE_CARDS.items()
        for name in names
    )
    return explode_records(totals, [*per, "market_title"], cards)
