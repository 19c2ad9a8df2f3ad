"""Datasets for the executive page: the profit overview and margin waterfall."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayline.operators.reshape import explode_records
from quayline.reports.selection import MARKET_AND_TOTAL
from quayline.semantic.groups import evaluate
from quayline.semantic.measures import BASE_CASE, Scenario

# Margin waterfall steps as (label, measure, sign). Cost of goods is excluded.
WATERFALL_STEPS = (
    ("Gross Revenue", "gross_sales", 1),
    ("Discounts", "discount_amount", -1),
    ("Cost to Serve", "cost_to_serve", -1),
    ("SLA Penalties", "sla_penalty", -1),
    ("Rebates", "rebate", -1),
)


def overview(
    lines: DataFrame, per: Sequence[str] = (), scenario: Scenario = BASE_CASE
) -> DataFrame:
    """Compute profit after cost to serve, SLA penalties and rebates, by market and overall."""
    measures = [
        "gross_sales",
        "net_sales",
        "cost_to_serve",
        "commercial_margin",
        "commercial_margin_ratio",
        "revenue_at_risk",
        "sla_penalty",
        "rebate",
        "true_net_profit",
    ]
    return evaluate(lines, measures, per, MARKET_AND_TOTAL, scenario)


def margin_waterfall(
    lines: DataFrame, per: Sequence[str] = (), scenario: Scenario = BASE_CASE
) -> DataFrame:
    """Return the signed amount and running total for each step of the margin waterfall."""
    totals = evaluate(
        lines, [measure for _, measure, _ in WATERFALL_STEPS], per, scenario=scenario
    )
    amounts = [col(measure) * sign + 0.0 for _, measure, sign in WATERFALL_STEPS]
    running_totals = list(accumulate(amounts))
    steps = (
        {
            "step_no": i + 1,
            "bucket": bucket,
            "amount": amounts[i],
            "running_total": running_totals[i],
        }
        for i, (bucket, _, _) in enumerate(WATERFALL_STEPS)
    )
    return explode_records(totals, per, steps)
