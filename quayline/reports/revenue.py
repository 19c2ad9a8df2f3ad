"""The revenue and profitability pages: sales, and margins after cost to serve."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayline.functions.alerts import cost_ratio_status
from quayline.functions.numbers import round_to_cents
from quayline.operators.ranking import top_n_by_rank
from quayline.reports.selection import AXES, average_line
from quayline.semantic.groups import evaluate, evaluate_axes
from quayline.semantic.measures import BASE_CASE, Scenario
from quayline.semantic.sharing import filter_matching_lines

BEST_SELLERS = 10


def top_products(
    lines: DataFrame, per: Sequence[str] = (), scenario: Scenario = BASE_CASE
) -> DataFrame:
    """Return the top products by net sales, with their margin before and after cost to serve."""
    measures = [
        "net_sales",
        "profit",
        "gross_margin_ratio",
        "cost_to_serve",
        "commercial_margin",
    ]
    products = evaluate(lines, measures, [*per, "product_name"], scenario=scenario)
    return top_n_by_rank(
        products, "sales_rank", round_to_cents("net_sales"), BEST_SELLERS, per
    ).select(
        *per,
        "product_name",
        "sales_rank",
        *measures,
        (round_to_cents("commercial_margin") < 0).alias("is_loss"),
    )


def top_categories(
    lines: DataFrame, per: Sequence[str] = (), scenario: Scenario = BASE_CASE
) -> DataFrame:
    """Compare gross and commercial margin on every axis for lines in the top-selling categories."""
    keys = [*per, "category_name"]
    sales = evaluate(lines, ["net_sales"], keys)
    top_sellers = top_n_by_rank(
        sales, "sales_rank", round_to_cents("net_sales"), BEST_SELLERS, per
    ).select(*keys)
    measures = ["net_sales", "gross_margin_ratio", "commercial_margin_ratio"]
    return evaluate_axes(
        filter_matching_lines(lines, top_sellers), measures, AXES, per, scenario
    )


def dimension_switch(
    lines: DataFrame, per: Sequence[str] = (), scenario: Scenario = BASE_CASE
) -> DataFrame:
    """Compute sales, profit, discount and margin on every axis, with per-axis averages."""
    measures = [
        "net_sales",
        "profit",
        "commercial_margin",
        "discount_rate",
        "gross_margin_ratio",
    ]
    return evaluate_axes(lines, measures, AXES, per, scenario).select(
        "*",
        average_line("discount_rate", [*per, "axis"]),
        average_line("gross_margin_ratio", [*per, "axis"]),
    )


def profitability_map(
    lines: DataFrame, per: Sequence[str] = (), scenario: Scenario = BASE_CASE
) -> DataFrame:
    """Compute each category's margin after handling and freight, and its cost ratio vs. target."""
    volume_measures = ["orders", "net_sales"]
    margin_measures = [
        "avg_order_value",
        "discount_rate",
        "gross_margin_ratio",
        "handling_cost",
        "freight_cost",
        "cost_ratio",
        "commercial_margin",
    ]
    return evaluate(
        lines,
        volume_measures + margin_measures,
        [*per, "category_name"],
        scenario=scenario,
    ).select(
        *per,
        "category_name",
        *volume_measures,
        average_line("net_sales", per),
        *margin_measures,
        cost_ratio_status(col("cost_ratio")).alias("cost_status"),
    )
