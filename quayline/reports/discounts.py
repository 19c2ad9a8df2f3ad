"""Datasets for the pricing and leakage pages: discounts and their impact on margin."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, rank

from quayline.functions.alerts import discount_rate_status
from quayline.functions.dates import year_month
from quayline.functions.keys import discount_band_label
from quayline.functions.numbers import round_to_cents
from quayline.operators.ranking import top_n_by_rank, with_rank
from quayline.reports.selection import AXES, MARKET_AND_TOTAL, average_line
from quayline.semantic.attributes import filter_dated_lines
from quayline.semantic.groups import evaluate
from quayline.semantic.measures import BASE_CASE, Scenario

# The leakage table shows 20 dense ranks, and can be switched to the top 25 categories.
LEAKAGE_RANK_CAP = 20
LEAKAGE_TOP = 25


def discount_bands(
    lines: DataFrame, per: Sequence[str] = (), scenario: Scenario = BASE_CASE
) -> DataFrame:
    """Aggregate sales, profit and margin by discount band."""
    measures = ["net_sales", "profit", "gross_margin_ratio", "commercial_margin_ratio"]
    bands = evaluate(lines, measures, [*per, "discount_band_key"], scenario=scenario)
    label = discount_band_label(col("discount_band_key")).alias("label")
    return bands.select(*per, "discount_band_key", label, *measures)


def leakage(
    lines: DataFrame, per: Sequence[str] = (), scenario: Scenario = BASE_CASE
) -> DataFrame:
    """Return the top categories by discount amount, with their margin and rebate."""
    measures = [
        "discount_amount",
        "net_sales",
        "discount_rate",
        "gross_margin_ratio",
        "rebate",
    ]
    categories = evaluate(lines, measures, [*per, "category_name"], scenario=scenario)
    rounded_discount = round_to_cents("discount_amount")
    # dense_rank never exceeds rank, so filtering on it keeps the rows needed for both cutoffs.
    top_categories = top_n_by_rank(
        categories, "discount_rank", rounded_discount, LEAKAGE_TOP, per, dense=True
    )
    flagged = top_categories.withColumns(
        {
            "within_cap": col("discount_rank") <= LEAKAGE_RANK_CAP,
            "within_top": rank().over(
                Window.partitionBy(*per).orderBy(-rounded_discount)
            )
            <= LEAKAGE_TOP,
        }
    )
    return flagged.filter("within_cap OR within_top").select(
        *per, "category_name", "discount_rank", "within_cap", *measures
    )


def on_all_axes(
    lines: DataFrame, per: Sequence[str] = (), scenario: Scenario = BASE_CASE
) -> DataFrame:
    """Compute the discount scatter plot and leakage ranks, per axis and for all four combined."""
    amounts = ["net_sales", "discount_amount"]
    ratios = ["discount_rate", "gross_margin_ratio", "commercial_margin_ratio"]
    levels = {axis: [attribute] for axis, attribute in AXES.items()} | {
        "All": list(AXES.values())
    }
    groups = evaluate(lines, [*amounts, *ratios, "rebate"], per, levels, scenario)
    groups = groups.withColumnsRenamed({"level": "axis", "region": "order_region"})
    rounded_discount = round_to_cents("discount_amount")
    category_window = Window.partitionBy(
        *per, "axis", "department_name", "shipping_mode", "order_region"
    )
    return (
        with_rank(groups, "position", rounded_discount, [*per, "axis"])
        .withColumn("position", col("position").cast("int"))
        .withColumn(
            "category_rank",
            dense_rank().over(category_window.orderBy(rounded_discount.desc())),
        )
        .withColumn("within_cap", col("category_rank") <= LEAKAGE_RANK_CAP)
    )


def by_market(
    lines: DataFrame, per: Sequence[str] = (), scenario: Scenario = BASE_CASE
) -> DataFrame:
    """Aggregate discounts by market and overall, with an alert status."""
    measures = [
        "discount_amount",
        "net_sales",
        "discount_rate",
        "avg_line_rate",
        "rebate",
    ]
    markets = evaluate(lines, measures, per, MARKET_AND_TOTAL, scenario)
    return markets.withColumn("status", discount_rate_status(col("discount_rate")))


def trade_spend_trend(
    lines: DataFrame, per: Sequence[str] = (), scenario: Scenario = BASE_CASE
) -> DataFrame:
    """Aggregate discounts and rebates by month, with the average monthly discount."""
    measures = ["discount_amount", "net_sales", "rebate", "trade_spend"]
    return evaluate(
        filter_dated_lines(lines), measures, [*per, "month_start"], scenario=scenario
    ).select(
        *per,
        year_month("month_start").alias("year_month"),
        *measures,
        average_line("discount_amount", per),
    )
