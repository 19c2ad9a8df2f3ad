"""Jobs that compute the datasets for the report pages.

Page jobs take a ``view`` with the user's slicers, permissions and what-if parameters. The default
view uses the executive role and the base scenario, and excludes the hidden years.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayline.medallion.bronze import INITIAL_BATCH
from quayline.plans.inputs import load_current_lines
from quayline.plans.view import DEFAULT_VIEW, View
from quayline.reports import (
    cards,
    discounts,
    executive,
    operations,
    pack,
    retention,
    revenue,
    saved_views,
    selection,
    trust,
)
from quayline.semantic.attributes import filter_by_attributes
from quayline.sources.raw import read_table
from quayline.sources.warehouse import Warehouse


def report_executive_overview(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Executive page: measures from gross sales to true net profit, by market and overall.

    Shows profit after cost to serve, SLA penalties and rebates. The total has its own order count
    and rebate tier, so it isn't the sum of the markets.
    """
    return executive.overview(view.lines(spark, data_dir), scenario=view.scenario)


def report_margin_waterfall(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Executive page: the five signed steps of the margin waterfall.

    Gross revenue, less discounts, cost to serve, SLA penalties and rebates, with a running total.
    Cost of goods is excluded, so the final total is higher than true net profit.
    """
    return executive.margin_waterfall(
        view.lines(spark, data_dir), scenario=view.scenario
    )


def report_top_products(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Revenue page: the ten best-selling products, before and after cost to serve.

    Identifies unprofitable best sellers. Groups products by name and includes ties for tenth place.
    """
    return revenue.top_products(view.lines(spark, data_dir), scenario=view.scenario)


def report_top_categories(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Revenue page: the margins of the ten best-selling categories, on four axes.

    Order lines in those categories are aggregated by category, department, shipping mode and
    region to show where cost to serve reduces their margin.
    """
    return revenue.top_categories(view.lines(spark, data_dir), scenario=view.scenario)


def report_dimension_switch(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Revenue and pricing pages: sales, profit, discount and margin on four axes.

    Returns one row per axis and member, so a chart can switch axes without a new query. Each row
    includes the mean discount rate and margin of its axis, for the chart's reference lines.
    """
    return revenue.dimension_switch(view.lines(spark, data_dir), scenario=view.scenario)


def report_profitability_map(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Profitability page: profit by category after handling and freight costs.

    Returns one row per category name, with an alert status for cost to serve as a share of net
    sales.
    """
    return revenue.profitability_map(
        view.lines(spark, data_dir), scenario=view.scenario
    )


def report_discount_bands(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Pricing page: sales, profit and margin by discount band.

    Lines whose rate is null or outside 0 to 25% are grouped under a null band key.
    """
    return discounts.discount_bands(view.lines(spark, data_dir), scenario=view.scenario)


def report_discount_leakage(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Leakage page: the top categories by discount amount, with margin and rebate.

    Includes the rows for both table filters: the first 20 dense ranks and the top 25 categories.
    """
    return discounts.leakage(view.lines(spark, data_dir), scenario=view.scenario)


def report_discount_axes(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Pricing and leakage pages: ranked discount versus margin, per axis and for all four combined.

    ``position`` is the display order within an axis. ``category_rank`` ranks categories that share
    all other grouping keys, and the leakage table filters on ``within_cap``.
    """
    return discounts.on_all_axes(view.lines(spark, data_dir), scenario=view.scenario)


def report_discount_by_market(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Leakage page: discount by market and overall, with an alert status.

    The status uses the effective rate, which weights large lines more than the simple mean does.
    """
    return discounts.by_market(view.lines(spark, data_dir), scenario=view.scenario)


def report_trade_spend_trend(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Leakage page: monthly discounts and rebates, with the average monthly discount.

    Each month's rebate is tiered on that month's own net sales.
    """
    return discounts.trade_spend_trend(
        view.lines(spark, data_dir), scenario=view.scenario
    )


def report_late_trend(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Operations page: the monthly and three-month rolling late rates.

    The rolling rate counts distinct orders in the window; it isn't a mean of the monthly rates.
    """
    return operations.late_trend(
        view.lines_with_history(spark, data_dir), is_selected=view.selects
    )


def report_risk_exposure(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Operations pages: revenue at risk and SLA penalties, by market and by category.

    A line is at risk only if its order has a late line in the same market or category.
    """
    return operations.risk_exposure(view.lines(spark, data_dir))


def report_operations_pivot(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Operations page: delivery performance and cost by market and shipping mode, with subtotals.

    An order shipped in two modes counts in both, but only once in its market's subtotal.
    """
    return operations.pivot(view.lines(spark, data_dir), scenario=view.scenario)


def report_shipping_modes(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Operations pages: actual versus scheduled days and freight cost by shipping mode.

    Shows which modes miss their schedule, and how far each is from the late-rate target.
    """
    return operations.shipping_modes(
        view.lines(spark, data_dir), scenario=view.scenario
    )


def report_new_returning(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Retention page: new and returning customers per month.

    Customers are new if their first purchase was in that month, and returning if it was in an
    earlier year. All other customers count as neither.
    """
    return retention.new_and_returning(view.customer_months(spark, data_dir))


def report_segment_retention(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Retention page: active, new and returning customers per year and segment, with an alert.

    A customer who changes segment counts in both, but only once in the year's total.
    """
    customer_months = view.customer_months(spark, data_dir, ["customer_segment"])
    return retention.segment_retention(customer_months, view.lines(spark, data_dir))


def report_cohort_retention(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Retention page: the retention rate of each monthly first-purchase cohort in each later year.

    A year slicer filters the output rows without affecting cohort sizes.
    """
    slicers = dict(view.include)
    year_filter = (
        {"selected_year": slicers.pop("order_year")} if "order_year" in slicers else {}
    )
    customer_months = replace(view, include=slicers, hidden_years=()).customer_months(
        spark, data_dir
    )
    return filter_by_attributes(
        retention.cohort_retention(customer_months, hidden_years=view.years_left_out),
        year_filter,
    )


def report_data_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-trust page: volume and freshness of the initial load and of each daily batch.

    Loads with duplicate rows or missing keys get a red status, so users can assess the reliability
    of the other pages.
    """
    null_timestamp = lit(None).cast("timestamp")
    initial_load = read_table(spark, data_dir, "order_lines").withColumn(
        "_ingest_ts", null_timestamp
    )
    initial_metrics = trust.load_indicators(initial_load).select(
        lit("initial").alias("source"), lit(INITIAL_BATCH).alias("batch_id"), "*"
    )
    feed = read_table(spark, data_dir, "order_line_feed").withColumn(
        "source", lit("feed")
    )
    return initial_metrics.unionByName(
        trust.load_indicators(feed, ["source", "batch_id"], "change_id", "received_at")
    )


def report_page_cards(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Compute the KPI cards and their alert statuses for the sales and operations pages.

    Returns one row per page and card. The title names the market if the view contains only one.
    """
    return cards.page_cards(view.lines(spark, data_dir), scenario=view.scenario)


def report_filter_domains(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """List the distinct values of each report filter, with display order and line counts.

    Values are returned exactly as stored, because slicers use exact matching.
    """
    return selection.filter_domains(view.lines(spark, data_dir))


def report_saved_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the headline KPIs of each saved view, applying its filters and user permissions.

    Hidden years are included. An empty list applies no filter, and a view with no rows gets zeros.
    """
    return saved_views.view_totals(
        load_current_lines(spark, data_dir, output),
        read_table(spark, data_dir, "report_views"),
        read_table(spark, data_dir, "user_markets"),
    )


def report_retention_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retention page: the five KPI cards and their alert status for each saved view.

    Each customer counts once across a view's years and markets. A customer is returning if their
    first purchase in any market was before the earliest selected year.
    """
    return saved_views.view_retention(
        load_current_lines(spark, data_dir, output),
        read_table(spark, data_dir, "report_views"),
        read_table(spark, data_dir, "user_markets"),
    )


def scenario_saved_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the profit of each saved what-if scenario across its markets and all years.

    A slider with no value or multiple values falls back to the base case.
    """
    views = read_table(spark, data_dir, "report_views")
    return saved_views.view_scenarios(
        load_current_lines(spark, data_dir, output), views
    )


def report_pack_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all nine pages for executives and for each market as one snapshot.

    Run after a refresh to give users small, mutually consistent materialised tables.
    Returns the snapshot's manifest, with row counts per dataset and audience.
    """
    warehouse = Warehouse(spark, output)
    user_markets = read_table(spark, data_dir, "user_markets")
    return pack.publish(
        warehouse, load_current_lines(spark, data_dir, output), user_markets
    )
