"""Analytics jobs that go beyond the standard report.

Most take a ``view`` that holds the user's filters and permissions, and compute their results from
only the matching order lines. By default all markets and all years are included.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from quayline.analytics import (
    customers,
    delivery,
    sales,
    scenarios,
    sketches,
    trade_terms,
    trends,
)
from quayline.functions.tariffs import CANCELED_STATUS
from quayline.medallion.corrections import CORRECTED_DESTINATION, Corrections
from quayline.medallion.dimensions import current_customers
from quayline.medallion.silver import apply_corrections
from quayline.medallion.star import build_dimensions, build_facts
from quayline.plans.inputs import load_current_corrections, load_current_lines
from quayline.plans.view import ALL_YEARS_VIEW, View
from quayline.semantic import security
from quayline.semantic.attributes import CALENDAR
from quayline.semantic.measures import BASE_CASE, Scenario
from quayline.semantic.query import MeasureQuery, answer
from quayline.sources.raw import read_table
from quayline.sources.warehouse import Warehouse

# Year-to-date KPIs per market with a 10% freight surcharge.
FREIGHT_STRESS_TEST = MeasureQuery(
    measures=[
        "net_sales",
        "orders",
        "active_customers",
        "late_rate",
        "true_net_profit",
    ],
    by=["market"],
    exclude={"delivery_status": [CANCELED_STATUS]},
    grain="month",
    calculation="YTD",
    scenario=Scenario(freight_surcharge=0.10),
)


def _load_lines(
    spark: SparkSession, data_dir: str, output: str | None, view: View
) -> DataFrame:
    if view.scenario != BASE_CASE:
        raise ValueError("what-if values apply to report pages and to measure_query")
    return replace(view, warehouse=output or view.warehouse, cache=None).lines(
        spark, data_dir
    )


def _load_full_history(
    spark: SparkSession, data_dir: str, output: str | None, view: View
) -> DataFrame:
    """Load order lines for period comparisons, which need all dates and reject calendar filters."""
    if view.include.keys() & CALENDAR:
        raise ValueError(
            "this analysis needs all dates; filter its result, or use measure_query"
        )
    return _load_lines(spark, data_dir, output, view)


def measure_query(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    query: MeasureQuery = FREIGHT_STRESS_TEST,
    user: security.User | None = None,
) -> DataFrame:
    """Run a query against the semantic layer with a user's row-level security applied.

    Defaults to the year-to-date freight stress test, run as the manager with the most markets.
    Any other query requires an explicit ``user``.
    """
    if user is None and query is not FREIGHT_STRESS_TEST:
        raise ValueError("name the user whose rights apply to the question")
    permissions = read_table(spark, data_dir, "user_markets")
    if user is None:
        market_counts = (
            security.normalise_market_permissions(permissions)
            .dropna()
            .groupBy("email_key")
            .count()
        )
        top_manager = market_counts.orderBy(desc("count"), "email_key").first()
        user = security.User(
            security.MARKET_MANAGER, top_manager.email_key if top_manager else None
        )
    return answer(query, load_current_lines(spark, data_dir, output), user, permissions)


def commercial_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compute the base commercial measures by year and market, with all subtotals.

    An order that spans years or markets is counted in each, but only once in their subtotal.
    """
    return sales.commercial_kpis(_load_lines(spark, data_dir, output, view))


def qualifying_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compute monthly sales, orders and customers per market, excluding cancellations.

    Cancellations are shown separately to reconcile with the report, which includes them.
    """
    return sales.qualifying_sales(_load_lines(spark, data_dir, output, view))


def product_rank_share(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compute each product's sales rank and share within each market.

    Products are grouped by name. Products with equal sales, to the cent, share a rank.
    """
    return sales.product_rank_share(_load_lines(spark, data_dir, output, view))


def profit_bridge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Decompose each category's year-over-year profit change into five effects.

    The volume, price, discount, cost and product range effects sum to the total change.
    """
    return sales.profit_bridge(_load_full_history(spark, data_dir, output, view))


def star_sales_slice(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Aggregate star schema sales by quarter, current customer segment, department and category.

    Each line joins to one row per dimension, or gets nulls, so totals match the fact table.
    """
    lines = _load_lines(spark, data_dir, output, view)
    star = build_facts(lines) | build_dimensions(lines)
    return sales.sales_slice(star | {"dim_customer": current_customers(lines)})


def fulfilment_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compute the base delivery measures by shipping mode and overall.

    An order with both late and on-time lines is counted as both late and on time.
    """
    return delivery.fulfilment_kpis(_load_lines(spark, data_dir, output, view))


def late_severity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Measure the delay of late orders in each region.

    Reports days behind schedule, since the late rate treats a one-day and a one-week delay alike.
    """
    return delivery.late_severity(_load_lines(spark, data_dir, output, view))


def late_rate_by_date_role(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compute monthly order counts and late rates by order date and by ship date.

    Order date reflects the customer experience; ship date reflects warehouse performance.
    """
    return delivery.late_rate_by_date_role(_load_lines(spark, data_dir, output, view))


def delivery_otd_otif(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compute on-time delivery, OTIF (on time and not canceled) and lead time by market and mode.

    Orders are evaluated against their shipping mode's SLA days, not the source's late flag.
    """
    return delivery.service_levels(_load_lines(spark, data_dir, output, view))


def geo_delay_hotspots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Find delay hotspots by destination city, using corrected labels.

    Cities are ranked within their country by late order count, with the revenue on those orders.
    """
    lines = _load_lines(spark, data_dir, output, view)
    corrections = load_current_corrections(spark, data_dir, output)
    return delivery.delay_hotspots(
        apply_corrections(lines, Corrections(corrections), CORRECTED_DESTINATION)
    )


def customer_cost_to_serve(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compute each customer's cost to serve and net profit after penalties and rebates.

    One row per customer, plus one for all guests. The rebate is tiered on the customer's own sales.
    """
    return customers.cost_to_serve(_load_lines(spark, data_dir, output, view))


def customer_profit_curve(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compute each customer decile's contribution to true net profit.

    Shows how concentrated profit is in a few accounts, and the cost of unprofitable ones.
    """
    return customers.profit_curve(_load_lines(spark, data_dir, output, view))


def repeat_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Count customers with two or more orders within each year and market.

    Includes yearly and overall totals, where one order in each of two markets counts as a repeat.
    """
    return customers.repeat_customers(_load_lines(spark, data_dir, output, view))


def cohort_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Build the cohort retention matrix of first-purchase month by activity month.

    Canceled lines don't count as purchases. Months in which a cohort was inactive are included.
    """
    return customers.cohort_matrix(_load_full_history(spark, data_dir, output, view))


def customers_at_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Find high-value customers whose purchase frequency is declining.

    Returns customers in the top 20% by prior-year sales who ordered less often in the latest year.
    Both years are measured back from the latest order date.
    """
    return customers.customers_at_risk(
        _load_full_history(spark, data_dir, output, view)
    )


def time_to_date(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compute daily month-to-date and year-to-date KPIs for each market.

    Every day has a row. Orders and customers are distinct counts over each period.
    """
    return trends.period_to_date_kpis(_load_full_history(spark, data_dir, output, view))


def time_year_over_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compare each category's monthly results with the same month of the prior year.

    A category that stopped selling drops to zero; a new one has no growth rate.
    """
    return trends.year_over_year(_load_full_history(spark, data_dir, output, view))


def time_rolling_12m(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compute trailing twelve-month KPIs for each market.

    A full-year window smooths out seasonality. Early months use the available history.
    """
    return trends.trailing_year(_load_full_history(spark, data_dir, output, view))


def time_calc_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Apply every period calculation to additive, ratio and tiered measures by month.

    One row per month, measure and calculation, each recomputed from the lines in its date range.
    """
    return trends.period_calculations(_load_full_history(spark, data_dir, output, view))


def calendar_drilldown(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Aggregate sales, orders and customers by year, quarter, month and day for drill-down.

    Covers full calendar years, with zeros for periods without sales.
    """
    return trends.calendar_drilldown(_load_lines(spark, data_dir, output, view))


def weekly_region_baseline(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compare each region's weekly KPIs with a baseline of its eight preceding weeks.

    A ``sales_index`` below 1, or a late rate above its baseline, indicates declining performance.
    """
    return trends.weekly_baseline(_load_full_history(spark, data_dir, output, view))


def scenario_grid(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Evaluate each combination of freight surcharge, minimum quantity and rebate shift per market.

    All slider values are precomputed, so a what-if page needs no further queries.
    """
    return scenarios.scenario_grid(_load_lines(spark, data_dir, output, view))


def freight_break_even(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compute the break-even freight surcharge for each category.

    The surcharge is negative for a category that is already unprofitable.
    """
    return scenarios.freight_break_even(_load_lines(spark, data_dir, output, view))


def contract_sla_penalty(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compute each order's SLA penalty from days late and compare it with the flat estimate.

    A delivered line is charged for each day beyond its SLA days plus a one-day grace period.
    """
    return trade_terms.order_penalties(_load_lines(spark, data_dir, output, view))


def contract_tier_rebate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compute each customer's annual spend, contract tier and accrued rebate.

    One row per customer, year and segment. Rows that match no tier are kept, without a rebate.
    """
    terms = read_table(spark, data_dir, "contract_terms")
    return trade_terms.tier_rebates(_load_lines(spark, data_dir, output, view), terms)


def contract_net_profit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compute each market's annual true net profit using contract terms instead of flat estimates.

    Freight uses contract rates, penalties accrue per day late, and each account's rebate tier
    is based on its total spend across all markets in the view.
    """
    terms = read_table(spark, data_dir, "contract_terms")
    return trade_terms.net_profit(_load_lines(spark, data_dir, output, view), terms)


def contract_service_level(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Report the accounts with missed service-level targets and the penalty owed, per tier.

    The target, grace period and daily penalty all come from the account's spend tier.
    """
    terms = read_table(spark, data_dir, "contract_terms")
    return trade_terms.service_level_misses(
        _load_lines(spark, data_dir, output, view), terms
    )


def rls_user_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute headline KPIs for each manager's permitted markets, alongside the executive totals.

    Used to verify row-level security: a manager whose permissions match no market gets zeros.
    """
    permissions = read_table(spark, data_dir, "user_markets")
    return security.user_totals(
        load_current_lines(spark, data_dir, output), permissions
    )


def rls_coverage_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find markets that no manager can access and permissions that match no data.

    Permissions are maintained manually and drift from the data. One row per market in either.
    """
    permissions = read_table(spark, data_dir, "user_markets")
    return security.coverage_audit(
        load_current_lines(spark, data_dir, output), permissions
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly customer sketches per market and estimate active customers for longer periods.

    Sketches are mergeable, so yearly estimates need no extra scan of the lines. The standard error
    is below 1%.
    """
    monthly_sketches = sketches.customer_sketches(
        load_current_lines(spark, data_dir, output)
    )
    stored_sketches = Warehouse(spark, output).overwrite(
        "gold.customer_sketches", monthly_sketches
    )
    return sketches.active_customers(stored_sketches)


def approx_kpi_thresholds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: View = ALL_YEARS_VIEW,
) -> DataFrame:
    """Compute percentiles of line value, margin and delay per category to set alert thresholds.

    Counts and min/max are exact; percentiles are approximated in a single pass without a sort.
    """
    return sketches.kpi_percentiles(_load_lines(spark, data_dir, output, view))
