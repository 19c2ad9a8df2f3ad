"""Refresh all saved views (users' filter and what-if selections) in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    array_size,
    col,
    concat,
    explode,
    lit,
    transform,
    when,
)

from quayline.functions.alerts import returning_rate_status
from quayline.functions.numbers import or_zero
from quayline.operators.joins import lookup_join
from quayline.reports import retention
from quayline.reports.selection import is_reported
from quayline.semantic.attributes import with_attributes
from quayline.semantic.audiences import (
    audience_totals,
    assign_audience_slots,
    build_audience_mask_lookup,
)
from quayline.semantic.groups import evaluate
from quayline.semantic.measures import (
    SCENARIO_PARAMETERS,
    Scenario,
    required_aggregates,
    measure_columns,
)
from quayline.semantic.security import visible_markets
from quayline.session import materialise

# Maps each array column of a saved view to the line attribute it filters.
VIEW_FILTERS = {
    "order_years": "order_year",
    "markets": "market",
    "categories": "category_name",
    "shipping_modes": "shipping_mode",
    "segments": "customer_segment",
}


def _selects_all(selection_col: str) -> Column:
    return or_zero(array_size(selection_col)) == 0


def _matches_filter(selection_col: str) -> Column:
    return _selects_all(selection_col) | array_contains(
        selection_col, col(VIEW_FILTERS[selection_col])
    )


def _slider_value(selection_col: str) -> Column:
    """Return a slider's selected value, or the base case (0) unless exactly one is selected."""
    values = array_distinct(array_compact(selection_col))
    return when(array_size(values) == 1, values[0]).otherwise(0)


def _join_visible_cells(
    cells: DataFrame, views: DataFrame, user_markets: DataFrame
) -> DataFrame:
    """Join each view's slot to the distinct ``cells`` allowed by its filters and permissions.

    Filters are evaluated per cell (a combination of filter values in the data), not per line.
    """
    cells = materialise(cells.distinct())
    permitted = visible_markets(views, cells.select("market").distinct(), user_markets)
    selected = permitted.filter(_matches_filter("markets")).select(
        "slot", "market", *VIEW_FILTERS
    )
    visible_cells = lookup_join(cells, selected, ["market"], "inner")
    for selection_col in VIEW_FILTERS:
        visible_cells = visible_cells.filter(_matches_filter(selection_col))
    return visible_cells


def view_retention(
    lines: DataFrame, views: DataFrame, user_markets: DataFrame
) -> DataFrame:
    """Compute each view's retention cards. Views with no year filter cover all non-hidden years."""
    cell_keys = [*VIEW_FILTERS.values(), "first_year"]
    purchases = retention.with_first_purchase_year(lines)
    views = assign_audience_slots(views)
    is_returning = (col("first_year") < array_min("order_years")).eqNullSafe(True)
    visibility = (
        _join_visible_cells(purchases.select(*cell_keys), views, user_markets)
        .filter(~_selects_all("order_years") | is_reported(col("order_year")))
        .select(
            "slot",
            *cell_keys,
            is_returning.alias("is_returning"),
            (~is_returning).alias("is_new"),
        )
    )
    mask_lookup = build_audience_mask_lookup(visibility, ["is_returning", "is_new"])
    return (
        audience_totals(
            purchases, views.select("view_id", "slot"), mask_lookup, retention.CARDS
        )
        .select("view_id", *measure_columns(retention.CARDS))
        .withColumn("status", returning_rate_status(col("returning_rate")))
    )


def view_totals(
    lines: DataFrame, views: DataFrame, user_markets: DataFrame
) -> DataFrame:
    """Compute each view's headline KPIs, applying its filters and its user's market permissions."""
    cell_keys = list(VIEW_FILTERS.values())
    lines = with_attributes(lines, cell_keys)
    views = assign_audience_slots(views)
    visible_cells = _join_visible_cells(lines.select(*cell_keys), views, user_markets)
    visibility = materialise(visible_cells.select("slot", *cell_keys))

    measures = ["lines", "orders", "net_sales", "late_rate"]
    return (
        audience_totals(
            lines,
            views.select("view_id", "slot"),
            build_audience_mask_lookup(visibility),
            measures,
        )
        .join(
            evaluate(visibility, list(required_aggregates(["market_title"])), ["slot"]),
            "slot",
            "left",
        )
        .select("view_id", *measure_columns([*measures, "market_title"]))
    )


def view_scenarios(lines: DataFrame, views: DataFrame) -> DataFrame:
    """Evaluate each view's what-if scenario over its selected markets.

    Other filters and market permissions are not applied.
    """
    sliders = (_slider_value(f"{param}s").alias(param) for param in SCENARIO_PARAMETERS)
    views = assign_audience_slots(views.select("view_id", "markets", *sliders))
    scenario = Scenario(*map(col, SCENARIO_PARAMETERS))

    quantity_counts = materialise(lines.groupBy("market", "quantity").count())
    # Each market gets two join keys: its own name, and "all" to match views with no market filter.
    market_keys = explode(array(concat(lit("="), "market"), lit("all"))).alias("choice")
    selected_keys = transform(
        array_distinct("markets"), lambda name: concat(lit("="), name)
    )
    view_keys = when(_selects_all("markets"), array(lit("all"))).otherwise(
        selected_keys
    )
    view_markets = materialise(
        quantity_counts.select("*", market_keys)
        .join(views.withColumn("choice", explode(view_keys)), "choice")
        .groupBy("slot", "market")
        .agg(F.sum(when(scenario.is_below_moq(), col("count"))).alias("short"))
    )

    measures = ["net_sales", "cost_to_serve", "rebate", "true_net_profit"]
    return (
        audience_totals(
            lines,
            views,
            build_audience_mask_lookup(view_markets.select("slot", "market")),
            measures,
        )
        .join(
            view_markets.groupBy("slot").agg(F.sum("short").alias("short")),
            "slot",
            "left",
        )
        .withColumn("lines_below_moq", or_zero("short"))
        .select("view_id", *SCENARIO_PARAMETERS, *measure_columns(measures, scenario))
    )
