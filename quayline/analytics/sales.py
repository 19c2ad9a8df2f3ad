"""Commercial KPIs: sales and margin by product and market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from quayline.functions.dates import year_month
from quayline.functions.numbers import round_to_cents, money_sum, or_zero, ratio
from quayline.medallion.star import Star, join_dimensions
from quayline.operators.joins import Lookup, join_groups
from quayline.operators.ranking import with_rank
from quayline.semantic.attributes import filter_dated_lines
from quayline.semantic.groups import evaluate
from quayline.session import run_concurrently, materialise, materialise_with_metrics


def commercial_kpis(lines: DataFrame) -> DataFrame:
    """Compute the base commercial measures by year and market, with all subtotals."""
    measures = [
        "gross_sales",
        "net_sales",
        "discount_amount",
        "profit",
        "quantity",
        "orders",
        "order_items",
        "discount_rate",
        "gross_margin_ratio",
        "avg_order_value",
        "avg_unit_price",
        "profit_per_order",
        "units_per_order",
    ]
    levels = {
        "year_market": ["order_year", "market"],
        "year": ["order_year"],
        "market": ["market"],
        "total": [],
    }
    return evaluate(lines, measures, levels=levels)


def qualifying_sales(lines: DataFrame) -> DataFrame:
    """Compute monthly sales per market excluding cancellations, reconciled to reported sales."""
    measures_by_alias = {
        "reported_net_sales": "net_sales",
        "net_sales": "qualifying_net_sales",
        "canceled_sales": "canceled_sales",
        "orders": "qualifying_orders",
        "customers": "qualifying_customers",
        "avg_order_value": "qualifying_order_value",
    }
    return evaluate(
        lines, list(measures_by_alias.values()), ["month_start", "market"]
    ).select(
        year_month("month_start").alias("year_month"),
        "market",
        *(col(measure).alias(name) for name, measure in measures_by_alias.items()),
    )


def product_rank_share(lines: DataFrame) -> DataFrame:
    """Compute each product's sales share and rank per market, and its rank across all markets."""
    sales = materialise(evaluate(lines, ["net_sales"], ["market", "product_name"]))
    market_totals = sales.groupBy("market").agg(
        money_sum("net_sales").alias("market_sales")
    )
    product_totals = sales.groupBy("product_name").agg(
        money_sum("net_sales").alias("product_sales")
    )
    results = run_concurrently(
        lines.sparkSession,
        {
            "in_market": lambda: with_rank(
                sales, "sales_rank", round_to_cents("net_sales"), ["market"]
            ),
            "overall": lambda: with_rank(
                product_totals, "overall_rank", round_to_cents("product_sales")
            ),
            "markets": lambda: Lookup(market_totals, ["market"]),
        },
    )
    ranked = join_groups(
        results["in_market"], results["overall"], ["product_name"], "inner"
    )
    share = ratio("net_sales", "market_sales").alias("sales_share")
    with_totals = results["markets"].join(ranked)
    return with_totals.select(*sales.columns, share, "sales_rank", "overall_rank")


def profit_bridge(lines: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year profit change into five additive effects.

    For a product sold in both years, prior-year amounts are scaled to current-year units, which
    gives the volume effect. The remaining variance is attributed to list price, discount and
    cost. Products sold in only one of the years make up the range effect.
    """
    keys = ["category_name", "product_card_id", "order_year"]
    measures = ["quantity", "gross_sales", "net_sales", "profit"]
    year = col("order_year")
    yearly_sales, year_bounds = materialise_with_metrics(
        evaluate(filter_dated_lines(lines), measures, keys),
        min=F.min(year),
        max=F.max(year),
    )
    prior_year_sales = yearly_sales.withColumn("order_year", year + 1).select(
        *keys, struct(*measures).alias("was")
    )

    is_comparable = (col("quantity") > 0) & (col("was.quantity") > 0)
    volume_ratio = when(is_comparable, ratio("quantity", "was.quantity"))
    gross_delta, net_delta, profit_delta = (
        col(name) - col("was")[name] * volume_ratio for name in measures[1:]
    )
    components = {
        "profit_last_year": col("was.profit"),
        "volume_effect": col("was.profit") * (volume_ratio - 1),
        "price_effect": gross_delta,
        "discount_effect": net_delta - gross_delta,
        "cost_effect": profit_delta - net_delta,
        "range_effect": when(
            volume_ratio.isNull(), or_zero("profit") - or_zero("was.profit")
        ),
        "profit": col("profit"),
    }
    return (
        join_groups(yearly_sales, prior_year_sales, keys, "full")
        .filter((year > year_bounds["min"]) & (year <= year_bounds["max"]))
        .groupBy("category_name", "order_year")
        .agg(
            *(
                or_zero(F.sum(component)).alias(name)
                for name, component in components.items()
            )
        )
    )


def sales_slice(star: Star) -> DataFrame:
    """Aggregate the sales fact table by quarter, customer segment, department and category."""
    attributes = {
        "order_date": ["year", "quarter"],
        "customer": ["customer_segment"],
        "department": ["department_name"],
        "category": ["category_name"],
    }
    enriched_sales = join_dimensions(
        star["fact_sales"], star, attributes
    ).withColumnsRenamed({"year": "order_year", "quarter": "order_quarter"})
    keys = [
        "order_year",
        "order_quarter",
        "customer_segment",
        "department_name",
        "category_name",
    ]
    return evaluate(enriched_sales, ["lines", "net_sales", "profit"], keys)
