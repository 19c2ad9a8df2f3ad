"""Customer KPIs: cost to serve, retention and churn risk."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    isnotnull,
    lit,
    when,
)

from quayline.functions.dates import month_index
from quayline.functions.numbers import (
    round_to_cents,
    money_sum,
    or_zero,
    ratio,
    normalise_amount,
)
from quayline.operators.calendar import fill_missing_periods
from quayline.operators.joins import lookup_join
from quayline.operators.ranking import value_ranks
from quayline.reports.retention import customer_months
from quayline.semantic.attributes import filter_purchases, exclude_canceled
from quayline.semantic.groups import evaluate
from quayline.session import materialise

COMPARISON_DAYS = 365
# Customers in the top quintile count as high-value.
HIGH_VALUE_NTILES = 5


def cost_to_serve(lines: DataFrame) -> DataFrame:
    """Compute cost to serve and net profit per customer; guests form one group."""
    cost_measures = ["handling_cost", "freight_cost", "cost_to_serve", "cost_ratio"]
    margin_measures = ["commercial_margin", "sla_penalty", "rebate", "true_net_profit"]
    return evaluate(
        lines,
        ["net_sales", "profit", *cost_measures, *margin_measures],
        ["customer_id"],
    )


def profit_curve(lines: DataFrame) -> DataFrame:
    """Group customers into deciles by descending profit and compute the cumulative profit share.

    Customers with equal profit share a decile. A cumulative share above 1 means the excess is
    offset by loss-making customers in later deciles.
    """
    measures = ["net_sales", "cost_to_serve", "true_net_profit"]
    customer_totals = evaluate(
        lines.filter(isnotnull("customer_id")), measures, ["customer_id"]
    )
    customers = materialise(
        customer_totals.withColumn(
            "true_net_profit", normalise_amount("true_net_profit")
        )
    )
    ranked = lookup_join(
        customers, value_ranks(customers, "true_net_profit"), ["true_net_profit"]
    )
    decile = expr("int((rank - 1) * 10 DIV group_size + 1)").alias("decile")
    deciles = ranked.groupBy(decile).agg(
        count("*").alias("customers"),
        count_if(col("true_net_profit") < 0).alias("loss_makers"),
        *(money_sum(name).alias(name) for name in measures),
    )
    profit = F.sum("true_net_profit")
    cumulative = profit.over(Window.orderBy("decile"))
    total = profit.over(Window.partitionBy())
    return deciles.withColumn(
        "cumulative_profit_share", ratio(cumulative, normalise_amount(total))
    )


def repeat_customers(lines: DataFrame) -> DataFrame:
    """Count customers with two or more orders, by year and market, by year and overall."""
    count_measures = ["active_customers", "orders", "repeat_customers"]
    levels = {
        "year_market": ["order_year", "market"],
        "year": ["order_year"],
        "total": [],
    }
    customer_lines = lines.filter(isnotnull("customer_id"))
    return evaluate(
        customer_lines,
        [*count_measures, "repeat_rate", "orders_per_customer"],
        levels=levels,
    )


def cohort_matrix(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention rate for each first-purchase cohort."""
    buyers = (
        customer_months(exclude_canceled(lines))
        .groupBy("cohort_month", col("month_start").alias("activity_month"))
        .agg(count("*").alias("buyers"))
    )
    cohort_age = month_index("activity_month") - month_index("cohort_month")
    # Every cohort member buys in the first month, so the maximum buyer count is the cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return (
        fill_missing_periods(buyers, ["cohort_month"], "activity_month", "1 month")
        .filter(cohort_age >= 0)
        .select(
            "cohort_month",
            "activity_month",
            cohort_age.alias("months_since"),
            cohort_size.alias("cohort_size"),
            or_zero("buyers").alias("active_customers"),
        )
        .withColumn("retention_rate", ratio("active_customers", "cohort_size"))
    )


def customers_at_risk(lines: DataFrame) -> DataFrame:
    """Return high-value customers with fewer orders in the trailing year than in the prior year."""
    purchases = filter_purchases(exclude_canceled(lines))
    latest_date = lit(purchases.agg(F.max("order_date")).first()[0]).cast("date")
    age = col("age")
    periods = {"prior": age >= COMPARISON_DAYS, "recent": age < COMPARISON_DAYS}

    def sum_period_sales(period: str) -> Column:
        """Sum an order's sales in the period; null only if it has no lines there, for counting."""
        return F.sum(when(periods[period], or_zero("net_sales"))).alias(period)

    customers = materialise(
        purchases.withColumn("age", datediff(latest_date, "order_date"))
        .filter(col("order_date") > date_sub(latest_date, 2 * COMPARISON_DAYS))
        .groupBy("customer_id", "order_id")
        .agg(*map(sum_period_sales, periods), F.min(age).alias("age"))
        .groupBy("customer_id")
        .agg(
            *(count(period).alias(f"{period}_orders") for period in periods),
            *(
                round_to_cents(money_sum(period)).alias(f"{period}_net_sales")
                for period in periods
            ),
            F.min(age).alias("days_since_last_order"),
        )
        .filter("prior_orders > 0")
    )
    is_high_value = (col("rank") - 1) * HIGH_VALUE_NTILES < col("group_size")
    cutoff = (
        value_ranks(customers, "prior_net_sales")
        .filter(is_high_value)
        .agg(F.min("prior_net_sales"))
    )
    return customers.filter("recent_orders < prior_orders").filter(
        col("prior_net_sales") >= cutoff.first()[0]
    )
