"""Time intelligence: period-to-date, year-over-year, rolling windows and calendar drill-down."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    date_format,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    make_date,
    sequence,
    trunc,
    when,
    year,
)

from quayline.functions.dates import year_month
from quayline.functions.numbers import (
    growth_rate,
    or_zero,
    ratio,
    normalise_amount,
    sum_by_cents,
)
from quayline.operators.calendar import fill_missing_periods
from quayline.operators.joins import join_groups
from quayline.operators.reshape import explode_records
from quayline.semantic.attributes import filter_dated_lines, with_attributes
from quayline.semantic.groups import evaluate, evaluate_axes
from quayline.semantic.periods import (
    CURRENT,
    LAST_YEAR,
    YEAR_TO_DATE,
    evaluate_periods,
    preceding_weeks,
    rolling_months,
)
from quayline.session import materialise, materialise_with_metrics

BASELINE_WEEKS = 8


def period_to_date_kpis(lines: DataFrame) -> DataFrame:
    """Compute daily month-to-date and year-to-date sales, orders and customers per market.

    Each order or customer is counted on the day it first appears in the month, and in the year.
    This turns the distinct counts into running sums over a few rows per day.
    """
    dated_lines = with_attributes(
        filter_dated_lines(lines), ["year_start", "month_start"]
    )
    entity_keys = {"orders": "order_id", "customers": "customer_id"}
    grains = [*entity_keys.values(), "order_date"]
    month_keys = ["market", "year_start", "month_start"]
    first_seen = dated_lines.groupingSets(
        [[*month_keys, grain] for grain in grains], *month_keys, *grains
    ).agg(
        F.min("order_date").alias("day"),
        when(isnotnull("order_date"), F.sum("net_sales")).alias("net_sales"),
    )
    first_in_year = F.min("day").over(
        Window.partitionBy("market", "year_start", *grains)
    )
    span_conditions = {"mtd": lit(True), "ytd": col("day") == col("first_in_year")}
    daily_increments = (
        first_seen.withColumn("first_in_year", first_in_year)
        .groupBy("market", col("day").alias("order_date"))
        .agg(
            sum_by_cents("net_sales").alias("net_sales"),
            *(
                count_if(isnotnull(key) & condition).alias(f"{name}_{span}")
                for name, key in entity_keys.items()
                for span, condition in span_conditions.items()
            ),
        )
    )

    def running_sum(column: str, span: str) -> Column:
        period_start = trunc("order_date", {"mtd": "month", "ytd": "year"}[span])
        window = Window.partitionBy("market", period_start).orderBy("order_date")
        return or_zero(F.sum(column).over(window))

    return fill_missing_periods(
        daily_increments, ["market"], "order_date", "1 day"
    ).select(
        "market",
        "order_date",
        normalise_amount("net_sales").alias("net_sales"),
        *(
            normalise_amount(running_sum("net_sales", span)).alias(f"net_sales_{span}")
            for span in span_conditions
        ),
        *(
            running_sum(f"{name}_{span}", span).alias(f"{name}_{span}")
            for name in entity_keys
            for span in span_conditions
        ),
    )


def year_over_year(lines: DataFrame) -> DataFrame:
    """Compare each category's monthly sales and orders with the same month of the prior year."""
    keys = ["category_name", "month_start"]
    measures = ["net_sales", "orders"]
    monthly, bounds = materialise_with_metrics(
        evaluate(filter_dated_lines(lines), measures, keys), latest=F.max("month_start")
    )
    prior_year = monthly.select(
        "category_name",
        add_months("month_start", 12).alias("month_start"),
        *(col(name).alias(f"{name}_last_year") for name in measures),
    ).filter(col("month_start") <= bounds["latest"])

    columns = []
    for name in measures:
        current = or_zero(name)
        prior = col(f"{name}_last_year")
        columns += [
            current.alias(name),
            prior,
            growth_rate(current, prior).alias(f"{name}_yoy"),
        ]
    return join_groups(monthly, prior_year, keys, "full").select(*keys, *columns)


def trailing_year(lines: DataFrame) -> DataFrame:
    """Compute trailing 12-month sales, margin, orders and customers per market and month."""
    measures = [
        "net_sales",
        "gross_margin_ratio",
        "orders",
        "active_customers",
        "late_rate",
    ]
    trailing = evaluate_periods(
        lines, measures, {"year": rolling_months(12)}, by=["market"]
    )
    last_month_with_data = add_months(F.max("period_start"), -11)
    return (
        fill_missing_periods(
            trailing, ["market"], "period_start", "1 month", last_month_with_data
        )
        .select("market", col("period_start").alias("month_start"), "year.*")
        .fillna(0, ["net_sales", "orders", "active_customers"])
    )


def period_calculations(lines: DataFrame) -> DataFrame:
    """Apply every period calculation to additive, distinct-count, ratio and tiered measures."""
    measures = ["net_sales", "orders", "late_rate", "rebate"]
    spans = {
        "now": CURRENT,
        "ytd": YEAR_TO_DATE,
        "before": LAST_YEAR,
        "year": rolling_months(12),
    }
    monthly = (
        evaluate_periods(lines, measures, spans)
        .filter(isnotnull("now"))
        .withColumn("year_month", year_month("period_start"))
    )
    records = []
    for measure in measures:
        current, ytd, prior_year, rolling_12m = (
            col(span)[measure].cast("double") for span in spans
        )
        calculations = {
            "Current": current,
            "MTD": current,
            "YTD": ytd,
            "Last Year": prior_year,
            "YoY %": growth_rate(current, prior_year),
            "Rolling 12M": rolling_12m,
        }
        records += [
            {"measure": measure, "item": item, "value": v}
            for item, v in calculations.items()
        ]
    return explode_records(monthly, ["year_month"], records)


def calendar_drilldown(lines: DataFrame) -> DataFrame:
    """Compute sales, orders and customers by year, quarter, month and day, over full years."""
    measures = ["net_sales", "orders", "active_customers"]
    levels = {
        "year": "year_start",
        "quarter": "quarter_start",
        "month": "month_start",
        "day": "order_date",
    }
    period_totals = evaluate_axes(filter_dated_lines(lines), measures, levels).toDF(
        "level", "period_start", *measures
    )
    period_totals = materialise(period_totals)

    period_start = col("period_start")
    end_date = make_date(year(F.max(period_start)), lit(12), lit(31))
    date_range = period_totals.agg(
        sequence(F.min(period_start), end_date).alias("days")
    )
    label_formats = {"year": "yyyy", "quarter": "'Qtr' Q", "month": "MMMM", "day": "d"}
    periods = explode_records(
        date_range.select(explode("days").alias("period_start")),
        ["period_start"],
        (
            {"level": level, "label": date_format(period_start, fmt)}
            for level, fmt in label_formats.items()
        ),
    )
    is_period_start = (col("level") == "day") | (
        expr("trunc(period_start, level)") == period_start
    )
    calendar = periods.filter(is_period_start)
    return calendar.join(period_totals, ["level", "period_start"], "left").fillna(
        0, measures
    )


def weekly_baseline(lines: DataFrame) -> DataFrame:
    """Compare each region's weekly sales and late rate with a baseline of its preceding weeks."""
    spans = {"week": CURRENT, "before": preceding_weeks(BASELINE_WEEKS)}
    weekly = evaluate_periods(
        lines, ["net_sales", "late_rate"], spans, "week", ["region"]
    )
    last_week_with_data = F.max(when(isnotnull("week"), col("period_start")))
    has_baseline = datediff("period_start", "first_period") >= 7 * BASELINE_WEEKS
    baseline_sales = or_zero("before.net_sales") / BASELINE_WEEKS
    return (
        fill_missing_periods(
            weekly, ["region"], "period_start", "7 days", last_week_with_data
        )
        .select(
            "region",
            col("period_start").alias("week_start"),
            or_zero("week.net_sales").alias("net_sales"),
            "week.late_rate",
            when(has_baseline, baseline_sales).alias("baseline_net_sales"),
            when(has_baseline, col("before.late_rate")).alias("baseline_late_rate"),
        )
        .withColumn("sales_index", ratio("net_sales", "baseline_net_sales"))
    )
