"""Datasets for the operations pages: late deliveries and their cost."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from quayline.functions.alerts import (
    LATE_RATE_TARGET,
    exposure_status,
    late_rate_status,
)
from quayline.functions.dates import year_month
from quayline.reports.selection import average_line
from quayline.semantic.groups import evaluate, evaluate_axes
from quayline.semantic.measures import BASE_CASE, Scenario
from quayline.semantic.periods import CURRENT, evaluate_periods, rolling_months

# Small pivot cells are more volatile than a whole market, so they use a higher amber threshold.
PIVOT_AMBER_THRESHOLD = 0.50


def late_trend(
    lines: DataFrame,
    per: Sequence[str] = (),
    is_selected: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Compute the monthly late rate with its three-month rolling rate, average and alert status.

    ``is_selected`` filters the reported days. The rolling window still includes earlier days.
    """
    spans = {"month": CURRENT, "rolling": rolling_months(3)}
    monthly_rates = (
        evaluate_periods(
            lines, ["orders", "late_rate"], spans, by=per, is_selected=is_selected
        )
        .filter(isnotnull("month"))
        .select(
            *per,
            year_month("period_start").alias("year_month"),
            "month.*",
            col("rolling.late_rate").alias("late_rate_3m"),
        )
    )
    status = late_rate_status(col("late_rate")).alias("status")
    return monthly_rates.select("*", average_line("late_rate", per), status)


def risk_exposure(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute revenue at risk and SLA penalties from late orders, by market and by category."""
    measures = [
        "net_sales",
        "late_rate",
        "revenue_at_risk",
        "sla_penalty",
        "prorated_risk",
    ]
    groups = evaluate_axes(
        lines, measures, {"market": "market", "category": "category_name"}, per
    )
    return groups.withColumn("status", late_rate_status(col("late_rate")))


def pivot(
    lines: DataFrame, per: Sequence[str] = (), scenario: Scenario = BASE_CASE
) -> DataFrame:
    """Aggregate delivery performance and cost by market and shipping mode, with subtotals."""
    measures = [
        "orders",
        "late_rate",
        "net_sales",
        "revenue_at_risk",
        "sla_penalty",
        "freight_cost",
        "avg_variance",
    ]
    levels = {"mode": ["market", "shipping_mode"], "market": ["market"], "total": []}
    cells = evaluate(lines, measures, per, levels, scenario)
    return cells.withColumn(
        "status", late_rate_status(col("late_rate"), PIVOT_AMBER_THRESHOLD)
    )


def shipping_modes(
    lines: DataFrame, per: Sequence[str] = (), scenario: Scenario = BASE_CASE
) -> DataFrame:
    """Compute actual and scheduled days, freight and late rate versus target by shipping mode."""
    duration_measures = [
        "avg_real_days",
        "avg_scheduled_days",
        "shipping_gap",
        "avg_variance",
    ]
    measures = [*duration_measures, "freight_cost", "late_rate"]
    return evaluate(
        lines, measures, [*per, "shipping_mode"], scenario=scenario
    ).withColumns(
        {
            "late_rate_over_target": col("late_rate") - LATE_RATE_TARGET,
            "variance_status": exposure_status(col("avg_variance")),
        }
    )
