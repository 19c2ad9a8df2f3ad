"""Delivery KPIs: frequency, severity and location of late orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, when

from quayline.functions.dates import year_month
from quayline.functions.numbers import or_zero
from quayline.operators.ranking import with_rank
from quayline.semantic.groups import evaluate, evaluate_axes


def fulfilment_kpis(lines: DataFrame) -> DataFrame:
    """Compute late and on-time orders and actual vs. scheduled days, by mode and overall."""
    order_measures = [
        "orders",
        "late_orders",
        "on_time_orders",
        "late_rate",
        "on_time_rate",
    ]
    duration_measures = [
        "avg_real_days",
        "avg_scheduled_days",
        "shipping_gap",
        "avg_variance",
    ]
    return evaluate(
        lines,
        order_measures + duration_measures,
        levels={"mode": ["shipping_mode"], "total": []},
    )


def late_severity(lines: DataFrame) -> DataFrame:
    """Compute delay severity per region, from actual days late and from the stored 0/1 flag."""
    line_measures = ["late_lines", "avg_late_days", "avg_late_flag"]
    order_measures = ["orders", "orders_3plus", "rate_3plus"]
    return evaluate(
        lines, [*line_measures, *order_measures, "max_late_days"], ["region"]
    )


def late_rate_by_date_role(lines: DataFrame) -> DataFrame:
    """Compute monthly orders and late rate by order date and by ship date, side by side."""
    roles = {role: f"{role}_month" for role in ("order_date", "ship_date")}
    with_months = lines.withColumns(
        {month: trunc(role, "month") for role, month in roles.items()}
    )
    monthly = evaluate_axes(with_months, ["orders", "late_rate"], roles).dropna(
        subset="member"
    )

    def pivot_measure(role: str, measure: str) -> Column:
        return F.max(when(col("axis") == role, col(measure)))

    return monthly.groupBy(year_month("member").alias("year_month")).agg(
        *(
            or_zero(pivot_measure(role, "orders")).alias(f"orders_by_{role}")
            for role in roles
        ),
        *(
            pivot_measure(role, "late_rate").alias(f"late_rate_by_{role}")
            for role in roles
        ),
    )


def service_levels(lines: DataFrame) -> DataFrame:
    """Compute OTD, OTIF-lite (on time and not canceled) and lead time by market and mode."""
    count_measures = ["orders", "delivered_orders", "otd_orders", "otif_orders"]
    measures = [*count_measures, "otd_rate", "otif_lite_rate", "avg_lead_days"]
    kpis = evaluate(lines, measures, ["market", "shipping_mode"])
    return kpis.withColumnRenamed("otd_orders", "on_time_orders")


def delay_hotspots(corrected_lines: DataFrame) -> DataFrame:
    """Rank destination cities by late orders within each country, using corrected labels."""
    renamed_lines = corrected_lines.withColumnsRenamed(
        {"order_country_clean": "country", "order_city_clean": "city"}
    )
    measures = ["orders", "late_orders", "late_rate", "revenue_at_risk"]
    city_kpis = evaluate(renamed_lines, measures, ["country", "city"])
    return with_rank(city_kpis, "country_rank", col("late_orders"), ["country"])
