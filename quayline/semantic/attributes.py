"""Derived line attributes, not stored in silver, for grouping, filtering and aggregation."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    month,
    quarter,
    trunc,
    when,
)

from quayline.functions.dates import MONTH_KEY, year_month
from quayline.functions.keys import discount_band_key
from quayline.functions.numbers import or_zero, ratio
from quayline.functions.tariffs import CANCELED_STATUS, SLA_GRACE_DAYS, shipping_term
from quayline.functions.text import normalise_access_key, tidy
from quayline.medallion.facts import shipping_days_variance
from quayline.session import built_once

SEVERELY_LATE_DAYS = 3


def _is_canceled() -> Column:
    return col("delivery_status").eqNullSafe(CANCELED_STATUS)


def _is_delivered() -> Column:
    return isnotnull("ship_date") & ~_is_canceled()


def _days_late() -> Column:
    variance = shipping_days_variance()
    return when(variance < 0, 0).otherwise(variance)


def _days_over_sla() -> Column:
    actual_days = or_zero("days_for_shipping_real").cast("bigint")
    return greatest(actual_days - shipping_term("sla_target_days"), lit(0))


def _is_overdue() -> Column:
    return _is_delivered() & (_days_over_sla() > 0)


def _chargeable_days() -> Column:
    return greatest(when(_is_delivered(), _days_over_sla() - SLA_GRACE_DAYS), lit(0))


def _lead_days() -> Column:
    transit_days = or_zero("days_for_shipping_real").cast("bigint")
    return when(_is_delivered(), datediff("ship_date", "order_date") + transit_days)


# Calendar attributes derived from a date column.
CALENDAR: dict[str, Callable[[Column], Column]] = {
    "order_date": lambda date: date,
    "order_year": F.year,
    "order_quarter": quarter,
    "order_month": month,
    "year_month": year_month,
    "year_start": lambda date: trunc(date, "year"),
    "quarter_start": lambda date: trunc(date, "quarter"),
    "month_start": lambda date: trunc(date, "month"),
    "week_start": lambda date: trunc(date, "week"),
}

ATTRIBUTES: dict[str, Callable[[], Column]] = {
    # Geography and pricing
    "access_market": lambda: normalise_access_key("market"),
    "region": lambda: tidy("order_region"),
    "discount_band_key": lambda: discount_band_key(col("discount_rate")),
    "line_freight": lambda: col("quantity") * shipping_term("freight_per_unit"),
    "line_contract_freight": lambda: col("quantity")
    * shipping_term("base_freight_cost"),
    "line_margin": lambda: when(col("net_sales") > 0, ratio("profit", "net_sales")),
    # Lateness, by the source's flag and against the schedule
    "is_flagged_late": lambda: col("late_delivery_risk") == 1,
    "is_flagged_on_time": lambda: col("late_delivery_risk") == 0,
    "shipping_days_variance": shipping_days_variance,
    "days_late": _days_late,
    "is_severely_late": lambda: shipping_days_variance() >= SEVERELY_LATE_DAYS,
    # Delivery performance against the shipping mode's SLA
    "is_canceled": _is_canceled,
    "is_qualifying": lambda: ~_is_canceled(),
    "is_delivered": _is_delivered,
    "is_overdue": _is_overdue,
    "is_delivered_or_canceled": lambda: _is_delivered() | _is_canceled(),
    "is_overdue_or_canceled": lambda: _is_overdue() | _is_canceled(),
    "days_over_sla": _days_over_sla,
    "chargeable_days": _chargeable_days,
    "chargeable_sales_days": lambda: col("net_sales") * _chargeable_days(),
    "lead_days": _lead_days,
}


def with_attributes(lines: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add the named attributes as columns, skipping any that already exist."""
    existing = set(lines.columns)
    missing = [name for name in dict.fromkeys(names) if name not in existing]
    if unknown := [name for name in missing if name not in ATTRIBUTES | CALENDAR]:
        raise ValueError(f"the lines have no column or attribute {unknown}")
    return (
        lines.withColumns({name: _attribute_column(name) for name in missing})
        if missing
        else lines
    )


@built_once
def _attribute_column(name: str) -> Column:
    return CALENDAR[name](col("order_date")) if name in CALENDAR else ATTRIBUTES[name]()


def filter_by_attributes(
    lines: DataFrame, filters: Mapping[str, Sequence]
) -> DataFrame:
    """Return the lines matching all ``filters``, which map attributes to their allowed values."""
    lines = with_attributes(
        prune_partitions_by_year(lines, filters.get("order_year")), filters
    )
    for name, values in filters.items():
        lines = lines.filter(col(name).isin(list(values)))
    return lines


def drop_calendar_filters(filters: Mapping[str, Sequence]) -> dict[str, Sequence]:
    """Return only the filters on non-calendar attributes."""
    return {name: values for name, values in filters.items() if name not in CALENDAR}


def is_selected_day(
    date: Column,
    include: Mapping[str, Sequence],
    exclude: Mapping[str, Sequence] | None = None,
) -> Column:
    """Return whether ``date`` satisfies the calendar filters in ``include`` and ``exclude``."""
    predicate = lit(True)
    for filters, should_match in ((include, True), (exclude or {}, False)):
        for name in filters.keys() & CALENDAR:
            predicate &= CALENDAR[name](date).isin(list(filters[name])) == should_match
    return predicate


def prune_partitions_by_year(
    lines: DataFrame, years: Iterable | None, years_back: int = 0
) -> DataFrame:
    """Prune month partitions outside ``years`` and the ``years_back`` years preceding each.

    Lines not partitioned by month are returned unchanged, so this never replaces a row filter.
    """
    if years is None or MONTH_KEY not in lines.columns:
        return lines
    required_years = {
        int(year) - offset for year in years for offset in range(years_back + 1)
    }
    return lines.filter(floor(col(MONTH_KEY) / 100).isin(sorted(required_years)))


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose order date was parsed successfully."""
    # The explode blocks predicate pushdown, which would cause the date to be parsed twice.
    parsed_once = lines.withColumn("order_date", explode(array("order_date")))
    return parsed_once.filter(isnotnull("order_date"))


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Return the lines with a customer ID and an order date, the input to customer history."""
    return filter_dated_lines(lines.filter(isnotnull("customer_id")))


def exclude_canceled(lines: DataFrame) -> DataFrame:
    """Filter out canceled lines."""
    return lines.filter(~_is_canceled())
