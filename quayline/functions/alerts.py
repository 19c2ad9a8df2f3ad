"""KPI alert statuses: 'red', 'amber' or 'ok', or null when the KPI value is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# KPI targets and alert thresholds, as fractions.
LATE_RATE_TARGET = 0.45
LATE_RATE_RED = 0.60
DISCOUNT_RATE_AMBER = 0.10
DISCOUNT_RATE_RED = 0.125
COST_RATIO_AMBER = 0.09
COST_RATIO_TARGET = 0.12
RETURNING_RATE_TARGET = 0.65


def late_rate_status(rate: Column, amber_from: float = LATE_RATE_TARGET) -> Column:
    """Return amber at or above ``amber_from`` (the target by default) and red at or above 60%."""
    return _alert_status(rate, red=rate >= LATE_RATE_RED, amber=rate >= amber_from)


def discount_rate_status(rate: Column) -> Column:
    """Return amber at or above 10% and red at or above 12.5%."""
    rate = F.round(rate, 6)
    return _alert_status(
        rate, red=rate >= DISCOUNT_RATE_RED, amber=rate >= DISCOUNT_RATE_AMBER
    )


def cost_ratio_status(cost_ratio: Column) -> Column:
    """Return amber at or above 9% of net sales and red above the target."""
    rounded = F.round(cost_ratio, 6)
    return _alert_status(
        rounded, red=rounded > COST_RATIO_TARGET, amber=rounded >= COST_RATIO_AMBER
    )


def returning_rate_status(rate: Column) -> Column:
    """Return red below the retention target."""
    return _alert_status(rate, red=rate < RETURNING_RATE_TARGET)


def loss_status(value: Column) -> Column:
    """Return red for a negative profit or margin."""
    return _alert_status(value, red=value < 0)


def watched_profit_status(value: Column) -> Column:
    """Return red for a loss and amber otherwise, for a metric that should always be flagged."""
    return _alert_status(value, red=value < 0, amber=value >= 0)


def exposure_status(value: Column) -> Column:
    """Return red for any positive exposure, such as risk, penalties or missing keys."""
    return _alert_status(value, red=value > 0)


def _alert_status(value: Column, red: Column, amber: Column | None = None) -> Column:
    status = when(red, "red")
    if amber is not None:
        status = status.when(amber, "amber")
    return status.when(value.isNotNull(), "ok")
