"""Period calculations for any measure: period-to-date, last year and rolling windows.

Each is recomputed from the lines in its window, so an order or customer that appears in several
months of a trailing year is counted once, and a rebate is tiered on the window's total.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    last_day,
    least,
    lit,
    make_date,
    sequence,
    trunc,
    unix_date,
    when,
)

from quayline.functions.dates import month_index
from quayline.semantic.measures import BASE_CASE, Scenario
from quayline.semantic.overlap import (
    BLOCK_COLUMN,
    block_for_slot,
    condition_mask_name,
    evaluate_slots,
    range_mask,
)


class Grain(NamedTuple):
    """A time grain that maps dates to period indexes, and period indexes to start dates."""

    number: Callable[[Column], Column]
    start: Callable[[Column], Column]


def _day_grain(days: int, offset: int = 0) -> Grain:
    return Grain(
        lambda date: floor((unix_date(date) + offset) / days),
        lambda index: date_from_unix_date((index * days - offset).cast("int")),
    )


def _month_grain(months: int) -> Grain:
    return Grain(
        lambda date: floor(month_index(date) / months),
        lambda index: make_date(
            floor(index * months / 12), index * months % 12 + 1, lit(1)
        ),
    )


GRAINS = {
    "day": _day_grain(1),
    # The Unix epoch was a Thursday, so offset by three days to start weeks on Monday.
    "week": _day_grain(7, offset=3),
    "month": _month_grain(1),
    "quarter": _month_grain(3),
    "year": _month_grain(12),
}


class PeriodWindow(NamedTuple):
    """A period calculation, defined by the range of periods that a line contributes to.

    ``enters`` and ``expires`` are functions of the line's date. The range runs from the period
    containing ``enters`` up to, but excluding, the period containing ``expires``. Without an
    expiry, the line contributes to the first period only.
    """

    enters: Callable[[Column], Column] = lambda date: date
    expires: Callable[[Column], Column] | None = None


CURRENT = PeriodWindow()
MONTH_TO_DATE = PeriodWindow(expires=lambda date: date_add(last_day(date), 1))
YEAR_TO_DATE = PeriodWindow(expires=lambda date: add_months(trunc(date, "year"), 12))
LAST_YEAR = PeriodWindow(enters=lambda date: add_months(date, 12))


def rolling_months(months: int) -> PeriodWindow:
    """Return a rolling window of ``months`` months up to the end of each period."""
    return PeriodWindow(expires=lambda date: add_months(date, months))


def preceding_weeks(weeks: int) -> PeriodWindow:
    """Return a window of the preceding ``weeks`` weeks, excluding the current week."""
    return PeriodWindow(
        lambda date: date_add(date, 7), lambda date: date_add(date, 7 * (weeks + 1))
    )


def evaluate_periods(
    lines: DataFrame,
    measures: Sequence[str],
    windows: Mapping[str, PeriodWindow],
    grain: str = "month",
    by: Sequence[str] = (),
    scenario: Scenario = BASE_CASE,
    is_selected: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Compute ``measures`` per ``by`` and ``period_start``, with one struct per named window.

    A struct is null if its window contains no lines. Windows extend past the last period with
    data, and those rows are kept. Lines with a null order date are excluded.

    ``is_selected`` is the caller's date predicate. A window without an expiry includes a line only
    if its ``enters`` date matches, while to-date and rolling windows ignore the predicate. If lines
    have a ``first_purchase_date``, a customer is new only in the windows that contain that date.
    """
    period_index, period_start = GRAINS[grain]
    bounds, masks = {}, {}

    def add_mask(name: str, date: Column, window: PeriodWindow) -> None:
        first_slot = bounds[f"_first_{name}"] = period_index(window.enters(date))
        bounds[f"_last_{name}"] = (
            period_index(window.expires(date)) - 1 if window.expires else first_slot
        )
        masks[name] = range_mask(
            col(f"_first_{name}"), col(f"_last_{name}"), col(BLOCK_COLUMN)
        )
        if is_selected and not window.expires:
            masks[name] = when(is_selected(window.enters(date)), masks[name]).otherwise(
                0
            )

    for name, window in windows.items():
        add_mask(name, col("order_date"), window)
    blocks = sequence(block_for_slot(least(*bounds)), block_for_slot(greatest(*bounds)))
    if "first_purchase_date" in lines.columns:
        for name, window in windows.items():
            add_mask(
                condition_mask_name(name, "is_new"), col("first_purchase_date"), window
            )

    exploded_lines = lines.withColumns(bounds).withColumn(BLOCK_COLUMN, explode(blocks))
    totals = evaluate_slots(
        exploded_lines.withColumns(masks), measures, list(windows), by, scenario
    )
    return totals.select(*by, period_start(col("slot")).alias("period_start"), *windows)
