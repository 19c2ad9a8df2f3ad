"""Entry point for ad-hoc measure queries with grouping, filters, periods and row-level security."""

import datetime
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from quayline.functions.dates import MONTH_KEY
from quayline.functions.numbers import growth_rate, ratio
from quayline.medallion.dimensions import first_purchases
from quayline.operators.joins import lookup_join
from quayline.operators.ranking import top_n_by_rank, with_rank
from quayline.semantic import periods
from quayline.semantic.attributes import (
    CALENDAR,
    filter_by_attributes,
    is_selected_day,
    prune_partitions_by_year,
    with_attributes,
    drop_calendar_filters,
)
from quayline.semantic.groups import evaluate
from quayline.semantic.measures import BASE_CASE, Scenario, required_aggregates
from quayline.semantic.security import User, apply_row_level_security

YEAR_OVER_YEAR = "YoY %"
CALCULATIONS = {
    "Current": periods.CURRENT,
    "MTD": periods.MONTH_TO_DATE,
    "YTD": periods.YEAR_TO_DATE,
    "Last Year": periods.LAST_YEAR,
    YEAR_OVER_YEAR: periods.LAST_YEAR,
    "Rolling 3M": periods.rolling_months(3),
    "Rolling 12M": periods.rolling_months(12),
}
DATE_ROLES = ("order_date", "ship_date")

# The time grain of each calendar attribute, finest first.
_CALENDAR_ATTRIBUTES = {
    "order_date": "day",
    "week_start": "week",
    "month_start": "month",
    "year_month": "month",
    "order_month": "month",
    "quarter_start": "quarter",
    "order_quarter": "quarter",
    "year_start": "year",
    "order_year": "year",
}
_HISTORY_ATTRIBUTES = {"first_purchase_date", "cohort_month", "is_new", "is_returning"}


@dataclass(frozen=True)
class MeasureQuery:
    """A query against the governed measures.

    Attributes:
        measures: Measure names from the glossary.
        by: Line columns or attributes to group by; ``cohort_month`` is also supported.
        include: Values to include, keyed by attribute.
        exclude: Values to exclude, keyed by attribute. Lines with a null value are kept.
        start: Inclusive start date. Customers whose first purchase precedes it are returning.
            If omitted, the selection starts with the earliest included ``order_year``.
        end: Inclusive end date.
        grain: Also group by day, week, month, quarter or year, as ``period_start``.
        calculation: One of ``CALCULATIONS``; all but "Current" require a ``grain``. ``start`` and
            calendar filters select the output periods but do not limit the lookback. Other
            filters and row-level security always apply.
        date_role: The date column to use, ``order_date`` or ``ship_date``.
        subtotals: Add a rollup ``level`` for each prefix of ``by``, including the grand total.
        top: Keep the top N groups per period and level by the first measure, including ties.
        compare: One of ``by``. Adds each group's ``share`` of the first measure across all values
            of that attribute, and its rank among them as ``position``.
        scenario: What-if parameters.
    """

    measures: Sequence[str]
    by: Sequence[str] = ()
    include: Mapping[str, Sequence] = field(default_factory=dict)
    exclude: Mapping[str, Sequence] = field(default_factory=dict)
    start: datetime.date | None = None
    end: datetime.date | None = None
    grain: str | None = None
    calculation: str = "Current"
    date_role: str = "order_date"
    subtotals: bool = False
    top: int | None = None
    compare: str | None = None
    scenario: Scenario = BASE_CASE

    def __post_init__(self):
        if not required_aggregates(self.measures):
            raise ValueError("ask for at least one measure")
        for name, value, allowed in (
            ("grain", self.grain, [None, *periods.GRAINS]),
            ("calculation", self.calculation, list(CALCULATIONS)),
            ("date_role", self.date_role, list(DATE_ROLES)),
            ("compare", self.compare, [None] if self.subtotals else [None, *self.by]),
        ):
            if value not in allowed:
                raise ValueError(f"unknown {name} {value!r}; choose from {allowed}")
        if self.calculation != "Current" and self.grain is None:
            raise ValueError(f"the calculation {self.calculation!r} needs a grain")

    @property
    def levels(self) -> dict[str, Sequence[str]]:
        """The subtotal levels, each named after its last attribute."""
        return {name: self.by[: i + 1] for i, name in enumerate(self.by)} | {
            "total": []
        }


def answer(
    query: MeasureQuery, lines: DataFrame, user: User, user_markets: DataFrame
) -> DataFrame:
    """Evaluate ``query`` over the silver ``lines`` that ``user`` can access."""
    visible_lines = apply_row_level_security(lines, user, user_markets)
    if query.date_role != "order_date":
        visible_lines = visible_lines.withColumn(
            "order_date", col(query.date_role)
        ).drop(MONTH_KEY)
    conditions = [
        aggregate.where for aggregate in required_aggregates(query.measures).values()
    ]
    if _HISTORY_ATTRIBUTES & {*conditions, *query.by, *query.include, *query.exclude}:
        visible_lines = _with_customer_history(visible_lines, lines, query)
    if query.end:
        visible_lines = visible_lines.filter(col("order_date") <= query.end)

    evaluate_query = _evaluate_by_period if query.grain else _evaluate_by_group
    groups = evaluate_query(visible_lines, query)
    if query.compare:
        other_keys = [name for name in query.by if name != query.compare]
        totals = evaluate_query(
            visible_lines, replace(query, by=other_keys, compare=None)
        )
        peer_keys = [*other_keys, "period_start"] if query.grain else other_keys
        groups = _with_peer_comparison(groups, totals, query.measures[0], peer_keys)
    if query.top is None:
        return groups
    partition_keys = [
        name for name in ("level", "period_start") if name in groups.columns
    ]
    return top_n_by_rank(
        groups, "rank", col(query.measures[0]), query.top, partition_keys
    )


def _with_peer_comparison(
    groups: DataFrame, totals: DataFrame, measure: str, peer_keys: list[str]
) -> DataFrame:
    """Add each group's share of the total and its rank within its ``peer_keys`` partition."""
    ranked = with_rank(groups, "position", col(measure), peer_keys)
    peer_totals = totals.select(*peer_keys, col(measure).alias("share"))
    joined = (
        lookup_join(ranked, peer_totals, peer_keys)
        if peer_keys
        else ranked.withColumn("share", peer_totals.scalar())
    )
    return joined.withColumn("share", ratio(measure, "share"))


def _apply_filters(lines: DataFrame, include: Mapping, exclude: Mapping) -> DataFrame:
    lines = with_attributes(filter_by_attributes(lines, include), exclude)
    for name, values in exclude.items():
        lines = lines.filter(isnull(name) | ~col(name).isin(list(values)))
    return lines


def _evaluate_by_group(lines: DataFrame, query: MeasureQuery) -> DataFrame:
    lines = _apply_filters(lines, query.include, query.exclude)
    if query.start:
        lines = lines.filter(col("order_date") >= query.start)
    if query.subtotals:
        return evaluate(
            lines, query.measures, levels=query.levels, scenario=query.scenario
        )
    return evaluate(lines, query.measures, query.by, scenario=query.scenario)


def _with_customer_history(
    visible_lines: DataFrame, all_lines: DataFrame, query: MeasureQuery
) -> DataFrame:
    """Flag new and returning customers, using first purchase dates from the unfiltered lines."""
    history = first_purchases(all_lines)[
        "customer_id", "first_purchase_date", "cohort_month"
    ]
    year_starts = (
        datetime.date(int(year), 1, 1) for year in query.include.get("order_year", ())
    )
    start_date = query.start or min(year_starts, default=None)
    first_purchase_date = col("first_purchase_date")
    order_date = col("order_date")
    is_returning = first_purchase_date < start_date if start_date else lit(False)

    grains = [
        _CALENDAR_ATTRIBUTES[name] for name in _line_keys(query) if name in CALENDAR
    ]
    index_fns = [periods.GRAINS[grain].number for grain in grains]
    is_new_conditions = [
        isnotnull(first_purchase_date),
        *(fn(first_purchase_date) == fn(order_date) for fn in index_fns),
    ]
    if query.calculation == "Current":
        is_new_conditions += [
            ~is_returning,
            is_selected_day(first_purchase_date, query.include, query.exclude),
        ]
    return lookup_join(visible_lines, history, ["customer_id"]).withColumns(
        {
            "is_new": reduce(operator.and_, is_new_conditions),
            "is_returning": is_returning,
        }
    )


def _line_keys(query: MeasureQuery) -> list[str]:
    """Return the attributes in ``query.by`` to use as line-level grouping keys.

    In a period calculation without subtotals, calendar attributes at the query's grain or coarser
    are omitted because they only label the output periods.
    """
    if query.calculation == "Current" or query.subtotals:
        return list(query.by)
    label_grains = list(periods.GRAINS)[list(periods.GRAINS).index(query.grain) :]
    return [
        name for name in query.by if _CALENDAR_ATTRIBUTES.get(name) not in label_grains
    ]


def _evaluate_by_period(lines: DataFrame, query: MeasureQuery) -> DataFrame:
    lines = _apply_filters(
        lines,
        drop_calendar_filters(query.include),
        drop_calendar_filters(query.exclude),
    )
    period_index, period_start = periods.GRAINS[query.grain]
    period = col("period_start")
    has_lookback = query.calculation != "Current"
    is_selected = partial(is_selected_day, include=query.include, exclude=query.exclude)
    days = sequence(period, date_sub(period_start(period_index(period) + 1), 1))
    is_output_period = exists(days, lambda day: is_selected(day))
    windows = {"current": periods.CURRENT}
    if has_lookback:
        windows["calculated"] = CALCULATIONS[query.calculation]
        is_output_period &= period <= lines.agg(F.max("order_date")).scalar()
    if query.start:
        first_period = period_start(period_index(lit(query.start)))
        is_output_period &= period >= first_period
        earliest_date = add_months(first_period, -12) if has_lookback else query.start
        lines = lines.filter(col("order_date") >= earliest_date)
    if query.grain != "week":
        lines = prune_partitions_by_year(
            lines, query.include.get("order_year"), years_back=has_lookback
        )

    by = _line_keys(query)
    if query.subtotals:
        lines, by = _expand_subtotal_levels(with_attributes(lines, by), query)
    totals = periods.evaluate_periods(
        lines, query.measures, windows, query.grain, by, query.scenario, is_selected
    )
    current = col("current")
    calculated = col(list(windows)[-1])

    def build_key_column(name: str) -> Column:
        column = col(name) if name in by else CALENDAR[name](period)
        return column.alias(name.removeprefix("_shown_"))

    def build_measure_column(name: str) -> Column:
        if query.calculation == YEAR_OVER_YEAR:
            return growth_rate(current[name], calculated[name]).alias(name)
        return calculated[name].alias(name)

    return totals.filter(calculated.isNotNull() & is_output_period).select(
        *map(build_key_column, by if query.subtotals else query.by),
        period,
        *map(build_measure_column, query.measures),
    )


def _expand_subtotal_levels(
    lines: DataFrame, query: MeasureQuery
) -> tuple[DataFrame, list[str]]:
    """Explode each line into one row per subtotal level, with nulls for the rolled-up keys."""
    level = col("level")
    level_names = list(query.levels)
    key_columns = {
        f"_shown_{key}": when(level.isin(level_names[i:-1]), col(key))
        for i, key in enumerate(query.by)
    }
    exploded_lines = lines.withColumn("level", explode(lit(level_names))).withColumns(
        key_columns
    )
    return exploded_lines, ["level", *key_columns]
