"""Evaluate measures per group, with subtotals.

Distinct counts and measures like "sales of orders with a late line" are not additive over lines.
Lines are therefore pre-aggregated to one row per group and order (or customer), then summed.
Both stages use map-side aggregation, and the first includes the order ID in its shuffle key. This
limits skew: a group with a third of the rows is spread across all tasks, and a very large order
shuffles as one row per task. Any mix of measures takes one scan and two shuffles.

With many levels, the intermediate rows would outnumber the lines several times over. If only the
order count is needed, a second scan computes it separately, with one row per order for all levels.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    grouping,
    inline,
    lit,
    struct,
    transform,
    when,
)

from quayline.operators.reshape import create_literal_df, union_by_name
from quayline.semantic.attributes import with_attributes
from quayline.semantic.measures import (
    BASE_CASE,
    MEASURES,
    Aggregate,
    EntityAggregate,
    Scenario,
    required_aggregates,
    measure_columns,
)
from quayline.semantic.sharing import (
    adds_up,
    distinct_rows,
    each_audience,
    is_shared,
    physical_group_keys,
)

Levels = Mapping[str, Sequence[str]]

# With at least this many levels, a second scan is cheaper than one row per level and order.
MANY_LEVELS = 4


def evaluate(
    lines: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    levels: Levels | None = None,
    scenario: Scenario = BASE_CASE,
) -> DataFrame:
    """Compute ``measures`` for each combination of the ``by`` attributes.

    ``levels`` defines named grouping sets within each group, such as
    ``{"market": ["market"], "total": []}``. Each is computed independently from the lines and
    identified by a ``level`` column; attributes that a level rolls up are null.
    """
    aggregates = required_aggregates(measures)
    level_keys = _level_keys(levels)
    lines = with_required_attributes(
        lines, aggregates, scenario, [*physical_group_keys(lines, by), *level_keys]
    )

    partials = (_shared_partial_aggregates if is_shared(lines) else _parts)(
        lines, aggregates, by, levels
    )
    if not by and (
        total_levels := [name for name, keys in (levels or {}).items() if not keys]
    ):
        # Add a placeholder row so that empty input still produces a grand total.
        partials.append(
            create_literal_df(lines.sparkSession, "level string", zip(total_levels))
        )

    keys = [*by, "level", *level_keys] if levels else list(by)
    totals = (
        a.finish(a.merge(f"_{name}")).alias(name) for name, a in aggregates.items()
    )
    return (
        union_by_name(partials)
        .groupBy(*keys)
        .agg(*totals)
        .select(*keys, *measure_columns(measures, scenario))
    )


def evaluate_axes(
    lines: DataFrame,
    measures: Sequence[str],
    axes: Mapping[str, str],
    by: Sequence[str] = (),
    scenario: Scenario = BASE_CASE,
) -> DataFrame:
    """Compute ``measures`` per ``axis`` and ``member``. Axis attributes must share a data type."""
    levels = {axis: [attribute] for axis, attribute in axes.items()}
    return evaluate(lines, measures, by, levels, scenario).select(
        *by,
        col("level").alias("axis"),
        coalesce(*axes.values()).alias("member"),
        *measures,
    )


def with_required_attributes(
    lines: DataFrame,
    aggregates: Mapping[str, Aggregate],
    scenario: Scenario,
    keys: Sequence[str],
) -> DataFrame:
    """Add the line attributes referenced by the aggregates and group keys."""
    names = [
        name for a in aggregates.values() for name in (a.attribute, a.where) if name
    ]
    names += [a.entity for a in aggregates.values() if isinstance(a, EntityAggregate)]
    if "is_below_moq" in names:
        lines = lines.withColumn("is_below_moq", scenario.is_below_moq())
    return with_attributes(lines, [*keys, *names])


def _level_keys(levels: Levels | None) -> list[str]:
    return list(dict.fromkeys(chain(*(levels or {}).values())))


def _parts(
    lines: DataFrame,
    aggregates: Mapping[str, Aggregate],
    by: Sequence[str],
    levels: Levels | None,
) -> list[DataFrame]:
    """Return partial aggregates whose ``_<aggregate>`` columns merge into each group's totals."""
    partials = []
    other_aggs = {name: a for name, a in aggregates.items() if name != "order_items"}
    line_aggs = {
        name: a for name, a in other_aggs.items() if not isinstance(a, EntityAggregate)
    }
    if len(levels or {}) >= MANY_LEVELS and other_aggs.keys() - line_aggs.keys() == {
        "orders"
    }:
        partials.append(_order_counts(lines, by, levels))
        if line_aggs:
            partials.append(_line_totals(lines, line_aggs, by, levels))
    elif other_aggs:
        partials.append(_contributions(lines, other_aggs, by, levels))
    if "order_items" in aggregates:
        # Duplicates of a line share all attributes, so deduplicate once rather than per level.
        keys = dict.fromkeys([*by, *_level_keys(levels), "order_item_id"])
        items = lines.select(*keys).distinct()
        partials.append(
            _contributions(items, {"order_items": MEASURES["lines"]}, by, levels)
        )
    return partials


def _shared_partial_aggregates(
    lines: DataFrame,
    aggregates: Mapping[str, Aggregate],
    by: Sequence[str],
    levels: Levels | None,
) -> list[DataFrame]:
    """Like :func:`_parts`, but pre-aggregate shared lines before exploding them per audience."""
    partials = []
    group_keys = physical_group_keys(lines, by)
    level_keys = _level_keys(levels)
    if additive := {name: a for name, a in aggregates.items() if adds_up(a)}:
        keys = [*group_keys, "level", *level_keys] if levels else group_keys
        totals = (a.merge(f"_{name}").alias(f"_{name}") for name, a in additive.items())
        per_mask = (
            union_by_name(_parts(lines, additive, group_keys, levels))
            .groupBy(*keys)
            .agg(*totals)
        )
        partials.append(each_audience(per_mask))
    if non_additive := {
        name: a for name, a in aggregates.items() if name not in additive
    }:
        if any(a.attribute for a in non_additive.values()):
            audience_lines = each_audience(lines)
        else:
            inputs = (
                n
                for a in non_additive.values()
                for n in (a.entity, a.where, a.repeating)
                if n
            )
            audience_lines = distinct_rows(
                lines, list(dict.fromkeys([*by, *level_keys, *inputs]))
            )
        partials += _parts(audience_lines, non_additive, by, levels)
    return partials


def _line_totals(
    lines: DataFrame,
    aggregates: Mapping[str, Aggregate],
    by: Sequence[str],
    levels: Levels,
) -> DataFrame:
    """Aggregate lines by cell (a combination of all level keys), then emit each once per level."""
    keys = _level_keys(levels)
    totals = {f"_{name}": a.of_lines() for name, a in aggregates.items()}
    cells = lines.groupBy(*by, *keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    groups = array(*(_group_for_cell(struct(*keys), level, levels) for level in levels))
    return cells.select(*by, *totals, inline(groups))


def _order_counts(lines: DataFrame, by: Sequence[str], levels: Levels) -> DataFrame:
    """Emit a count of 1 per order and group. Each order is shuffled once, with its set of cells."""
    keys = _level_keys(levels)
    cells = collect_set(struct(*keys)).alias("_cells")
    qualifying_lines = lines.filter(MEASURES["orders"].line_qualifies())
    orders = qualifying_lines.groupBy(*by, col("order_id").alias("_order")).agg(cells)

    def get_groups(level: str) -> Column:
        groups = transform("_cells", lambda cell: _group_for_cell(cell, level, levels))
        return groups if {*levels[level]} == {*keys} else array_distinct(groups)

    return orders.select(
        *by, lit(1).alias("_orders"), inline(concat(*map(get_groups, levels)))
    )


def _group_for_cell(cell: Column, level: str, levels: Levels) -> Column:
    """Return a cell's group key struct at ``level``, with rolled-up keys set to null."""
    group_keys = levels[level]
    fields = (
        when(lit(key in group_keys), cell[key]).alias(key)
        for key in _level_keys(levels)
    )
    return struct(lit(level).alias("level"), *fields)


def _contributions(
    lines: DataFrame,
    aggregates: Mapping[str, Aggregate],
    by: Sequence[str],
    levels: Levels | None,
) -> DataFrame:
    """Compute partial aggregates with one row per group and entity (order or customer)."""
    # An entity that is already a group key needs no finer grain.
    grains = {
        a.entity: [] if a.entity in by else [f"_per_{a.entity}"]
        for a in aggregates.values()
        if isinstance(a, EntityAggregate)
    } or {None: []}
    grain_keys = list(chain(*grains.values()))
    lines = lines.withColumns(
        {key: col(key.removeprefix("_per_")) for key in grain_keys}
    )
    distinct_grains = list(dict.fromkeys(map(tuple, grains.values())))

    agg_exprs = []
    for name, aggregate in aggregates.items():
        value = aggregate.of_lines()
        if len(distinct_grains) > 1:
            # Each grain covers every line exactly once, so plain sums can use any single grain.
            target_grain = grains.get(
                getattr(aggregate, "entity", None), distinct_grains[0]
            )
            value = when(_is_grouping_set(target_grain, grain_keys), value)
        agg_exprs.append(value.alias(f"_{name}"))
    if not levels and len(distinct_grains) == 1:
        return lines.groupBy(*by, *grain_keys).agg(*agg_exprs)

    level_keys = _level_keys(levels)
    if levels:
        labels = (
            when(_is_grouping_set(keys, level_keys), name)
            for name, keys in levels.items()
        )
        agg_exprs.append(coalesce(*labels).alias("level"))
    groupings = levels.values() if levels else [[]]
    grouping_sets = [
        [*by, *keys, *grain] for keys in groupings for grain in distinct_grains
    ]
    return lines.groupingSets(grouping_sets, *by, *level_keys, *grain_keys).agg(
        *agg_exprs
    )


def _is_grouping_set(keys: Sequence[str], candidate_keys: Sequence[str]) -> Column:
    """Return whether a row's grouping set includes exactly ``keys`` out of ``candidate_keys``."""
    matches = (grouping(name) == int(name not in keys) for name in candidate_keys)
    return reduce(operator.and_, matches, lit(True))
