"""Bitmask aggregation for overlapping groups, such as rolling periods or per-user views.

Duplicating a line for each of its groups would multiply the shuffle size by twelve for a trailing
year, and by dozens for saved views. Instead, each group gets a numbered slot, and a line has one
64-bit mask for each block of 64 slots it appears in. An order's mask is the bitwise OR of its
lines' masks, so each order is shuffled once per block. Orders with identical masks are then
pre-aggregated, and only those few counts are exploded to individual slots.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    explode,
    getbit,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from quayline.functions.numbers import or_zero
from quayline.operators.reshape import union_by_name
from quayline.semantic.groups import with_required_attributes
from quayline.semantic.measures import (
    BASE_CASE,
    MEASURES,
    Aggregate,
    EntityAggregate,
    LineAggregate,
    Scenario,
    required_aggregates,
    measure_columns,
)
from quayline.semantic.sharing import adds_up, each_audience, physical_group_keys

BLOCK_COLUMN = "_block"
SLOTS_PER_BLOCK = 64


def block_for_slot(slot: Column) -> Column:
    """Return the index of the block that contains ``slot``."""
    return shiftright(slot.cast("bigint"), 6)


def range_mask(first_slot: Column, last_slot: Column, block: Column) -> Column:
    """Return the bitmask of an inclusive slot range within ``block``; 0 if they do not overlap."""
    low_bit = greatest(first_slot - block * SLOTS_PER_BLOCK, lit(0)).cast("int")
    high_bit = least(
        last_slot - block * SLOTS_PER_BLOCK, lit(SLOTS_PER_BLOCK - 1)
    ).cast("int")
    all_ones = lit(-1).cast("bigint")
    lower_bound_mask = call_function("shiftleft", all_ones, low_bit)
    upper_bound_mask = call_function(
        "shiftrightunsigned", all_ones, SLOTS_PER_BLOCK - 1 - high_bit
    )
    return when(
        low_bit <= high_bit, lower_bound_mask.bitwiseAND(upper_bound_mask)
    ).otherwise(0)


def condition_mask_name(mask: str, condition: str) -> str:
    """Return the name of the column marking the slots of ``mask`` where ``condition`` can apply."""
    return f"_{mask}_if_{condition}"


def evaluate_slots(
    lines: DataFrame,
    measures: Sequence[str],
    masks: Sequence[str],
    by: Sequence[str] = (),
    scenario: Scenario = BASE_CASE,
) -> DataFrame:
    """Compute ``measures`` per ``by`` and ``slot``, for lines with block and mask columns.

    Each mask assigns lines to slots independently and produces a struct of measures with the same
    column name. The struct is null if that mask assigns no lines to the slot.

    A condition may apply to only some of a line's slots, e.g. a customer is new in one period but
    not the next. An additional mask, named by :func:`condition_mask_name`, marks those slots.
    """
    aggregates = required_aggregates([*measures, "lines"])
    if not all(map(adds_up, aggregates.values())):
        lines = each_audience(lines)
    keys = [*physical_group_keys(lines, by), BLOCK_COLUMN]
    lines = with_required_attributes(lines, aggregates, scenario, keys)

    partial_dfs, simple_aggregates = [], {}
    for name, aggregate in aggregates.items():
        if isinstance(aggregate, EntityAggregate) and aggregate.attribute:
            partial_dfs.append(_entity_amounts(lines, keys, masks, name, aggregate))
        elif isinstance(aggregate, EntityAggregate) and aggregate.repeating:
            partial_dfs.append(_repeating_entities(lines, keys, masks, name, aggregate))
        else:
            simple_aggregates[name] = aggregate
    partial_dfs.append(_totals_and_counts(lines, keys, masks, simple_aggregates))

    contribution_masks = list(
        dict.fromkeys(
            _contribution_mask_name(mask, name) for mask in masks for name in aggregates
        )
    )
    combined_mask = reduce(
        lambda a, b: a.bitwiseOR(b), map(or_zero, contribution_masks)
    )
    grouped_by_slot = (
        union_by_name(partial_dfs)
        .groupBy(*keys, *contribution_masks)
        .agg(*(a.merge(f"_{name}").alias(f"_{name}") for name, a in aggregates.items()))
        .transform(each_audience)
        .withColumn("_bit", explode(sequence(lit(0), lit(SLOTS_PER_BLOCK - 1))))
        .filter(getbit(combined_mask, "_bit") == 1)
        .groupBy(*by, (col(BLOCK_COLUMN) * SLOTS_PER_BLOCK + col("_bit")).alias("slot"))
    )

    def build_measures_struct(mask: str) -> Column:
        def resolve_aggregate(name: str) -> Column:
            contribution = when(
                getbit(_contribution_mask_name(mask, name), "_bit") == 1,
                col(f"_{name}"),
            )
            return aggregates[name].finish(aggregates[name].merge(contribution))

        columns = measure_columns(measures, scenario, resolve_aggregate)
        return when(resolve_aggregate("lines") > 0, struct(*columns)).alias(mask)

    return grouped_by_slot.agg(*map(build_measures_struct, masks))


def _contribution_mask_name(mask: str, name: str) -> str:
    """Return the name of the column marking the slots a row's ``_<name>`` value contributes to."""
    return (
        mask
        if isinstance(MEASURES[name], LineAggregate)
        else f"_{mask}_reach_of_{name}"
    )


def _totals_and_counts(
    lines: DataFrame,
    keys: list[str],
    masks: Sequence[str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Compute line totals per mask combination and one row per entity to count, in one pass."""
    agg_exprs, entity_columns = [], {}
    for name, aggregate in aggregates.items():
        if isinstance(aggregate, LineAggregate):
            agg_exprs.append(aggregate.of_lines().alias(f"_{name}"))
            continue
        entity_columns[f"_per_{aggregate.entity}"] = col(aggregate.entity)
        agg_exprs.append(lit(1).alias(f"_{name}"))
        for mask in masks:
            line_mask = col(mask)
            if condition_mask_name(mask, aggregate.where) in lines.columns:
                line_mask = line_mask.bitwiseAND(
                    col(condition_mask_name(mask, aggregate.where))
                )
            qualifying_mask = bit_or(when(aggregate.line_qualifies(), line_mask))
            entity_mask = when(isnotnull(f"_per_{aggregate.entity}"), qualifying_mask)
            agg_exprs.append(entity_mask.alias(_contribution_mask_name(mask, name)))
    grouping_sets = [[*keys, *masks], *([*keys, entity] for entity in entity_columns)]
    return (
        lines.withColumns(entity_columns)
        .groupingSets(grouping_sets, *keys, *masks, *entity_columns)
        .agg(*agg_exprs)
    )


def _entity_amounts(
    lines: DataFrame,
    keys: list[str],
    masks: Sequence[str],
    name: str,
    aggregate: EntityAggregate,
) -> DataFrame:
    """Sum line amounts, restricting their masks to slots where the entity has a qualifying line."""
    partial_sums = lines.groupBy(*dict.fromkeys([*keys, aggregate.entity]), *masks).agg(
        F.sum(aggregate.attribute).alias(f"_{name}"),
        bool_or(aggregate.line_qualifies()).alias("_qualifies"),
    )
    entity_window = Window.partitionBy(*keys, aggregate.entity)

    def build_contribution_mask(mask: str) -> Column:
        qualifying_mask = bit_or(when(col("_qualifies"), col(mask))).over(entity_window)
        return qualifying_mask.bitwiseAND(col(mask)).alias(
            _contribution_mask_name(mask, name)
        )

    return partial_sums.select(*keys, f"_{name}", *map(build_contribution_mask, masks))


def _repeating_entities(
    lines: DataFrame,
    keys: list[str],
    masks: Sequence[str],
    name: str,
    aggregate: EntityAggregate,
) -> DataFrame:
    """Count each entity in the slots where it repeats, e.g. a customer with two or more orders."""
    entity_keys = list(dict.fromkeys([*keys, aggregate.entity]))
    orders_by_mask = (
        lines.filter(aggregate.line_qualifies())
        .groupBy(*dict.fromkeys([*entity_keys, aggregate.repeating]))
        .agg(*(bit_or(mask).alias(mask) for mask in masks))
        .groupBy(*entity_keys, *masks)
        .agg((count("*") > 1).alias("_are_several"))
    )
    preceding_window = (
        Window.partitionBy(*entity_keys)
        .orderBy(*masks)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_repeat_mask(mask: str) -> Column:
        overlap_mask = bit_or(mask).over(preceding_window).bitwiseAND(col(mask))
        return when(col("_are_several"), col(mask)).otherwise(overlap_mask).alias(mask)

    return (
        orders_by_mask.select(*entity_keys, *map(build_repeat_mask, masks))
        .groupBy(*entity_keys)
        .agg(
            *(bit_or(mask).alias(_contribution_mask_name(mask, name)) for mask in masks)
        )
        .withColumn(f"_{name}", lit(1))
    )
