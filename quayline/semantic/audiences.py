"""Evaluate measures for many audiences at once, each over its own visible subset of the lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    monotonically_increasing_id,
    when,
)

from quayline.operators.joins import Lookup
from quayline.semantic.measures import required_aggregates
from quayline.semantic.overlap import (
    BLOCK_COLUMN,
    block_for_slot,
    condition_mask_name,
    evaluate_slots,
    range_mask,
)
from quayline.session import materialise


def assign_audience_slots(audiences: DataFrame) -> DataFrame:
    """Assign each row a unique ``slot`` ID, materialised to keep it stable across task retries."""
    # Each partition starts a new block of slots, so merge small partitions first.
    rebalanced = audiences.hint("rebalance")
    return materialise(rebalanced.withColumn("slot", monotonically_increasing_id()))


def build_audience_mask_lookup(
    visibility: DataFrame, conditions: Sequence[str] = ()
) -> Lookup:
    """Build a lookup from combinations of line attributes to audience visibility bitmasks.

    ``visibility`` holds a ``slot`` and those attributes. A line is visible to an audience if it
    matches one of that audience's rows under null-safe equality. Duplicate rows have no effect.
    ``conditions`` names additional boolean columns whose value for a line varies by audience.
    """
    cell_keys = [
        name for name in visibility.columns if name not in ("slot", *conditions)
    ]
    slot = col("slot")
    bit = range_mask(slot, slot, block_for_slot(slot))
    masks = visibility.groupBy(
        *cell_keys, block_for_slot(slot).alias(BLOCK_COLUMN)
    ).agg(
        bit_or(bit).alias("seen"),
        *(
            bit_or(when(col(c), bit)).alias(condition_mask_name("seen", c))
            for c in conditions
        ),
        *(bool_or(condition).alias(condition) for condition in conditions),
    )
    return Lookup(masks, cell_keys)


def audience_totals(
    lines: DataFrame, audiences: DataFrame, mask_lookup: Lookup, measures: Sequence[str]
) -> DataFrame:
    """Add the aggregates required by ``measures``, computed over each audience's visible lines.

    ``audiences`` must have a ``slot``. Audiences with no visible lines are kept, with totals of 0.
    """
    aggregates = required_aggregates(measures)
    totals = evaluate_slots(
        mask_lookup.join(lines, "inner"), list(aggregates), ["seen"]
    )
    return audiences.join(totals, "slot", "left").select(
        *audiences.columns,
        *(a.finish(col("seen")[name]).alias(name) for name, a in aggregates.items()),
    )
