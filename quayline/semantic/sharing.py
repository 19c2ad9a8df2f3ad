"""Order lines shared by many audiences through bitmasks, instead of duplicated per audience.

Audiences are numbered in blocks of 64, and a shared line has a bitmask of those that can see it.
For a given audience, all visible lines of an order have the same mask. Sums and order counts can
therefore be pre-aggregated by mask, and only those few totals are exploded and summed by audience.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    count_if,
    explode,
    floor,
    getbit,
    inline,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from quayline.operators.joins import lookup_join
from quayline.operators.reshape import explode_records
from quayline.semantic.measures import Aggregate, LineAggregate

# The audience number is a virtual column: shared lines can be grouped by it but don't store it.
AUDIENCE_NO = "_audience_no"
AUDIENCE_BLOCK = "_audience_block"
AUDIENCE_MASK = "_audience_mask"
MASK_BITS = 64


def to_shared_lines(lines_df: DataFrame) -> DataFrame:
    """Convert lines with an audience block and mask to shared lines.

    If the lines of an order have different masks, each line is repeated once for every set of
    audiences that see the same subset of that order.
    """
    keys = ["order_id", AUDIENCE_BLOCK]
    order_masks_df = lines_df.groupBy(*keys).agg(
        collect_set(AUDIENCE_MASK).alias("_masks")
    )
    multi_mask_df = order_masks_df.filter(array_size("_masks") > 1)

    def split_by_mask(acc: Column, mask: Column) -> Column:
        included = transform(acc, lambda submask: submask.bitwiseAND(mask))
        excluded = transform(acc, lambda submask: submask.bitwiseAND(bitwise_not(mask)))
        return array_remove(concat(included, excluded), 0)

    initial_masks = array(AUDIENCE_MASK)
    submasks = coalesce(
        F.aggregate("_masks", initial_masks, split_by_mask), initial_masks
    )
    return (
        lookup_join(lines_df, multi_mask_df, keys)
        .withColumn(AUDIENCE_MASK, explode(submasks))
        .drop("_masks")
    )


def is_shared(rows: DataFrame) -> bool:
    """Return whether the rows are shared between audiences, i.e. have an audience mask column."""
    return AUDIENCE_MASK in rows.columns


def adds_up(aggregate: Aggregate) -> bool:
    """Return whether an aggregate is additive across masks. A customer may span several masks."""
    return isinstance(aggregate, LineAggregate) or aggregate.entity == "order_id"


def physical_group_keys(rows: DataFrame, group_by: Sequence[str]) -> list[str]:
    """Return the grouping columns. For shared rows, block and mask replace the audience number."""
    if not is_shared(rows):
        return list(group_by)
    return [
        *(name for name in group_by if name != AUDIENCE_NO),
        AUDIENCE_BLOCK,
        AUDIENCE_MASK,
    ]


def each_audience(rows: DataFrame) -> DataFrame:
    """Explode shared rows into one row per audience. Unshared rows are returned unchanged."""
    if not is_shared(rows):
        return rows
    return (
        rows.withColumn("_bit", explode(sequence(lit(0), lit(MASK_BITS - 1))))
        .filter(getbit(AUDIENCE_MASK, "_bit") == 1)
        .withColumn(AUDIENCE_NO, col(AUDIENCE_BLOCK) * MASK_BITS + col("_bit"))
        .drop(AUDIENCE_BLOCK, AUDIENCE_MASK, "_bit")
    )


def distinct_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``columns``, which must include the audience if shared."""
    return each_audience(_deduplicate_with_audiences(rows, columns)).select(*columns)


def distinct_counts(
    rows: DataFrame, group_by: Sequence[str], id_columns: Mapping[str, str]
) -> DataFrame:
    """Count each ID column's distinct non-null values, as partial counts to sum by ``group_by``."""
    if not is_shared(rows):
        return rows.groupBy(*group_by).agg(
            *(count_distinct(id_columns[name]).alias(name) for name in id_columns)
        )
    keys = physical_group_keys(rows, group_by)
    columns = sorted({*id_columns.values()})
    id_records = (
        {"_column": i, "_id": col(column)} for i, column in enumerate(columns)
    )
    ids_df = _deduplicate_with_audiences(
        explode_records(rows, keys, id_records), [*group_by, "_column", "_id"]
    )
    counts = (
        count_if(col("_column") == columns.index(id_columns[name])).alias(name)
        for name in id_columns
    )
    return each_audience(ids_df.filter(isnotnull("_id")).groupBy(*keys).agg(*counts))


def filter_matching_lines(lines_df: DataFrame, filter_df: DataFrame) -> DataFrame:
    """Keep the lines that match a row of ``filter_df``, which may have a few rows per audience."""
    if not is_shared(lines_df):
        return lookup_join(lines_df, filter_df, filter_df.columns, "semi")
    keys = [name for name in filter_df.columns if name != AUDIENCE_NO]
    audience_no = col(AUDIENCE_NO)
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), (audience_no % MASK_BITS).cast("int")
    )
    # Only audiences with identical filter rows still see the same subset of every order.
    filter_masks_df = (
        filter_df.groupBy(audience_no)
        .agg(sort_array(collect_set(struct(*keys))).alias("_rows"))
        .groupBy(floor(audience_no / MASK_BITS).alias(AUDIENCE_BLOCK), "_rows")
        .agg(bit_or(bit).alias("_alike"))
        .select(AUDIENCE_BLOCK, "_alike", inline("_rows"))
    )
    return (
        lookup_join(lines_df, filter_masks_df, [AUDIENCE_BLOCK, *keys], "inner")
        .withColumn(AUDIENCE_MASK, col(AUDIENCE_MASK).bitwiseAND(col("_alike")))
        .filter(col(AUDIENCE_MASK) != 0)
        .drop("_alike")
    )


def _deduplicate_with_audiences(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``. For shared rows, merge each block's masks with bitwise OR."""
    if not is_shared(rows):
        return rows.select(*columns).distinct()
    keys = [
        name for name in physical_group_keys(rows, columns) if name != AUDIENCE_MASK
    ]
    return rows.groupBy(*keys).agg(bit_or(AUDIENCE_MASK).alias(AUDIENCE_MASK))
