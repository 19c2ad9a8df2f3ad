"""Exact ranking without shuffling an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, floor, log1p, signum

from quayline.operators.joins import lookup_join
from quayline.session import materialise

# Log-scale buckets are about 0.4% wide; roughly 7,000 cover all values up to a trillion.
BUCKETS_PER_LOG_UNIT = 256


def value_ranks(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``rank`` and ``group_size`` for each distinct non-null value in each group.

    The rank is 1 plus the number of rows in the group with a higher value. Ties are aggregated
    before any shuffle. Distinct values are then ranked in parallel within narrow buckets, and
    only one count per bucket is accumulated across the group. ``df`` is read twice.
    """
    signed_log = signum(value_col) * log1p(F.abs(value_col))
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", floor(signed_log * BUCKETS_PER_LOG_UNIT))
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_offsets = (
        value_counts.groupBy(*group_cols, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *group_cols,
            "_band",
            _preceding_row_count(group_window.orderBy(desc("_band"))).alias(
                "_in_higher_bands"
            ),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    local_offset = _preceding_row_count(
        Window.partitionBy(*group_cols, "_band").orderBy(desc(value_col))
    )
    return lookup_join(value_counts, bucket_offsets, [*group_cols, "_band"]).select(
        *group_cols,
        value_col,
        (col("_in_higher_bands") + local_offset + 1).alias("rank"),
        "group_size",
    )


def _preceding_row_count(window: WindowSpec) -> Column:
    return F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "_rows"
    )


def with_rank(
    df: DataFrame, rank_col: str, value: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank the rows in each group by descending ``value``. Ties share a rank and leave a gap."""
    values_df = materialise(df.withColumn("_value", value))
    ranks = value_ranks(values_df, "_value", group_cols).drop("group_size")
    return lookup_join(
        values_df, ranks.withColumnRenamed("rank", rank_col), [*group_cols, "_value"]
    ).drop("_value")


def top_n_by_rank(
    df: DataFrame,
    rank_col: str,
    value: Column,
    max_rank: int,
    group_cols: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Return rows ranked up to ``max_rank`` by descending ``value``, including ties at the cutoff.

    Spark applies the rank limit within each task before the shuffle, so only each task's
    top-ranked rows are shuffled.
    """
    window = Window.partitionBy(*group_cols).orderBy(value.desc())
    rank = dense_rank() if dense else F.rank()
    return df.withColumn(rank_col, rank.over(window)).filter(col(rank_col) <= max_rank)
