"""Helpers for null-safe joins and joins on skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from quayline.session import materialise_with_metrics, apply_tuning_defaults

BROADCAST_LIMIT_SETTING = "spark.quayline.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# Rows are counted per key hash bucket. All keys in a bucket that reaches HOT_KEY_SHARE are hot.
KEY_BUCKETS = 8192
HOT_KEY_SHARE = 0.001
MIN_HOT_KEY_SPLITS = 256


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join two aggregated DataFrames on their grouping keys using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed ``df`` to a lookup table that has one row per key and grows with the data.

    Adaptive query execution only splits skewed partitions if both sides are shuffled for the
    join itself. A table just aggregated by the join key skips that shuffle, so it is rebalanced.
    Null keys never match.
    """
    apply_tuning_defaults(df.sparkSession)
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


class Lookup:
    """A lookup table with few rows per key, measured once and joined to large, skewed DataFrames.

    The table is broadcast if its estimated size is within ``spark.quayline.maxBroadcastBytes``.
    Otherwise a sort-merge join is used, with hot keys salted to spread them across tasks.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, stats = materialise_with_metrics(
            df, size=F.sum(_estimate_row_bytes(df))
        )
        limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self.size_in_bytes = stats["size"] or 0
        self.is_empty = self.size_in_bytes == 0
        self.is_small = self.size_in_bytes <= int(limit)

    def join(
        self, df: DataFrame, how: str = "left", on: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table on null-safe keys; ``how`` is left, inner, semi or anti.

        ``on`` supplies the join expression for any key that isn't a column of ``df``.
        """
        left_keys = [(on or {}).get(key, col(key)) for key in self.keys]
        right_keys = [f"_lookup_{key}" for key in self.keys]
        lookup_df = self.table.withColumnsRenamed(dict(zip(self.keys, right_keys)))
        conditions = [
            expr.eqNullSafe(col(key)) for expr, key in zip(left_keys, right_keys)
        ]
        if self.is_small:
            return df.join(broadcast(lookup_df), conditions, how).drop(*right_keys)

        key_types = [lookup_df.schema[key].dataType for key in right_keys]
        bucket = _hash_bucket(
            *(expr.cast(dtype) for expr, dtype in zip(left_keys, key_types))
        )
        counts = dict(df.groupBy(bucket).count().collect())
        hot_threshold = HOT_KEY_SHARE * sum(counts.values())
        hot_buckets = [
            bucket_id for bucket_id, count in counts.items() if count >= hot_threshold
        ]
        num_salts = max(
            MIN_HOT_KEY_SPLITS, df.sparkSession.sparkContext.defaultParallelism
        )
        salt = when(
            bucket.isin(hot_buckets), spark_partition_id() % num_salts
        ).otherwise(0)
        max_salt = when(
            _hash_bucket(*right_keys).isin(hot_buckets), num_salts - 1
        ).otherwise(0)
        replicated = lookup_df.withColumn("_copy", explode(sequence(lit(0), max_salt)))
        return (
            df.withColumn("_split", salt)
            .join(
                replicated.hint("merge"),
                [*conditions, col("_split") == col("_copy")],
                how,
            )
            .drop(*right_keys, "_split", "_copy")
        )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a single-use :class:`Lookup`."""
    return Lookup(lookup_df, keys).join(df, how)


def _hash_bucket(*keys: Column | str) -> Column:
    return pmod(xxhash64(*keys), KEY_BUCKETS)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size in Spark's binary format: 8 bytes per field plus variable-length data."""
    size = lit(8 * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size += coalesce(octet_length(name), lit(0))
        elif dtype.startswith(("array", "map", "struct")):
            size += coalesce(octet_length(to_json(name)), lit(0))
    return size
