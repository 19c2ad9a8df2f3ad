"""Idempotent, crash-safe in-place updates to partitioned Parquet tables.

Only affected partitions are rewritten. Spark's partition overwrite is not atomic, so a failure
could leave a mix of old and new partitions, with one missing. New partitions are therefore
first written in full to a staging directory next to the table, and an interrupted overwrite is
completed the next time the table is opened. Only one job may write to a table at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from quayline.operators.joins import Lookup, join_groups
from quayline.session import materialise
from quayline.sources import files
from quayline.sources.warehouse import Warehouse

ID_RANGE_COLUMN = "id_range"
ID_RANGE_BITS = 24
NUM_ID_RANGES = 4096


def with_id_range(df: DataFrame, key: str) -> DataFrame:
    """Add a partition column that buckets consecutive IDs into ranges.

    IDs increase over time and most changes affect recent rows, so a batch touches few ranges.
    """
    id_range = pmod(shiftright(key, ID_RANGE_BITS), NUM_ID_RANGES)
    return df.withColumn(ID_RANGE_COLUMN, coalesce(id_range, lit(0)).cast("int"))


def deduplicate_latest(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version_cols`` for each key, with nulls sorting lowest.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*version_cols)).alias("_row")
    return df.groupBy(*key).agg(latest).select(*key, "_row.*").select(*df.columns)


def deduplicate_latest_sparse(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`deduplicate_latest`, but optimised for wide rows with few duplicates.

    For rows without duplicates, only the key columns are shuffled.
    """
    counts = df.groupBy(*key).agg(count("*").alias("_rows"))
    duplicate_keys = Lookup(counts.filter("_rows > 1").select(*key), key)
    deduplicated = deduplicate_latest(
        duplicate_keys.join(df, "semi"), key, version_cols
    )
    return duplicate_keys.join(df, "anti").unionByName(deduplicated)


def _merged(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return the latest row per key, preserving stored ``keep`` columns. Changes win ties."""
    is_stored = col("_is_stored")
    value_cols = [name for name in changes.columns if name not in (*key, *keep)]
    return (
        target.withColumn("_is_stored", lit(True))
        .unionByName(changes.withColumn("_is_stored", lit(False)))
        .groupBy(*key)
        .agg(
            max_by(struct(*value_cols), struct(*version_cols, ~is_stored)).alias(
                "_new"
            ),
            *(
                max_by(name, struct(is_stored, *version_cols)).alias(name)
                for name in keep
            ),
        )
        .select(*key, "_new.*", *keep)
    )


class MergeTable:
    """A warehouse table that is updated in place, partitioned by one non-null column.

    The partition column must have low cardinality (e.g. month), as its values are collected
    to the driver.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, partition_col: str
    ):
        self.spark = warehouse.spark
        self.schema = schema
        self.partition = partition_col
        self.folder = warehouse.path(name)
        self.pending = warehouse.path(f"pending.{name}")
        self.pending_flag = f"{self.pending}_is_due"
        self._apply_pending()

    def exists(self) -> bool:
        """Return whether the table's initial load has been committed."""
        return files.is_committed(self.spark, self.folder)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame before its initial load."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder)
            .select(*self.schema.names)
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite each partition present in ``df``, which may be derived from this table."""
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        rebalanced = df.select(*self.schema.names).hint("rebalance", self.partition)
        if self.exists():
            rebalanced.write.mode("overwrite").parquet(self.pending)
            files.set_flag(self.spark, self.pending_flag, True)
            self._apply_pending()
        else:
            self._create(rebalanced)

    def insert_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append rows whose key is not yet in the table. ``df`` must already be deduplicated.

        A key must always map to the same partition, because the scan for existing keys is limited
        to the partitions in ``df`` and to the min/max range of its first key column.
        """
        if not self.exists():
            self._create(df)
            return
        partitions, min_key, max_key = df.agg(
            collect_set(self.partition), F.min(key[0]), F.max(key[0])
        ).first()
        predicate = col(self.partition).isin(partitions) & col(key[0]).between(
            min_key, max_key
        )
        new_rows = join_groups(
            df, self.read().filter(predicate).select(*key), key, "anti"
        )
        self._writer(new_rows).parquet(self.folder, mode="append")

    def upsert(
        self,
        changes: DataFrame,
        key: Sequence[str],
        version_cols: Sequence[str] = (),
        keep: Sequence[str] = (),
        seed: DataFrame | None = None,
    ) -> None:
        """Upsert ``changes``, except where the existing row is newer by ``version_cols``.

        Updates preserve a row's partition value and ``keep`` columns, so rows never move between
        partitions and no partition needs to be deleted. If the table doesn't exist yet, the
        changes are merged into ``seed`` and the table is created in a single write.
        """
        changes = changes.select(*self.schema.names)
        is_initial_load = not self.exists()
        if is_initial_load and seed is None:
            self.replace_partitions(
                deduplicate_latest(changes, key, version_cols)
                if version_cols
                else changes
            )
            return

        changes = materialise(changes)
        changed_keys = Lookup(changes.select(*key).distinct(), key)
        target = (
            seed if is_initial_load else self._touched_partitions(changes, changed_keys)
        )
        unchanged = changed_keys.join(target, "anti")
        matched = changed_keys.join(target, "semi")
        keep = [name for name in (self.partition, *keep) if name not in key]
        self.replace_partitions(
            unchanged.unionByName(_merged(matched, changes, key, version_cols, keep))
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the table partitions whose values appear in ``df``."""
        return self.read().filter(col(self.partition).isin(self.partitions_of(df)))

    def _touched_partitions(
        self, changes: DataFrame, changed_keys: Lookup
    ) -> DataFrame:
        """Read the partitions that need to be rewritten.

        Unless the partition column is part of the key, all partitions are scanned for changed keys.
        """
        if self.partition in changed_keys.keys:
            return self.near(changes)
        return self.near(changed_keys.join(self.read(), "semi").unionByName(changes))

    def _writer(self, df: DataFrame, **options: str) -> DataFrameWriter:
        return (
            df.select(*self.schema.names)
            .write.partitionBy(self.partition)
            .options(**options)
        )

    def _create(self, df: DataFrame) -> None:
        self._writer(df, partitionOverwriteMode="static").parquet(
            self.folder, mode="overwrite"
        )
        files.mark_committed(self.spark, self.folder)

    def _apply_pending(self) -> None:
        if not files.is_flag_set(self.spark, self.pending_flag):
            return
        df = self.spark.read.schema(self.schema).parquet(self.pending)
        self._writer(df, partitionOverwriteMode="dynamic").parquet(
            self.folder, mode="overwrite"
        )
        files.set_flag(self.spark, self.pending_flag, False)
        # The staged copy may contain personal data, so overwrite it with an empty dataset.
        self.spark.range(0).write.mode("overwrite").parquet(self.pending)
