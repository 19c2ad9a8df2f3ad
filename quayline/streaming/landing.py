"""Exactly-once ingestion of the change feed into bronze and silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, unix_micros

from quayline.functions.numbers import money_sum
from quayline.medallion import silver
from quayline.medallion.changes import build_bronze_changes, build_typed_changes
from quayline.medallion.corrections import Corrections
from quayline.sources.warehouse import Warehouse
from quayline.streaming.job import ChangeFeedJob, with_change_month

LATE_ARRIVAL_THRESHOLD_MICROSECONDS = 24 * 3600 * 1_000_000


class BronzeIngest(ChangeFeedJob):
    """Appends raw changes to bronze with audit columns, deduplicating replayed changes."""

    name = "bronze.order_line_changes"

    def __init__(self, warehouse: Warehouse, feed_df: DataFrame):
        super().__init__(warehouse, feed_df)
        self.table = self.open_table(self.name, self._stamped(self.no_changes))

    @staticmethod
    def _stamped(changes_df: DataFrame) -> DataFrame:
        return with_change_month(build_bronze_changes(changes_df))

    def absorb(self, changes_df: DataFrame) -> None:
        self.table.insert_new(self._stamped(changes_df.distinct()), ["change_id"])

    def ingestion_log(self) -> DataFrame:
        """Return row counts, late-arrival counts and a control total for each source batch."""
        delay_micros = unix_micros("received_at") - unix_micros("changed_at")
        bronze_df = self.table.read()
        return bronze_df.groupBy("batch_id").agg(
            count("*").alias("changes"),
            count_distinct("order_item_id").alias("order_items"),
            count_if(delay_micros > LATE_ARRIVAL_THRESHOLD_MICROSECONDS).alias(
                "late_changes"
            ),
            F.min("changed_at").alias("first_changed_at"),
            F.max("changed_at").alias("last_changed_at"),
            F.max("received_at").alias("last_received_at"),
            money_sum("order_item_total").alias("net_sales"),
        )


class SilverClean(ChangeFeedJob):
    """Appends changes to silver, applying the same cleaning rules as the batch load.

    The corrections are read when the job starts; restart it to pick up new ones.
    """

    name = "silver.order_line_changes"

    def __init__(
        self, warehouse: Warehouse, feed_df: DataFrame, corrections_df: DataFrame
    ):
        super().__init__(warehouse, feed_df)
        self.fixes = Corrections(corrections_df)
        self.table = self.open_table(self.name, self._cleaned(self.no_changes))

    def _cleaned(self, changes_df: DataFrame) -> DataFrame:
        standardised_df = silver.standardise_labels(build_typed_changes(changes_df))
        return with_change_month(silver.apply_corrections(standardised_df, self.fixes))

    def absorb(self, changes_df: DataFrame) -> None:
        self.table.insert_new(self._cleaned(changes_df.distinct()), ["change_id"])
