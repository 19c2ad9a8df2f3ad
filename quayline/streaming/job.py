"""Base class and helpers for change feed jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayline.functions.dates import month_key, to_utc_date
from quayline.operators.merge import MergeTable
from quayline.sources.warehouse import Warehouse

CHANGE_MONTH = "change_month"


def with_change_month(changes_df: DataFrame) -> DataFrame:
    """Add the partition column of the streaming tables. Its value is stable across replays."""
    return changes_df.withColumn(CHANGE_MONTH, month_key(to_utc_date("changed_at")))


class ChangeFeedJob(ABC):
    """Base class for jobs that update the warehouse table ``name`` from a change feed."""

    name: str

    def __init__(self, warehouse: Warehouse, feed_df: DataFrame):
        self.warehouse = warehouse
        self.feed = feed_df
        self.no_changes = warehouse.spark.createDataFrame([], feed_df.schema)

    @abstractmethod
    def absorb(self, changes_df: DataFrame) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, as batches may be replayed."""

    def open_table(self, name: str, template_df: DataFrame) -> MergeTable:
        """Open a table with the schema of ``template_df``, partitioned by change month."""
        return MergeTable(self.warehouse, name, template_df.schema, CHANGE_MONTH)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the stream. Without ``trigger_interval``, process the available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.feed.writeStream.foreachBatch(
                lambda batch_df, _: self.absorb(batch_df)
            )
            .option(
                "checkpointLocation", self.warehouse.path(f"checkpoints.{self.name}")
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all changes that have arrived since the last run, blocking until done."""
        self.start().awaitTermination()
