"""Current state and revenue at risk for each order in the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from quayline.functions.numbers import money_sum
from quayline.functions.tariffs import CANCELED_STATUS, FLAT_SLA_PENALTY_RATE
from quayline.medallion.changes import LINE_KEY, VERSION_COLUMNS
from quayline.operators.joins import lookup_join
from quayline.operators.merge import (
    ID_RANGE_COLUMN,
    MergeTable,
    deduplicate_latest,
    with_id_range,
)
from quayline.session import materialise
from quayline.sources.warehouse import Warehouse
from quayline.streaming.job import ChangeFeedJob


class OrderRisk(ChangeFeedJob):
    """Stores the latest version of each line and recomputes the orders affected by a batch.

    Versions are stored twice, partitioned by line ID range and by order ID range, so a batch reads
    only the affected partitions. Each line is its own row, so the state scales to any order size.
    """

    name = "gold.order_risk"

    def __init__(self, warehouse: Warehouse, feed_df: DataFrame):
        super().__init__(warehouse, feed_df)
        lines_df = _select_line_versions(self.no_changes)
        memberships_df = _build_order_memberships(lines_df, lines_df)
        self.lines = MergeTable(
            warehouse, "state.newest_lines", lines_df.schema, ID_RANGE_COLUMN
        )
        self.members = MergeTable(
            warehouse, "state.lines_by_order", memberships_df.schema, ID_RANGE_COLUMN
        )
        self.table = MergeTable(
            warehouse,
            self.name,
            _aggregate_order_states(memberships_df).schema,
            ID_RANGE_COLUMN,
        )

    def absorb(self, changes_df: DataFrame) -> None:
        incoming_df = materialise(
            deduplicate_latest(
                _select_line_versions(changes_df), LINE_KEY, VERSION_COLUMNS
            )
        )
        previous_df = materialise(
            lookup_join(
                self.lines.near(incoming_df),
                incoming_df.select(*LINE_KEY),
                LINE_KEY,
                "semi",
            )
        )
        latest_df = materialise(
            deduplicate_latest(
                previous_df.unionByName(incoming_df), LINE_KEY, VERSION_COLUMNS
            )
        )
        updates_df = _build_order_memberships(previous_df, latest_df)
        self.members.upsert(updates_df, [ID_RANGE_COLUMN, "order_id", *LINE_KEY])

        affected_orders_df = updates_df.select("order_id").distinct()
        memberships_df = lookup_join(
            self.members.near(updates_df), affected_orders_df, ["order_id"], "semi"
        )
        self.table.upsert(
            _aggregate_order_states(memberships_df), [ID_RANGE_COLUMN, "order_id"]
        )
        # Upsert the lines last, so a batch retried after a failure finds the same previous orders.
        self.lines.upsert(latest_df, [ID_RANGE_COLUMN, *LINE_KEY])

    def orders(self) -> DataFrame:
        """Return the current state of every order with at least one line."""
        return self.table.read().filter("lines > 0").drop(ID_RANGE_COLUMN)


def _select_line_versions(changes_df: DataFrame) -> DataFrame:
    state_columns = ("delivery_status", "late_delivery_risk", "order_item_total")
    return with_id_range(
        changes_df.select(*VERSION_COLUMNS, *LINE_KEY, "order_id", *state_columns),
        "order_item_id",
    )


def _build_order_memberships(previous_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Key lines by order, adding a tombstone (null version) for each line that left an order."""
    tombstones_df = previous_df.select("order_id", *LINE_KEY).subtract(
        latest_df.select("order_id", *LINE_KEY)
    )
    return with_id_range(
        latest_df.unionByName(tombstones_df, allowMissingColumns=True), "order_id"
    )


def _aggregate_order_states(lines_df: DataFrame) -> DataFrame:
    status = col("delivery_status")
    net_sales = money_sum("order_item_total")
    is_late = count_if(col("late_delivery_risk") == 1) > 0
    revenue_at_risk = when(is_late, net_sales).otherwise(0.0)
    return lines_df.groupBy("order_id", ID_RANGE_COLUMN).agg(
        count("change_id").alias("lines"),
        (count("change_id") - count(status)).alias("open_lines"),
        count_if(status == CANCELED_STATUS).alias("canceled_lines"),
        net_sales.alias("net_sales"),
        is_late.alias("is_late"),
        revenue_at_risk.alias("revenue_at_risk"),
        (revenue_at_risk * FLAT_SLA_PENALTY_RATE).alias("sla_penalty"),
        F.max("changed_at").alias("last_changed_at"),
    )
