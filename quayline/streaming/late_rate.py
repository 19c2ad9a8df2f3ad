"""Daily late-delivery rate per market, updated incrementally from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, isnotnull

from quayline.functions.alerts import late_rate_status
from quayline.functions.dates import to_utc_date
from quayline.semantic.groups import evaluate
from quayline.sources.warehouse import Warehouse
from quayline.streaming.job import CHANGE_MONTH, ChangeFeedJob, with_change_month

LATE_RATE_KEYS = ("change_date", "market")
OBSERVATION_COLUMNS = (*LATE_RATE_KEYS, "order_id", "late_delivery_risk")


class DailyLateRate(ChangeFeedJob):
    """Stores each order's daily late-risk observations and recomputes rates for affected dates."""

    name = "gold.daily_late_rate"

    def __init__(self, warehouse: Warehouse, feed_df: DataFrame):
        super().__init__(warehouse, feed_df)
        observations_df = _extract_risk_observations(self.no_changes)
        self.sightings = self.open_table("state.daily_order_sightings", observations_df)
        self.table = self.open_table(self.name, _compute_late_rates(observations_df))

    def absorb(self, changes_df: DataFrame) -> None:
        observations_df = _extract_risk_observations(changes_df)
        self.sightings.insert_new(observations_df.distinct(), OBSERVATION_COLUMNS)
        affected_df = observations_df.agg(
            collect_set(CHANGE_MONTH), collect_set("change_date")
        )
        months, dates = affected_df.first()
        is_affected = col(CHANGE_MONTH).isin(months) & col("change_date").isin(dates)
        self.table.upsert(
            _compute_late_rates(self.sightings.read().filter(is_affected)),
            LATE_RATE_KEYS,
        )

    def rates(self) -> DataFrame:
        """Return the current late rate and alert status for each date and market."""
        return self.table.read().drop(CHANGE_MONTH)


def _extract_risk_observations(changes_df: DataFrame) -> DataFrame:
    known_risk_df = with_change_month(
        changes_df.filter(isnotnull("late_delivery_risk"))
    )
    return known_risk_df.withColumn("change_date", to_utc_date("changed_at")).select(
        *OBSERVATION_COLUMNS, CHANGE_MONTH
    )


def _compute_late_rates(observations_df: DataFrame) -> DataFrame:
    measures = ["orders", "late_orders", "late_rate"]
    rates_df = evaluate(observations_df, measures, [*LATE_RATE_KEYS, CHANGE_MONTH])
    return rates_df.withColumn("status", late_rate_status(col("late_rate")))
