"""Report view state: a user's slicers, permissions and what-if parameters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from quayline.plans.inputs import load_current_lines
from quayline.reports.pack import PACK_COLUMNS
from quayline.reports.retention import customer_months
from quayline.reports.selection import HIDDEN_YEARS, is_reported, filter_reported_years
from quayline.semantic.attributes import (
    filter_by_attributes,
    is_selected_day,
    prune_partitions_by_year,
    with_attributes,
    drop_calendar_filters,
)
from quayline.semantic.measures import BASE_CASE, Scenario
from quayline.semantic.security import EXECUTIVE, User, apply_row_level_security
from quayline.sources.raw import read_table


@dataclass(frozen=True)
class View:
    """The report state for one user.

    Attributes:
        include: The slicers, mapping each order line attribute to the values to keep.
        user: The user whose market permissions apply.
        scenario: The what-if parameters.
        warehouse: The warehouse to read published silver lines from, instead of the initial load.
        hidden_years: The years to exclude unless an ``order_year`` slicer selects them.
        cache: The cached order lines, set by :meth:`cached`.
    """

    include: Mapping[str, Sequence] = field(default_factory=dict)
    user: User = User(EXECUTIVE)
    scenario: Scenario = BASE_CASE
    warehouse: str | None = None
    hidden_years: Sequence[int] = HIDDEN_YEARS
    cache: DataFrame | None = None

    @property
    def years_left_out(self) -> Sequence[int]:
        """The years to exclude: ``hidden_years``, or none if an ``order_year`` slicer is set."""
        return () if "order_year" in self.include else self.hidden_years

    def cached(self, spark: SparkSession, data_dir: str) -> "View":
        """Return a copy of this view with the report's columns cached for reuse across pages.

        The cache is unfiltered, so copies of the view with other slicers or users share it.
        Free it with ``view.cache.unpersist()``.
        """
        return replace(
            self, cache=self._source(spark, data_dir).select(*PACK_COLUMNS).cache()
        )

    def lines(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the order lines after applying the view's filters and row-level security."""
        reported_lines = filter_reported_years(
            self._source(spark, data_dir), self.years_left_out
        )
        return self._narrowed(reported_lines, data_dir)

    def lines_with_history(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return :meth:`lines` plus at least the prior year; see :meth:`selects` to filter days."""
        history_view = replace(
            self,
            include=drop_calendar_filters(self.include),
            hidden_years=self.years_left_out,
        )
        years = self.include.get("order_year")
        return prune_partitions_by_year(
            history_view.lines(spark, data_dir), years, years_back=1
        )

    def selects(self, day: Column) -> Column:
        """Return whether ``day`` matches the calendar slicers."""
        return is_selected_day(day, self.include)

    def customer_months(
        self, spark: SparkSession, data_dir: str, group_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the selected purchases by customer and month, with cohorts based on all lines."""
        security_columns = [] if self.user.role == EXECUTIVE else ["market"]
        group_columns = list(
            dict.fromkeys([*group_columns, *self.include, *security_columns])
        )
        months = customer_months(
            with_attributes(self._source(spark, data_dir), group_columns), group_columns
        )
        reported_months = months.filter(
            is_reported(col("order_year"), self.years_left_out)
        )
        return self._narrowed(reported_months, data_dir)

    def _source(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return (
            load_current_lines(spark, data_dir, self.warehouse)
            if self.cache is None
            else self.cache
        )

    def _narrowed(self, df: DataFrame, data_dir: str) -> DataFrame:
        if self.user.role != EXECUTIVE:
            df = apply_row_level_security(
                df, self.user, read_table(df.sparkSession, data_dir, "user_markets")
            )
        return filter_by_attributes(df, self.include)


DEFAULT_VIEW = View()
ALL_YEARS_VIEW = View(hidden_years=())
