"""Publish the report pack: the datasets of all nine pages for every audience, as one snapshot.

The audiences are the executives, the managers of each market, and the managers of each assigned
combination of markets. Publishing is atomic: each snapshot is written to its own folder and becomes
visible only once its commit marker exists, so readers never see a partial or mixed snapshot.
"""

import datetime
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    sort_array,
    when,
)

from quayline.functions.text import normalise_access_key
from quayline.medallion.quality import GOLD_CHECKS_TABLE
from quayline.operators.joins import Lookup, join_groups, lookup_join
from quayline.operators.reshape import union_by_name
from quayline.reports import (
    cards,
    discounts,
    executive,
    operations,
    retention,
    revenue,
    trust,
)
from quayline.reports.selection import (
    filter_domains,
    is_reported,
    filter_reported_years,
)
from quayline.semantic.attributes import with_attributes
from quayline.semantic.audiences import (
    assign_audience_slots,
    build_audience_mask_lookup,
)
from quayline.semantic.overlap import BLOCK_COLUMN
from quayline.semantic.security import (
    EXECUTIVE,
    MARKET_MANAGER,
    User,
    normalise_market_permissions,
)
from quayline.semantic.sharing import (
    AUDIENCE_BLOCK,
    AUDIENCE_MASK,
    AUDIENCE_NO,
    each_audience,
    to_shared_lines,
)
from quayline.session import run_concurrently, materialise
from quayline.sources import files
from quayline.sources.warehouse import Warehouse

AUDIENCE_KEYS = ("user_role", "audience_market")
PUBLISHED = "report_pack.published"

# The silver columns required by the report pages.
PACK_COLUMNS = (
    "order_item_id",
    "order_id",
    *trust.FOREIGN_KEYS,
    "order_date",
    "gross_sales",
    "net_sales",
    "discount_amount",
    "discount_rate",
    "profit",
    "quantity",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "late_delivery_risk",
    "shipping_mode",
    "market",
    "order_region",
    "customer_segment",
    "product_name",
    "category_name",
    "department_name",
    "_ingest_ts",
)


def _portfolios(user_markets: DataFrame) -> DataFrame:
    """Return each manager's ``markets`` and the ``audience_market`` key for that combination."""
    markets = sort_array(collect_set("market_key"))
    managers = normalise_market_permissions(user_markets).dropna().groupBy("email_key")
    return managers.agg(
        markets.alias("markets"), array_join(markets, " + ").alias("audience_market")
    )


def _market_audiences(lines: DataFrame, user_markets: DataFrame) -> DataFrame:
    """Map each market to its audiences: executives, its managers and combinations including it."""
    combinations = (
        _portfolios(user_markets)
        .select(explode("markets").alias("access_market"), "audience_market")
        .groupBy("access_market")
        .agg(collect_set("audience_market").alias("shared"))
    )
    markets = lookup_join(
        lines.select("access_market").distinct(), combinations, ["access_market"]
    )
    default_audiences = array(lit(None), "access_market")
    audiences = array_union(default_audiences, coalesce("shared", array()))
    role = when(isnull("audience_market"), EXECUTIVE).otherwise(MARKET_MANAGER)
    exploded = markets.select(
        "access_market", explode(audiences).alias("audience_market")
    )
    return exploded.withColumn("user_role", role)


def _with_audience_masks(
    lines: DataFrame, user_markets: DataFrame
) -> tuple[DataFrame, Lookup]:
    """Return the lines with audience bitmasks, and an audience lookup keyed by audience number."""
    lines = with_attributes(lines, ["access_market"])
    visibility = materialise(_market_audiences(lines, user_markets))
    audiences = assign_audience_slots(visibility.select(*AUDIENCE_KEYS).distinct())
    mask_lookup = build_audience_mask_lookup(
        join_groups(visibility, audiences, AUDIENCE_KEYS, "inner").drop(*AUDIENCE_KEYS)
    )
    masked = mask_lookup.join(lines, "inner").drop("access_market")
    return (
        to_shared_lines(
            masked.withColumnsRenamed(
                {BLOCK_COLUMN: AUDIENCE_BLOCK, "seen": AUDIENCE_MASK}
            )
        ),
        Lookup(audiences.withColumnRenamed("slot", AUDIENCE_NO), [AUDIENCE_NO]),
    )


def pages(seen: DataFrame) -> dict[str, dict[str, Callable[[], DataFrame]]]:
    """Return each page's dataset builders. ``seen`` holds the shared lines with audience masks."""
    lines = filter_reported_years(seen)
    group_keys = ["customer_segment", AUDIENCE_BLOCK, AUDIENCE_MASK]
    all_months = each_audience(retention.customer_months(seen, group_keys))
    months = all_months.filter(is_reported(col("order_year")))

    def bind(
        compute: Callable[..., DataFrame], *inputs: DataFrame
    ) -> Callable[[], DataFrame]:
        return partial(compute, *(inputs or [lines]), per=[AUDIENCE_NO])

    return {
        "executive": {
            "overview": bind(executive.overview),
            "margin_waterfall": bind(executive.margin_waterfall),
        },
        "revenue": {
            "top_products": bind(revenue.top_products),
            "top_categories": bind(revenue.top_categories),
            "dimension_switch": bind(revenue.dimension_switch),
        },
        "profitability": {"profitability_map": bind(revenue.profitability_map)},
        "pricing": {"discount_bands": bind(discounts.discount_bands)},
        "leakage": {
            "discount_leakage": bind(discounts.leakage),
            "discount_axes": bind(discounts.on_all_axes),
            "discount_by_market": bind(discounts.by_market),
            "trade_spend_trend": bind(discounts.trade_spend_trend),
        },
        "operations": {
            "late_trend": bind(operations.late_trend),
            "risk_exposure": bind(operations.risk_exposure),
        },
        "operations_detail": {
            "operations_pivot": bind(operations.pivot),
            "shipping_modes": bind(operations.shipping_modes),
        },
        "retention": {
            "new_returning": bind(retention.new_and_returning, months),
            "segment_retention": bind(retention.segment_retention, months, lines),
            "cohort_retention": bind(retention.cohort_retention, all_months),
            "retention_cards": bind(retention.cards, seen),
        },
        "data_trust": {"load_indicators": bind(trust.load_indicators, seen)},
        "all_pages": {
            "cards": bind(cards.page_cards),
            "filter_domains": bind(filter_domains),
        },
    }


def publish(
    warehouse: Warehouse, lines: DataFrame, user_markets: DataFrame
) -> DataFrame:
    """Publish a new snapshot and return its manifest of row counts per dataset and audience."""
    spark = warehouse.spark
    now = datetime.datetime.now(datetime.timezone.utc)
    snapshot_id = f"{now:%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex[:8]}"
    shared_lines, audiences = _with_audience_masks(
        lines.select(*PACK_COLUMNS), user_markets
    )

    def write_and_reload(df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return write_and_reload(df, warehouse.path(f"report_pack.{snapshot_id}.{name}"))

    def write_dataset(
        page: str, name: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        df = compute()
        if AUDIENCE_NO in df.columns:
            df = audiences.join(df).select(
                *AUDIENCE_KEYS, *df.drop(AUDIENCE_NO).columns
            )
        df = write_table(name, df)
        return df.select(
            lit(page).alias("page"), lit(name).alias("dataset"), *AUDIENCE_KEYS
        )

    def read_checks() -> DataFrame:
        """Read the last refresh's row counts and key checks.

        They span all markets, so only executives may see them.
        """
        executive_audience = (lit(EXECUTIVE), lit(None).cast("string"))
        return warehouse.read(GOLD_CHECKS_TABLE).withColumns(
            dict(zip(AUDIENCE_KEYS, executive_audience))
        )

    with files.scratch_folder(spark) as staging_dir:
        # All pages read one staged copy, so they stay consistent if silver is refreshed mid-run.
        staged_lines = write_and_reload(shared_lines, f"{staging_dir}/lines")
        write_tasks = {
            name: partial(write_dataset, page, name, compute)
            for page, datasets in pages(staged_lines).items()
            for name, compute in datasets.items()
        }
        if warehouse.exists(GOLD_CHECKS_TABLE):
            write_tasks["gold_checks"] = partial(
                write_dataset, "data_trust", "gold_checks", read_checks
            )
        written = union_by_name(run_concurrently(spark, write_tasks).values())
    write_table("user_markets", user_markets)
    manifest = write_table(
        "manifest", written.groupBy(*written.columns).agg(count("*").alias("rows"))
    )
    files.create_marker(spark, f"{warehouse.path(PUBLISHED)}/{snapshot_id}")
    return manifest


class Snapshot:
    """A reader pinned to the latest report pack published at the time it was created."""

    def __init__(self, warehouse: Warehouse):
        published = files.list_names(warehouse.spark, warehouse.path(PUBLISHED))
        if not published:
            raise LookupError(f"no report pack is published in {warehouse.root}")
        self.warehouse = warehouse
        self.name = published[-1]

    def read(self, dataset: str, user: User) -> DataFrame:
        """Read a dataset for ``user``'s audience. A manager gets all their markets combined."""
        df = self._table(dataset).filter(col("user_role") == user.role)
        if user.role == EXECUTIVE:
            return df
        matches_user = col("email_key") == normalise_access_key(lit(user.email))
        portfolio = _portfolios(self._table("user_markets")).filter(matches_user)
        return lookup_join(
            df, portfolio.select("audience_market"), ["audience_market"], "semi"
        )

    def _table(self, name: str) -> DataFrame:
        return self.warehouse.read(f"report_pack.{self.name}.{name}")
