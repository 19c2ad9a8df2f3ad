"""Approximate distinct counts and percentiles, for when exact results aren't worth the cost."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    year,
)

from quayline.functions.dates import month_index
from quayline.medallion.quality import SKETCH_PRECISION
from quayline.semantic.attributes import filter_purchases, with_attributes

PERCENTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# Maps each metric used for alert thresholds to its source line attribute.
THRESHOLD_METRICS = {
    "net_sales": "net_sales",
    "margin": "line_margin",
    "delay_days": "shipping_days_variance",
}


def customer_sketches(lines: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customer ids for each market and month."""
    return (
        with_attributes(filter_purchases(lines), ["month_start"])
        .groupBy("market", "month_start")
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, year-to-date and trailing-year distinct customers from sketches alone."""

    def estimate_customers(window: WindowSpec) -> Column:
        return hll_sketch_estimate(hll_union_agg("customers").over(window))

    ytd_window = Window.partitionBy("market", year("month_start")).orderBy(
        "month_start"
    )
    market_window = Window.partitionBy("market").orderBy(month_index("month_start"))
    return sketches.select(
        "market",
        "month_start",
        "lines",
        hll_sketch_estimate("customers").alias("customers_month"),
        estimate_customers(ytd_window).alias("customers_ytd"),
        estimate_customers(market_window.rangeBetween(-11, 0)).alias("customers_12m"),
    )


def kpi_percentiles(lines: DataFrame) -> DataFrame:
    """Compute min, max and approximate percentiles of line value, margin and delay per category."""

    def summarise_metric(metric: str, attribute: str) -> Column:
        value = col(attribute).cast("double")
        estimates = percentile_approx(
            value, list(PERCENTILES.values()), PERCENTILE_ACCURACY
        )
        return struct(
            lit(metric).alias("metric"),
            count(value).alias("n"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )

    summaries = array(
        *(summarise_metric(*metric) for metric in THRESHOLD_METRICS.items())
    )
    return (
        with_attributes(lines, THRESHOLD_METRICS.values())
        .groupBy("category_name")
        .agg(summaries.alias("summaries"))
        .select("category_name", inline("summaries"))
        .filter("n > 0")
    )
