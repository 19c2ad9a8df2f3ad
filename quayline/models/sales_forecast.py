"""Baseline forecast of monthly net sales: a per-market trend times a shared seasonal index."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    month,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    trunc,
    when,
)

from quayline.functions.dates import month_index
from quayline.functions.numbers import or_zero, ratio
from quayline.operators.calendar import fill_missing_periods
from quayline.semantic.groups import evaluate

FORECAST_START = datetime.date(2017, 8, 1)
HORIZON_MONTHS = 6
# Prior standard deviation of the monthly trend slope, as a fraction of the sales level.
TYPICAL_MONTHLY_GROWTH = 0.03


def forecast_net_sales(
    lines: DataFrame, start_date: datetime.date = FORECAST_START
) -> DataFrame:
    """Forecast monthly net sales from ``start_date``, with actuals and a naive mean baseline.

    Only earlier months are used for fitting. Seasonality is pooled across markets because each
    has few observations per calendar month. Trend and seasonality are fitted alternately for two
    iterations so that neither absorbs the other.
    """
    start_month = trunc(lit(start_date), "month")
    filtered_lines = lines.filter(
        isnotnull("market")
        & (col("order_date") < add_months(start_month, HORIZON_MONTHS))
    )
    monthly_sales = evaluate(filtered_lines, ["net_sales"], ["market", "month_start"])
    end_month = when(count("*") > 0, add_months(start_month, HORIZON_MONTHS - 1))

    market_window = Window.partitionBy("market")
    month_offset = col("time")
    first_sale_offset = F.min(when(isnotnull("net_sales"), month_offset)).over(
        market_window
    )
    series = (
        fill_missing_periods(
            monthly_sales, ["market"], "month_start", "1 month", end_month
        )
        .withColumn("time", month_index("month_start") - month_index(start_month))
        .withColumn("opened", first_sale_offset)
        .filter("opened < 0 AND time >= opened")
        .withColumns(
            {"known": when(month_offset < 0, or_zero("net_sales")), "season": lit(1.0)}
        )
        .withColumn("trend", _trend())
    )
    for _ in range(2):
        series = series.withColumn("season", _seasonality()).withColumn(
            "trend", _trend()
        )

    trailing_year_sales = F.sum(when(month_offset >= -12, col("known"))).over(
        market_window
    )
    return (
        series.withColumn("naive_net_sales", trailing_year_sales / 12)
        .filter(month_offset >= 0)
        .select(
            "market",
            "month_start",
            or_zero("net_sales").alias("actual_net_sales"),
            "naive_net_sales",
            greatest(col("trend") * col("season"), lit(0.0)).alias(
                "forecast_net_sales"
            ),
        )
    )


def _trend() -> Column:
    """Fit a linear trend to each market's seasonally adjusted sales history.

    The slope is a ridge estimate, shrunk further towards zero for shorter or noisier histories.
    """
    window = Window.partitionBy("market")
    adjusted = ratio("known", "season")
    agg_funcs = (regr_count, regr_avgx, regr_avgy, regr_sxx, regr_sxy, regr_syy)
    n, mean_time, level, sxx, sxy, syy = (
        fn(adjusted, "time").over(window) for fn in agg_funcs
    )
    residual_variance = ratio(syy - ratio(sxy * sxy, sxx), n - 2)
    slope = ratio(
        sxy, sxx + ratio(residual_variance, (TYPICAL_MONTHLY_GROWTH * level) ** 2)
    )
    return level + or_zero(slope) * (col("time") - mean_time)


def _seasonality() -> Column:
    """Compute each calendar month's seasonal index: actual over trend sales across all markets."""
    window = Window.partitionBy(month("month_start"))
    expected = F.sum(when(isnotnull("known"), col("trend"))).over(window)
    return when(expected > 0, ratio(F.sum("known").over(window), expected)).otherwise(
        1.0
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and the naive baseline per market."""
    actual = col("actual_net_sales")
    return forecast.groupBy("market").agg(
        avg(F.abs(col("forecast_net_sales") - actual)).alias("forecast_error"),
        avg(F.abs(col("naive_net_sales") - actual)).alias("naive_error"),
    )
