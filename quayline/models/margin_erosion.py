"""Estimate margin erosion as a function of discount rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_slope, when

from quayline.functions.numbers import ratio
from quayline.semantic.attributes import with_attributes

# Slopes at or above this threshold count as no erosion and have no break-even rate.
EROSION_SLOPE_THRESHOLD = -0.000001


def fit_margin_on_discount(lines: DataFrame) -> DataFrame:
    """Fit margin on discount rate by least squares per category and compute the break-even rate."""
    margin = col("line_margin")
    rate = col("discount_rate")
    rates_differ = F.min(rate) < F.max(rate)
    fits = (
        with_attributes(lines, ["line_margin"])
        .filter(margin.isNotNull() & rate.isNotNull())
        .groupBy("category_name")
        .agg(
            count("*").alias("lines"),
            avg(rate).alias("mean_rate"),
            avg(margin).alias("mean_margin"),
            when(rates_differ, regr_slope(margin, rate)).alias("slope"),
        )
        .withColumn("intercept", col("mean_margin") - col("slope") * col("mean_rate"))
    )
    has_erosion = col("slope") < EROSION_SLOPE_THRESHOLD
    return fits.withColumn(
        "break_even_rate", when(has_erosion, -ratio("intercept", "slope"))
    )
