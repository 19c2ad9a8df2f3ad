"""Default report filters, switchable chart axes and slicers."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_format, row_number, when

from quayline.functions.numbers import or_zero
from quayline.semantic.groups import evaluate_axes

# Hidden by default: the initial load has only one month of 2018, which distorts comparisons.
HIDDEN_YEARS = (2018,)

# Switchable chart axes and slicers, each mapped to its line attribute.
AXES = {
    "Product Category": "category_name",
    "Product Department": "department_name",
    "Shipping Mode": "shipping_mode",
    "Market Region": "region",
}
SLICERS = {
    "year": "order_year",
    "market": "market",
    "category": "category_name",
    "shipping_mode": "shipping_mode",
    "segment": "customer_segment",
}
MARKET_AND_TOTAL = {"market": ["market"], "total": []}


def is_reported(year: Column, hidden_years: Sequence[int] = HIDDEN_YEARS) -> Column:
    """Return whether the report includes ``year``. Null years (unparseable dates) are included."""
    return ~or_zero(year).isin(list(hidden_years))


def filter_reported_years(
    lines: DataFrame, hidden_years: Sequence[int] = HIDDEN_YEARS
) -> DataFrame:
    """Exclude lines whose order year is in ``hidden_years``."""
    if not hidden_years:
        return lines
    predicate = is_reported(F.year("order_date"), hidden_years)
    if "order_ts_raw" in lines.columns:
        # A substring check on the raw timestamp short-circuits date parsing for most lines.
        lacks_year = (~col("order_ts_raw").contains(str(year)) for year in hidden_years)
        predicate = reduce(operator.and_, lacks_year) | predicate
    return lines.filter(predicate)


def average_line(measure: str, per: Sequence[str]) -> Column:
    """Return a chart's average line, ``mean_<measure>``: the unweighted mean of its few points."""
    return avg(measure).over(Window.partitionBy(*per)).alias(f"mean_{measure}")


def filter_domains(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each slicer's available values, with their display position and line count."""
    labelled = lines.withColumn("order_year", date_format("order_date", "yyyy"))
    values = evaluate_axes(labelled, ["lines"], SLICERS, per).dropna(subset="member")
    slicer_window = Window.partitionBy(*per, "axis")
    has_single_value = count("*").over(slicer_window) == 1
    return values.select(
        *per,
        col("axis").alias("slicer"),
        col("member").alias("value"),
        "lines",
        row_number().over(slicer_window.orderBy("member")).alias("position"),
        when(has_single_value, col("member")).otherwise("All").alias("selected_value"),
    )
