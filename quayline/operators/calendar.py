"""Gap filling for time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence

from quayline.operators.joins import join_groups
from quayline.session import materialise_with_metrics


def fill_missing_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    step: str,
    end_expr: Column | None = None,
) -> DataFrame:
    """Add rows so that every group has every period in the overall date range.

    ``step`` is an interval such as ``'1 month'``. ``end_expr`` is an aggregate over ``df`` that
    overrides the end date. Added rows have null values; every row gets ``first_period``.
    """
    end_expr = F.max(period_col) if end_expr is None else end_expr
    df, bounds = materialise_with_metrics(df, first=F.min(period_col), end=end_expr)
    start, end = (lit(bounds[name]).cast("date") for name in ("first", "end"))
    periods = sequence(start, end, expr(f"INTERVAL {step}"))
    groups = df.select(*keys, start.alias("first_period")).distinct()
    return join_groups(
        groups.withColumn(period_col, explode(periods)), df, [*keys, period_col], "left"
    )
