"""The retention page: new and returning customers for each year selection.

A customer's cohort must not depend on report filters. These visuals therefore use
:func:`customer_months`, which is computed from all lines and only filtered afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    sequence,
    sort_array,
    when,
)

from quayline.functions.alerts import returning_rate_status
from quayline.functions.dates import year_month
from quayline.functions.numbers import or_zero, ratio
from quayline.operators.joins import join_groups, lookup_join
from quayline.reports.selection import (
    HIDDEN_YEARS,
    average_line,
    is_reported,
    filter_reported_years,
)
from quayline.semantic.attributes import filter_purchases, with_attributes
from quayline.semantic.groups import evaluate
from quayline.semantic.sharing import physical_group_keys

CARDS = (
    "active_customers",
    "new_customers",
    "returning_customers",
    "returning_rate",
    "orders_per_customer",
)


def customer_months(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per customer, purchase month and ``by`` group, with the customer's cohort.

    Lines are deduplicated to month grain before the window to limit skew from large accounts.
    """
    purchases = with_attributes(filter_purchases(lines), ["month_start"])
    months = purchases.select("customer_id", "month_start", *by).distinct()
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    return months.withColumns(
        {"cohort_month": cohort_month, "order_year": F.year("month_start")}
    )


def with_first_purchase_year(lines: DataFrame) -> DataFrame:
    """Return the purchases with each customer's first purchase year as ``first_year``."""
    purchases = with_attributes(filter_purchases(lines), ["order_year"])
    first_years = purchases.groupBy("customer_id").agg(
        F.min("order_year").alias("first_year")
    )
    return lookup_join(purchases, first_years, ["customer_id"])


def cards(
    lines: DataFrame,
    per: Sequence[str] = (),
    hidden_years: Sequence[int] = HIDDEN_YEARS,
) -> DataFrame:
    """Compute the retention cards over the reported years from each ``from_year`` onwards."""
    purchases = filter_reported_years(with_first_purchase_year(lines), hidden_years)
    years = sequence(purchases.agg(F.min("order_year")).scalar(), "order_year")
    is_returning = col("first_year") < col("from_year")
    keys = physical_group_keys(lines, per)
    selections = (
        purchases.select(
            *keys, "customer_id", "order_id", "first_year", years.alias("years")
        )
        .withColumn("from_year", explode("years"))
        .withColumns({"is_returning": is_returning, "is_new": ~is_returning})
    )
    totals = evaluate(selections, CARDS, [*per, "from_year"])
    return totals.withColumn("status", returning_rate_status(col("returning_rate")))


def new_and_returning(months: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count active, new and returning customers per month.

    New customers first purchased in that month; returning customers did so in an earlier year.
    """
    counts = (
        months.select(*per, "customer_id", "month_start", "order_year", "cohort_month")
        .distinct()
        .groupBy(*per, "order_year", "month_start")
        .agg(
            count("*").alias("active_customers"),
            count_if(col("cohort_month") == col("month_start")).alias("new_customers"),
            count_if(F.year("cohort_month") < col("order_year")).alias(
                "returning_customers"
            ),
        )
        .withColumn("returning_rate", ratio("returning_customers", "active_customers"))
    )
    return counts.select(
        *per,
        year_month("month_start").alias("year_month"),
        "active_customers",
        "new_customers",
        "returning_customers",
        "returning_rate",
        average_line("returning_rate", [*per, "order_year"]),
    )


def segment_retention(
    months: DataFrame, lines: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Count active, new and returning customers per year and segment, with the retention alert."""
    by = [*per, "order_year"]
    levels = {"segment": ["customer_segment"], "year": []}
    is_new = F.year("cohort_month") == col("order_year")
    measures = [
        "active_customers",
        "new_customers",
        "returning_customers",
        "returning_rate",
    ]
    flagged = months.withColumns({"is_new": is_new, "is_returning": ~is_new})
    customers = evaluate(flagged, measures, by, levels)
    orders = evaluate(filter_purchases(lines), ["orders"], by, levels)
    join_keys = [*per, "level", "order_year", "customer_segment"]
    return join_groups(customers, orders, join_keys, "inner").select(
        *join_keys,
        *measures,
        ratio("orders", "active_customers").alias("orders_per_customer"),
        returning_rate_status(col("returning_rate")).alias("status"),
    )


def cohort_retention(
    months: DataFrame,
    per: Sequence[str] = (),
    hidden_years: Sequence[int] = HIDDEN_YEARS,
) -> DataFrame:
    """Compute the share of each cohort that purchases in each subsequent year."""
    customers = months.groupBy(*per, "customer_id", "cohort_month").agg(
        sort_array(collect_set("order_year")).alias("years")
    )
    # Pre-aggregate by cohort and purchase years; later steps don't need individual customers.
    patterns = customers.groupBy(*per, "cohort_month", "years").agg(
        count("*").alias("customers")
    )
    all_years = array_distinct(
        flatten(collect_set("years").over(Window.partitionBy(*per)))
    )
    year = col("selected_year")
    retained = when(array_contains("years", year), col("customers"))
    return (
        patterns.withColumn("all_years", all_years)
        .withColumn("selected_year", explode("all_years"))
        .filter((year > F.year("cohort_month")) & is_reported(year, hidden_years))
        .groupBy(*per, "selected_year", "cohort_month")
        .agg(
            F.sum("customers").alias("cohort_size"),
            or_zero(F.sum(retained)).alias("retained_customers"),
        )
        .withColumn("retention_rate", ratio("retained_customers", "cohort_size"))
    )
