"""Rebates and penalties under the customers' trade terms.

An account is keyed by customer, year and segment. Its annual spend determines its tier in that
segment's terms.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from quayline.functions.numbers import (
    round_to_cents,
    money_sum,
    or_zero,
    ratio,
    normalise_amount,
)
from quayline.operators.joins import join_groups, lookup_join
from quayline.semantic.attributes import (
    filter_dated_lines,
    filter_purchases,
    with_attributes,
)
from quayline.semantic.groups import evaluate

ACCOUNT_KEY_COLUMNS = ("customer_id", "order_year", "customer_segment")


def order_penalties(lines: DataFrame) -> DataFrame:
    """Compute each order's SLA penalty from its chargeable days, alongside the flat estimate."""
    measures = ["net_sales", "max_chargeable_days", "contract_penalty", "sla_penalty"]
    return evaluate(lines, measures, ["order_id"]).withColumnRenamed(
        "sla_penalty", "flat_penalty"
    )


def with_tier(accounts: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``tier``, the row of ``terms`` whose range contains ``annual_spend``, or null.

    Each segment's few tiers are joined as one array sorted by precedence, so overlapping ranges
    can't cause join fan-out. The highest minimum spend is chosen, then the smallest label.
    """
    precedence = (-col("annual_spend_min_usd")).alias("precedence")
    detail_columns = [
        name for name in terms.columns if name not in ("customer_segment", "tier_label")
    ]
    tiers_by_segment = terms.groupBy("customer_segment").agg(
        sort_array(
            collect_list(struct(precedence, "tier_label", *detail_columns))
        ).alias("tiers")
    )

    def is_spend_in_range(tier: Column) -> Column:
        spend = col("annual_spend")
        return (tier["annual_spend_min_usd"] <= spend) & (
            spend < tier["annual_spend_max_usd"]
        )

    joined = lookup_join(accounts, tiers_by_segment, ["customer_segment"])
    return joined.withColumn("tier", get(F.filter("tiers", is_spend_in_range), 0)).drop(
        "tiers"
    )


def tier_rebates(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute each account's tier and the rebate on its total spend (0 if no tier matches)."""
    sales = evaluate(filter_purchases(lines), ["net_sales"], ACCOUNT_KEY_COLUMNS)
    accounts = sales.select(
        *ACCOUNT_KEY_COLUMNS, round_to_cents("net_sales").alias("annual_spend")
    )
    return with_tier(accounts, terms).select(
        *accounts.columns,
        "tier.tier_label",
        "tier.rebate_pct",
        "tier.payment_terms_days",
        or_zero(col("annual_spend") * col("tier.rebate_pct")).alias("rebate"),
    )


def net_profit(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute profit by year and market, net of contract costs, daily penalties and tier rebates."""
    keys = ["order_year", "market"]
    # An account has one row per market, so window partitions stay small even for large customers.
    spend = round_to_cents(
        normalise_amount(
            F.sum("net_sales").over(Window.partitionBy(*ACCOUNT_KEY_COLUMNS))
        )
    )
    sales = evaluate(
        filter_purchases(lines), ["net_sales"], [*ACCOUNT_KEY_COLUMNS, "market"]
    )
    rebates = (
        with_tier(sales.withColumn("annual_spend", spend), terms)
        .groupBy(*keys)
        .agg(F.sum(col("net_sales") * col("tier.rebate_pct")).alias("rebate"))
    )
    measures = [
        "net_sales",
        "profit",
        "handling_cost",
        "contract_freight",
        "contract_penalty",
    ]
    costs = {
        "cost_to_serve": col("handling_cost") + col("contract_freight"),
        "sla_penalty": col("contract_penalty"),
        "rebate": or_zero("rebate"),
    }
    return join_groups(
        evaluate(filter_dated_lines(lines), measures, keys), rebates, keys, "left"
    ).select(
        *keys,
        "net_sales",
        *(cost.alias(name) for name, cost in costs.items()),
        (col("profit") - sum(costs.values())).alias("true_net_profit"),
    )


def service_level_misses(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Count accounts whose SLA target was missed and sum the penalties owed, by year and tier.

    The grace period depends on the tier, which is known only after aggregating annual spend. To
    avoid a second scan, each account collects its sales by days overdue into a small array.
    """
    purchases = with_attributes(
        filter_purchases(lines), ["order_year", "is_qualifying", "days_over_sla"]
    )
    is_delivered = isnotnull("days_for_shipping_real") & col("is_qualifying")
    days_over = col("days_over")
    on_time_count = or_zero(F.sum(when(days_over == 0, col("lines"))))
    accounts = (
        purchases.groupBy(
            *ACCOUNT_KEY_COLUMNS,
            when(is_delivered, col("days_over_sla")).alias("days_over"),
        )
        .agg(count("*").alias("lines"), or_zero(F.sum("net_sales")).alias("sales"))
        .groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(
            round_to_cents(money_sum("sales")).alias("annual_spend"),
            ratio(on_time_count, F.sum(when(days_over >= 0, col("lines")))).alias(
                "on_time_share"
            ),
            collect_list(when(days_over > 0, struct(days_over, "sales"))).alias(
                "overdue"
            ),
        )
    )

    def add_penalty(total: Column, overdue: Column) -> Column:
        chargeable_days = greatest(
            overdue["days_over"] - col("tier.grace_period_hours") / 24, lit(0)
        )
        return (
            total
            + overdue["sales"] * col("tier.sla_penalty_pct_per_day") * chargeable_days
        )

    is_below_target = col("on_time_share") < col("tier.sla_service_level_target_pct")
    return (
        with_tier(accounts, terms)
        .filter(isnotnull("tier"))
        .groupBy("order_year", "customer_segment", "tier.tier_label")
        .agg(
            count("*").alias("accounts"),
            count_if(is_below_target).alias("missed_accounts"),
            F.sum(aggregate("overdue", lit(0.0), add_penalty)).alias("penalty"),
        )
    )
