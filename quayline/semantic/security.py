"""Row-level security by market.

Executives can access all rows. Market managers can access only the markets mapped to their email
address. Unmapped managers and all other roles have no access. The mapping is maintained manually,
so email and market comparisons ignore case and trailing spaces.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from quayline.functions.numbers import money_sum, or_zero, sum_by_cents
from quayline.functions.text import normalise_access_key
from quayline.operators.joins import Lookup, join_groups, lookup_join
from quayline.operators.reshape import create_literal_df, union_by_name
from quayline.semantic.attributes import with_attributes
from quayline.semantic.audiences import (
    audience_totals,
    assign_audience_slots,
    build_audience_mask_lookup,
)
from quayline.semantic.measures import measure_columns

EXECUTIVE = "Executive"
MARKET_MANAGER = "MarketManager"


@dataclass(frozen=True)
class User:
    """The requesting user. The caller is responsible for authentication."""

    role: str
    email: str | None = None


def normalise_market_permissions(user_markets: DataFrame) -> DataFrame:
    """Return the distinct, normalised ``email_key`` and ``market_key`` pairs in the mapping."""
    return user_markets.select(
        normalise_access_key("user_email").alias("email_key"),
        normalise_access_key("market").alias("market_key"),
    ).distinct()


def apply_row_level_security(
    df: DataFrame, user: User, user_markets: DataFrame, market_column: str = "market"
) -> DataFrame:
    """Filter ``df`` to the rows that ``user`` can access, based on ``market_column``."""
    if user.role == EXECUTIVE:
        return df
    if user.role != MARKET_MANAGER or user.email is None:
        return df.limit(0)
    user_permissions = normalise_market_permissions(user_markets).filter(
        col("email_key") == normalise_access_key(lit(user.email))
    )
    allowed_markets = Lookup(
        user_permissions.select("market_key").dropna(), ["market_key"]
    )
    return allowed_markets.join(
        df, "semi", on={"market_key": normalise_access_key(market_column)}
    )


def visible_markets(
    users: DataFrame, markets: DataFrame, user_markets: DataFrame
) -> DataFrame:
    """Join each row of ``users`` to every stored ``market`` it can access, including null.

    ``users`` must have ``user_role`` and ``user_email``. Each market is granted to the executive
    role and to its managers, so access is resolved with an equi-join on the grantee.
    """
    manager_markets = markets.join(
        normalise_market_permissions(user_markets).dropna(),
        normalise_access_key("market") == col("market_key"),
    )
    grants = union_by_name(
        [
            manager_markets.select(
                "market", lit(MARKET_MANAGER).alias("user_role"), "email_key"
            ),
            markets.select("market", lit(EXECUTIVE).alias("user_role")),
        ]
    )
    email_key = when(
        col("user_role") == MARKET_MANAGER, normalise_access_key("user_email")
    )
    keyed_users = users.withColumn("email_key", email_key)
    return join_groups(keyed_users, grants, ["user_role", "email_key"], "inner").drop(
        "email_key"
    )


def user_totals(lines: DataFrame, user_markets: DataFrame) -> DataFrame:
    """Compute headline KPIs for each manager and the executive role in one pass over the lines.

    Access is derived from ``user_markets`` alone, so all unmapped markets share one null key.
    """
    managers = user_markets.select(
        lit(MARKET_MANAGER).alias("user_role"),
        normalise_access_key("user_email").alias("user_email"),
    )
    executive = create_literal_df(lines.sparkSession, "user_role string", [[EXECUTIVE]])
    users = assign_audience_slots(
        union_by_name([managers.dropna(), executive]).distinct()
    )
    null_market = create_literal_df(lines.sparkSession, "market string", [[None]])
    markets = null_market.union(
        user_markets.select(normalise_access_key("market"))
    ).distinct()
    audience_masks = build_audience_mask_lookup(
        visible_markets(users, markets, user_markets).select("slot", "market")
    )

    keyed_lines = with_attributes(lines, ["access_market"]).drop("market")
    mapped_lines = lookup_join(
        keyed_lines,
        markets.withColumn("access_market", col("market")),
        ["access_market"],
    )
    measures = [
        "markets",
        "lines",
        "orders",
        "active_customers",
        "net_sales",
        "late_rate",
    ]
    totals = audience_totals(mapped_lines, users, audience_masks, measures)
    return totals.select("user_role", "user_email", *measure_columns(measures))


def coverage_audit(lines: DataFrame, user_markets: DataFrame) -> DataFrame:
    """Report whether each market has both sales data and an assigned manager."""
    sales = lines.groupBy("market").agg(
        count("*").alias("lines"), sum_by_cents("net_sales").alias("net_sales")
    )
    sales_and_permissions = union_by_name(
        [
            sales.withColumn("market_key", normalise_access_key("market")),
            normalise_market_permissions(user_markets).dropna(subset="market_key"),
        ]
    )
    markets = sales_and_permissions.groupBy(col("market_key").alias("market")).agg(
        count("email_key").alias("managers"),
        or_zero(F.sum("lines")).alias("lines"),
        money_sum("net_sales").alias("net_sales"),
    )
    status = when(col("lines") == 0, "no_data").when(col("managers") == 0, "no_manager")
    return markets.withColumn("status", status.otherwise("ok"))
