"""KPI measure definitions, each with a description and its computation logic.

A measure is either an aggregate over order lines, or a ratio or formula derived from other
measures. Derived measures are evaluated after aggregation, so a margin or a rebate tier is always
computed from the group's own totals and never summed from smaller groups.
"""

import inspect
from collections.abc import Callable, Iterable
from dataclasses import dataclass, fields
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, when

from quayline.functions import tariffs
from quayline.functions.numbers import or_zero, ratio, normalise_amount, sum_by_cents


@dataclass(frozen=True)
class Scenario:
    """What-if parameters. Each is a constant, or a column if it varies by row."""

    freight_surcharge: float | Column = 0.0
    moq_threshold: int | Column = 0
    rebate_shift: float | Column = 0.0

    def is_below_moq(self) -> Column:
        """Return whether a line's ``quantity`` is below a positive minimum order quantity."""
        threshold = lit(self.moq_threshold)
        return (threshold > 0) & (or_zero("quantity") < threshold)


BASE_CASE = Scenario()
SCENARIO_PARAMETERS = tuple(field.name for field in fields(Scenario))


@dataclass(frozen=True)
class LineAggregate:
    """An aggregate of ``attribute`` over the lines that match ``where``.

    ``function`` is 'money' (a normalised monetary sum), 'sum', 'count', 'min' or 'max'.
    """

    meaning: str
    function: str
    attribute: str | None = None
    where: str | None = None

    def of_lines(self) -> Column:
        """Build the aggregate expression over order lines."""
        value = col(self.attribute) if self.attribute else lit(1)
        value = when(col(self.where), value) if self.where else value
        return count(value) if self.function == "count" else self.merge(value)

    def merge(self, partials: Column | str) -> Column:
        """Merge partial aggregates computed over disjoint sets of lines."""
        return {"min": F.min, "max": F.max, "money": sum_by_cents}.get(
            self.function, F.sum
        )(partials)

    def finish(self, total: Column) -> Column:
        """Finalise the aggregate, defaulting empty sums and counts to 0."""
        if self.function in ("min", "max"):
            return total
        return normalise_amount(total) if self.function == "money" else or_zero(total)


@dataclass(frozen=True)
class EntityAggregate:
    """An aggregate over a group's entities (e.g. orders) that have a line matching ``where``.

    Defaults to a distinct count. If ``attribute`` is set, it is summed over all of those entities'
    lines in the group. If ``repeating`` is set, only entities with at least two distinct values
    in that column qualify.
    """

    meaning: str
    entity: str
    where: str | None = None
    attribute: str | None = None
    repeating: str | None = None

    def line_qualifies(self) -> Column:
        """Return whether a line has a non-null entity key and matches ``where``, if set."""
        has_key = isnotnull(self.entity)
        return has_key & col(self.where) if self.where else has_key

    def of_lines(self) -> Column:
        """Build the expression that aggregates one entity's lines into its contribution."""
        qualifies = bool_or(self.line_qualifies())
        if self.repeating:
            qualifies &= F.min(self.repeating) < F.max(self.repeating)
        return when(qualifies, F.sum(self.attribute) if self.attribute else 1)

    def merge(self, partials: Column | str) -> Column:
        """Merge the partial aggregates of distinct entities."""
        return sum_by_cents(partials) if self.attribute else F.sum(partials)

    def finish(self, total: Column) -> Column:
        """Finalise the aggregate, defaulting to 0 if no entity qualifies."""
        return normalise_amount(total) if self.attribute else or_zero(total)


@dataclass(frozen=True)
class Formula:
    """A measure derived from the measures and scenario parameters in ``compute``'s signature."""

    meaning: str
    compute: Callable[..., Column]

    @property
    def inputs(self) -> list[str]:
        """The parameter names of ``compute``."""
        return list(inspect.signature(self.compute).parameters)


@dataclass(frozen=True)
class Ratio:
    """The ratio of two measures; null when the denominator is 0."""

    meaning: str
    numerator: str
    denominator: str

    compute = staticmethod(ratio)

    @property
    def inputs(self) -> list[str]:
        """The names of the numerator and denominator measures."""
        return [self.numerator, self.denominator]


Aggregate = LineAggregate | EntityAggregate
Measure = Aggregate | Formula | Ratio


def _mean_measures(
    name: str, description: str, attribute: str, where: str | None = None
) -> dict[str, Measure]:
    """Define a mean over lines, plus the internal sum and count used for partial aggregation."""
    return {
        f"_{name}_sum": LineAggregate(description, "sum", attribute, where),
        f"_{name}_count": LineAggregate(description, "count", attribute, where),
        name: Ratio(description, f"_{name}_sum", f"_{name}_count"),
    }


_SALES = {
    "lines": LineAggregate("Order lines, repeated ones included.", "count"),
    "order_items": EntityAggregate("Distinct order lines.", "order_item_id"),
    "orders": EntityAggregate("Distinct orders.", "order_id"),
    "gross_sales": LineAggregate("Sales before discount.", "money", "gross_sales"),
    "net_sales": LineAggregate("Sales after discount.", "money", "net_sales"),
    "discount_amount": LineAggregate("Discount given.", "money", "discount_amount"),
    "profit": LineAggregate(
        "Profit after discount, before cost to serve.", "money", "profit"
    ),
    "quantity": LineAggregate("Units sold.", "sum", "quantity"),
    "discount_rate": Ratio(
        "Effective discount: discount as a share of gross sales.",
        "discount_amount",
        "gross_sales",
    ),
    **_mean_measures(
        "avg_line_rate", "Plain mean of the lines' discount rates.", "discount_rate"
    ),
    "gross_margin_ratio": Ratio(
        "Profit as a share of net sales.", "profit", "net_sales"
    ),
    "avg_order_value": Ratio("Net sales per order.", "net_sales", "orders"),
    "avg_unit_price": Ratio("Net sales per unit.", "net_sales", "quantity"),
    "profit_per_order": Ratio("Profit per order.", "profit", "orders"),
    "units_per_order": Ratio("Basket size.", "quantity", "orders"),
}

_QUALIFYING_SALES = {
    "canceled_sales": LineAggregate(
        "Net sales canceled.", "money", "net_sales", "is_canceled"
    ),
    "qualifying_net_sales": LineAggregate(
        "Net sales without cancellations.", "money", "net_sales", "is_qualifying"
    ),
    "qualifying_orders": EntityAggregate(
        "Orders not wholly canceled.", "order_id", "is_qualifying"
    ),
    "qualifying_customers": EntityAggregate(
        "Customers with a line that wasn't canceled.", "customer_id", "is_qualifying"
    ),
    "qualifying_order_value": Ratio(
        "Net sales per order, without cancellations.",
        "qualifying_net_sales",
        "qualifying_orders",
    ),
}

_LATENESS = {
    "late_orders": EntityAggregate(
        "Orders with a line flagged late.", "order_id", "is_flagged_late"
    ),
    "on_time_orders": EntityAggregate(
        "Orders with a line flagged on time; a mixed order is also late.",
        "order_id",
        "is_flagged_on_time",
    ),
    "orders_3plus": EntityAggregate(
        "Orders with a line three or more days behind schedule.",
        "order_id",
        "is_severely_late",
    ),
    "late_rate": Ratio("Share of orders that are late.", "late_orders", "orders"),
    "on_time_rate": Ratio(
        "Share of orders that are on time.", "on_time_orders", "orders"
    ),
    "rate_3plus": Ratio(
        "Share of orders three or more days behind schedule.", "orders_3plus", "orders"
    ),
    "late_lines": LineAggregate(
        "Lines flagged late.", "count", where="is_flagged_late"
    ),
    "max_late_days": LineAggregate(
        "The most days that a line was behind.", "max", "days_late"
    ),
    **_mean_measures(
        "avg_late_days",
        "Mean days behind of late lines.",
        "days_late",
        "is_flagged_late",
    ),
    **_mean_measures(
        "avg_late_flag",
        "Share of the lines flagged late that really were behind schedule.",
        "is_late_by_days",
        "is_flagged_late",
    ),
    **_mean_measures(
        "avg_real_days", "Mean real shipping days.", "days_for_shipping_real"
    ),
    **_mean_measures(
        "avg_scheduled_days",
        "Mean scheduled shipping days.",
        "days_for_shipment_scheduled",
    ),
    **_mean_measures(
        "avg_variance", "Mean of real minus scheduled days.", "shipping_days_variance"
    ),
    "shipping_gap": Formula(
        "Mean real minus mean scheduled shipping days.",
        lambda avg_real_days, avg_scheduled_days: avg_real_days - avg_scheduled_days,
    ),
}

_SERVICE_LEVEL = {
    "delivered_orders": EntityAggregate(
        "Orders with a delivered line.", "order_id", "is_delivered"
    ),
    "overdue_orders": EntityAggregate(
        "Orders with a line delivered after its SLA days.", "order_id", "is_overdue"
    ),
    "closed_orders": EntityAggregate(
        "Orders with a delivered or canceled line.",
        "order_id",
        "is_delivered_or_canceled",
    ),
    "failed_orders": EntityAggregate(
        "Orders with an overdue or canceled line.", "order_id", "is_overdue_or_canceled"
    ),
    "otd_orders": Formula(
        "Delivered orders whose delivered lines all kept their SLA days.",
        lambda delivered_orders, overdue_orders: delivered_orders - overdue_orders,
    ),
    "otif_orders": Formula(
        "Orders delivered within their SLA days and without a canceled line.",
        lambda closed_orders, failed_orders: closed_orders - failed_orders,
    ),
    "otd_rate": Ratio(
        "On-time delivery, as a share of delivered orders.",
        "otd_orders",
        "delivered_orders",
    ),
    "otif_lite_rate": Ratio(
        "On time and not canceled, as a share of all orders.", "otif_orders", "orders"
    ),
    **_mean_measures(
        "avg_lead_days",
        "Mean days from order to arrival of delivered lines.",
        "lead_days",
    ),
    "max_chargeable_days": LineAggregate(
        "The most days that a line took beyond its SLA and grace.",
        "max",
        "chargeable_days",
    ),
    "chargeable_sales_days": LineAggregate(
        "Net sales times days beyond SLA and grace.", "money", "chargeable_sales_days"
    ),
    "contract_penalty": Formula(
        "Day-accurate SLA penalty under the standard contract.",
        lambda chargeable_sales_days: chargeable_sales_days
        * tariffs.SLA_PENALTY_RATE_PER_DAY,
    ),
}

_MARGIN = {
    "base_freight": LineAggregate(
        "Freight per unit by shipping mode.", "money", "line_freight"
    ),
    "contract_freight": LineAggregate(
        "Freight per unit at the contract's rates.", "money", "line_contract_freight"
    ),
    "lines_below_moq": LineAggregate(
        "Lines below the minimum order quantity.", "count", where="is_below_moq"
    ),
    "revenue_at_risk": EntityAggregate(
        "Net sales of orders with a late line.",
        "order_id",
        "is_flagged_late",
        "net_sales",
    ),
    "prorated_risk": Formula(
        "A simpler estimate of revenue at risk: net sales times late rate.",
        lambda net_sales, late_rate: net_sales * late_rate,
    ),
    "handling_cost": Formula(
        "Activity-based handling: a fee per order and one per unit.",
        lambda orders, quantity: (
            orders * tariffs.HANDLING_PER_ORDER + quantity * tariffs.HANDLING_PER_UNIT
        ),
    ),
    "freight_cost": Formula(
        "Freight with the what-if surcharge.",
        lambda base_freight, freight_surcharge: base_freight * (1 + freight_surcharge),
    ),
    "moq_penalty": Formula(
        "The surcharge on lines below the what-if minimum quantity.",
        lambda lines_below_moq: lines_below_moq * tariffs.MOQ_PENALTY_PER_LINE,
    ),
    "cost_to_serve": Formula(
        "Handling, freight and the minimum-quantity surcharge.",
        lambda handling_cost, freight_cost, moq_penalty: handling_cost
        + freight_cost
        + moq_penalty,
    ),
    "cost_ratio": Ratio(
        "Cost to serve as a share of net sales.", "cost_to_serve", "net_sales"
    ),
    "commercial_margin": Formula(
        "Profit after cost to serve.",
        lambda profit, cost_to_serve: profit - cost_to_serve,
    ),
    "commercial_margin_ratio": Ratio(
        "Commercial margin as a share of net sales.", "commercial_margin", "net_sales"
    ),
    "sla_penalty": Formula(
        "The flat estimate of penalties on revenue at risk.",
        lambda revenue_at_risk: revenue_at_risk * tariffs.FLAT_SLA_PENALTY_RATE,
    ),
    "base_rebate": Formula(
        "The rebate tiered on the group's net sales.", tariffs.tiered_rebate
    ),
    "rebate": Formula(
        "The rebate with the what-if shift.",
        lambda base_rebate, net_sales, rebate_shift: base_rebate
        + net_sales * rebate_shift,
    ),
    "trade_spend": Formula(
        "Discounts and rebates.",
        lambda discount_amount, rebate: discount_amount + rebate,
    ),
    "true_net_profit": Formula(
        "Commercial margin after SLA penalties and rebates.",
        lambda commercial_margin, sla_penalty, rebate: commercial_margin
        - sla_penalty
        - rebate,
    ),
}

_CUSTOMERS = {
    "active_customers": EntityAggregate(
        "Distinct customers; guests aren't counted.", "customer_id"
    ),
    "repeat_customers": EntityAggregate(
        "Customers with two or more orders.", "customer_id", repeating="order_id"
    ),
    "new_customers": EntityAggregate(
        "Customers seen in the period of their first purchase.", "customer_id", "is_new"
    ),
    "returning_customers": EntityAggregate(
        "Customers whose first purchase precedes the selected dates.",
        "customer_id",
        "is_returning",
    ),
    "repeat_rate": Ratio(
        "Share of customers who bought repeatedly.",
        "repeat_customers",
        "active_customers",
    ),
    "returning_rate": Formula(
        "Share of customers who are returning; 0 without customers.",
        lambda returning_customers, active_customers: or_zero(
            ratio(returning_customers, active_customers)
        ),
    ),
    "orders_per_customer": Ratio("Orders per customer.", "orders", "active_customers"),
}

_CONTEXT = {
    "last_refresh": LineAggregate(
        "When the newest line was loaded.", "max", "_ingest_ts"
    ),
    "markets": EntityAggregate(
        "Distinct markets, spelt as rights compare them.", "access_market"
    ),
    "first_market": LineAggregate("The first market by name.", "min", "market"),
    "last_market": LineAggregate("The last market by name.", "max", "market"),
    "market_title": Formula(
        "The market, if there is only one, otherwise 'All Markets'.",
        lambda first_market, last_market: when(
            first_market == last_market, first_market
        ).otherwise("All Markets"),
    ),
}

MEASURES: dict[str, Measure] = (
    _SALES
    | _QUALIFYING_SALES
    | _LATENESS
    | _SERVICE_LEVEL
    | _MARGIN
    | _CUSTOMERS
    | _CONTEXT
)


def glossary() -> dict[str, str]:
    """Return the description of each public measure, keyed by name."""
    return {name: m.meaning for name, m in MEASURES.items() if not name.startswith("_")}


def required_aggregates(measures: Iterable[str]) -> dict[str, Aggregate]:
    """Recursively resolve the base aggregates that ``measures`` depend on."""
    aggregates: dict[str, Aggregate] = {}
    for name in measures:
        if name not in MEASURES:
            raise ValueError(
                f"unknown measure {name!r}; choose from {sorted(glossary())}"
            )
        measure = MEASURES[name]
        if isinstance(measure, Aggregate):
            aggregates[name] = measure
        else:
            aggregates |= required_aggregates(
                dep for dep in measure.inputs if dep not in SCENARIO_PARAMETERS
            )
    return aggregates


def measure_columns(
    measures: Iterable[str],
    scenario: Scenario = BASE_CASE,
    resolve_aggregate: Callable[[str], Column] = col,
) -> list[Column]:
    """Build a column for each measure from its base aggregates, by default read by column name."""

    @cache
    def resolve_column(name: str) -> Column:
        if name in SCENARIO_PARAMETERS:
            return lit(getattr(scenario, name))
        measure = MEASURES[name]
        if isinstance(measure, Aggregate):
            return resolve_aggregate(name)
        return measure.compute(*map(resolve_column, measure.inputs))

    return [resolve_column(name).alias(name) for name in measures]
