"""Commercial rates for freight, handling, service levels, penalties and rebates."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from quayline.session import built_once


class ShippingTerms(NamedTuple):
    """Costs and SLA target for a shipping mode.

    There are two freight tariffs. Reports estimate freight per unit sold; the enriched facts
    record a flat ``base_freight_cost`` per order line, regardless of quantity.
    """

    delivery_type: str
    freight_per_unit: float
    base_freight_cost: float
    warehouse_handling_fee: float
    sla_target_days: int

    @property
    def fuel_surcharge(self) -> float:
        """Fuel surcharge per order line."""
        return round(self.base_freight_cost * FUEL_SURCHARGE_RATE, 4)

    @property
    def logistics_cost(self) -> float:
        """Total freight, fuel and handling cost per order line."""
        return round(
            self.base_freight_cost + self.fuel_surcharge + self.warehouse_handling_fee,
            4,
        )


# Terms by shipping mode, with a default for unlisted or missing modes.
SHIPPING_TERMS = {
    "Same Day": ShippingTerms("Same-Day Express", 8.0, 8.50, 4.00, 1),
    "First Class": ShippingTerms("Major DC Pallet Drop", 5.0, 5.00, 2.50, 3),
    "Second Class": ShippingTerms("Regional Fragmented Delivery", 3.0, 3.00, 1.50, 5),
    "Standard Class": ShippingTerms("Regional Fragmented Delivery", 1.5, 1.75, 1.50, 7),
}
DEFAULT_SHIPPING_TERMS = ShippingTerms(
    "Regional Fragmented Delivery", 1.5, 2.00, 1.50, 7
)

# Fuel surcharge as a fraction of base freight, and activity-based fees in dollars.
FUEL_SURCHARGE_RATE = 0.08
HANDLING_PER_ORDER = 2.50
HANDLING_PER_UNIT = 0.50
MOQ_PENALTY_PER_LINE = 25.0

# Late-order penalties: a flat-rate estimate, and the standard contract's per-day terms.
FLAT_SLA_PENALTY_RATE = 0.03
SLA_PENALTY_RATE_PER_DAY = 0.02
SLA_GRACE_DAYS = 1

# (threshold, rate) pairs. Once net sales exceed a threshold, its rate applies to the full amount.
REBATE_TIERS = ((5_000_000, 0.05), (1_000_000, 0.03))
LOWEST_REBATE_RATE = 0.01

# Delivery status of an order line that was never shipped.
CANCELED_STATUS = "Shipping canceled"


@built_once
def shipping_term(term: str) -> Column:
    """Look up a :class:`ShippingTerms` attribute by exact match on ``shipping_mode``."""
    mode = col("shipping_mode")
    cases = (
        when(mode == name, getattr(terms, term))
        for name, terms in SHIPPING_TERMS.items()
    )
    return coalesce(*cases, lit(getattr(DEFAULT_SHIPPING_TERMS, term)))


def tiered_rebate(net_sales: Column) -> Column:
    """Calculate the rebate on a group's total net sales. Rebates are not additive across groups."""
    tier_rates = (when(net_sales > threshold, rate) for threshold, rate in REBATE_TIERS)
    return net_sales * coalesce(*tier_rates, lit(LOWEST_REBATE_RATE))
