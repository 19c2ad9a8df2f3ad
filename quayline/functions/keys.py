"""Surrogate keys, discount bands and deterministic random values."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, when, xxhash64


class DiscountBand(NamedTuple):
    """A discount rate range ``(rate_min, rate_max]``. The first band matches exactly 0."""

    key: int
    label: str
    rate_min: float
    rate_max: float


# Discount bands used for reporting.
DISCOUNT_BANDS = (
    DiscountBand(1, "0% (No Discount)", 0.00, 0.00),
    DiscountBand(2, ">0% to 5%", 0.00, 0.05),
    DiscountBand(3, ">5% to 10%", 0.05, 0.10),
    DiscountBand(4, ">10% to 15%", 0.10, 0.15),
    DiscountBand(5, ">15% to 20%", 0.15, 0.20),
    DiscountBand(6, ">20% to 25%", 0.20, 0.25),
)


def surrogate_key(*key_cols: Column | str) -> Column:
    """Return a 64-bit hash of canonical keys, as a string to avoid spreadsheet and BI rounding.

    The hash depends only on the row's values, so keys are stable across rebuilds.
    """
    return xxhash64(*(coalesce(col, lit("")) for col in key_cols)).cast("string")


def discount_band_key(rate: Column) -> Column:
    """Return the band key for a discount rate, or null if the rate is outside 0 to 25%."""
    band_key = when(rate < 0, lit(None))
    for band in DISCOUNT_BANDS:
        band_key = band_key.when(rate <= band.rate_max, band.key)
    return band_key.cast("bigint")


def discount_band_label(band_key: Column) -> Column:
    """Return the display label for a band key."""
    return coalesce(
        *(when(band_key == band.key, band.label) for band in DISCOUNT_BANDS)
    )


def deterministic_uniform(salt: str, key: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1) determined only by ``salt`` and ``key``.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(salt), key), 11) / float(1 << 53)
