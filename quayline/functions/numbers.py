"""Arithmetic on amounts and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, rint, try_divide


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null instead of raising on division by zero."""
    return try_divide(numerator, denominator)


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the relative change from ``previous``, or null if ``previous`` is null or 0."""
    return ratio(or_zero(current) - previous, previous)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def normalise_amount(amount: Column | str) -> Column:
    """Round a total to six decimals to remove floating-point error, treating null as 0.

    The error depends on summation order. Without rounding, it could push a total over a rebate
    threshold, or turn a total that should be 0 into a tiny denominator.
    """
    return rint(or_zero(amount) * 1e6) / 1e6 + 0.0


def sum_by_cents(amount: Column | str) -> Column:
    """Sum amounts without accumulating rounding error. Return null if there are no values.

    Whole and fractional cents are summed separately. Doubles add integers exactly in any order,
    so totals up to 1e13 are accurate to the cent without the cost of high-precision decimals.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    whole_cents = rint(amount * 100)
    return F.sum(whole_cents) / 100 + nanvl(F.sum(amount - whole_cents / 100), lit(0.0))


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts and normalise the total. Return 0 if there are no values."""
    return normalise_amount(sum_by_cents(amount))


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to cents, the precision used for comparison and ranking."""
    return F.round(amount, 2)
