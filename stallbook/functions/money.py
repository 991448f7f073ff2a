"""Exact monetary arithmetic and display formatting."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    format_number,
    lit,
    nullif,
    signum,
)

from stallbook.schemas import LONG, MONEY


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast(LONG)


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * lit(Decimal("0.01"))).cast(MONEY)


def line_amount(quantity: Column, price: Column) -> Column:
    """Return `quantity * price`, or null if either is null or the result overflows `MONEY`."""
    return (quantity * price).try_cast(MONEY)


def unit_cents(amount: Column, quantity: Column) -> Column:
    """Return the unit price in cents, rounded half up. Assumes a positive amount and quantity."""
    cents = to_cents(amount)
    units = nullif(quantity, lit(0))
    remainder = cents % units
    return call_function("div", cents, units) + (remainder >= units - remainder).cast(
        LONG
    )


def mean_to_the_cent(total: Column, count: Column) -> Column:
    """Return `total / count` rounded to the cent (half to even), or null if `count` is 0.

    Dividing first would round twice, because Spark rounds a decimal quotient to six places.
    """
    cents = F.abs(total) * 100
    divisor = nullif(count, lit(0))
    quotient = call_function("div", cents, divisor)
    twice_remainder = cents % divisor * 2
    round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    return from_cents((quotient + round_up.cast(LONG)) * signum(total).cast(LONG))


def dollars_text(amount: Column) -> Column:
    """Format an amount as dollars, such as $1,234.50 or $-3.00."""
    return concat(lit("$"), format_number(amount, 2))


def count_text(count: Column) -> Column:
    """Format a count with thousands separators, such as 12,345."""
    return format_number(count, 0)
