"""Exact decimal arithmetic for money. Results are rounded once, at the end, half away from zero."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, signum, try_divide, when

BASE_CURRENCY = "GBP"
MONEY_TYPE = "decimal(38,2)"
MAX_DECIMAL_PLACES = 4
PRECISE_MONEY_TYPE = f"decimal(38,{MAX_DECIMAL_PLACES})"
PRICE_TYPE = "decimal(12,2)"
RATE_TYPE = "decimal(18,10)"

_RATE_SCALE = 10**10


def line_amount(price: Column, quantity: Column) -> Column:
    return price * quantity


def convert(amount: Column, rate: Column) -> Column:
    """Multiply ``amount`` by ``rate``, rounding once to two decimal places."""
    return _rounded_product(amount, rate, lambda value: F.round(value, 2)).cast(
        MONEY_TYPE
    )


def convert_and_round(amount: Column, rate: Column, decimals: Column) -> Column:
    """Return ``amount * rate`` rounded once to ``decimals`` places (0 to ``MAX_DECIMAL_PLACES``)."""

    def round_to_scale(value: Column) -> Column:
        scales = range(MAX_DECIMAL_PLACES + 1)
        return coalesce(
            *(when(decimals == scale, F.round(value, scale)) for scale in scales)
        )

    return _rounded_product(amount, rate, round_to_scale).cast(PRECISE_MONEY_TYPE)


def sum_converted(amount: Column, rate: Column) -> Column:
    """Sum ``amount * rate`` exactly and round once to two decimal places; return 0 if empty."""
    integer_part, remainder = (F.sum(part) for part in _split_product(amount, rate))
    fraction = (remainder % 1).cast("decimal(13,12)")
    units = (integer_part + floor(remainder) + (fraction < 0).cast("int")).cast(
        "decimal(34,0)"
    )
    # Ties round away from zero, so the fraction must be rounded with the sign of the total.
    sign = signum(units).cast("decimal(1,0)")
    return coalesce_zero(units - sign + F.round(fraction + sign, 2)).cast(MONEY_TYPE)


def total(amount: str | Column) -> Column:
    """Sum monetary amounts, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TYPE)


def sum_integers(column: str | Column) -> Column:
    """Sum integers, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(column)).cast("bigint")


def coalesce_zero(value: str | Column) -> Column:
    return coalesce(value, lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division would keep only six decimal places."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def _rounded_product(
    amount: Column, rate: Column, round_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``round_fn`` to the exact product of ``amount`` and ``rate``.

    Spark reduces the scale to 8 when a product may exceed 38 digits, causing double rounding.
    To keep the product exact, amounts are downcast, or multiplied in parts if they do not fit.
    """
    downcast_amount = amount.try_cast("decimal(19,2)")
    integer_part, remainder = _split_product(amount, rate)
    return coalesce(
        round_fn(downcast_amount * rate),
        integer_part.cast("decimal(33,0)") + round_fn(remainder),
    )


def _split_product(amount: Column, rate: Column) -> tuple[Column, Column]:
    """Split ``amount * rate`` into an integer and a remainder, both exact and of the same sign."""
    low = (amount % _RATE_SCALE).cast(PRICE_TYPE)
    high = (amount.cast("decimal(36,2)") - low) / _RATE_SCALE
    integer_part = high.cast("decimal(19,0)") * (rate * _RATE_SCALE).cast(
        "decimal(18,0)"
    )
    return integer_part, low * rate
