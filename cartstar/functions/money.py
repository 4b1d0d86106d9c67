"""Exact money arithmetic.

Line totals are computed in decimals and rounded half away from zero to
cents, then stored as doubles. Summing those doubles directly would drift, so
every report sums them back as ``decimal(*, 2)`` and casts once at the end:
a double made from a two-decimal value converts back to exactly that value.

Types are chosen so Spark never has to drop fractional digits:
``decimal(18,6)`` price times ``decimal(18,0)`` amount is exactly
``decimal(37,6)``; narrowed to ``decimal(23,6)`` (17 integer digits) and
multiplied by the ``decimal(14,11)`` rate it is exactly ``decimal(38,17)``.
A price with more digits, or a total beyond these types, is computed in
doubles instead, so every parsed price gives a total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartstar.sources.schemas import RATE

PRICE_DECIMAL = T.DecimalType(18, 6)
AMOUNT_DECIMAL = T.DecimalType(18, 0)
LOCAL_AMOUNT_DECIMAL = T.DecimalType(23, 6)
CENTS = T.DecimalType(38, 2)
SUM_CENTS = T.DecimalType(28, 2)


def local_amount(price: Column, amount: Column) -> Column:
    """Exact ``price x amount`` as ``decimal(23,6)``; NULL if either is NULL
    or has more digits than the exact types hold."""
    exact = price.try_cast(PRICE_DECIMAL)
    held = F.when(exact.cast(T.DoubleType()) == price.cast(T.DoubleType()), exact)
    return (held * amount.try_cast(AMOUNT_DECIMAL)).try_cast(LOCAL_AMOUNT_DECIMAL)


def round_cents(value: Column) -> Column:
    """Round half away from zero to two decimals (``round`` is HALF_UP)."""
    return F.round(value, 2)


def line_total(price: Column, amount: Column, rate: Column) -> Column:
    """``round(price x amount x rate, 2)`` as a double."""
    exact = round_cents(local_amount(price, amount) * rate.cast(RATE)).cast(T.DoubleType())
    return F.coalesce(exact, round_cents(price.cast(T.DoubleType()) * amount * rate.cast(T.DoubleType())))


def local_line_total(price: Column, amount: Column) -> Column:
    """``round(price x amount, 2)`` as a double, no currency conversion."""
    exact = round_cents(local_amount(price, amount)).cast(T.DoubleType())
    return F.coalesce(exact, round_cents(price.cast(T.DoubleType()) * amount))


def cents(value: Column) -> Column:
    """A stored two-decimal double back as an exact decimal; NULL beyond 26 integer digits."""
    return value.try_cast(SUM_CENTS)


def sum_parts(value: Column) -> tuple[Column, Column]:
    """The exact sum of two-decimal doubles, and the sum of those too large for the exact type.
    Each is NULL if there are none; both can be summed again."""
    return F.sum(cents(value)), F.sum(F.when(cents(value).isNull(), value))


def joined_parts(exact: Column, large: Column) -> Column:
    """The total of both parts as a double; NULL if both are NULL."""
    exact = exact.cast(T.DoubleType())
    return F.when(large.isNull(), exact).otherwise(large + F.coalesce(exact, F.lit(0.0)))


def exact_sum(value: Column) -> Column:
    """Exact sum of two-decimal doubles; NULLs skipped, NULL if all are NULL.
    Values too large for the exact type are added as doubles."""
    return joined_parts(*sum_parts(value))
