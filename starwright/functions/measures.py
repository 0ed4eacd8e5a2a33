"""Column builders for the sales amount and price repairs.

Both repairs read the *raw* columns and are meant to be evaluated in one projection, so a repaired row can
still break the amount rule; :func:`measure_violation` reports such leftovers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.text import col


def expected_amount(quantity: str | Column, price: str | Column) -> Column:
    """quantity * |price|, integer arithmetic (overflow raises under ANSI mode)."""
    return col(quantity) * F.abs(col(price))


def repaired_amount(amount: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """An amount that is NULL, <= 0 or differs from quantity * |price| becomes that product."""
    a = col(amount)
    e = expected_amount(quantity, price)
    return F.when(a.isNull() | (a <= 0) | (e.isNotNull() & (a != e)), e).otherwise(a)


def derived_price(amount: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """A price that is NULL or <= 0 becomes raw amount / quantity truncated toward zero (NULL for 0)."""
    p = col(price)
    return F.when(p > 0, p).otherwise(truncating_div(amount, quantity).cast("int"))


def truncating_div(numerator: str | Column, denominator: str | Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``), NULL when the denominator is 0 or NULL.

    The quotient of two 32-bit integers is exact enough in double precision that the cast truncates it
    correctly: its fractional part is at least 2**-31 relative to its size.
    """
    return (col(numerator) / F.nullif(col(denominator), F.lit(0))).cast("bigint")


def measure_violation(amount: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Amount, quantity or price NULL or <= 0, or amount != quantity * price."""
    a, q, p = col(amount), col(quantity), col(price)
    product = q.cast("bigint") * p.cast("bigint")
    bad = a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0) | (a.cast("bigint") != product)
    return F.coalesce(bad, F.lit(False))
