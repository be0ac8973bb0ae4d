"""Exact decimal arithmetic for money: sums, means and percentages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(20,2)"
MONEY = "decimal(10,2)"


def money_sum(c: Column) -> Column:
    """A sum of money cast to decimal(20,2)."""
    return c.cast(MONEY_SUM)


def exact_mean_cents(total: Column, count: Column) -> Column:
    """total / count rounded half away from zero to cents; NULL when count is 0.

    Whole cents are divided as integers: a decimal quotient keeps a limited number
    of digits, and rounding that again can turn 1.004999875 into 1.01.
    """
    cents = (F.abs(total) * 100).cast("decimal(38,0)")
    whole = F.nullif(count, F.lit(0)).cast("decimal(20,0)")
    mean = F.call_function("div", 2 * cents + whole, 2 * whole).cast("decimal(20,0)")
    return (F.when(total < 0, -mean).otherwise(mean) * F.lit(Decimal("0.01"))).cast(MONEY)


def percent_change(cur: Column, prev: Column) -> Column:
    """(cur - prev) / prev * 100 rounded half away from zero to 2 digits; NULL for a 0 or NULL base."""
    cur_d = cur.cast(MONEY_SUM)
    prev_d = prev.cast(MONEY_SUM)
    q = F.try_divide((cur_d - prev_d) * F.lit(100), F.nullif(prev_d, F.lit(0).cast(MONEY_SUM)))
    return F.round(q, 2).cast(MONEY_SUM)


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; NULL when either is NULL."""
    return F.concat(first, F.lit(" "), last)
