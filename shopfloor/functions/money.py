"""Exact money arithmetic on Spark decimals.

Prices arrive as doubles. Summing doubles and rounding the total gives answers
that depend on the order of addition and land on the wrong side of half cents,
so every money value is converted to a decimal once, summed exactly, rounded
half up (away from zero) to cents, and only turned back into a double at the
edge of a report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A unit price taken to six decimals.
PRICE = DecimalType(18, 6)
# Rounded money: cents, wide enough for any total a report can hold.
CENTS = DecimalType(38, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price(c: Column | str) -> Column:
    """A double price as an exact decimal with six places; NaN and infinities become null."""
    return _col(c).try_cast(PRICE)


def line_amount(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Quantity times the (already discounted) unit price, exact and unrounded."""
    return _col(quantity).cast(DecimalType(10, 0)) * price(unit_price)


def to_cents(c: Column | str) -> Column:
    """Round a decimal half up to cents."""
    return F.round(_col(c), 2).cast(CENTS)


def to_money(c: Column | str) -> Column:
    """A rounded money value: half up to cents (alias of to_cents for report code)."""
    return to_cents(c)


def money_sum(amount: Column | str = "amount") -> Column:
    """Aggregate: exact sum of amounts rounded half up to cents; null when all are null."""
    return to_cents(F.sum(_col(amount)))


def ratio_half_up(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """numerator / denominator rounded half up (away from zero) to `places`, exactly.

    The numerator must carry at most `places` decimals (a rounded money value)
    and the denominator is a positive count. Decimal division in Spark rounds
    the quotient at six places before any later rounding, which misplaces
    results that sit just below a half cent once counts run into the
    thousands; integer division on scaled units does not.
    """
    whole = DecimalType(38, 0)
    units = (_col(numerator) * F.lit(10**places)).cast(whole)
    den = _col(denominator).cast(whole)
    twice = F.abs(units) * 2 + den
    step = den * 2
    # Floor of twice / step, computed as an exact multiple so no rounding happens.
    rounded = ((twice - F.pmod(twice, step)) / step).cast(whole)
    signed = F.when(units < 0, -rounded).otherwise(rounded)
    return F.when(den > 0, (signed / F.lit(10**places)).cast(DecimalType(38, places)))


def average_ticket(revenue: Column | str = "revenue", orders: Column | str = "order_count") -> Column:
    """Rounded revenue over the number of distinct orders, rounded half up to cents."""
    return ratio_half_up(revenue, orders)


def to_money_double(c: Column | str) -> Column:
    """A rounded decimal as the double published in reports."""
    return _col(c).cast("double")


def exceeds_baseline(value: Column | str, mean: Column | str, stddev: Column | str, k: int = 2) -> Column:
    """True when value > mean + k * stddev strictly; false when anything is unknown."""
    v, m, s = _col(value), _col(mean), _col(stddev)
    return F.coalesce(v > m + F.lit(k) * s, F.lit(False))
