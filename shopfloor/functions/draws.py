"""Seeded, repeatable random draws keyed by row.

`rand(seed)` depends on how rows fall into partitions, so the same seed gives
different rows on a different cluster. These draws instead hash the seed, a
tag naming the draw, and the row's key with xxHash64, so a row's values
depend only on (seed, tag, key) and the generated tables are identical
however the work is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_hash(seed: int, tag: str, *keys: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *keys)


def draw_int(low: int, high: int, seed: int, tag: str, *keys: Column) -> Column:
    """Uniform whole number in [low, high], both ends included."""
    return (F.lit(int(low)) + F.pmod(draw_hash(seed, tag, *keys), F.lit(int(high) - int(low) + 1))).cast("long")


def draw_choice(values: Sequence[str], seed: int, tag: str, *keys: Column) -> Column:
    """One of `values`, each equally likely."""
    index = (F.pmod(draw_hash(seed, tag, *keys), F.lit(len(values))) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def draw_cents(low_cents: int, high_cents: int, seed: int, tag: str, *keys: Column) -> Column:
    """Uniform amount with two decimals between low and high (given in cents), as a decimal."""
    return (draw_int(low_cents, high_cents, seed, tag, *keys).cast("decimal(20,0)") / F.lit(100)).cast(
        "decimal(18,2)"
    )


def draw_real(low: float, high: float, seed: int, tag: str, *keys: Column) -> Column:
    """Uniform real number in [low, high) (53 bits of the row's hash)."""
    unit = F.shiftrightunsigned(draw_hash(seed, tag, *keys), 11).cast("double") / F.lit(float(2**53))
    return F.lit(float(low)) + unit * F.lit(float(high) - float(low))


def draw_date(start: str, days: int, seed: int, tag: str, *keys: Column) -> Column:
    """`start` (yyyy-MM-dd) plus a uniform whole number of days from 0 to `days`, both ends included."""
    return F.date_add(F.lit(start).cast("date"), draw_int(0, days, seed, tag, *keys).cast("int"))
