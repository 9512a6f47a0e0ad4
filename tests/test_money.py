"""Exact half-up rounding of ratios and deviations, against Python's decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, getcontext

from shopfloor.functions.money import ratio_half_up
from shopfloor.operators.windows import trailing_stats

getcontext().prec = 60


def half_up(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_ratio_half_up_matches_decimal(spark):
    rng = random.Random(11)
    rows = [(Decimal(rng.randint(-10**9, 10**9)) / 100, rng.randint(1, 10**6)) for _ in range(2000)]
    # Values that sit exactly on or just below a half cent.
    rows += [(Decimal("0.05"), 2), (Decimal("0.15"), 2), (Decimal("-0.05"), 2), (Decimal("1.00"), 3)]
    df = spark.createDataFrame(rows, "num decimal(20,2), den long")
    got = [r[0] for r in df.select(ratio_half_up("num", "den")).collect()]
    assert got == [half_up(Decimal(n) / d) for n, d in rows]


def test_trailing_deviation_rounds_the_exact_square_root(spark):
    rng = random.Random(5)
    # Made-up daily revenues for a few series, with repeated values to hit ties.
    series = []
    for s in range(6):
        values = [Decimal(rng.choice([rng.randint(0, 200000), 4500, 5401, 6200])) / 100 for _ in range(60)]
        series += [(s, day, v) for day, v in enumerate(values)]
    df = spark.createDataFrame(series, "s int, day int, revenue decimal(20,2)")
    got = {
        (r.s, r.day): (r.trailing_mean, r.trailing_stddev)
        for r in trailing_stats(df, ["s"], "day", "revenue", rows=30).collect()
    }
    by_series = {}
    for s, day, v in series:
        by_series.setdefault(s, []).append(v)
    for s, values in by_series.items():
        for day in range(len(values)):
            frame = values[max(0, day - 30) : day]
            n = len(frame)
            mean = half_up(sum(frame) / n) if n else None
            if n >= 2:
                m = sum(frame) / n
                var = sum((x - m) ** 2 for x in frame) / (n - 1)
                dev = half_up(var.sqrt())
            else:
                dev = Decimal("0.00")
            assert got[(s, day)] == (mean, dev), (s, day)
