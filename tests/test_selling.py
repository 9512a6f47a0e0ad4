"""Affinity, recommendations, forecasts and customer scores: quality on the test tables and small exact cases."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shopfloor.operators.baskets import order_baskets, product_pairs
from shopfloor.plans import affinity
from shopfloor.plans.affinity import product_affinity, product_recommendations
from shopfloor.plans.customers import customer_rfm_scores
from shopfloor.plans.forecast import store_revenue_forecast
from shopfloor.schemas import ORDER_HEADERS, ORDER_ITEMS
from shopfloor.sources.tables import RetailTables

DAY = dt.date(2024, 3, 1)
LOADED = dt.datetime(2024, 3, 2)


def _tables(spark, orders: list[tuple], lines: list[tuple]):
    """orders: (order, customer, store, date); lines: (order, product, quantity, price)."""
    headers = spark.createDataFrame([(*o, "card", LOADED) for o in orders], ORDER_HEADERS)
    items = spark.createDataFrame([(i, o, p, q, u, 0.0, LOADED) for i, (o, p, q, u) in enumerate(lines)], ORDER_ITEMS)
    return headers, items


def _sales(spark, root: str) -> list[tuple]:
    t = RetailTables(spark, root)
    pairs = t.order_headers.join(t.order_items.drop("loaded_at"), "order_id")
    return pairs.select("customer_id", "product_id", "order_date", "store_id", "quantity", "unit_price").collect()


@pytest.mark.parametrize("part_products", [200, 7])
def test_pairs_of_a_very_large_order(spark, part_products):
    orders = [(1, 1, 1, DAY), (1, 1, 1, DAY), (2, None, None, None), (3, 1, 1, DAY), (5, 1, 1, DAY)]
    lines = [(1, p, 1, 1.0) for p in range(60)] + [(2, p, None, None) for p in (3, 3, 5, None)] + [(3, 9, 1, 1.0), (4, 1, 1, 1.0)]
    headers, items = _tables(spark, orders, lines)
    got = {(r[0], r[1]): r[2] for r in product_pairs(order_baskets(headers, items), part_products).collect()}
    assert got == {p: 1 + (p == (3, 5)) for p in combinations(range(60), 2)}


def test_recommendations_beat_half_of_what_bestsellers_reach(spark, sf01):
    t = RetailTables(spark, sf01)
    got = defaultdict(dict)
    for customer, rank, product in product_recommendations(t.order_headers, t.order_items).collect():
        got[customer][rank] = product
    sales = [s[:3] for s in _sales(spark, sf01) if None not in s[:3]]
    first_day = max(day for _, _, day in sales) - dt.timedelta(days=29)
    bought, later, buyers = defaultdict(set), defaultdict(set), defaultdict(set)
    for customer, product, day in sales:
        (bought if day < first_day else later)[customer].add(product)
        if day < first_day:
            buyers[product].add(customer)
    assert got.keys() == bought.keys()
    for customer, ranks in got.items():
        n = min(10, len(buyers) - len(bought[customer]))
        assert sorted(ranks) == list(range(1, n + 1)) and len(set(ranks.values())) == n
        assert buyers.keys() >= set(ranks.values()) and not bought[customer] & set(ranks.values())
    best = sorted(buyers, key=lambda p: (-len(buyers[p]), p))
    hits = Counter()
    for customer in got:
        new = (later[customer] & buyers.keys()) - bought[customer]
        if new:
            hits["customers"] += 1
            hits["recommended"] += bool(new & set(got[customer].values()))
            hits["bestsellers"] += bool(new & set([p for p in best if p not in bought[customer]][:10]))
    assert hits["recommended"] >= 0.5 * hits["bestsellers"] > 0, hits


def test_later_sales_change_no_recommendation_and_full_baskets_get_fewer(spark):
    orders = [(i, i % 5, 1, DAY + dt.timedelta(days=i % 9)) for i in range(60)]
    lines = [(i, i * p % 13, 1, 1.0) for i in range(60) for p in (1, 2, 5)] + [(0, p, 1, 1.0) for p in range(13)]
    first_day = DAY + dt.timedelta(days=9)
    want = product_recommendations(*_tables(spark, orders, lines), first_day).collect()
    assert not [r for r in want if r["customer_id"] == 0], "this customer has bought everything"
    orders += [(100, 1, 1, first_day), (101, 77, 1, first_day)]
    got = product_recommendations(*_tables(spark, orders, lines + [(100, 3, 1, 1.0), (101, 99, 1, 1.0)]), first_day).collect()
    assert sorted(got) == sorted(want)


def _error(rows: list[tuple]) -> float:
    return (sum((a - b) ** 2 for a, b in rows) / len(rows)) ** 0.5


def test_forecast_is_as_good_as_the_recent_mean(spark, sf01):
    t = RetailTables(spark, sf01)
    got = store_revenue_forecast(t.order_headers, t.order_items).collect()
    daily, stores = defaultdict(float), set()
    first_day = min(r["sale_date"] for r in got)
    for _, _, day, store, quantity, price in _sales(spark, sf01):
        if day and store:
            daily[store, day] += (quantity or 0) * (price or 0)
            if day < first_day:
                stores.add(store)
    assert len(got) == 30 * len(stores) and {r["store_id"] for r in got} == stores
    assert max(day for _, day in daily) == first_day + dt.timedelta(days=29)
    assert all(abs(r["actual_revenue"] - daily.get((r["store_id"], r["sale_date"]), 0)) < 0.01 for r in got)
    mean = {s: sum(daily.get((s, first_day - dt.timedelta(days=i)), 0) for i in range(1, 31)) / 30 for s in stores}
    forecast = _error([(r["actual_revenue"], r["forecast_revenue"]) for r in got])
    assert forecast <= 1.1 * _error([(r["actual_revenue"], mean[r["store_id"]]) for r in got])


def test_forecast_follows_the_week_and_ignores_later_sales(spark):
    """Made-up stores: one sells on Saturdays only, one stopped long ago, one has no prices."""
    days = [DAY - dt.timedelta(days=i) for i in range(1, 85)]
    orders = [(i, 1, 1, d) for i, d in enumerate(days) if d.weekday() == 5]
    orders += [(500, 1, 2, DAY - dt.timedelta(days=300)), (501, 1, 3, DAY - dt.timedelta(days=1))]
    lines = [(o[0], 1, 2, 35.0) for o in orders[:-1]] + [(501, 1, None, None)]
    want = store_revenue_forecast(*_tables(spark, orders, lines), DAY).collect()
    assert len(want) == 90
    assert {(r["store_id"], r["sale_date"].weekday() == 5): r["forecast_revenue"] for r in want} == {
        (1, True): 70.0, (1, False): 0.0, (2, True): 0.0, (2, False): 0.0, (3, True): 0.0, (3, False): 0.0
    }
    later = [(900, 1, 1, DAY), (901, 1, 9, DAY)]
    got = store_revenue_forecast(*_tables(spark, orders + later, lines + [(900, 1, 9, 9.0), (901, 1, 9, 9.0)]), DAY).collect()
    assert {(r[0], r[1], r[3]) for r in got} == {(r[0], r[1], r[3]) for r in want}


def test_empty_tables(spark):
    empty = _tables(spark, [], [])
    for plan in (product_affinity, product_recommendations, store_revenue_forecast, customer_rfm_scores):
        assert plan(*empty).collect() == []


def test_candidates_are_scored_where_a_customers_purchases_lie(spark, monkeypatch):
    """Made-up sales of eight products to 600 customers."""
    orders = [(c, c, 1, DAY) for c in range(600)]
    tables = _tables(spark, orders, [(c, (c + k * k) % 8, 1, 1.0) for c in range(600) for k in range(4)])
    plans = []
    original = affinity.stored

    def keep_plan(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original(df, path)

    monkeypatch.setattr(affinity, "stored", keep_plan)
    affinity.product_recommendations(*tables, first_day=DAY + dt.timedelta(days=1), n=3)
    assert "Window" in plans[-1]
    assert not re.search(r"hashpartitioning\(customer_id#\d+L?, product_id", plans[-1])
