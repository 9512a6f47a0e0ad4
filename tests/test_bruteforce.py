"""Queries without reference SQL, checked against brute-force computations in Python."""

from __future__ import annotations

import csv
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import approx, reports
from shopfloor.sources.tables import RetailTables
from shopfloor.sources.uploads import typed_uploads, validate_records

INT = re.compile(r"[+-]?[0-9]+")
REAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return RetailTables(spark, sf01)


def exact_group_counts(rows, key, value):
    groups = defaultdict(set)
    for r in rows:
        if r[value] is not None:
            groups[key(r)].add(r[value])
    return {k: len(v) for k, v in groups.items()}


def test_approx_distinct_counts_within_bounds(spark, tables):
    got = {
        (r.sale_month, r.category): r
        for r in approx.approx_unique_customers_monthly(tables.order_headers, tables.order_items, tables.products).collect()
    }
    lines = (
        tables.order_headers.join(tables.order_items, "order_id")
        .join(tables.products.select("product_id", "category"), "product_id")
        .select(F.date_format("order_date", "yyyy-MM").alias("m"), "category", "customer_id", "order_id")
        .collect()
    )
    customers = exact_group_counts(lines, lambda r: (r.m, r.category), "customer_id")
    orders = exact_group_counts(lines, lambda r: (r.m, r.category), "order_id")
    assert set(got) == set(orders)
    for key, row in got.items():
        for estimate, exact in ((row.approx_customers, customers.get(key, 0)), (row.approx_orders, orders[key])):
            if exact <= 10:
                assert estimate == exact
            else:
                assert abs(estimate - exact) <= 0.1 * exact


def test_approx_quantiles_within_rank_bounds(spark, tables):
    daily = reports.daily_store_sales_report(tables.order_headers, tables.order_items).collect()
    by_store = defaultdict(list)
    for r in daily:
        if r.revenue is not None:
            by_store[r.store_id].append(r.revenue)
    got = approx.approx_store_revenue_quantiles(tables.order_headers, tables.order_items).collect()
    assert {r.store_id for r in got} == set(by_store)
    for r in got:
        values = sorted(by_store[r.store_id])
        assert r.days == len(values)
        slack = max(1, 0.01 * len(values))
        for q, estimate in ((0.5, r.p50_revenue), (0.9, r.p90_revenue)):
            target = math.ceil(q * len(values))
            positions = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_heavy_products_are_all_found(spark, tables):
    items = tables.order_items.select("product_id", "quantity").collect()
    units = defaultdict(int)
    for r in items:
        if r.product_id is not None and r.quantity is not None:
            units[r.product_id] += r.quantity
    total = sum(units.values())
    got = {r.product_id: r for r in approx.approx_heavy_products(tables.order_items).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(got)
    for p, r in got.items():
        assert units[p] >= 0.005 * total
        assert abs(r.est_units - units[p]) <= 0.005 * total
        assert r.est_share == pytest.approx(r.est_units / total)


def test_report_preview_is_the_head_of_each_sorted_report(spark, tables):
    preview = {(r.report, r.position): r.row_text for r in reports.report_preview(
        tables.order_headers, tables.order_items, tables.products
    ).collect()}
    top = reports.top_products_daily(tables.order_headers, tables.order_items).collect()

    def nulls_first(*values):
        return tuple((v is not None, v) for v in values)

    def text(v):
        if v is None:
            return ""
        if isinstance(v, float):
            return f"{v:.2f}"
        if hasattr(v, "isoformat"):
            return v.isoformat()
        return str(v)

    head = sorted(top, key=lambda r: nulls_first(r.sale_date, r.revenue_rank, r.product_id))[:5]
    for i, r in enumerate(head, start=1):
        assert preview[("top_products_daily", i)] == ",".join(text(v) for v in r)
    monthly = reports.category_monthly(tables.order_headers, tables.order_items, tables.products).collect()
    present = [r for r in monthly if r.sale_month is not None]
    first_month = max(r.sale_month for r in present)
    firsts = sorted((r for r in present if r.sale_month == first_month), key=lambda r: (r.category is not None, r.category))
    assert preview[("category_monthly", 1)].startswith(f"{first_month},{firsts[0].category or ''},")
    assert {k[0] for k in preview} == {"top_products_daily", "category_monthly", "store_outliers"}


def parse_uploads_in_python(rows):
    """Brute force: Python's csv module on each record line, then strict literals by position."""
    kinds = ["int", "int", "int", "int", "real", "real"]
    out = {}
    for r in rows:
        line = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_number == 1 or line == "":
            continue
        fields = next(csv.reader([line]))
        typed = []
        for i, kind in enumerate(kinds):
            f = fields[i] if i < len(fields) else None
            if f is None or f == "":
                typed.append(None)
            elif kind == "int":
                typed.append(int(f) if INT.fullmatch(f) else None)
            else:
                typed.append(float(f) if REAL.fullmatch(f) else None)
        out[(r.file_name, r.line_number)] = (tuple(typed), len(fields), fields)
    return out


def test_uploads_match_a_python_parse(spark, tables):
    expected = parse_uploads_in_python(tables.item_uploads.collect())
    got = {(r.file_name, r.line_number): tuple(r)[2:] for r in typed_uploads(tables.item_uploads).collect()}
    assert got == {k: v[0] for k, v in expected.items()}
    passing, rejected = validate_records(tables.item_uploads)
    reasons = {(r.file_name, r.line_number): r.reason for r in rejected.collect()}
    passed = {(r.file_name, r.line_number) for r in passing.collect()}
    assert not passed & set(reasons) and passed | set(reasons) == set(expected)
    for key, (typed, width, fields) in expected.items():
        if width != 6:
            assert reasons[key] == "field_count"
        elif any(f != "" and v is None for f, v in zip(fields, typed)):
            assert reasons[key] == "bad_value"
        elif any(f == "" for f in fields):
            assert reasons[key] == "missing_value"
        else:
            assert key in passed
