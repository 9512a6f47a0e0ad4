"""Tasks hold a bounded number of rows, however large the tables are."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame

from shopfloor.operators import quality, tasks
from shopfloor.operators.baskets import order_baskets
from shopfloor.plans import analytics, nightly, raw_zone
from shopfloor.schemas import ORDER_HEADERS, ORDER_ITEMS
from shopfloor.sources.csv_io import write_table

LOADED = dt.datetime(2024, 3, 2)


@pytest.fixture()
def sales(spark, monkeypatch) -> tuple[DataFrame, DataFrame]:
    """40 orders and 400 lines, of which a task may hold about 10: 45 tasks for both, 41 for the lines."""
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    headers = spark.createDataFrame([(o, o % 7, 1, dt.date(2024, 3, 1), "card", LOADED) for o in range(40)], ORDER_HEADERS)
    items = spark.createDataFrame([(i, i % 40, i % 9, 1, 2.5, 0.0, LOADED) for i in range(400)], ORDER_ITEMS)
    return headers, items


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().toString()


def test_baskets_are_dealt_by_rows(sales):
    baskets = order_baskets(*sales)
    assert baskets.rdd.getNumPartitions() == 45
    assert baskets.count() == len({(i % 40, i % 9) for i in range(400)})


def test_customer_totals_are_dealt_by_rows(sales):
    totals = analytics.customer_totals(*sales)
    assert _plan(totals).count("45), REPARTITION_BY_NUM") >= 2
    assert sum(r["order_count"] for r in totals.collect()) == 40


def test_basket_sizes_are_dealt_by_rows(sales):
    sizes = analytics.basket_sizes(*sales)
    assert "41), REPARTITION_BY_NUM" in _plan(sizes)
    assert [tuple(r) for r in sizes.collect()] == [(10, 40)]


def test_curated_lines_are_dealt_by_rows(spark, sales):
    _, items = sales
    uploaded = items.limit(0).selectExpr("'a.csv' AS file_name", "1L AS line_number", "* EXCEPT (loaded_at)")
    merged = nightly.merge_uploaded_lines(items, uploaded)
    assert merged.rdd.getNumPartitions() == 41
    assert merged.count() == 400


def test_exported_lines_are_dealt_by_rows(spark, sales, tmp_path, monkeypatch):
    headers, items = sales
    parts = {}

    def counted(df: DataFrame, location: str, name: str) -> None:
        parts[name] = df.rdd.getNumPartitions()
        write_table(df, location, name)

    monkeypatch.setattr(raw_zone, "write_table", counted)
    stores, products, customers = (spark.createDataFrame([], raw_zone.CSV_SCHEMAS[t]) for t in ("stores", "products", "customers"))
    rows = raw_zone.export_raw_zone(stores, products, customers, headers, items, str(tmp_path)).collect()
    assert parts["order_items"] == 41
    assert {r["table_name"]: r["row_count"] for r in rows}["order_items"] == 400


def test_only_failing_lines_are_grouped(sales):
    plan = sales[1].transform(quality.invalid_order_items)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")


def test_profile_holds_one_column_at_a_time(sales):
    profile = quality.column_profile("order_items", sales[1])
    assert "Expand" not in _plan(profile)
    got = {r["column_name"]: (r["row_count"], r["null_count"], r["distinct_count"]) for r in profile.collect()}
    assert got["order_item_id"] == (400, 0, 400)
    assert got["product_id"] == (400, 0, 9)
