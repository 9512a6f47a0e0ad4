"""Hand-built inputs with known answers: the golden case and the edge cases.

The golden case holds a rank tie, a repeated product in one order, a
discounted line, an order spanning two categories, an order without lines
(6), a line without an order (77), an unknown product (99), a store's cold
start and a gap in its calendar.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import reports
from shopfloor.schemas import ORDER_HEADERS, ORDER_ITEMS, PRODUCTS

LOADED = dt.datetime(2024, 12, 31, 12, 0, tzinfo=dt.timezone.utc)
D = dt.date.fromisoformat


def headers_df(spark, rows):
    return spark.createDataFrame([(*r, LOADED) for r in rows], ORDER_HEADERS)


def items_df(spark, rows):
    return spark.createDataFrame([(*r, LOADED) for r in rows], ORDER_ITEMS)


@pytest.fixture(scope="module")
def golden(spark):
    products = spark.createDataFrame(
        [(1, "lamp", "home", 10.00), (2, "rug", "home", 20.00), (3, "kite", "toys", 5.00)], PRODUCTS
    )
    headers = headers_df(
        spark,
        [
            (1, 1, 1, D("2024-01-01"), "card"),
            (2, 2, 1, D("2024-01-01"), "cash"),
            (3, 1, 1, D("2024-01-02"), "card"),
            (4, 1, 1, D("2024-03-15"), "card"),
            (5, 3, 2, D("2024-03-15"), "cash"),
            (6, 3, 2, D("2024-03-16"), "cash"),
        ],
    )
    items = items_df(
        spark,
        [
            (1, 1, 1, 2, 10.00, 0.00),
            (2, 1, 3, 1, 5.00, 0.00),
            (3, 2, 2, 1, 20.00, 0.00),
            (4, 3, 1, 5, 9.00, 0.10),
            (5, 3, 1, 1, 9.00, 0.10),
            (6, 4, 2, 3, 20.00, 0.00),
            (7, 4, 99, 1, 2.00, 0.00),
            (8, 5, 3, 4, 5.00, 0.00),
            (9, 77, 1, 1, 10.00, 0.00),
        ],
    )
    return headers, items, products


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_top_products_daily_golden(golden):
    headers, items, _ = golden
    got = rows(reports.top_products_daily(headers, items), ["sale_date", "revenue_rank", "product_id"])
    assert got == [
        (D("2024-01-01"), 1, 2, 20.00, 1),
        (D("2024-01-01"), 2, 1, 20.00, 1),
        (D("2024-01-01"), 3, 1, 5.00, 3),
        (D("2024-01-02"), 1, 6, 54.00, 1),
        (D("2024-03-15"), 2, 3, 60.00, 1),
        (D("2024-03-15"), 3, 4, 20.00, 2),
        (D("2024-03-15"), 99, 1, 2.00, 3),
    ]


def test_category_monthly_golden(golden):
    headers, items, products = golden
    df = reports.category_monthly(headers, items, products)
    got = [tuple(r) for r in reports.in_report_order(df, "category_monthly").collect()]
    assert got == [
        ("2024-03", "home", 1, 1, 60.00, 60.00),
        ("2024-03", "toys", 1, 1, 20.00, 20.00),
        ("2024-01", "home", 2, 3, 94.00, 31.33),
        ("2024-01", "toys", 1, 1, 5.00, 5.00),
    ]


def test_store_outliers_golden(golden):
    headers, items, _ = golden
    got = rows(reports.store_outliers(headers, items), ["store_id", "sale_date"])
    assert got == [
        (1, D("2024-01-01"), 45.00, None, 0.00, False),
        (1, D("2024-01-02"), 54.00, 45.00, 0.00, True),
        (1, D("2024-03-15"), 62.00, 49.50, 6.36, False),
        (2, D("2024-03-15"), 20.00, None, 0.00, False),
    ]


def test_tie_at_the_cut_keeps_both(golden):
    headers, items, _ = golden
    top1 = reports.top_products_daily(headers, items, n=1).where(F.col("sale_date") == D("2024-01-01"))
    assert sorted(r.product_id for r in top1.collect()) == [1, 2]


def daily_store_series(spark, revenues):
    """One store, one order per day, each with a single line of quantity 1 at `revenue`."""
    start = D("2024-01-01")
    headers = headers_df(
        spark, [(i + 1, 1, 1, start + dt.timedelta(days=i), "card") for i in range(len(revenues))]
    )
    items = items_df(spark, [(i + 1, i + 1, 1, 1, float(v), 0.0) for i, v in enumerate(revenues)])
    return reports.store_outliers(headers, items)


def last_row(df):
    return df.orderBy(F.col("sale_date").desc()).first()


@pytest.mark.parametrize("value,flag", [(40.00, False), (40.01, True)])
def test_strict_threshold(spark, value, flag):
    row = last_row(daily_store_series(spark, [10, 20, 30, value]))
    assert (row.trailing_mean, row.trailing_stddev, row.is_outlier) == (20.00, 10.00, flag)


def test_one_sided(spark):
    assert last_row(daily_store_series(spark, [10, 20, 30, -5])).is_outlier is False


def test_frame_is_thirty_rows(spark):
    out = daily_store_series(spark, [1000] + [10] * 31).orderBy("sale_date").collect()
    assert out[30].trailing_mean == 43.00
    assert (out[31].trailing_mean, out[31].trailing_stddev) == (10.00, 0.00)


def test_half_cent_mean_rounds_up(spark):
    row = daily_store_series(spark, [45.00, 54.01, 1.00]).orderBy("sale_date").collect()[2]
    assert row.trailing_mean == 49.51


def test_exactly_on_threshold_is_not_an_outlier(spark):
    # 0.65, 0.70 and 0.75 give mean 0.70 and deviation 0.05; 0.80 equals mean + 2 * deviation.
    row = last_row(daily_store_series(spark, [0.65, 0.70, 0.75, 0.80]))
    assert (row.trailing_mean, row.trailing_stddev, row.is_outlier) == (0.70, 0.05, False)


def test_round_after_summing(spark):
    headers = headers_df(spark, [(1, 1, 1, D("2024-01-01"), "card")])
    items = items_df(spark, [(i, 1, 1, 1, 0.004, 0.0) for i in range(1, 4)])
    row = reports.top_products_daily(headers, items).first()
    assert row.revenue == 0.01


def test_null_price_ranks_last(spark):
    headers = headers_df(spark, [(1, 1, 1, D("2024-01-01"), "card")])
    items = items_df(spark, [(1, 1, 1, 2, None, 0.0), (2, 1, 2, 1, 3.00, 0.0)])
    got = rows(reports.top_products_daily(headers, items), ["revenue_rank"])
    assert got == [(D("2024-01-01"), 2, 1, 3.00, 1), (D("2024-01-01"), 1, 2, None, 2)]


def test_null_customer_counts_order_not_customer(spark):
    products = spark.createDataFrame([(1, "lamp", "home", 10.0)], PRODUCTS)
    headers = headers_df(spark, [(1, None, 1, D("2024-01-01"), "card")])
    items = items_df(spark, [(1, 1, 1, 1, 10.0, 0.0)])
    row = reports.category_monthly(headers, items, products).first()
    assert (row.unique_customers, row.order_count) == (0, 1)


def test_empty_input_gives_empty_reports_with_schemas(spark):
    headers = spark.createDataFrame([], ORDER_HEADERS)
    items = spark.createDataFrame([], ORDER_ITEMS)
    products = spark.createDataFrame([], PRODUCTS)
    assert reports.top_products_daily(headers, items).count() == 0
    assert reports.category_monthly(headers, items, products).columns == [
        "sale_month", "category", "unique_customers", "order_count", "revenue", "avg_ticket"
    ]
    assert reports.store_outliers(headers, items).count() == 0
