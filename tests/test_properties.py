"""Properties of the reports: independent of input order and partitioning; baselines look back only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopfloor.plans import reports
from shopfloor.sources.tables import RetailTables


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reports_ignore_order_and_partitioning(spark, sf001):
    t = RetailTables(spark, sf001)
    shuffled_h = t.order_headers.repartition(5).orderBy(F.rand(7))
    shuffled_i = t.order_items.repartition(11).orderBy(F.rand(3))
    assert same_rows(
        reports.top_products_daily(t.order_headers, t.order_items),
        reports.top_products_daily(shuffled_h, shuffled_i),
    )
    assert same_rows(
        reports.category_monthly(t.order_headers, t.order_items, t.products),
        reports.category_monthly(shuffled_h, shuffled_i, t.products.repartition(3)),
    )
    assert same_rows(
        reports.store_outliers(t.order_headers, t.order_items),
        reports.store_outliers(shuffled_h, shuffled_i),
    )


def test_changing_a_later_day_never_changes_an_earlier_baseline(spark, sf001):
    t = RetailTables(spark, sf001)
    cutoff = dt.date(2024, 10, 1)
    later_orders = t.order_headers.where(F.col("order_date") >= F.lit(cutoff)).select("order_id")
    doubled = t.order_items.join(later_orders.withColumn("_later", F.lit(True)), "order_id", "left").select(
        *[
            (
                F.when(F.col("_later"), F.col("quantity") * 2).otherwise(F.col("quantity")).alias(c)
                if c == "quantity"
                else F.col(c)
            )
            for c in t.order_items.columns
        ]
    )
    before = reports.store_outliers(t.order_headers, t.order_items)
    after = reports.store_outliers(t.order_headers, doubled)
    early = F.col("sale_date").isNull() | (F.col("sale_date") < F.lit(cutoff))
    assert same_rows(before.where(early), after.where(early))
    assert not same_rows(before.where(~early), after.where(~early))
