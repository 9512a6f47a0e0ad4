"""Invariants of the generated dataset, and independence from partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import generate
from shopfloor.plans.generation import generate_dataset


@pytest.fixture(scope="module")
def tables(spark):
    stores = generate.generate_stores(spark, 10)
    products = generate.generate_products(spark, 150)
    customers = generate.generate_customers(spark, 500)
    orders = generate.generate_orders(spark, customers, stores, 4000)
    items = generate.generate_order_items(orders, products, 6)
    return stores, products, customers, orders, items


def ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_dimension_ids_are_gapless_and_templated(tables):
    stores, products, customers, _, _ = tables
    assert ids(stores, "store_id") == list(range(1, 11))
    assert ids(products, "product_id") == list(range(1, 151))
    assert ids(customers, "customer_id") == list(range(1, 501))
    assert stores.where(F.col("store_name") != F.concat(F.lit("Tienda "), F.col("store_id"))).count() == 0
    assert products.where(F.col("product_name") != F.concat(F.lit("Producto "), F.col("product_id"))).count() == 0
    assert customers.where(
        F.col("email") != F.concat(F.lit("cliente"), F.col("customer_id"), F.lit("@email.com"))
    ).count() == 0


def test_values_stay_in_their_domains(tables):
    stores, products, customers, orders, items = tables
    assert {r.city for r in stores.collect()} <= set(generate.CITIES)
    assert {r.category for r in products.collect()} <= set(generate.CATEGORIES)
    assert {r.payment_method for r in orders.collect()} <= set(generate.PAYMENT_METHODS)
    p = products.agg(F.min("list_price"), F.max("list_price")).first()
    assert 10.0 <= p[0] and p[1] <= 500.0
    assert products.where(F.round("list_price", 2) != F.col("list_price")).count() == 0
    s = customers.agg(F.min("signup_date"), F.max("signup_date")).first()
    assert dt.date(2023, 1, 1) <= s[0] and s[1] <= dt.date(2024, 1, 1)
    o = orders.agg(F.min("order_date"), F.max("order_date")).first()
    assert dt.date(2024, 1, 1) <= o[0] and o[1] <= dt.date(2024, 12, 31)
    q = items.agg(F.min("quantity"), F.max("quantity"), F.min("discount"), F.max("discount")).first()
    assert (q[0], q[1]) == (1, 5) and 0.0 <= q[2] and q[3] <= 0.35


def test_references_resolve_and_lines_fan_out(tables):
    stores, products, customers, orders, items = tables
    assert orders.join(customers, "customer_id", "left_anti").count() == 0
    assert orders.join(stores, "store_id", "left_anti").count() == 0
    assert items.join(products, "product_id", "left_anti").count() == 0
    per_order = items.groupBy("order_id").count().agg(F.min("count"), F.max("count"), F.count(F.lit(1))).first()
    assert per_order[0] >= 1 and per_order[1] <= 6 and per_order[2] == 4000


def test_prices_and_line_ids(tables):
    _, products, _, _, items = tables
    priced = items.join(products.select("product_id", "list_price"), "product_id")
    expected = F.round(
        F.col("list_price").cast("decimal(18,6)") * (F.lit(1) - F.col("discount").cast("decimal(4,2)")), 2
    ).cast("double")
    assert priced.where(F.col("unit_price") != expected).count() == 0
    assert ids(items, "order_item_id") == list(range(1, items.count() + 1))
    ordered = [r.order_id for r in items.orderBy("order_item_id").select("order_id").collect()]
    assert ordered == sorted(ordered)


def test_same_rows_whatever_the_partitioning(spark, tables):
    _, products, _, orders, items = tables
    again = generate.generate_order_items(orders.repartition(7), products.repartition(3), 6)
    assert again.exceptAll(items).count() == 0 and items.exceptAll(again).count() == 0


def test_generate_dataset_round_trip_and_rerun(spark, scratch_dir):
    first = {r.table_name: r.row_count for r in generate_dataset(spark, scratch_dir).collect()}
    assert [first[t] for t in ("stores", "products", "customers", "orders")] == [10, 150, 500, 4000]
    assert 4000 <= first["order_items"] <= 6 * 4000
    again = {r.table_name: r.row_count for r in generate_dataset(spark, scratch_dir).collect()}
    assert again == first


def test_numbering_splits_a_hot_leading_key(spark):
    from shopfloor.operators.numbering import number_gapless

    # One leading key holds most rows; small buckets force it across several of them.
    rows = spark.range(0, 5000).select(
        F.when(F.col("id") < 4000, F.lit(7)).otherwise(F.col("id")).alias("k"), F.col("id").alias("j")
    )
    numbered, total = number_gapless(rows, ["k", "j"], "seq", rows_per_bucket=500)
    got = [r.seq for r in numbered.orderBy("k", "j").collect()]
    assert total == 5000 and got == list(range(1, 5001))
