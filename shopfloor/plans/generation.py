"""Generating a seeded retail dataset and writing it as CSV.

`generate_dataset` produces stores, products, customers, orders and order
lines from one seed, with every reference resolving, writes each table as
CSV with a header row under a root (replacing earlier files of the same
table) and reads each back with its declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import generate
from shopfloor.schemas import CUSTOMERS, ORDER_ITEMS_CSV, ORDERS_CSV, PRODUCTS, STORES
from shopfloor.sources.csv_io import read_table_csv, write_csv, write_table
from shopfloor.sources.tables import RetailTables

GENERATED_SCHEMAS = {
    "stores": STORES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "orders": ORDERS_CSV,
    "order_items": ORDER_ITEMS_CSV,
}


def _maybe_write(df: DataFrame, location: str | None) -> DataFrame:
    if location:
        write_csv(df, location)
    return df


def generate_dataset(
    spark: SparkSession,
    root: str,
    stores: int = 10,
    products: int = 150,
    customers: int = 500,
    orders: int = 4000,
    max_items: int = 6,
    seed: int = generate.DEFAULT_SEED,
) -> DataFrame:
    """Write the five generated tables as CSV under `root`; return each table's row count read back."""
    base = root.rstrip("/")
    store_df = generate.generate_stores(spark, stores, seed)
    product_df = generate.generate_products(spark, products, seed)
    customer_df = generate.generate_customers(spark, customers, seed)
    order_df = generate.generate_orders(spark, customer_df, store_df, orders, seed)
    item_df = generate.generate_order_items(order_df, product_df, max_items, seed)
    tables = {
        "stores": store_df,
        "products": product_df,
        "customers": customer_df,
        "orders": order_df,
        "order_items": item_df,
    }
    for name, df in tables.items():
        write_table(df, base, name)
    counts = [
        read_table_csv(spark, base, name, GENERATED_SCHEMAS[name]).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def generate_stores_at(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Ten stores from seed 123 (the catalog under `root` only lends its column names and types)."""
    return _maybe_write(generate.generate_stores(spark), location)


def generate_products_at(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return _maybe_write(generate.generate_products(spark), location)


def generate_customers_at(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return _maybe_write(generate.generate_customers(spark), location)


def generate_orders_at(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """4,000 orders drawing customers and stores from the tables under `root`."""
    t = RetailTables(spark, root)
    return _maybe_write(generate.generate_orders(spark, t.customers, t.stores), location)


def generate_order_items_at(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Priced lines for every order under `root`, drawing products from its catalog."""
    t = RetailTables(spark, root)
    return _maybe_write(generate.generate_order_items(t.order_headers, t.products), location)


def generate_dataset_at(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    from shopfloor.sources.lake import new_work_folder

    return generate_dataset(spark, target or new_work_folder(spark, "generated"))
