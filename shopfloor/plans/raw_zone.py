"""Exporting the current retail tables to a raw zone of CSV tables, as the batch job reads it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import curation
from shopfloor.operators.tasks import tasks_for
from shopfloor.schemas import CUSTOMERS, ORDER_ITEMS_CSV, ORDERS_CSV, PRODUCTS, STORES
from shopfloor.sources.csv_io import read_table_csv, write_table
from shopfloor.sources.lake import new_work_folder
from shopfloor.sources.tables import RetailTables

CSV_SCHEMAS = {
    "stores": STORES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "orders": ORDERS_CSV,
    "order_items": ORDER_ITEMS_CSV,
}


def table_summary(df: DataFrame, name: str) -> DataFrame:
    """One row: the table's name, its rows and the null values over all its columns."""
    nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0).cast("long"))
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), nulls.alias("null_count"))


def export_raw_zone(
    stores: DataFrame, products: DataFrame, customers: DataFrame, headers: DataFrame, items: DataFrame, location: str
) -> DataFrame:
    """Write the five tables as CSV with a header row, one row per key, and summarise them as read back.

    Each lies at `<location>/<name>.csv` and replaces what stood there, whether a
    file or a folder. Orders are written in their latest version; load times
    stay behind.
    """
    spark = headers.sparkSession
    tables = {
        "stores": stores.dropDuplicates(["store_id"]),
        "products": products.dropDuplicates(["product_id"]),
        "customers": curation.dedupe_customers(customers),
        "orders": curation.latest_order_headers(headers, with_history=False),
        "order_items": items.repartition(tasks_for(items), "order_item_id").dropDuplicates(["order_item_id"]),
    }
    for name, df in tables.items():
        write_table(df.select(*CSV_SCHEMAS[name].names), location, name)
    return reduce(
        DataFrame.unionByName,
        [table_summary(read_table_csv(spark, location, name, schema), name) for name, schema in CSV_SCHEMAS.items()],
    )


def export_raw_zone_at(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    t = RetailTables(spark, root)
    target = location or new_work_folder(spark, "raw_zone")
    return export_raw_zone(t.stores, t.products, t.customers, t.order_headers, t.order_items, target)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CURRENT = {
    "stores": "SELECT DISTINCT * FROM stores",
    "products": "SELECT DISTINCT * FROM products",
    "customers": "SELECT DISTINCT * FROM customers",
    "orders": """SELECT order_id, customer_id, store_id, order_date, payment_method FROM order_headers
                 QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1""",
    "order_items": """SELECT order_item_id, order_id, product_id, quantity, unit_price, discount FROM order_items
                      QUALIFY ROW_NUMBER() OVER (PARTITION BY order_item_id) = 1""",
}

EXPORT_RAW_ZONE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, "
    f"{' + '.join(f'COUNT(*) - COUNT({c})' for c in CSV_SCHEMAS[name].names)} AS null_count FROM ({sql})"
    for name, sql in _CURRENT.items()
)
