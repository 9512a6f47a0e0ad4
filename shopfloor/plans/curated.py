"""Curated tables and data-quality reports over the raw zone.

The curated tables (current orders, lines without repeats, customers without
repeats) are written as Parquet tables so later jobs read them instead of
recomputing the deduplication, and are returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import curation, quality
from shopfloor.sources.lake import new_work_folder, write_report
from shopfloor.sources.tables import RetailTables


def _publish(spark: SparkSession, df: DataFrame, target: str | None, purpose: str) -> DataFrame:
    path = target or new_work_folder(spark, purpose)
    write_report(df, path)
    return spark.read.parquet(path)


def latest_order_headers_at(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    current = curation.latest_order_headers(RetailTables(spark, root).order_headers)
    return _publish(spark, current, target, "latest_order_headers")


def dedupe_order_items_at(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    lines = curation.dedupe_order_items(RetailTables(spark, root).order_items)
    return _publish(spark, lines, target, "dedupe_order_items")


def dedupe_customers_at(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    customers = curation.dedupe_customers(RetailTables(spark, root).customers)
    return _publish(spark, customers, target, "dedupe_customers")


def duplicate_order_items_at(spark: SparkSession, root: str) -> DataFrame:
    return curation.duplicate_order_items(RetailTables(spark, root).order_items)


def gapless_line_numbers_at(spark: SparkSession, root: str) -> DataFrame:
    return curation.gapless_line_numbers(RetailTables(spark, root).order_items)


def invalid_order_items_at(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_order_items(RetailTables(spark, root).order_items)


def unit_price_mismatches_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return quality.unit_price_mismatches(t.order_items, t.products)


def late_arrivals_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return quality.late_arrivals(t.order_headers, t.order_items)


def orphan_audit_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return quality.orphan_audit(t.order_headers, t.order_items, t.products, t.stores, t.customers)


PROFILED_TABLES = ("stores", "products", "customers", "order_headers", "order_items")


def table_null_profile_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return quality.table_null_profile({name: t.table(name) for name in PROFILED_TABLES})


# ---------------------------------------------------------------- reference SQL (DuckDB)

LATEST_ORDER_HEADERS_SQL = """
WITH history AS (
    SELECT order_id, COUNT(DISTINCT loaded_at) AS versions, MIN(loaded_at) AS first_loaded_at
    FROM order_headers GROUP BY order_id
),
latest AS (
    SELECT * FROM order_headers
    QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
)
SELECT l.*, h.versions, h.first_loaded_at FROM latest l JOIN history h ON l.order_id = h.order_id
"""

DEDUPE_ORDER_ITEMS_SQL = """
SELECT * FROM order_items
QUALIFY ROW_NUMBER() OVER (PARTITION BY order_item_id ORDER BY loaded_at DESC) = 1
"""

DEDUPE_CUSTOMERS_SQL = "SELECT DISTINCT * FROM customers"

DUPLICATE_ORDER_ITEMS_SQL = """
WITH copies AS (SELECT order_item_id, COUNT(*) AS copies FROM order_items GROUP BY order_item_id HAVING COUNT(*) > 1),
versions AS (
    SELECT order_item_id, COUNT(*) AS distinct_versions FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_item_id
)
SELECT c.order_item_id, c.copies, v.distinct_versions FROM copies c JOIN versions v ON c.order_item_id = v.order_item_id
"""

GAPLESS_LINE_NUMBERS_SQL = """
SELECT order_item_id, order_id, ROW_NUMBER() OVER (ORDER BY order_id, order_item_id) AS line_seq
FROM (SELECT DISTINCT order_item_id, order_id FROM order_items)
"""

INVALID_ORDER_ITEMS_SQL = """
WITH per_id AS (
    SELECT order_item_id, COUNT(*) AS copies, ANY_VALUE(product_id) AS product_id, ANY_VALUE(quantity) AS quantity,
           ANY_VALUE(unit_price) AS unit_price, ANY_VALUE(discount) AS discount
    FROM order_items GROUP BY order_item_id
),
checked AS (
    SELECT order_item_id, copies, list_filter([
        CASE WHEN product_id IS NULL THEN 'null_product' END,
        CASE WHEN quantity IS NULL THEN 'null_quantity' END,
        CASE WHEN quantity <= 0 THEN 'nonpositive_quantity' END,
        CASE WHEN unit_price IS NULL THEN 'null_price' END,
        CASE WHEN unit_price <= 0 THEN 'nonpositive_price' END,
        CASE WHEN discount IS NULL THEN 'null_discount' END,
        CASE WHEN discount < 0 OR discount > 0.35 THEN 'discount_range' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM per_id
)
SELECT * FROM checked WHERE len(issues) > 0
"""

UNIT_PRICE_MISMATCHES_SQL = """
WITH priced AS (
    SELECT DISTINCT i.order_item_id, i.product_id, i.unit_price,
           ROUND(CAST(p.list_price AS DECIMAL(18,6)) * (1 - CAST(i.discount AS DECIMAL(18,6))), 2) AS expected
    FROM order_items i JOIN products p ON i.product_id = p.product_id
    WHERE i.unit_price IS NOT NULL AND i.discount IS NOT NULL AND p.list_price IS NOT NULL
)
SELECT order_item_id, product_id, unit_price, CAST(expected AS DOUBLE) AS expected_price,
       CAST(CAST(unit_price AS DECIMAL(18,6)) - expected AS DOUBLE) AS difference
FROM priced WHERE ROUND(CAST(unit_price AS DECIMAL(18,6)), 2) <> expected
"""

LATE_ARRIVALS_SQL = """
WITH pairs AS (
    SELECT CAST(i.loaded_at AS DATE) AS load_date,
           datediff('day', h.order_date, CAST(i.loaded_at AS DATE)) AS lateness,
           CAST(i.quantity AS DECIMAL(10,0)) * CAST(i.unit_price AS DECIMAL(18,6)) AS amount
    FROM order_items i JOIN order_headers h ON i.order_id = h.order_id
    WHERE h.order_date IS NOT NULL
)
SELECT load_date,
       CASE WHEN lateness <= 1 THEN '0-1' WHEN lateness <= 7 THEN '2-7' WHEN lateness <= 30 THEN '8-30' ELSE '31+' END
           AS band,
       COUNT(*) AS line_count, CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS revenue
FROM pairs GROUP BY 1, 2
"""

ORPHAN_AUDIT_SQL = """
SELECT 'order_without_lines' AS check_name,
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_items)) AS row_count, COUNT(*) AS rows_total
FROM order_headers
UNION ALL
SELECT 'line_without_order', COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_headers)), COUNT(*)
FROM order_items
UNION ALL
SELECT 'unknown_product',
       COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)), COUNT(*)
FROM order_items
UNION ALL
SELECT 'null_product', COUNT(*) FILTER (WHERE product_id IS NULL), COUNT(*) FROM order_items
UNION ALL
SELECT 'unknown_store',
       COUNT(*) FILTER (WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores)), COUNT(*)
FROM order_headers
UNION ALL
SELECT 'unknown_customer',
       COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (
           SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)), COUNT(*)
FROM order_headers
"""
ORPHAN_AUDIT_SQL = f"SELECT *, row_count / rows_total AS share FROM ({ORPHAN_AUDIT_SQL})"


def _profile_sql() -> str:
    from shopfloor.schemas import RAW_TABLES

    parts = []
    for table in PROFILED_TABLES:
        for column in RAW_TABLES[table].fieldNames():
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS row_count, "
                f"COUNT(*) - COUNT({column}) AS null_count, COUNT(DISTINCT {column}) AS distinct_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


TABLE_NULL_PROFILE_SQL = _profile_sql()
