"""Declared column types of the raw retail tables and of the upload records.

Every read in the library passes one of these schemas, so nothing is inferred
and a table whose types drift fails at the scan instead of producing wrong
numbers downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STORES = _schema(
    ("store_id", LongType()),
    ("store_name", StringType()),
    ("city", StringType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("list_price", DoubleType()),
)

CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("email", StringType()),
    ("city", StringType()),
    ("signup_date", DateType()),
)

ORDER_HEADERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("store_id", LongType()),
    ("order_date", DateType()),
    ("payment_method", StringType()),
    ("loaded_at", TimestampType()),
)

ORDER_ITEMS = _schema(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", DoubleType()),
    ("discount", DoubleType()),
    ("loaded_at", TimestampType()),
)

ITEM_UPLOADS = _schema(
    ("file_name", StringType()),
    ("line_number", IntegerType()),
    ("line", StringType()),
)

# Order headers and lines as the generator and the CSV exchange format carry
# them: the same columns without the load timestamp.
ORDERS_CSV = _schema(*[(f.name, f.dataType) for f in ORDER_HEADERS.fields if f.name != "loaded_at"])
ORDER_ITEMS_CSV = _schema(*[(f.name, f.dataType) for f in ORDER_ITEMS.fields if f.name != "loaded_at"])

RAW_TABLES: dict[str, StructType] = {
    "stores": STORES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "item_uploads": ITEM_UPLOADS,
}
