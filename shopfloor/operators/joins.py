"""Joins of order headers, order lines and the dimensions.

All joins are unhinted equi-joins. The two fact tables are joined on
order_id with a shuffle on both sides; dimensions (products, stores,
customers) are joined the same way and Spark broadcasts them only when its
size statistics put them under `spark.sql.autoBroadcastJoinThreshold`, with a
sort-merge join beyond that, and adaptive execution re-plans on the sizes it
actually sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.calendar import month_label
from shopfloor.functions.money import line_amount

ORDER_LINE_COLUMNS = [
    "order_id",
    "customer_id",
    "store_id",
    "order_date",
    "order_item_id",
    "product_id",
    "quantity",
    "unit_price",
    "amount",
]


def order_lines(
    headers: DataFrame,
    items: DataFrame,
    extra_header_columns: tuple[str, ...] = (),
    extra_line_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Every header row paired with every line row of the same order, with the line amount.

    Orders without lines and lines without an order drop; repeated or
    versioned rows on either side give one row per pair. The amount is exact
    (a decimal) and unrounded; the unit price is already discounted.
    """
    h = headers.select("order_id", "customer_id", "store_id", "order_date", *extra_header_columns)
    i = items.select("order_id", "order_item_id", "product_id", "quantity", "unit_price", *extra_line_columns)
    extra = [*extra_header_columns, *extra_line_columns]
    return h.join(i, "order_id", "inner").select(
        *ORDER_LINE_COLUMNS[:-1], *extra, line_amount("quantity", "unit_price").alias("amount")
    )


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines paired with their product's category and their sale month.

    Lines whose product is null or not in the catalog drop.
    """
    p = products.select("product_id", "category")
    return lines.join(p, "product_id", "inner").withColumn("sale_month", month_label("order_date"))


def with_store_city(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Order lines paired with their store's city; unknown and null stores drop."""
    return lines.join(stores.select("store_id", "city"), "store_id", "inner")


def with_list_price(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines paired with category and list price of their product."""
    p = products.select("product_id", "category", "list_price")
    return lines.join(p, "product_id", "inner").withColumn("sale_month", month_label("order_date"))


def lines_with_category(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """The joined lines that reach the category reports, in their published column order."""
    return with_category(order_lines(headers, items), products).select(
        "order_id",
        "customer_id",
        "order_date",
        "product_id",
        "quantity",
        "unit_price",
        F.col("amount").cast("double").alias("amount"),
        "category",
        "sale_month",
    )
