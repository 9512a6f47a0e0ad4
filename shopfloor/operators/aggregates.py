"""Grouped measures over joined order lines.

Each aggregate is a single groupBy: Spark adds a partial (map-side)
aggregation before the shuffle, so hot keys such as the online store or the
best-selling product are combined inside each task before anything moves.
Revenue stays an exact decimal rounded to cents (see functions.money).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.calendar import month_label
from shopfloor.functions.money import money_sum


def daily_product_sales(lines: DataFrame) -> DataFrame:
    """Units and revenue per sale day and product; null keys form their own groups."""
    return lines.groupBy(F.col("order_date").alias("sale_date"), "product_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        money_sum("amount").alias("revenue"),
    )


def daily_store_sales(lines: DataFrame, with_line_count: bool = False) -> DataFrame:
    """Revenue per store and sale day; days without sales have no row."""
    measures = [money_sum("amount").alias("revenue")]
    if with_line_count:
        measures.append(F.count(F.lit(1)).alias("line_count"))
    return lines.groupBy("store_id", F.col("order_date").alias("sale_date")).agg(*measures)


def monthly_category_sales(category_lines: DataFrame, category: str = "category") -> DataFrame:
    """Distinct customers, distinct orders and revenue per sale month and category.

    The two exact distinct counts are planned by Spark as one Expand followed
    by a shuffle on (month, category, distinct value), so a heavy category is
    spread over many tasks before its counts are combined.
    """
    return category_lines.groupBy("sale_month", F.col(category).alias("category")).agg(
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("amount").alias("revenue"),
    )


def monthly_sales_by(lines: DataFrame, key: str) -> DataFrame:
    """Distinct orders, distinct customers and revenue per sale month and one more key."""
    return lines.groupBy(month_label("order_date").alias("sale_month"), key).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        money_sum("amount").alias("revenue"),
    )
