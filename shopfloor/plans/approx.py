"""Approximate measures with bounded error, for order volumes where exact
distinct counts and sorts get expensive.

* Distinct customers and orders per month and category come from mergeable
  HyperLogLog sketches (Apache DataSketches, built into Spark). A sketch
  keeps exact coupon lists while a group is small, so small counts come out
  exact; large ones carry about 1.6% relative error at lgConfigK = 12.
* Daily-revenue quantiles per store use Spark's Greenwald-Khanna summary,
  which returns a value of the data within a rank error of 1/accuracy.
* Heavy products are found from the exact units per product: the
  aggregation is combined map-side, so its cost is one row per product per
  task whatever the skew, and the exact answer satisfies any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.money import money_sum
from shopfloor.operators import aggregates, joins
from shopfloor.sources.tables import RetailTables

HLL_LG_CONFIG_K = 12
QUANTILE_ACCURACY = 10_000


def approx_unique_customers_monthly(
    headers: DataFrame, items: DataFrame, products: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K
) -> DataFrame:
    lines = joins.with_category(joins.order_lines(headers, items), products)
    out = lines.groupBy("sale_month", "category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k)).alias("approx_orders"),
        money_sum("amount").alias("revenue"),
    )
    return out.select(
        "sale_month",
        "category",
        F.col("approx_customers").cast("long").alias("approx_customers"),
        F.col("approx_orders").cast("long").alias("approx_orders"),
        F.col("revenue").cast("double").alias("revenue"),
    )


def approx_store_revenue_quantiles(
    headers: DataFrame, items: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    daily = aggregates.daily_store_sales(joins.order_lines(headers, items)).where(F.col("revenue").isNotNull())
    out = daily.groupBy("store_id").agg(
        F.count("revenue").alias("days"),
        F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(
        "store_id",
        "days",
        F.col("_q")[0].alias("p50_revenue"),
        F.col("_q")[1].alias("p90_revenue"),
    )


def approx_heavy_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least `min_share` of all units sold."""
    sold = items.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    units = sold.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("est_units"))
    total = sold.select(F.sum("quantity").cast("long")).scalar()
    return units.where(F.col("est_units") >= total * F.lit(min_share)).select(
        "product_id", "est_units", (F.col("est_units") / total).alias("est_share")
    )


def approx_unique_customers_monthly_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return approx_unique_customers_monthly(t.order_headers, t.order_items, t.products)


def approx_store_revenue_quantiles_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return approx_store_revenue_quantiles(t.order_headers, t.order_items)


def approx_heavy_products_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_products(RetailTables(spark, root).order_items)
