"""Products that sell together, and what to recommend to each customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.operators.baskets import order_baskets, product_pairs
from shopfloor.sources.lake import new_work_folder, stored, work_folder
from shopfloor.sources.tables import RetailTables

#: Products kept beside each product as bought together with it more often than by chance.
COMPANIONS = 30
#: Orders by which a product's company is drawn towards what everybody buys.
SMOOTHING_ORDERS = 50
#: Candidates that one task of the recommendations scores, so that they fit its memory.
CANDIDATES_PER_TASK = 5_000_000


def product_affinity(headers: DataFrame, items: DataFrame, target: str | None = None) -> DataFrame:
    """Support, confidence and lift of every two products that share an order.

    Quantities, repeated rows, order versions and the catalog play no part. The
    result is written to `target`, by default a new work folder.
    """
    spark = headers.sparkSession
    with work_folder(spark, "baskets") as folder:
        baskets = stored(order_baskets(headers, items), f"{folder}/baskets")
        sold = stored(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")), f"{folder}/sold")
        total = F.lit(baskets.select(F.count_distinct("order_id")).first()[0]).cast("double")
        a = sold.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
        b = sold.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
        pairs = product_pairs(baskets).join(a, "product_a").join(b, "product_b")
        measured = pairs.select(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            (F.col("pair_orders") / total).alias("support"),
            (F.col("pair_orders") / F.col("orders_a")).alias("confidence_ab"),
            (F.col("pair_orders") / F.col("orders_b")).alias("confidence_ba"),
            (F.col("pair_orders") * total / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
        return stored(measured, target or new_work_folder(spark, "product_affinity"))


def product_affinity_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return product_affinity(t.order_headers, t.order_items)


def _companions(baskets: DataFrame, popularity: DataFrame, folder: str) -> DataFrame:
    """For each product those that share its orders more often than their popularity explains, with the `gain`.

    The gain is the share of its orders that hold the companion, less the share of
    all orders that do, both drawn towards each other for products with few orders.
    """
    pairs = stored(product_pairs(baskets), f"{folder}/pairs")
    both = pairs.select(F.col("product_a").alias("bought"), F.col("product_b").alias("product_id"), "pair_orders").union(
        pairs.select("product_b", "product_a", "pair_orders")
    )
    own = popularity.select(F.col("product_id").alias("bought"), "orders")
    by_chance = F.col("orders") * F.col("share")
    gains = (
        both.join(own, "bought")
        .join(popularity.select("product_id", "share"), "product_id")
        .select("bought", "product_id", ((F.col("pair_orders") - by_chance) / (F.col("orders") + SMOOTHING_ORDERS)).alias("gain"))
        .where(F.col("gain") > 0)
    )
    best = Window.partitionBy("bought").orderBy(F.desc("gain"), "product_id")
    return stored(gains.withColumn("place", F.row_number().over(best)).where(F.col("place") <= COMPANIONS).drop("place"), f"{folder}/gains")


def product_recommendations(
    headers: DataFrame, items: DataFrame, first_day: dt.date | None = None, n: int = 10, target: str | None = None
) -> DataFrame:
    """`n` products for each customer that they haven't bought, best first, learned from sales before `first_day`.

    A product scores by its popularity plus, on average over what the customer
    bought, how much more often it shares an order with that. Candidates are the
    companions of bought products and the most popular products the customer has
    not bought, so no customer meets the whole catalog, and everybody gets `n`
    products as long as so many are new to them. By default `first_day` is 29 days
    before the latest sale.
    """
    spark = headers.sparkSession
    sales = (
        headers.select("order_id", "customer_id", "order_date")
        .join(items.select("order_id", "product_id"), "order_id")
        .dropna()
    )
    if first_day is None:
        latest = sales.agg(F.max("order_date")).first()[0]
        first_day = latest and latest - dt.timedelta(days=29)
    with work_folder(spark, "recommendations") as folder:
        history = stored(sales.where(F.col("order_date") < F.lit(first_day)).distinct(), f"{folder}/history")
        baskets = stored(history.select("order_id", "product_id").distinct(), f"{folder}/orders")
        bought = stored(history.select("customer_id", "product_id").distinct(), f"{folder}/bought")
        orders = baskets.select(F.count_distinct("order_id")).first()[0]
        buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
        popular = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).join(buyers, "product_id")
        # One row for each product of the catalog, so a single task ranks them.
        popular = popular.select(
            "product_id",
            "orders",
            (F.col("orders") / F.lit(float(orders or 1))).alias("share"),
            F.row_number().over(Window.orderBy(F.desc("buyers"), "product_id")).alias("popularity_rank"),
        )
        popular = stored(popular, f"{folder}/popular")
        products = popular.count()
        gains = _companions(baskets, popular, folder)

        # A customer's purchases meet in one task and their candidates are scored there, so candidates never move.
        tasks = bought.count() * (COMPANIONS + 1) // CANDIDATES_PER_TASK + 1
        bought = bought.repartition(max(tasks, spark.sparkContext.defaultParallelism), "customer_id")

        # Of the most popular len(bought) + n products, at least n are new to the customer.
        ranked = bought.join(popular.select("product_id", "popularity_rank"), "product_id")
        own = ranked.groupBy("customer_id").agg(F.collect_list("popularity_rank").alias("ranks"))
        most = F.least(F.size("ranks") + n, F.lit(products))
        new = F.slice(F.array_except(F.sequence(F.lit(1), most), "ranks"), 1, n)
        no_gain, known = F.lit(0.0).alias("gain"), F.lit(1).alias("known")
        fallback = (
            own.select("customer_id", F.explode(new).alias("popularity_rank"))
            .join(popular.select("product_id", "popularity_rank"), "popularity_rank")
            .select("customer_id", "product_id", no_gain, F.lit(0).alias("known"))
        )
        companions = bought.withColumnRenamed("product_id", "bought").join(gains, "bought")
        candidates = (
            companions.select("customer_id", "product_id", "gain", F.lit(0).alias("known"))
            .union(fallback)
            .union(bought.select("customer_id", "product_id", no_gain, known))
        )
        scored = candidates.groupBy("customer_id", "product_id").agg(F.sum("gain").alias("gain"), F.max("known").alias("known"))
        sizes = own.select("customer_id", F.size("ranks").alias("bought_products"))
        scored = (
            scored.where(F.col("known") == 0)
            .join(sizes, "customer_id")
            .join(popular.select("product_id", "share"), "product_id")
            .withColumn("score", F.round(F.col("share") + F.col("gain") / F.col("bought_products"), 9))
        )
        best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
        top = scored.withColumn("rec_rank", F.row_number().over(best)).where(F.col("rec_rank") <= n)
        return stored(top.select("customer_id", "rec_rank", "product_id"), target or new_work_folder(spark, "recommended"))


def product_recommendations_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return product_recommendations(t.order_headers, t.order_items)


# ---------------------------------------------------------------- reference SQL (DuckDB)

PRODUCT_AFFINITY_SQL = """
WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM order_items
    WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM order_headers)
),
sold AS (SELECT product_id, COUNT(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS pair_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, pair_orders, a.orders AS orders_a, b.orders AS orders_b, pair_orders / n AS support,
       pair_orders / a.orders AS confidence_ab, pair_orders / b.orders AS confidence_ba,
       pair_orders * n / (a.orders * b.orders) AS lift
FROM pairs
JOIN sold a ON a.product_id = product_a
JOIN sold b ON b.product_id = product_b,
(SELECT COUNT(DISTINCT order_id) AS n FROM baskets)
"""
