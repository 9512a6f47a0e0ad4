"""Market baskets: the products of each order, and how often two products share one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.tasks import tasks_for


def order_baskets(headers: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct known products of every order that has a header, one row for each."""
    lines = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    tasks = tasks_for(headers, items)
    orders = headers.select("order_id").repartition(tasks, "order_id").distinct()
    return lines.repartition(tasks, "order_id").join(orders, "order_id").distinct()


def product_pairs(baskets: DataFrame, part_products: int = 200) -> DataFrame:
    """`product_a` < `product_b` and `pair_orders`, the orders that hold both.

    baskets: distinct (order_id, product_id). A basket of more than
    `part_products` is dealt to as many parts as it needs: each part meets the
    whole basket in a task of its own, so that no task forms all pairs of a very
    large order. Pairs are counted inside each task before they move.
    """
    parts = F.ceil(F.count(F.lit(1)) / part_products).cast("int")
    large = baskets.groupBy("order_id").agg(parts.alias("parts")).where(F.col("parts") > 1)
    sized = baskets.join(large, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int")
    first = sized.select("order_id", own.alias("part"), F.col("product_id").alias("product_a"))
    second = sized.select(
        "order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("product_b")
    )
    pairs = first.join(second, ["order_id", "part"]).where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
