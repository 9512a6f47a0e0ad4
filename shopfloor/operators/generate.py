"""Seeded generation of consistent retail tables of any size, as Spark jobs.

Rows start from `spark.range`, so generation is split across the cluster;
every value is a keyed draw (functions.draws), so the same sizes and seed
give the same rows at any partition count. Foreign keys are drawn as a
position in the gaplessly numbered parent table and joined back, so every
reference resolves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shopfloor.functions.draws import draw_cents, draw_choice, draw_date, draw_int
from shopfloor.operators.numbering import number_gapless
from shopfloor.schemas import CUSTOMERS, ORDER_ITEMS_CSV, ORDERS_CSV, PRODUCTS, STORES

# Value lists of the generated data: product categories, cities (exact
# spelling, with the ñ) and payment methods.
CATEGORIES = ("Electronica", "Hogar", "Moda", "Deportes", "Juguetes")
CITIES = ("Logroño", "Madrid", "Barcelona", "Sevilla", "Bilbao", "Valencia")
PAYMENT_METHODS = ("card", "cash", "transfer", "bizum")

DEFAULT_SEED = 123
SIGNUP_START = "2023-01-01"
ORDER_START = "2024-01-01"
DATE_SPAN_DAYS = 365
MIN_LIST_PRICE_CENTS, MAX_LIST_PRICE_CENTS = 1_000, 50_000
MAX_DISCOUNT_CENTS = 35
MAX_QUANTITY = 5


def _ids(spark: SparkSession, n: int, name: str) -> DataFrame:
    return spark.range(1, n + 1).select(F.col("id").alias(name))


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def generate_stores(spark: SparkSession, n: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    key = F.col("store_id")
    out = _ids(spark, n, "store_id").select(
        "store_id",
        F.concat(F.lit("Tienda "), key.cast("string")).alias("store_name"),
        draw_choice(CITIES, seed, "store_city", key).alias("city"),
    )
    return _typed(out, STORES)


def generate_products(spark: SparkSession, n: int = 150, seed: int = DEFAULT_SEED) -> DataFrame:
    key = F.col("product_id")
    out = _ids(spark, n, "product_id").select(
        "product_id",
        F.concat(F.lit("Producto "), key.cast("string")).alias("product_name"),
        draw_choice(CATEGORIES, seed, "product_category", key).alias("category"),
        draw_cents(MIN_LIST_PRICE_CENTS, MAX_LIST_PRICE_CENTS, seed, "product_price", key).alias("list_price"),
    )
    return _typed(out, PRODUCTS)


def generate_customers(spark: SparkSession, n: int = 500, seed: int = DEFAULT_SEED) -> DataFrame:
    key = F.col("customer_id")
    out = _ids(spark, n, "customer_id").select(
        "customer_id",
        F.concat(F.lit("cliente"), key.cast("string"), F.lit("@email.com")).alias("email"),
        draw_choice(CITIES, seed, "customer_city", key).alias("city"),
        draw_date(SIGNUP_START, DATE_SPAN_DAYS, seed, "signup", key).alias("signup_date"),
    )
    return _typed(out, CUSTOMERS)


def _pick(rows: DataFrame, draws: DataFrame, key: str, position: str, seed: int, tag: str, draw_key: str) -> DataFrame:
    """Attach to each row of `draws` a `key` drawn uniformly from the distinct keys of `rows`."""
    numbered, total = number_gapless(rows.select(key).where(F.col(key).isNotNull()).distinct(), [key], position)
    if total == 0:
        raise ValueError(f"cannot draw {key}: no values to draw from")
    drawn = draws.withColumn(position, draw_int(1, total, seed, tag, F.col(draw_key)))
    return drawn.join(numbered, position).drop(position)


def generate_orders(
    spark: SparkSession,
    customers: DataFrame,
    stores: DataFrame,
    n: int = 4000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Order headers whose customer and store are drawn from the given tables."""
    key = F.col("order_id")
    orders = _ids(spark, n, "order_id").select(
        "order_id",
        draw_date(ORDER_START, DATE_SPAN_DAYS, seed, "order_date", key).alias("order_date"),
        draw_choice(PAYMENT_METHODS, seed, "payment", key).alias("payment_method"),
    )
    orders = _pick(customers, orders, "customer_id", "_customer_pos", seed, "order_customer", "order_id")
    orders = _pick(stores, orders, "store_id", "_store_pos", seed, "order_store", "order_id")
    return _typed(orders, ORDERS_CSV)


def price_lines(lines: DataFrame) -> DataFrame:
    """Set unit_price = list_price × (1 − discount), rounded half up to cents (null without a list price)."""
    discounted = F.col("list_price").try_cast(DecimalType(18, 6)) * (
        F.lit(1).cast(DecimalType(1, 0)) - F.col("discount").cast(DecimalType(18, 6))
    )
    return lines.withColumn("unit_price", F.round(discounted, 2))


def generate_order_items(
    orders: DataFrame, products: DataFrame, max_items: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fan each order out to 1..max_items priced lines with gapless line ids.

    unit_price is list price × (1 − discount) rounded half up to cents, null
    when the list price is null; order_item_id increases with order_id.
    """
    order_key = F.col("order_id")
    fan = orders.select("order_id").where(order_key.isNotNull()).distinct()
    fan = fan.select(
        "order_id",
        F.explode(F.sequence(F.lit(1).cast("long"), draw_int(1, max_items, seed, "line_count", order_key))).alias(
            "line_no"
        ),
    )
    line_key = (order_key, F.col("line_no"))
    lines = fan.select(
        "order_id",
        "line_no",
        draw_int(1, MAX_QUANTITY, seed, "quantity", *line_key).cast("int").alias("quantity"),
        draw_cents(0, MAX_DISCOUNT_CENTS, seed, "discount", *line_key).alias("discount"),
    )
    numbered, total = number_gapless(
        products.select("product_id").where(F.col("product_id").isNotNull()).distinct(), ["product_id"], "_product_pos"
    )
    if total == 0:
        raise ValueError("cannot draw products: the catalog is empty")
    lines = lines.withColumn("_product_pos", draw_int(1, total, seed, "product", *line_key))
    catalog = numbered.join(
        products.select("product_id", "list_price").dropDuplicates(["product_id"]), "product_id"
    )
    priced = price_lines(lines.join(catalog, "_product_pos"))
    # Every fanned-out line finds its product, so the fan itself sizes the buckets.
    ided, _ = number_gapless(priced, ["order_id", "line_no"], "order_item_id", sizing=fan)
    return _typed(ided, ORDER_ITEMS_CSV)
