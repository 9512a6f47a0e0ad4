"""Data-quality checks run before the reports: invalid lines, price mismatches,
late arrivals, orphans and per-column profiles."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shopfloor.functions.calendar import utc_date
from shopfloor.functions.money import line_amount, money_sum, price, to_cents

# Checks applied to each order line, in the order they are reported.
LINE_CHECKS = (
    "null_product",
    "null_quantity",
    "nonpositive_quantity",
    "null_price",
    "nonpositive_price",
    "null_discount",
    "discount_range",
)
MAX_DISCOUNT = 0.35


def line_issues() -> F.Column:
    """Array of the failed check names of an order line; a null fails only its null check."""
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount")
    failed = {
        "null_product": F.col("product_id").isNull(),
        "null_quantity": q.isNull(),
        "nonpositive_quantity": q <= 0,
        "null_price": p.isNull(),
        "nonpositive_price": p <= 0,
        "null_discount": d.isNull(),
        "discount_range": (d < 0) | (d > F.lit(MAX_DISCOUNT)),
    }
    return F.array_compact(F.array(*[F.when(failed[name], F.lit(name)) for name in LINE_CHECKS]))


def invalid_order_items(items: DataFrame) -> DataFrame:
    """Line ids whose row fails a check, with the number of rows carrying the id.

    Rows that share an id are copies, so they fail together, and only failing
    rows need to be counted.
    """
    per_id = items.where(F.size(line_issues()) > 0).groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.any_value(c).alias(c) for c in ("product_id", "quantity", "unit_price", "discount")],
    )
    return per_id.select("order_item_id", "copies", line_issues().alias("issues"))


def unit_price_mismatches(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose unit price, in cents, differs from list price × (1 − discount) in cents."""
    lines = items.select("order_item_id", "product_id", "unit_price", "discount").join(
        products.select("product_id", "list_price"), "product_id", "inner"
    )
    lines = lines.where(
        F.col("unit_price").isNotNull() & F.col("discount").isNotNull() & F.col("list_price").isNotNull()
    )
    expected = to_cents(price("list_price") * (F.lit(1).cast(DecimalType(1, 0)) - price("discount")))
    checked = lines.select(
        "order_item_id",
        "product_id",
        "unit_price",
        expected.alias("expected"),
        to_cents(price("unit_price")).alias("paid"),
    ).where(F.col("paid") != F.col("expected"))
    return checked.select(
        "order_item_id",
        "product_id",
        "unit_price",
        F.col("expected").cast("double").alias("expected_price"),
        (price("unit_price") - F.col("expected")).cast("double").alias("difference"),
    ).dropDuplicates(["order_item_id"])


LATENESS_BANDS = (("0-1", 1), ("2-7", 7), ("8-30", 30))


def lateness_band(days: F.Column) -> F.Column:
    """'0-1' (including negative), '2-7', '8-30' or '31+' days late."""
    band = F.lit("31+")
    for label, upper in reversed(LATENESS_BANDS):
        band = F.when(days <= upper, F.lit(label)).otherwise(band)
    return F.when(days.isNotNull(), band)


def late_arrivals(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs counted by the UTC load day of the line and how many days after the sale it loaded."""
    h = headers.select("order_id", "order_date").where(F.col("order_date").isNotNull())
    i = items.select(
        "order_id", utc_date("loaded_at").alias("load_date"), line_amount().alias("amount")
    )
    pairs = h.join(i, "order_id").withColumn("band", lateness_band(F.datediff("load_date", "order_date")))
    return pairs.groupBy("load_date", "band").agg(
        F.count(F.lit(1)).alias("line_count"), money_sum("amount").alias("revenue")
    ).select("load_date", "band", "line_count", F.col("revenue").cast("double").alias("revenue"))


def _tally(groups: DataFrame, **checks: tuple[F.Column, str]) -> DataFrame:
    """For each check, the rows in flagged groups and in all; a check names its flag and the column that counts rows."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(F.sum(F.when(flagged, F.col(rows))), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(rows), F.lit(0)).alias("rows_total"),
        )
        for name, (flagged, rows) in checks.items()
    ]
    return groups.agg(F.array(*results).alias("results")).select(F.inline("results"))


def orphan_audit(
    headers: DataFrame, items: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Counts of the rows the reports drop or keep unmatched, repeats included.

    The rows of each key are counted before they are matched with the other
    table, so a key that holds a third of all rows joins as a single row.
    """

    def per_key(df: DataFrame, key: str, rows: str = "n") -> DataFrame:
        return df.groupBy(key).agg(F.count(F.lit(1)).alias(rows))

    def referring(df: DataFrame, key: str, table: DataFrame) -> DataFrame:
        known = table.select(key).distinct().withColumn("known", F.lit(True))
        return per_key(df, key).join(known, key, "left")

    def unknown(key: str) -> tuple[F.Column, str]:
        return F.col(key).isNotNull() & F.col("known").isNull(), "n"

    orders = per_key(headers, "order_id", "orders").join(per_key(items, "order_id", "lines"), "order_id", "full")
    out = (
        _tally(
            orders,
            order_without_lines=(F.col("lines").isNull(), "orders"),
            line_without_order=(F.col("orders").isNull(), "lines"),
        )
        .unionByName(
            _tally(
                referring(items, "product_id", products),
                unknown_product=unknown("product_id"),
                null_product=(F.col("product_id").isNull(), "n"),
            )
        )
        .unionByName(_tally(referring(headers, "store_id", stores), unknown_store=unknown("store_id")))
        .unionByName(_tally(referring(headers, "customer_id", customers), unknown_customer=unknown("customer_id")))
    )
    return out.select(
        "check_name",
        "row_count",
        "rows_total",
        F.when(F.col("rows_total") > 0, F.col("row_count") / F.col("rows_total")).alias("share"),
    )


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column of one table.

    The rows of each value are counted first, column by column: a scan reads
    one column, and a task holds the values of one column at a time.
    """

    def profile(c: str) -> DataFrame:
        values = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        nulls = F.sum(F.when(F.col("value").isNull(), F.col("n")))
        return values.agg(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(nulls, F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )

    return reduce(DataFrame.unionByName, map(profile, df.columns))


def table_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [column_profile(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

