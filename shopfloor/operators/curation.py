"""Curation of the raw loads: latest versions, repeated deliveries, gapless numbering.

Every operator is one keyed aggregation (a shuffle on the key with a partial
aggregation before it) rather than a global sort or a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.numbering import number_gapless


def _latest_by_key(df: DataFrame, key: str, version: str = "loaded_at") -> DataFrame:
    """One row per `key`: the row with the greatest `version`, all columns unchanged."""
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return latest.select(key, *[F.col("_row")[c].alias(c) for c in others])


def latest_order_headers(headers: DataFrame, with_history: bool = True) -> DataFrame:
    """Current state of every order: its most recently loaded header.

    With `with_history`, adds `versions` (distinct load times seen) and
    `first_loaded_at` (the earliest). Rows equal in order and load time are
    copies, so they are collapsed first on both keys; the per-order step then
    only combines a count, a minimum and a latest row, which Spark
    pre-aggregates inside each task however many versions an order has.
    """
    cols = [c for c in headers.columns if c != "order_id"]
    if with_history:
        headers = headers.dropDuplicates(["order_id", "loaded_at"])
    measures = [F.max_by(F.struct(*cols), F.col("loaded_at")).alias("_row")]
    if with_history:
        measures += [F.count(F.lit(1)).alias("versions"), F.min("loaded_at").alias("first_loaded_at")]
    latest = headers.groupBy("order_id").agg(*measures)
    extra = ["versions", "first_loaded_at"] if with_history else []
    return latest.select("order_id", *[F.col("_row")[c].alias(c) for c in cols], *extra)


def dedupe_order_items(items: DataFrame) -> DataFrame:
    """One row per line id: the delivery with the latest load time."""
    return _latest_by_key(items, "order_item_id").select(*items.columns)


def dedupe_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id; rows sharing an id are copies, so any one is kept."""
    return customers.dropDuplicates(["customer_id"]).select(*customers.columns)


def duplicate_order_items(items: DataFrame) -> DataFrame:
    """Line ids delivered more than once, with the number of copies and of distinct versions.

    Two rows are the same version when every column agrees, nulls equal to
    nulls. Counting distinct whole rows per id is a distinct on (id, row)
    followed by a count, both keyed on the id.
    """
    cols = [c for c in items.columns if c != "order_item_id"]
    versions = items.groupBy("order_item_id", *cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("order_item_id").agg(
        F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).alias("distinct_versions")
    )
    return per_id.where(F.col("copies") > 1)


def gapless_line_numbers(items: DataFrame, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Number every distinct line 1..N in (order_id, order_item_id) order, without gaps."""
    lines = items.select("order_item_id", "order_id").dropDuplicates(["order_item_id"])
    numbered, _ = number_gapless(lines, ["order_id", "order_item_id"], "line_seq", rows_per_bucket)
    return numbered.select("order_item_id", "order_id", "line_seq")
