"""The nightly batch over curated tables: current orders, order lines with valid uploads, and the three reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import curation
from shopfloor.operators.tasks import tasks_for
from shopfloor.plans.jobs import publish_reports, report_totals
from shopfloor.sources.lake import ANALYTICS_ZONE, CURATED_ZONE, new_work_folder, stored
from shopfloor.sources.tables import RetailTables
from shopfloor.sources.uploads import validate_records

_LINE_VALUES = ["order_id", "product_id", "quantity", "unit_price", "discount", "loaded_at"]


def merge_uploaded_lines(items: DataFrame, uploaded: DataFrame) -> DataFrame:
    """One row per line id: the delivered line, or else the first uploaded record by file and line number.

    Uploaded records carry no load time. The records of an id are reduced to one
    first; delivered and uploaded lines then share a single shuffle on the id, in
    which the delivered line wins.
    """
    records = uploaded.withColumn("loaded_at", F.lit(None).cast("timestamp"))
    first = records.groupBy("order_item_id").agg(F.min(F.struct("file_name", "line_number", *_LINE_VALUES)).alias("r"))
    sources = [
        items.select("order_item_id", *_LINE_VALUES, F.lit(0).alias("_source")),
        first.select("order_item_id", *[F.col("r")[c].alias(c) for c in _LINE_VALUES], F.lit(1).alias("_source")),
    ]
    merged = reduce(DataFrame.unionByName, sources).repartition(tasks_for(items), "order_item_id").groupBy("order_item_id")
    return merged.agg(*[F.min_by(c, "_source").alias(c) for c in _LINE_VALUES])


def run_curated_reports(headers: DataFrame, items: DataFrame, products: DataFrame, uploads: DataFrame, root: str) -> DataFrame:
    """Curate the loads, quarantine bad uploads, publish the three reports, and summarise what was written.

    Under `<root>/curated` go `orders` (the latest version of each), `order_items`
    (delivered lines and valid uploaded ones) and `rejected_uploads` (with the
    reason); the reports computed from them go under `<root>/analytics`. Every
    table replaces its earlier contents, and delivering a row again changes
    nothing. Returns for each table its rows and, for a report, its total revenue.
    """
    spark = headers.sparkSession
    curated, analytics = (f"{root.rstrip('/')}/{zone}" for zone in (CURATED_ZONE, ANALYTICS_ZONE))
    valid, rejected = validate_records(uploads.dropDuplicates(["file_name", "line_number"]))
    tables = {
        "orders": stored(curation.latest_order_headers(headers, with_history=False), f"{curated}/orders"),
        "order_items": stored(merge_uploaded_lines(items, valid), f"{curated}/order_items"),
        "rejected_uploads": stored(rejected, f"{curated}/rejected_uploads"),
    }
    publish_reports(tables["orders"], tables["order_items"], products.dropDuplicates(["product_id"]), analytics)
    counts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(None).cast("double").alias("revenue_total"),
        )
        for name, df in tables.items()
    ]
    totals = report_totals(spark, analytics).withColumnRenamed("report", "table_name")
    return reduce(DataFrame.unionByName, [*counts, totals])


def run_curated_reports_at(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The nightly batch over the raw tables under `root`, written to a new work folder by default."""
    t = RetailTables(spark, root)
    lake = target or new_work_folder(spark, "nightly")
    return run_curated_reports(t.order_headers, t.order_items, t.products, t.item_uploads, lake)
