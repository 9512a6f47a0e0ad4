"""The batch job and the publishing steps around it.

`run_reports` is the nightly job: it reads the raw order headers, order lines
and products with declared types, computes the three reports and publishes
each as a Parquet folder that replaces the previous result.

Publishing is restart-safe: each report is written with Spark's overwrite
mode, whose file committer writes into a temporary area and only moves
complete task output into the folder, and readers skip the temporary area.
A run that stops midway therefore leaves either the old complete result, or
files that the next run's overwrite removes; running the job again always
ends with one complete, current result per folder.

Run from the command line as `python -m shopfloor run-reports <root>`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.money import CENTS
from shopfloor.operators import joins
from shopfloor.plans import reports
from shopfloor.schemas import ORDER_ITEMS_CSV, ORDERS_CSV, PRODUCTS
from shopfloor.sources.csv_io import read_csv, read_table_csv, write_csv
from shopfloor.sources.lake import lake_paths, new_work_folder, stored, work_folder, write_report
from shopfloor.sources.tables import RetailTables, read_table
from shopfloor.sources.uploads import typed_uploads, validate_records

JOB_INPUTS = ("products", "order_headers", "order_items")


def read_raw_csv(spark: SparkSession, raw_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Order headers, order lines and products from a raw zone of CSV tables (as `generate` writes them).

    Each table lies at `<name>.csv`, as a file or a folder; headers come from the
    `orders` table. CSV loads carry no load time, so loaded_at is null.
    """
    no_load_time = F.lit(None).cast("timestamp").alias("loaded_at")
    headers = read_table_csv(spark, raw_root, "orders", ORDERS_CSV).select("*", no_load_time)
    items = read_table_csv(spark, raw_root, "order_items", ORDER_ITEMS_CSV).select("*", no_load_time)
    products = read_table_csv(spark, raw_root, "products", PRODUCTS)
    return headers, items, products


def publish_reports(headers: DataFrame, items: DataFrame, products: DataFrame, analytics_root: str) -> None:
    """Compute the three reports and publish each in its order, replacing earlier results.

    All start from the same header-line join, whose narrowed output is written
    once to a work folder (removed afterwards) instead of shuffling both fact
    tables three times.
    """
    spark = headers.sparkSession
    with work_folder(spark, "order_lines") as folder:
        lines = stored(joins.order_lines(headers, items), folder)
        computed = {
            "top_products_daily": reports.top_products_daily_from_lines(lines),
            "category_monthly": reports.category_monthly_from_lines(joins.with_category(lines, products)),
            "store_outliers": reports.store_outliers_from_lines(lines),
        }
        for name, df in computed.items():
            write_report(reports.in_report_order(df, name), f"{analytics_root.rstrip('/')}/{name}")


def report_totals(spark: SparkSession, analytics_root: str) -> DataFrame:
    """Per published report: rows read back and the sum of its revenue column in cents."""
    parts = []
    for name in reports.REPORT_NAMES:
        folder = spark.read.parquet(f"{analytics_root.rstrip('/')}/{name}")
        parts.append(
            folder.agg(
                F.lit(name).alias("report"),
                F.count(F.lit(1)).alias("row_count"),
                F.round(F.sum(F.col("revenue").cast(CENTS)), 2).cast("double").alias("revenue_total"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_reports(spark: SparkSession, raw_root: str, analytics_root: str, raw_format: str = "parquet") -> DataFrame:
    """Compute and publish the three reports; return their totals as read back.

    All inputs are bound first, so a missing table fails before any folder is written.
    """
    if raw_format == "csv":
        headers, items, products = read_raw_csv(spark, raw_root)
    else:
        products, headers, items = (read_table(spark, raw_root, name) for name in JOB_INPUTS)
    publish_reports(headers, items, products, analytics_root)
    return report_totals(spark, analytics_root)


def run_reports_in_lake(spark: SparkSession, root: str, raw_format: str = "parquet") -> DataFrame:
    """The job over a lake root: raw tables under `<root>/raw`, reports under `<root>/analytics`."""
    raw, analytics = lake_paths(root)
    return run_reports(spark, raw, analytics, raw_format)


def run_reports_at(spark: SparkSession, root: str, analytics_root: str | None = None) -> DataFrame:
    """The job over raw tables under `root`, publishing into a fresh work folder by default."""
    target = analytics_root or new_work_folder(spark, "analytics")
    return run_reports(spark, root, target)


def csv_roundtrip(spark: SparkSession, headers: DataFrame, folder: str) -> DataFrame:
    """Write order headers as CSV with a header row and read them back with declared types."""
    write_csv(headers, folder)
    return read_csv(spark, folder, headers.schema)


def csv_roundtrip_at(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    headers = RetailTables(spark, root).order_headers
    return csv_roundtrip(spark, headers, folder or new_work_folder(spark, "csv_roundtrip"))


def ingest_item_uploads(spark: SparkSession, uploads: DataFrame, typed_table: str) -> DataFrame:
    """Parse uploaded lines permissively into the typed order-line table and read it back."""
    write_report(typed_uploads(uploads), typed_table)
    return spark.read.parquet(typed_table)


def ingest_item_uploads_at(spark: SparkSession, root: str, typed_table: str | None = None) -> DataFrame:
    uploads = RetailTables(spark, root).item_uploads
    return ingest_item_uploads(spark, uploads, typed_table or new_work_folder(spark, "uploaded_items"))


def quarantine_uploads(
    spark: SparkSession, uploads: DataFrame, typed_table: str, quarantine_table: str
) -> DataFrame:
    """Write passing records to the typed table and rejects to the quarantine; return the rejects."""
    passing, rejected = validate_records(uploads)
    write_report(passing, typed_table)
    write_report(rejected, quarantine_table)
    return spark.read.parquet(quarantine_table)


def upload_rejects_at(spark: SparkSession, root: str) -> DataFrame:
    uploads = RetailTables(spark, root).item_uploads
    base = new_work_folder(spark, "uploads")
    return quarantine_uploads(spark, uploads, f"{base}/typed", f"{base}/quarantine")




# ---------------------------------------------------------------- reference SQL (DuckDB)

CSV_ROUNDTRIP_SQL = "SELECT * FROM order_headers"

RUN_REPORTS_SQL = f"""
SELECT 'top_products_daily' AS report, COUNT(*) AS row_count,
       CAST(ROUND(SUM(CAST(revenue AS DECIMAL(38,2))), 2) AS DOUBLE) AS revenue_total
FROM ({reports.TOP_PRODUCTS_DAILY_SQL})
UNION ALL
SELECT 'category_monthly', COUNT(*), CAST(ROUND(SUM(CAST(revenue AS DECIMAL(38,2))), 2) AS DOUBLE)
FROM ({reports.CATEGORY_MONTHLY_SQL})
UNION ALL
SELECT 'store_outliers', COUNT(*), CAST(ROUND(SUM(CAST(revenue AS DECIMAL(38,2))), 2) AS DOUBLE)
FROM ({reports.STORE_OUTLIERS_SQL})
"""
