"""Incremental maintenance as daily loads arrive.

Loads land in a folder partitioned by `load_date` (the UTC day the rows were
loaded), or in files that carry `load_date` as a column, sorted by it so that
Parquet statistics skip files outside a batch. Each load date is one batch, applied in ascending order. A step writes its
result as a version of the target table (see sources.versioned) and then
records its load dates in `<target>_applied`; load dates already recorded
are skipped, so re-applying a batch changes nothing, and a run stopped
midway resumes from the first batch not yet recorded (a step stopped
between its write and its record is applied again with the same result).

* merge_order_loads: upsert order headers into a curated table, latest
  version of each order winning.
* merge_item_loads: insert order lines whose id is not yet present.
* refresh_top_products: after each batch, recompute only the sale dates its
  rows touch, over everything loaded so far, and republish those dates.
* refresh_store_outliers: after each batch, recompute the touched store-days'
  revenue, then each touched store's outlier rows from its earliest touched
  day onward (earlier rows cannot change: their baselines look backwards).

A merge that is behind folds all pending load dates, per key and in date
order, in one job; `batches_per_step` bounds how many. For a refresh it lets
a run that is behind apply several consecutive load dates in one step, which
equals applying them one by one: a date (or store-day) whose rows change in a later batch of the step is
touched by that batch too, so it is recomputed over the same rows either way. A
refresh joins orders and lines once for all pending load dates, however many
steps apply them.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import aggregates, curation, joins
from shopfloor.plans import reports
from shopfloor.schemas import ORDER_HEADERS, ORDER_ITEMS
from shopfloor.sources.lake import stored, work_folder
from shopfloor.sources.versioned import VERSION, VersionedTable

LOAD_DATE = "load_date"
# Target tables fold their versions into a base snapshot once a run leaves
# this many versions after the newest base (and during long refresh runs).
COMPACT_EVERY = 30
_LOAD_DATE_IN_PATH = re.compile(r"/load_date=(\d{4}-\d{2}-\d{2})/")


def open_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The landing folder as one DataFrame; its file listing is made once and reused by every step."""
    return spark.read.parquet(landing)


def landing_dates(loads: DataFrame) -> list[dt.date]:
    """The load dates present in a landing folder, ascending.

    A folder partitioned by load_date answers from its file listing, without
    a Spark job; a folder whose files carry load_date as a column answers
    with a distinct query (one row per load day).
    """
    files = loads.inputFiles()
    days = {dt.date.fromisoformat(m.group(1)) for f in files if (m := _LOAD_DATE_IN_PATH.search(f))}
    if not days and LOAD_DATE in loads.columns:
        days = {r[0] for r in loads.select(LOAD_DATE).distinct().collect() if r[0] is not None}
    return sorted(days)


def batch_version(day: dt.date) -> int:
    return int(day.strftime("%Y%m%d"))


def _steps(days: list[dt.date], done: set[int], per_step: int | None) -> Iterator[list[dt.date]]:
    """The load dates not yet applied, in order, `per_step` at a time or all at once."""
    pending = [d for d in days if batch_version(d) not in done]
    size = max(1, per_step or len(pending))
    for i in range(0, len(pending), size):
        yield pending[i : i + size]


# ---------------------------------------------------------------- merges


def _applied(spark: SparkSession, target: str) -> VersionedTable:
    """One row per applied load date, written after the step that applied it."""
    return VersionedTable(spark, f"{target}_applied", keys=["batch"], rule="first")


def _record(spark: SparkSession, progress: VersionedTable, step: list[dt.date]) -> None:
    rows = spark.createDataFrame([(batch_version(d), batch_version(d)) for d in step], f"batch long, {VERSION} long")
    progress.write_versions(rows)


def merge_order_loads(spark: SparkSession, landing: str, curated: str, batches_per_step: int | None = None) -> VersionedTable:
    """Merge every pending load of order headers into the curated orders table.

    A step writes the latest version of each order it holds as one table
    version, then records its load dates as applied; a step stopped before
    the record is simply applied again, with the same result. Versions are
    numbered as they are applied, so a load date that lands late is merged too.
    """
    table = VersionedTable(
        spark, curated, keys=["order_id"], rule="latest", order_by="loaded_at", schema=ORDER_HEADERS, distinct_keys=True
    )
    progress = _applied(spark, curated)
    loads = open_landing(spark, landing)
    for step in _steps(landing_dates(loads), set(progress.committed_versions()), batches_per_step):
        batch = loads.where(F.col(LOAD_DATE).isin(step)).drop(LOAD_DATE)
        table.write_version(curation.latest_order_headers(batch, with_history=False), table.next_version())
        _record(spark, progress, step)
    table.compact_every(COMPACT_EVERY)
    return table


def merge_item_loads(spark: SparkSession, landing: str, curated: str, batches_per_step: int | None = None) -> VersionedTable:
    """Insert the lines of every pending load whose id is not yet in the curated lines table.

    Of several pending loads that hold a line, the first by load date counts.
    """
    table = VersionedTable(spark, curated, keys=["order_item_id"], rule="first", schema=ORDER_ITEMS, distinct_keys=True)
    progress = _applied(spark, curated)
    loads = open_landing(spark, landing)
    for step in _steps(landing_dates(loads), set(progress.committed_versions()), batches_per_step):
        values = [c for c in loads.columns if c not in ("order_item_id", LOAD_DATE)]
        first = loads.where(F.col(LOAD_DATE).isin(step)).groupBy("order_item_id")
        batch = first.agg(*[F.min_by(c, LOAD_DATE).alias(c) for c in values])
        table.write_version(batch, table.next_version())
        _record(spark, progress, step)
    table.compact_every(COMPACT_EVERY)
    return table


# ---------------------------------------------------------------- refreshes


def _lines_of(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Header-line pairs of the given headers with both load dates, reading only lines in their order-id range.

    Where order ids grow with time, the range filter lets Parquet statistics
    skip the files of unrelated periods before the join; the join then keeps
    exactly the lines of these orders.
    """
    low, high = headers.agg(F.min("order_id"), F.max("order_id")).first()
    near = items.limit(0) if low is None else items.where(F.col("order_id").between(low, high))
    return joins.order_lines(headers, near, ("_header_load",), ("_line_load",))


def _semi(df: DataFrame, keys: DataFrame) -> DataFrame:
    on = [df[k].eqNullSafe(keys[k]) for k in keys.columns]
    return df.join(keys, on, "left_semi")


def _summed_lines(header_loads: DataFrame, item_loads: DataFrame, applied: list[dt.date], touch: list[str], keys: list[str]) -> DataFrame:
    """Quantity and amount of all header-line pairs by `keys` and by the load date that completes the pair.

    A pair is known once both its rows are, so `_completed` is the later of
    their pending load dates, and null where both were applied before. Only
    pairs whose `touch` columns are those of an order with a pending row are read.
    """
    pending = ~F.col(LOAD_DATE).isin(applied)
    load = F.when(pending, F.col(LOAD_DATE))
    headers, items = header_loads.withColumn("_header_load", load), item_loads.withColumn("_line_load", load)
    if applied:  # else every order has a pending row
        orders = header_loads.where(pending).select("order_id").unionByName(item_loads.where(pending).select("order_id"))
        headers = _semi(headers, _semi(headers, orders.distinct()).select(*touch).distinct())
    completed = F.greatest("_header_load", "_line_load").alias("_completed")
    return _lines_of(headers, items).groupBy(completed, *keys).agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")
    )


def _refresh(
    spark: SparkSession,
    header_landing: str,
    item_landing: str,
    progress: VersionedTable,
    batches_per_step: int,
    touch: list[str],
    keys: list[str],
    apply_step: Callable[[DataFrame, DataFrame], None],
) -> None:
    """Apply the pending load dates step by step: `apply_step(lines, touched)`.

    The two fact tables are joined once for all steps. `lines` are the sums by
    `keys` of everything known after the step, for the `touched` values of the
    `touch` columns.
    """
    header_loads = open_landing(spark, header_landing).where(F.col(LOAD_DATE).isNotNull())
    item_loads = open_landing(spark, item_landing).where(F.col(LOAD_DATE).isNotNull())
    days = sorted(set(landing_dates(header_loads)) | set(landing_dates(item_loads)))
    done = set(progress.committed_versions())
    steps = list(_steps(days, done, batches_per_step))
    if not steps:
        return
    applied = [d for d in days if batch_version(d) in done]
    with work_folder(spark, "summed_lines") as folder:
        lines = stored(_summed_lines(header_loads, item_loads, applied, touch, keys), folder)
        completed = F.col("_completed")
        for step in steps:
            known = lines.where(completed.isNull() | (completed <= F.lit(step[-1])))
            touched = lines.where(completed.isin(step)).select(*touch).distinct()
            apply_step(_semi(known, touched), touched)
            _record(spark, progress, step)


def refresh_top_products(
    spark: SparkSession,
    header_landing: str,
    item_landing: str,
    target: str,
    n: int = 10,
    batches_per_step: int = 1,
) -> VersionedTable:
    """Keep the daily top-products report current, republishing only touched sale dates."""
    report = VersionedTable(spark, f"{target}/report", keys=["sale_date"], rule="replace")
    progress = VersionedTable(spark, f"{target}/_applied", keys=["batch"], rule="first")

    def apply_step(lines: DataFrame, dates: DataFrame) -> None:
        report.write_version(reports.top_products_daily_from_lines(lines, n), report.next_version())

    keys = ["order_date", "product_id"]
    _refresh(spark, header_landing, item_landing, progress, batches_per_step, ["order_date"], keys, apply_step)
    report.compact_every(COMPACT_EVERY)
    return report


def refresh_store_outliers(
    spark: SparkSession,
    header_landing: str,
    item_landing: str,
    target: str,
    rows: int = 30,
    k: int = 2,
    batches_per_step: int = 1,
) -> VersionedTable:
    """Keep the store outlier report current, recomputing touched stores from their earliest touched day."""
    daily = VersionedTable(spark, f"{target}/daily", keys=["store_id", "sale_date"], rule="replace")
    report = VersionedTable(spark, f"{target}/report", keys=["store_id", "sale_date"], rule="replace")
    progress = VersionedTable(spark, f"{target}/_applied", keys=["batch"], rule="first")

    def apply_step(lines: DataFrame, store_days: DataFrame) -> None:
        daily.write_version(aggregates.daily_store_sales(lines), daily.next_version())
        earliest = store_days.groupBy("store_id").agg(
            F.min("order_date").alias("_from"),
            F.max(F.col("order_date").isNull().cast("int")).alias("_from_start"),
        )
        history = daily.current_for(earliest.select("store_id"))
        flagged = reports.outlier_flags(history, ["store_id"], rows, k)
        earliest = earliest.withColumnRenamed("store_id", "_store")
        flagged = flagged.join(earliest, flagged["store_id"].eqNullSafe(earliest["_store"])).drop("_store")
        changed = flagged.where((F.col("_from_start") == 1) | (F.col("sale_date") >= F.col("_from")))
        report.write_version(
            changed.select(
                "store_id",
                "sale_date",
                F.col("revenue").cast("double").alias("revenue"),
                F.col("trailing_mean").cast("double").alias("trailing_mean"),
                F.col("trailing_stddev").cast("double").alias("trailing_stddev"),
                "is_outlier",
            ),
            report.next_version(),
        )
        for table in (daily, report):
            table.compact_every(COMPACT_EVERY)

    store_day = ["store_id", "order_date"]
    _refresh(spark, header_landing, item_landing, progress, batches_per_step, store_day, store_day, apply_step)
    return report
