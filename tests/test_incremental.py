"""Incremental merges and refreshes: equal to the batch answers, safe to re-run and to resume."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopfloor.functions.calendar import utc_date
from shopfloor.operators import curation
from shopfloor.plans import incremental, reports
from shopfloor.sources.lake import new_work_folder
from shopfloor.sources.tables import RetailTables


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(spark, rows, purpose):
    folder = new_work_folder(spark, purpose)
    rows.withColumn(incremental.LOAD_DATE, utc_date("loaded_at")).repartition(8, incremental.LOAD_DATE).write.partitionBy(
        incremental.LOAD_DATE
    ).parquet(folder)
    return folder


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return RetailTables(spark, sf001)


@pytest.fixture(scope="module")
def landed(spark, raw):
    return land(spark, raw.order_headers, "headers"), land(spark, raw.order_items, "items")


def test_merge_order_loads_keeps_latest_version(spark, raw, landed):
    table = incremental.merge_order_loads(spark, landed[0], new_work_folder(spark, "orders"))
    expected = curation.latest_order_headers(raw.order_headers, with_history=False)
    assert same_rows(table.current(), expected)


def test_lines_merged_in_one_step_are_read_back_without_a_shuffle(spark, landed):
    table = incremental.merge_item_loads(spark, landed[1], new_work_folder(spark, "items"))
    assert "Exchange" not in table.current()._jdf.queryExecution().toString()


def test_merge_item_loads_inserts_each_line_once(spark, raw, landed):
    table = incremental.merge_item_loads(spark, landed[1], new_work_folder(spark, "items"))
    assert same_rows(table.current(), curation.dedupe_order_items(raw.order_items))


def test_refreshes_equal_the_full_reports(spark, raw, landed):
    headers, items = landed
    top = incremental.refresh_top_products(spark, headers, items, new_work_folder(spark, "top"), batches_per_step=30)
    assert same_rows(top.current(), reports.top_products_daily(raw.order_headers, raw.order_items))
    outliers = incremental.refresh_store_outliers(
        spark, headers, items, new_work_folder(spark, "outliers"), batches_per_step=30
    )
    assert same_rows(outliers.current(), reports.store_outliers(raw.order_headers, raw.order_items))


def test_merging_nothing_gives_empty_tables(spark, raw):
    empty = new_work_folder(spark, "empty")
    raw.order_headers.limit(0).withColumn(incremental.LOAD_DATE, utc_date("loaded_at")).write.parquet(empty)
    assert incremental.merge_order_loads(spark, empty, new_work_folder(spark, "orders")).current().collect() == []


def test_each_date_of_a_merge_is_applied_in_order(spark):
    """Made-up deliveries of one line on three days, landed together and one by one."""
    rows = [(1, v, day) for v, day in ((30, "2024-01-03"), (10, "2024-01-01"), (20, "2024-01-02"))]
    loads = spark.createDataFrame(rows, "order_item_id long, quantity int, day string").select(
        "order_item_id", "quantity", F.to_date("day").alias(incremental.LOAD_DATE)
    )
    landing = new_work_folder(spark, "landing")
    loads.write.parquet(landing)
    for per_step in (None, 1):
        table = incremental.merge_item_loads(spark, landing, new_work_folder(spark, "items"), per_step)
        assert [r["quantity"] for r in table.current().collect()] == [10]


def test_a_load_day_that_lands_late_is_merged_after_compaction(spark, raw, monkeypatch):
    monkeypatch.setattr(incremental, "COMPACT_EVERY", 2)
    rows = raw.order_headers.withColumn("load_date", F.to_date("loaded_at")).cache()
    days = [r[0] for r in rows.select("load_date").distinct().orderBy("load_date").limit(3).collect()]
    landing, target = new_work_folder(spark, "late-landing"), new_work_folder(spark, "late-target")
    rows.where(F.col("load_date").isin(days[1:])).write.parquet(landing)
    incremental.merge_order_loads(spark, landing, target)
    rows.where(F.col("load_date") == days[0]).write.mode("append").parquet(landing)
    table = incremental.merge_order_loads(spark, landing, target)
    landed = rows.where(F.col("load_date").isin(days)).drop("load_date")
    assert same_rows(table.current(), curation.latest_order_headers(landed, with_history=False))


def test_a_refresh_joins_orders_and_lines_once_for_all_steps(spark, landed, monkeypatch):
    joined = []
    original = incremental.joins.order_lines
    monkeypatch.setattr(incremental.joins, "order_lines", lambda *a: joined.append(1) or original(*a))
    for refresh in (incremental.refresh_top_products, incremental.refresh_store_outliers):
        refresh(spark, *landed, new_work_folder(spark, "once"), batches_per_step=150)
    assert len(joined) == 2


def test_a_refresh_adds_dates_that_land_late(spark, raw):
    """The middle load dates land after the others were applied, headers and lines of some orders on either side."""
    headers, items = (t.withColumn(incremental.LOAD_DATE, utc_date("loaded_at")) for t in (raw.order_headers, raw.order_items))
    late = F.col(incremental.LOAD_DATE).between("2024-03-01", "2024-07-31")
    folders = new_work_folder(spark, "late-headers"), new_work_folder(spark, "late-items")
    top, outliers = new_work_folder(spark, "top"), new_work_folder(spark, "outliers")
    for arrived in (~late, late):
        for rows, folder in zip((headers, items), folders, strict=True):
            rows.where(arrived).write.mode("append").parquet(folder)
        a = incremental.refresh_top_products(spark, *folders, top, batches_per_step=100)
        b = incremental.refresh_store_outliers(spark, *folders, outliers, batches_per_step=100)
    assert same_rows(a.current(), reports.top_products_daily(raw.order_headers, raw.order_items))
    assert same_rows(b.current(), reports.store_outliers(raw.order_headers, raw.order_items))
