"""The nightly batch over curated tables, and the export of the raw zone."""

from __future__ import annotations

import datetime as dt
import os

from shopfloor.plans import jobs, nightly, raw_zone, reports
from shopfloor.schemas import CUSTOMERS, ITEM_UPLOADS, ORDER_HEADERS, ORDER_ITEMS, PRODUCTS, STORES
from shopfloor.sources.csv_io import read_table_csv
from shopfloor.sources.tables import RetailTables

T1, T2, DAY = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3), dt.date(2024, 1, 1)


def _inputs(spark, times: int = 1):
    """Made-up loads: two versions of order 1, a delivered line, and uploads that repeat ids or are broken."""
    orders = [(1, 5, 101, DAY, "card", T1), (1, 5, 102, DAY, "cash", T2), (2, 6, 101, DAY, "card", T1)]
    items = [(10, 1, 7, 2, 5.0, 0.0, T1), (11, 2, 7, 1, 3.0, 0.0, T1)]
    uploads = [
        ("b.csv", 1, "header"),
        ("b.csv", 2, "20,1,7,1,100,0"),
        ("a.csv", 1, "header"),
        ("a.csv", 3, "20,1,7,1,1.5,0"),
        ("a.csv", 2, "10,1,7,9,9,0"),
        ("a.csv", 4, "21,1,7,x,1,0"),
        ("a.csv", 5, "22,1"),
        ("a.csv", 6, "23,2,8,4,0.25,0"),
    ]
    frames = ((orders, ORDER_HEADERS), (items, ORDER_ITEMS), ([(7, "mug", "Home", 5.0), (8, "cup", None, 1.0)], PRODUCTS), (uploads, ITEM_UPLOADS))
    return [spark.createDataFrame(rows * times, schema) for rows, schema in frames]


def test_nightly_batch_merges_sources_and_repeats_change_nothing(spark, scratch_dir):
    first = nightly.run_curated_reports(*_inputs(spark), scratch_dir).collect()
    counts = {r["table_name"]: (r["row_count"], r["revenue_total"]) for r in first}
    assert counts == {
        "orders": (2, None),
        "order_items": (4, None),
        "rejected_uploads": (2, None),
        "top_products_daily": (2, 15.5),
        "category_monthly": (2, 15.5),
        "store_outliers": (2, 15.5),
    }
    lines = {r["order_item_id"]: r for r in spark.read.parquet(f"{scratch_dir}/curated/order_items").collect()}
    # A delivered line beats an uploaded one; of two uploaded ones the first file's counts.
    assert (lines[10]["quantity"], lines[20]["unit_price"], lines[20]["loaded_at"]) == (2, 1.5, None)
    stores = spark.read.parquet(f"{scratch_dir}/analytics/store_outliers").collect()
    assert {r["store_id"]: r["revenue"] for r in stores} == {102: 11.5, 101: 4.0}
    again = nightly.run_curated_reports(*_inputs(spark, 2), scratch_dir).collect()
    assert sorted(again, key=str) == sorted(first, key=str)


def test_nightly_reports_equal_those_over_the_curated_tables(spark, sf001, scratch_dir):
    got = {r["table_name"]: r["row_count"] for r in nightly.run_curated_reports_at(spark, sf001, scratch_dir).collect()}
    t = RetailTables(spark, sf001)
    orders, lines = (spark.read.parquet(f"{scratch_dir}/curated/{name}") for name in ("orders", "order_items"))
    assert got["orders"] == t.order_headers.select("order_id").distinct().count()
    assert got["order_items"] == lines.select("order_item_id").distinct().count() > t.order_items.select("order_item_id").distinct().count()
    want = reports.top_products_daily(orders, lines).collect()
    got = spark.read.parquet(f"{scratch_dir}/analytics/top_products_daily").collect()
    assert sorted(got, key=str) == sorted(want, key=str)


def test_batches_leave_no_work_tables_behind(spark, sf001, scratch_dir):
    work = os.path.dirname(scratch_dir).removeprefix("file:")
    before = set(os.listdir(work))
    jobs.run_reports(spark, sf001, scratch_dir).collect()
    assert set(os.listdir(work)) - before == {os.path.basename(scratch_dir)}


def test_export_replaces_files_and_folders_and_keeps_every_value(spark, scratch_dir):
    _, items, products, _ = _inputs(spark, 2)
    # Made-up names with all that CSV has to protect.
    stores = spark.createDataFrame([(1, ' "A", B ', ""), (2, "línea\nnueva", None), (3, "x\\", " ' ")], STORES)
    customers = spark.createDataFrame([(1, None, "Vic ", None), (1, None, "Vic ", None)], CUSTOMERS)
    headers = _inputs(spark)[0]
    folder = scratch_dir.removeprefix("file:")
    os.makedirs(folder)
    with open(f"{folder}/stores.csv", "w") as f:
        f.write("store_id,store_name,city\n99,old,old\n")

    def export() -> dict:
        rows = raw_zone.export_raw_zone(stores, products, customers, headers, items, scratch_dir).collect()
        return {r["table_name"]: (r["row_count"], r["null_count"]) for r in rows}

    want = {"stores": (3, 1), "products": (2, 1), "customers": (1, 2), "orders": (2, 0), "order_items": (2, 0)}
    assert export() == want and export() == want
    assert sorted(read_table_csv(spark, scratch_dir, "stores", STORES).collect()) == sorted(stores.collect())
    orders = {r["order_id"]: r["store_id"] for r in jobs.read_raw_csv(spark, scratch_dir)[0].collect()}
    assert orders == {1: 102, 2: 101}


def test_numeric_csv_tables_are_split_over_tasks(spark, scratch_dir):
    folder = scratch_dir.removeprefix("file:")
    os.makedirs(folder)
    with open(f"{folder}/order_items.csv", "w") as f:
        f.write("order_item_id,order_id,product_id,quantity,unit_price,discount\n")
        f.writelines(f"{i},{i},1,1,1.5,0\n" for i in range(300_000))
    schema = raw_zone.CSV_SCHEMAS["order_items"]
    lines = read_table_csv(spark, scratch_dir, "order_items", schema)
    assert lines.rdd.getNumPartitions() > 1 and lines.count() == 300_000
