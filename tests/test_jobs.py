"""The batch job end to end: generated CSV in, published Parquet out, reruns and failures."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shopfloor.plans import jobs, reports
from shopfloor.plans.generation import generate_dataset
from shopfloor.sources.lake import lake_paths, new_work_folder, write_report


def totals(df):
    return {r.report: (r.row_count, r.revenue_total) for r in df.collect()}


def test_generated_dataset_through_the_job_twice(spark):
    root = new_work_folder(spark, "lake")
    raw, _ = lake_paths(root)
    generate_dataset(spark, raw, orders=800)
    first = totals(jobs.run_reports_in_lake(spark, root, "csv"))
    assert set(first) == set(reports.REPORT_NAMES)
    assert all(rows > 0 for rows, _ in first.values())
    assert totals(jobs.run_reports_in_lake(spark, root, "csv")) == first


def test_missing_input_fails_before_writing(spark, sf001):
    analytics = new_work_folder(spark, "analytics")
    with pytest.raises(Exception):
        jobs.run_reports(spark, sf001 + "/no-such-folder", analytics)
    with pytest.raises(Exception):
        spark.read.parquet(analytics).count()


def test_rerun_replaces_stale_and_partial_folders(spark, sf001):
    analytics = new_work_folder(spark, "analytics")
    clean = totals(jobs.run_reports(spark, sf001, new_work_folder(spark, "analytics")))
    stale = spark.createDataFrame([(1,)], "x int")
    write_report(stale, f"{analytics}/top_products_daily")
    stale.write.parquet(f"{analytics}/category_monthly/_temporary/0/task_0000")
    assert totals(jobs.run_reports(spark, sf001, analytics)) == clean


def test_csv_round_trip_keeps_text_and_nulls(spark):
    folder = new_work_folder(spark, "csv")
    # Made-up rows with commas, quotes, blanks, non-ASCII letters, empty strings and nulls.
    rows = [(1, 'Logroño, "x"', " padded "), (2, "", None), (3, None, "línea\\nnueva")]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    back = jobs.csv_roundtrip(spark, df, folder)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])


def test_csv_reads_permissively_by_position(spark, scratch_dir):
    from shopfloor.schemas import ORDERS_CSV
    from shopfloor.sources.csv_io import read_csv

    # Made-up order rows with a bad integer, a bad date, a short row, a long row and CRLF endings.
    text = (
        "order_id,customer_id,store_id,order_date,payment_method\r\n"
        "1,3.0,7,2024-01-02,card\r\n"
        "2,4,8,02/01/2024,\"Logroño, \"\"x\"\"\"\r\n"
        "3,5\r\n"
        "4,6,9,2024-01-03,cash,extra\r\n"
    )
    folder = scratch_dir.removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "orders.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    rows = sorted(tuple(r) for r in read_csv(spark, scratch_dir, ORDERS_CSV).collect())
    assert rows == [
        (1, None, 7, dt.date(2024, 1, 2), "card"),
        (2, 4, 8, None, 'Logroño, "x"'),
        (3, 5, None, None, None),
        (4, 6, 9, dt.date(2024, 1, 3), "cash"),
    ]


def test_command_line_generates_and_publishes(tmp_path):
    import subprocess
    import sys

    root = tmp_path / "lake"
    def run(*args):
        return subprocess.run(
            [sys.executable, "-m", "shopfloor", *args],
            capture_output=True,
            text=True,
            timeout=600,
            cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
        )

    generated = run("generate", str(root / "raw"), "--orders", "300")
    assert generated.returncode == 0, generated.stderr[-2000:]
    published = run("run-reports", str(root), "--format", "csv")
    assert published.returncode == 0, published.stderr[-2000:]
    assert {p.name for p in (root / "analytics").iterdir()} >= set(reports.REPORT_NAMES)
