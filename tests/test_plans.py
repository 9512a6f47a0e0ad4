"""Physical plans: pruning, partial top-n, one window per baseline, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shopfloor.plans import analytics, approx, curated, reports
from shopfloor.sources.lake import stored


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top_products_prunes_columns_and_limits_before_the_shuffle(spark, sf01):
    plan = plan_text(reports.top_products_daily_at(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int,unit_price:double>" in plan


def test_store_outliers_uses_one_window_for_mean_and_deviation(spark, sf01):
    plan = plan_text(reports.store_outliers_at(spark, sf01))
    assert len(re.findall(r"^\(\d+\) Window$", plan, re.M)) == 1


def test_as_of_cutoff_is_pushed_into_the_scans(spark, sf01):
    plan = plan_text(analytics.daily_store_sales_as_of_at(spark, sf01))
    assert plan.count("LessThan(loaded_at") == 2


@pytest.mark.parametrize(
    "query",
    [
        reports.top_products_daily_at,
        reports.category_monthly_at,
        reports.store_outliers_at,
        analytics.revenue_reconciliation_at,
        analytics.order_summary_at,
        approx.approx_unique_customers_monthly_at,
        curated.invalid_order_items_at,
        curated.table_null_profile_at,
    ],
)
def test_no_python_evaluation(spark, sf01, query):
    plan = plan_text(query(spark, sf01))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def scans(df) -> list[str]:
    """Tables read by the plan that ran, those of reused exchanges once."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sorted(re.findall(r"FileScan parquet .*?/(\w+)\.parquet", plan))


def test_reconciliation_joins_the_fact_tables_once(spark, sf01):
    assert scans(analytics.revenue_reconciliation_at(spark, sf01)) == ["order_headers", "order_items", "products"]


def test_preview_joins_the_fact_tables_once(spark, sf01, monkeypatch):
    joined = []
    monkeypatch.setattr(reports, "stored", lambda df, path: joined.append(df) or stored(df, path))
    assert scans(reports.report_preview_at(spark, sf01)) == []
    assert len(joined) == 1
