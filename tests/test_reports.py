from __future__ import annotations

import pytest

from shopfloor.plans import reports
from tests.compare import assert_same


@pytest.mark.parametrize(
    "fn,sql",
    [
        (reports.top_products_daily_at, reports.TOP_PRODUCTS_DAILY_SQL),
        (reports.category_monthly_at, reports.CATEGORY_MONTHLY_SQL),
        (reports.store_outliers_at, reports.STORE_OUTLIERS_SQL),
    ],
    ids=["top_products_daily", "category_monthly", "store_outliers"],
)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_report_matches_reference_sql(spark, data_dir, fn, sql, scale):
    root = f"{data_dir}/{scale}"
    assert_same(fn(spark, root), sql, root)
