"""The three published reports and the building blocks they are made of.

* top_products_daily: best-selling products of each day by revenue, top ten
  ranks with ties.
* category_monthly: distinct customers, distinct orders, revenue and average
  ticket per calendar month and product category.
* store_outliers: every store-day with its trailing 30-row baseline and a flag
  for unusually high revenue.

Functions named `*_at(spark, root)` read the raw tables under `root` and return
the report as a DataFrame; the others take DataFrames and compose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.money import average_ticket, exceeds_baseline
from shopfloor.operators import aggregates, joins, windows
from shopfloor.sources.lake import stored, work_folder
from shopfloor.sources.tables import RetailTables

REPORT_NAMES = ("top_products_daily", "category_monthly", "store_outliers")


def _dbl(name: str) -> Column:
    return F.col(name).cast("double").alias(name)


# ---------------------------------------------------------------- building blocks


def order_lines_report(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Header-line pairs with the exact line amount, amount published as a double."""
    return joins.order_lines(headers, items).withColumn("amount", F.col("amount").cast("double"))


def daily_product_sales_report(headers: DataFrame, items: DataFrame) -> DataFrame:
    daily = aggregates.daily_product_sales(joins.order_lines(headers, items))
    return daily.select("sale_date", "product_id", "units", _dbl("revenue"))


def daily_store_sales_report(headers: DataFrame, items: DataFrame) -> DataFrame:
    daily = aggregates.daily_store_sales(joins.order_lines(headers, items))
    return daily.select("store_id", "sale_date", _dbl("revenue"))


def monthly_category_sales_report(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    lines = joins.with_category(joins.order_lines(headers, items), products)
    monthly = aggregates.monthly_category_sales(lines)
    return monthly.select("sale_month", "category", "unique_customers", "order_count", _dbl("revenue"))


def product_rank(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Every day-product row with its revenue rank within the day (no row removed)."""
    daily = aggregates.daily_product_sales(joins.order_lines(headers, items))
    ranked = windows.rank_within(daily, ["sale_date"], "revenue", "revenue_rank")
    return ranked.select("sale_date", "product_id", "units", _dbl("revenue"), "revenue_rank")


def top_n_with_ties(headers: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """Top `n` products per day by units sold, keeping every product tied at the cut."""
    daily = aggregates.daily_product_sales(joins.order_lines(headers, items))
    top = windows.top_n_per_group(daily, ["sale_date"], "units", n, "unit_rank")
    return top.select("sale_date", "product_id", "units", _dbl("revenue"), "unit_rank")


def trailing_stats_report(headers: DataFrame, items: DataFrame, rows: int = 30) -> DataFrame:
    daily = aggregates.daily_store_sales(joins.order_lines(headers, items))
    stats = windows.trailing_stats(daily, ["store_id"], "sale_date", "revenue", rows)
    return stats.select(
        "store_id", "sale_date", _dbl("revenue"), _dbl("trailing_mean"), _dbl("trailing_stddev")
    )


# ---------------------------------------------------------------- the reports


def top_products_daily_from_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    daily = aggregates.daily_product_sales(lines)
    top = windows.top_n_per_group(daily, ["sale_date"], "revenue", n, "revenue_rank")
    return top.select("sale_date", "product_id", "units", _dbl("revenue"), "revenue_rank")


def top_products_daily(headers: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """Best-selling products of each day by revenue, ranks `n` or better, ties kept."""
    return top_products_daily_from_lines(joins.order_lines(headers, items), n)


def category_monthly_from_lines(category_lines: DataFrame, category: str = "category") -> DataFrame:
    monthly = aggregates.monthly_category_sales(category_lines, category)
    return monthly.select(
        "sale_month",
        "category",
        "unique_customers",
        "order_count",
        _dbl("revenue"),
        average_ticket("revenue", "order_count").cast("double").alias("avg_ticket"),
    )


def category_monthly(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Customers, orders, revenue and average ticket per month and category as stored.

    The average ticket is the category's spend per order containing that
    category, so an order spanning two categories counts in both.
    """
    return category_monthly_from_lines(joins.with_category(joins.order_lines(headers, items), products))


def outlier_flags(daily: DataFrame, keys: list[str], rows: int = 30, k: int = 2) -> DataFrame:
    """Trailing baseline over `rows` rows and the strict one-sided outlier flag."""
    stats = windows.trailing_stats(daily, keys, "sale_date", "revenue", rows)
    return stats.withColumn(
        "is_outlier", exceeds_baseline("revenue", "trailing_mean", "trailing_stddev", k)
    )


def store_outliers_from_lines(lines: DataFrame, rows: int = 30, k: int = 2) -> DataFrame:
    flagged = outlier_flags(aggregates.daily_store_sales(lines), ["store_id"], rows, k)
    return flagged.select(
        "store_id",
        "sale_date",
        _dbl("revenue"),
        _dbl("trailing_mean"),
        _dbl("trailing_stddev"),
        "is_outlier",
    )


def store_outliers(headers: DataFrame, items: DataFrame, rows: int = 30, k: int = 2) -> DataFrame:
    """Every store-day with its trailing baseline and a flag for unusually high revenue.

    The window is partitioned by store but runs after the daily aggregation,
    so each task sorts at most one row per store and day.
    """
    return store_outliers_from_lines(joins.order_lines(headers, items), rows, k)


# ---------------------------------------------------------------- ordering and preview

# Published sort order of each report: (column, ascending). Ascending puts
# nulls first and descending puts them last.
REPORT_ORDER: dict[str, list[tuple[str, bool]]] = {
    "top_products_daily": [("sale_date", True), ("revenue_rank", True), ("product_id", True)],
    "category_monthly": [("sale_month", False), ("category", True)],
    "store_outliers": [("store_id", True), ("sale_date", True)],
}


def report_order(report: str) -> list[Column]:
    return [
        F.col(c).asc_nulls_first() if ascending else F.col(c).desc_nulls_last()
        for c, ascending in REPORT_ORDER[report]
    ]


def in_report_order(df: DataFrame, report: str) -> DataFrame:
    """The report sorted in its published order (a range shuffle; used only to publish)."""
    return df.orderBy(*report_order(report))


def _field_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType.simpleString()
    c = F.col(name)
    if dtype == "double":
        text = c.cast("decimal(38,2)").cast("string")
    elif dtype == "date":
        text = F.date_format(c, "yyyy-MM-dd")
    elif dtype == "boolean":
        text = F.when(c, F.lit("true")).otherwise(F.lit("false"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def preview(df: DataFrame, report: str, n: int = 5) -> DataFrame:
    """The first `n` rows of a report in published order, each rendered as one text line.

    The sort with a limit is planned as a top-n per task (TakeOrderedAndProject),
    so only n rows per task reach the final step.
    """
    order = report_order(report)
    first = df.orderBy(*order).limit(n)
    text = F.concat_ws(",", *[_field_text(df, c) for c in df.columns])
    # At most n rows remain, already in one partition, so an unpartitioned
    # window only numbers them.
    position = F.row_number().over(Window.orderBy(*order))
    return first.select(
        F.lit(report).alias("report"), position.cast("int").alias("position"), text.alias("row_text")
    )


def report_preview(headers: DataFrame, items: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """First `n` rows of each of the three reports, as the batch job prints them.

    All three start from one header-line join, written once to a work folder that
    is removed afterwards; only the `n` lines of each report come to the driver.
    """
    spark = headers.sparkSession
    with work_folder(spark, "preview_lines") as folder:
        lines = stored(joins.order_lines(headers, items), folder)
        first = (
            preview(top_products_daily_from_lines(lines), "top_products_daily", n)
            .unionByName(preview(category_monthly_from_lines(joins.with_category(lines, products)), "category_monthly", n))
            .unionByName(preview(store_outliers_from_lines(lines), "store_outliers", n))
        )
        return spark.createDataFrame(first.collect(), first.schema)


# ---------------------------------------------------------------- root-level entry points


def order_lines_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return order_lines_report(t.order_headers, t.order_items)


def lines_with_category_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return joins.lines_with_category(t.order_headers, t.order_items, t.products)


def daily_product_sales_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return daily_product_sales_report(t.order_headers, t.order_items)


def monthly_category_sales_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return monthly_category_sales_report(t.order_headers, t.order_items, t.products)


def daily_store_sales_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return daily_store_sales_report(t.order_headers, t.order_items)


def product_rank_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return product_rank(t.order_headers, t.order_items)


def top_n_with_ties_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return top_n_with_ties(t.order_headers, t.order_items)


def trailing_stats_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return trailing_stats_report(t.order_headers, t.order_items)


def top_products_daily_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return top_products_daily(t.order_headers, t.order_items)


def category_monthly_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return category_monthly(t.order_headers, t.order_items, t.products)


def store_outliers_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return store_outliers(t.order_headers, t.order_items)


def report_preview_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return report_preview(t.order_headers, t.order_items, t.products)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of the reports over the raw tables registered as
# views under their own names, in integer cents where rounding matters.

ORDER_LINES_SQL_CTE = """
lines AS (
    SELECT h.order_id, h.customer_id, h.store_id, h.order_date,
           i.order_item_id, i.product_id, i.quantity, i.unit_price,
           CAST(i.quantity AS DECIMAL(10,0)) * CAST(i.unit_price AS DECIMAL(18,6)) AS amount
    FROM order_headers h JOIN order_items i ON h.order_id = i.order_id
)"""

TOP_PRODUCTS_DAILY_SQL = f"""
WITH {ORDER_LINES_SQL_CTE},
daily AS (
    SELECT order_date AS sale_date, product_id, SUM(quantity) AS units, ROUND(SUM(amount), 2) AS revenue
    FROM lines GROUP BY order_date, product_id
),
ranked AS (
    SELECT *, RANK() OVER (PARTITION BY sale_date ORDER BY revenue DESC NULLS LAST) AS revenue_rank FROM daily
)
SELECT sale_date, product_id, CAST(units AS BIGINT) AS units, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue_rank AS INTEGER) AS revenue_rank
FROM ranked WHERE revenue_rank <= 10
"""

CATEGORY_MONTHLY_SQL = f"""
WITH {ORDER_LINES_SQL_CTE},
monthly AS (
    SELECT strftime(l.order_date, '%Y-%m') AS sale_month, p.category,
           COUNT(DISTINCT l.customer_id) AS unique_customers, COUNT(DISTINCT l.order_id) AS order_count,
           CAST(ROUND(SUM(l.amount), 2) * 100 AS BIGINT) AS cents
    FROM lines l JOIN products p ON l.product_id = p.product_id
    GROUP BY 1, 2
)
SELECT sale_month, category, CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(order_count AS BIGINT) AS order_count, cents / 100.0 AS revenue,
       sign(cents) * ((2 * abs(cents) + order_count) // (2 * order_count)) / 100.0 AS avg_ticket
FROM monthly
"""

STORE_OUTLIERS_SQL = f"""
WITH {ORDER_LINES_SQL_CTE},
daily AS (
    SELECT store_id, order_date AS sale_date, CAST(ROUND(SUM(amount), 2) * 100 AS BIGINT) AS cents
    FROM lines GROUP BY store_id, order_date
),
framed AS (
    SELECT *, COUNT(cents) OVER w AS n, SUM(cents) OVER w AS s, STDDEV_SAMP(cents) OVER w AS sd
    FROM daily
    WINDOW w AS (PARTITION BY store_id ORDER BY sale_date ASC NULLS FIRST
                 ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
baseline AS (
    SELECT *,
           CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) END AS mean_cents,
           CASE WHEN n >= 2 THEN CAST(floor(sd + 0.5) AS BIGINT) ELSE 0 END AS sd_cents
    FROM framed
)
SELECT store_id, sale_date, cents / 100.0 AS revenue, mean_cents / 100.0 AS trailing_mean,
       sd_cents / 100.0 AS trailing_stddev,
       COALESCE(cents > mean_cents + 2 * sd_cents, false) AS is_outlier
FROM baseline
"""

LINES_WITH_CATEGORY_SQL = f"""
WITH {ORDER_LINES_SQL_CTE}
SELECT l.order_id, l.customer_id, l.order_date, l.product_id, l.quantity, l.unit_price,
       CAST(l.amount AS DOUBLE) AS amount, p.category, strftime(l.order_date, '%Y-%m') AS sale_month
FROM lines l JOIN products p ON l.product_id = p.product_id
"""

ORDER_LINES_SQL = f"""
WITH {ORDER_LINES_SQL_CTE}
SELECT order_id, customer_id, store_id, order_date, order_item_id, product_id, quantity, unit_price,
       CAST(amount AS DOUBLE) AS amount
FROM lines
"""

DAILY_PRODUCT_SALES_SQL = f"""
WITH {ORDER_LINES_SQL_CTE}
SELECT order_date AS sale_date, product_id, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS revenue
FROM lines GROUP BY order_date, product_id
"""

DAILY_STORE_SALES_SQL = f"""
WITH {ORDER_LINES_SQL_CTE}
SELECT store_id, order_date AS sale_date, CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS revenue
FROM lines GROUP BY store_id, order_date
"""

MONTHLY_CATEGORY_SALES_SQL = f"""
WITH {ORDER_LINES_SQL_CTE}
SELECT strftime(l.order_date, '%Y-%m') AS sale_month, p.category,
       COUNT(DISTINCT l.customer_id) AS unique_customers, COUNT(DISTINCT l.order_id) AS order_count,
       CAST(ROUND(SUM(l.amount), 2) AS DOUBLE) AS revenue
FROM lines l JOIN products p ON l.product_id = p.product_id
GROUP BY 1, 2
"""

PRODUCT_RANK_SQL = f"""
SELECT *, CAST(RANK() OVER (PARTITION BY sale_date ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM ({DAILY_PRODUCT_SALES_SQL})
"""

TOP_N_WITH_TIES_SQL = f"""
SELECT * FROM (
    SELECT *, CAST(RANK() OVER (PARTITION BY sale_date ORDER BY units DESC NULLS LAST) AS INTEGER) AS unit_rank
    FROM ({DAILY_PRODUCT_SALES_SQL})
) WHERE unit_rank <= 10
"""

TRAILING_STATS_SQL = f"""
SELECT store_id, sale_date, revenue, trailing_mean, trailing_stddev FROM ({STORE_OUTLIERS_SQL})
"""
