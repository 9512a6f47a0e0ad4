"""Further analyses on the joined order lines: cities, customers, cohorts,
baskets, discounts, payment methods, rankings and reconciliations.

Each analysis is a DataFrame function over the raw tables; `*_at(spark, root)`
variants read the tables under `root`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.calendar import month_label
from shopfloor.functions.labels import clean_label
from shopfloor.functions.money import CENTS, average_ticket, exceeds_baseline, line_amount, money_sum, ratio_half_up
from shopfloor.operators import aggregates, curation, joins, windows
from shopfloor.operators.tasks import tasks_for
from shopfloor.plans import reports
from shopfloor.sources.tables import RetailTables


def _dbl(name: str) -> Column:
    return F.col(name).cast("double").alias(name)


def store_city_monthly(headers: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct active stores per store city (as stored) and month."""
    lines = joins.with_store_city(joins.order_lines(headers, items), stores)
    out = lines.groupBy("city", month_label("order_date").alias("sale_month")).agg(
        money_sum("amount").alias("revenue"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("store_id").alias("store_count"),
    )
    return out.select("city", "sale_month", _dbl("revenue"), "order_count", "store_count")


def customer_totals(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Lifetime orders, revenue and first and last purchase day per known customer id.

    Lines are first summed per (customer, order), a shuffle on both keys that
    spreads even a customer holding a large share of all orders; the
    per-customer step then only combines counts, sums and extremes, which
    Spark pre-aggregates inside each task.
    """
    tasks = tasks_for(headers, items)
    headers, items = (df.repartition(tasks, "order_id") for df in (headers, items))
    lines = joins.order_lines(headers, items).where(F.col("customer_id").isNotNull())
    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.sum("amount").alias("amount"), F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    out = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        money_sum("amount").alias("revenue"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
    )
    return out.select("customer_id", "order_count", _dbl("revenue"), "first_order_date", "last_order_date")


def late_line_revenue_by_store(headers: DataFrame, items: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Lines and revenue per store and month that loaded `lateness_days` or more after 00:00 UTC of their sale day.

    These are the dated lines that the late cutoff stream leaves out.
    """
    h = headers.where(F.col("order_date").isNotNull()).select("order_id", "store_id", "order_date")
    i = items.select("order_id", "loaded_at", line_amount().alias("amount"))
    deadline = F.timestamp_seconds((F.unix_date("order_date").cast("long") + lateness_days) * 86_400)
    late = h.join(i, "order_id").where(F.col("loaded_at") >= deadline)
    out = late.groupBy("store_id", month_label("order_date").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("late_line_count"), money_sum("amount").alias("late_revenue")
    )
    return out.select("store_id", "sale_month", "late_line_count", _dbl("late_revenue"))


def store_weekday_profile(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Days with sales and their mean revenue per store and weekday, 1 for Monday to 7 for Sunday."""
    lines = joins.order_lines(headers, items).where(F.col("order_date").isNotNull())
    daily = aggregates.daily_store_sales(lines)
    out = daily.groupBy("store_id", (F.weekday("sale_date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("sales_days"), F.sum("revenue").alias("revenue"), F.count("revenue").alias("_days")
    )
    mean = ratio_half_up("revenue", "_days").cast("double").alias("mean_revenue")
    return out.select("store_id", "weekday", "sales_days", mean)


def signup_cohorts(customers: DataFrame, headers: DataFrame, items: DataFrame) -> DataFrame:
    """Active customers, orders and revenue per signup-month cohort and sale month.

    Lines are first summed per (customer, order, sale month), which shrinks
    them before the join with the customer dimension; adaptive execution
    splits the guest account's large join partition if it is skewed.
    """
    per_order = (
        joins.order_lines(headers, items)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id", month_label("order_date").alias("sale_month"))
        .agg(F.sum("amount").alias("amount"))
    )
    cohort = curation.dedupe_customers(customers).select(
        "customer_id", month_label("signup_date").alias("cohort_month")
    )
    out = per_order.join(cohort, "customer_id").groupBy("cohort_month", "sale_month").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("amount").alias("revenue"),
    )
    return out.select("cohort_month", "sale_month", "active_customers", "order_count", _dbl("revenue"))


def basket_sizes(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Number of orders by distinct lines per order (0 for orders without lines).

    Distinct (order, line) pairs are found first with a shuffle on both keys,
    so an order with a very large number of lines is spread over many tasks;
    counting them per order is then combined inside each task.
    """
    orders = headers.select("order_id").distinct()
    lines = (
        items.select("order_id", "order_item_id")
        .repartition(tasks_for(items), "order_id", "order_item_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    sized = orders.join(lines, "order_id", "left").select(
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count")
    )
    return sized.groupBy("line_count").agg(F.count(F.lit(1)).alias("order_count"))


def order_summary(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One fact row per current order with lines: lines, units, basket value, categories."""
    current = curation.latest_order_headers(headers, with_history=False).select(
        "order_id", "customer_id", "store_id", "order_date"
    )
    lines = curation.dedupe_order_items(items).select(
        "order_id", "order_item_id", "product_id", "quantity", line_amount().alias("amount")
    )
    lines = lines.join(products.select("product_id", "category"), "product_id", "left")
    per_order = lines.groupBy("order_id").agg(
        F.count_distinct("order_item_id").alias("line_count"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum("amount").alias("basket_value"),
        F.count_distinct("category").alias("category_count"),
    )
    return current.join(per_order, "order_id").select(
        "order_id",
        "customer_id",
        "store_id",
        "order_date",
        "line_count",
        "units",
        _dbl("basket_value"),
        "category_count",
    )


def discount_given_monthly(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Value at list price, value paid and discount given per month and category."""
    lines = joins.with_list_price(joins.order_lines(headers, items), products).where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("list_price").isNotNull()
    )
    out = lines.groupBy("sale_month", "category").agg(
        money_sum(line_amount("quantity", "list_price")).alias("list_value"),
        money_sum("amount").alias("paid_value"),
    )
    return out.select(
        "sale_month",
        "category",
        _dbl("list_value"),
        _dbl("paid_value"),
        (F.col("list_value") - F.col("paid_value")).cast("double").alias("discount_given"),
    )


def new_customers_monthly(headers: DataFrame) -> DataFrame:
    """Active, new and returning customers per calendar month."""
    active = (
        headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_label("order_date").alias("sale_month"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("sale_month").alias("sale_month"))
    new = first.groupBy("sale_month").agg(F.count(F.lit(1)).alias("new_customers"))
    per_month = active.groupBy("sale_month").agg(F.count(F.lit(1)).alias("active_customers"))
    out = per_month.join(new, "sale_month", "left").fillna(0, ["new_customers"])
    return out.select(
        "sale_month",
        "active_customers",
        "new_customers",
        (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
    )


def category_monthly_normalized(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """category_monthly with categories trimmed and lower-cased (empty becomes null)."""
    clean = products.select("product_id", clean_label("category").alias("category"))
    lines = joins.with_category(joins.order_lines(headers, items), clean)
    return reports.category_monthly_from_lines(lines)


def product_daily_outliers(headers: DataFrame, items: DataFrame, rows: int = 30, k: int = 2) -> DataFrame:
    """Per product and day: revenue against the product's trailing `rows`-row baseline."""
    daily = aggregates.daily_product_sales(joins.order_lines(headers, items))
    flagged = reports.outlier_flags(daily, ["product_id"], rows, k)
    return flagged.select(
        "product_id",
        "sale_date",
        _dbl("revenue"),
        _dbl("trailing_mean"),
        _dbl("trailing_stddev"),
        "is_outlier",
    )


def payment_mix_by_store(headers: DataFrame) -> DataFrame:
    """Share of each store's current orders by cleaned payment method."""
    current = curation.latest_order_headers(headers, with_history=False)
    counts = current.groupBy("store_id", clean_label("payment_method").alias("method")).agg(
        F.count(F.lit(1)).alias("order_count")
    )
    store_total = F.sum("order_count").over(Window.partitionBy("store_id"))
    return counts.select("store_id", "method", "order_count", (F.col("order_count") / store_total).alias("share"))


def store_rank_monthly(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Stores ranked by revenue within each month, ties sharing a rank, null revenue last.

    Lines are summed per (month, store, order) first, so the distinct order
    count of a store holding a large share of all orders is spread over many
    tasks before the per-store step combines it.
    """
    lines = joins.order_lines(headers, items).withColumn("sale_month", month_label("order_date"))
    per_order = lines.groupBy("sale_month", "store_id", "order_id").agg(F.sum("amount").alias("amount"))
    monthly = per_order.groupBy("sale_month", "store_id").agg(
        money_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("order_count")
    )
    ranked = windows.rank_within(monthly, ["sale_month"], "revenue", "store_rank")
    return ranked.select("sale_month", "store_id", _dbl("revenue"), "order_count", "store_rank")


def payment_method_monthly(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, customers, revenue and average ticket per month and payment method as stored."""
    lines = joins.order_lines(headers, items, extra_header_columns=("payment_method",))
    monthly = aggregates.monthly_sales_by(lines, "payment_method")
    return monthly.select(
        "sale_month",
        "payment_method",
        "order_count",
        "unique_customers",
        _dbl("revenue"),
        average_ticket("revenue", "order_count").cast("double").alias("avg_ticket"),
    )


def store_outliers_calendar_30d(headers: DataFrame, items: DataFrame, days: int = 30, k: int = 2) -> DataFrame:
    """Store-day outlier flags against the previous `days` calendar days (not rows)."""
    daily = aggregates.daily_store_sales(joins.order_lines(headers, items)).where(
        F.col("sale_date").isNotNull()
    )
    stats = windows.calendar_trailing_stats(daily, ["store_id"], "sale_date", "revenue", days)
    flagged = stats.withColumn("is_outlier", exceeds_baseline("revenue", "trailing_mean", "trailing_stddev", k))
    return flagged.select(
        "store_id",
        "sale_date",
        _dbl("revenue"),
        _dbl("trailing_mean"),
        _dbl("trailing_stddev"),
        "is_outlier",
    )


def category_daily_top_products(headers: DataFrame, items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Top `n` products by revenue per day within each category as stored, ties kept."""
    lines = joins.with_category(joins.order_lines(headers, items), products)
    daily = lines.groupBy(F.col("order_date").alias("sale_date"), "category", "product_id").agg(
        F.sum("quantity").cast("long").alias("units"), money_sum("amount").alias("revenue")
    )
    top = windows.top_n_per_group(daily, ["sale_date", "category"], "revenue", n, "revenue_rank")
    return top.select("sale_date", "category", "product_id", "units", _dbl("revenue"), "revenue_rank")


DEFAULT_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def daily_store_sales_as_of(headers: DataFrame, items: DataFrame, cutoff: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily store revenue and line count from the rows loaded strictly before `cutoff`.

    The load-time filter is pushed into both Parquet scans.
    """
    limit = F.lit(cutoff).cast("timestamp")
    lines = joins.order_lines(headers.where(F.col("loaded_at") < limit), items.where(F.col("loaded_at") < limit))
    daily = aggregates.daily_store_sales(lines, with_line_count=True)
    return daily.select("store_id", "sale_date", _dbl("revenue"), "line_count")


def curated_lines(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Header-line pairs over the latest order versions and lines without repeats."""
    return joins.order_lines(
        curation.latest_order_headers(headers, with_history=False), curation.dedupe_order_items(items)
    )


def curated_top_products_daily(headers: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    return reports.top_products_daily_from_lines(curated_lines(headers, items), n)


def outlier_summary(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Per store: sales days, flagged days, and the first and last flagged day."""
    flagged = reports.store_outliers(headers, items)
    on_flag = F.when(F.col("is_outlier"), F.col("sale_date"))
    return flagged.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("store_days"),
        F.count(F.when(F.col("is_outlier"), 1)).alias("outlier_days"),
        F.min(on_flag).alias("first_outlier_date"),
        F.max(on_flag).alias("last_outlier_date"),
    )


def revenue_reconciliation(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue at line, product-day, store-day and category level, and the category gap.

    Every level is rounded per group and then summed per month, so the
    differences expose rounding and the lines the category report drops.
    The lines are first summed exactly per (day, store, product), the finest
    grain any level needs; exact sums add up, so every level is rolled up
    from that one aggregate and the join of the fact tables runs once.
    """
    lines = joins.order_lines(headers, items)
    grain = lines.groupBy("order_date", "store_id", "product_id").agg(F.sum("amount").alias("amount"))
    grain = grain.withColumn("sale_month", month_label("order_date"))

    def level(keys: list[str], name: str, source: DataFrame = grain) -> DataFrame:
        rounded = source.groupBy("sale_month", *keys).agg(money_sum("amount").alias("r"))
        return rounded.groupBy("sale_month").agg(F.sum("r").cast(CENTS).alias(name))

    line_level = grain.groupBy("sale_month").agg(money_sum("amount").alias("line_revenue"))
    product_day = level(["order_date", "product_id"], "product_day_revenue")
    store_day = level(["order_date", "store_id"], "store_day_revenue")
    # An outer join keeps the rows of `grain` as the other levels need them, so that all share one join of the
    # fact tables; what no product matches counts for nothing.
    known = products.select("product_id", "category", F.lit(True).alias("known"))
    matched = grain.join(known, "product_id", "left").withColumn("amount", F.when(F.col("known"), F.col("amount")))
    category = level(["category"], "category_revenue", matched)
    out = line_level
    for part in (product_day, store_day, category):
        part = part.withColumnRenamed("sale_month", "_month")
        out = out.join(part, out["sale_month"].eqNullSafe(part["_month"]), "left").drop("_month")
    return out.select(
        "sale_month",
        _dbl("line_revenue"),
        _dbl("product_day_revenue"),
        _dbl("store_day_revenue"),
        _dbl("category_revenue"),
        (F.col("line_revenue") - F.col("category_revenue")).cast("double").alias("gap"),
    )


def category_outliers_daily(
    headers: DataFrame, items: DataFrame, products: DataFrame, rows: int = 30, k: int = 2
) -> DataFrame:
    """Per category (as stored) and day: revenue against the category's trailing `rows`-row baseline.

    The category counterpart of the store and product outlier reports: lines
    of unknown products drop, null categories and days form their own groups.
    """
    lines = joins.with_category(joins.order_lines(headers, items), products)
    daily = lines.groupBy("category", F.col("order_date").alias("sale_date")).agg(
        money_sum("amount").alias("revenue")
    )
    flagged = reports.outlier_flags(daily, ["category"], rows, k)
    return flagged.select(
        "category",
        "sale_date",
        _dbl("revenue"),
        _dbl("trailing_mean"),
        _dbl("trailing_stddev"),
        "is_outlier",
    )


def store_day_gaps(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Per store: its first and last sales day, days with and without sales, and the longest gap.

    Shows how far back a 30-row baseline reaches for each store: the more
    days without sales, the more calendar days its 30 rows span.
    """
    days = (
        joins.order_lines(headers, items)
        .where(F.col("order_date").isNotNull())
        .select("store_id", F.col("order_date").alias("sale_date"))
        .distinct()
    )
    previous = F.lag("sale_date").over(Window.partitionBy("store_id").orderBy("sale_date"))
    gaps = days.withColumn("_gap", F.datediff("sale_date", previous) - 1)
    out = gaps.groupBy("store_id").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap_days"),
    )
    calendar = (F.datediff("last_sale_date", "first_sale_date") + 1).cast("long")
    return out.select(
        "store_id",
        "first_sale_date",
        "last_sale_date",
        "active_days",
        (calendar - F.col("active_days")).alias("days_without_sales"),
        "longest_gap_days",
    )


def payment_method_monthly_normalized(headers: DataFrame, items: DataFrame) -> DataFrame:
    """payment_method_monthly with methods trimmed and lower-cased (empty becomes null)."""
    clean = headers.withColumn("payment_method", clean_label("payment_method"))
    return payment_method_monthly(clean, items)


def customer_repeat_rate_monthly(headers: DataFrame) -> DataFrame:
    """Per month: active customers, how many of them also ordered in the previous month, and the share.

    Each customer-month meets at most one customer-month of the month
    before (an equi-join on customer and month), so no pairs multiply.
    """
    active = (
        headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    earlier = active.select("customer_id", F.add_months("month", 1).alias("month"), F.lit(True).alias("_before"))
    marked = active.join(earlier, ["customer_id", "month"], "left")
    out = marked.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.col("_before")).alias("repeat_customers"),
    )
    return out.select(
        F.date_format("month", "yyyy-MM").alias("sale_month"),
        "active_customers",
        "repeat_customers",
        (F.col("repeat_customers") / F.col("active_customers")).alias("repeat_share"),
    )


# ---------------------------------------------------------------- root-level entry points


def _t(spark: SparkSession, root: str) -> RetailTables:
    return RetailTables(spark, root)


def store_city_monthly_at(spark, root):
    t = _t(spark, root)
    return store_city_monthly(t.order_headers, t.order_items, t.stores)


def customer_totals_at(spark, root):
    t = _t(spark, root)
    return customer_totals(t.order_headers, t.order_items)


def late_line_revenue_by_store_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return late_line_revenue_by_store(t.order_headers, t.order_items)


def store_weekday_profile_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return store_weekday_profile(t.order_headers, t.order_items)


def signup_cohorts_at(spark, root):
    t = _t(spark, root)
    return signup_cohorts(t.customers, t.order_headers, t.order_items)


def basket_sizes_at(spark, root):
    t = _t(spark, root)
    return basket_sizes(t.order_headers, t.order_items)


def order_summary_at(spark, root):
    t = _t(spark, root)
    return order_summary(t.order_headers, t.order_items, t.products)


def discount_given_monthly_at(spark, root):
    t = _t(spark, root)
    return discount_given_monthly(t.order_headers, t.order_items, t.products)


def new_customers_monthly_at(spark, root):
    return new_customers_monthly(_t(spark, root).order_headers)


def category_monthly_normalized_at(spark, root):
    t = _t(spark, root)
    return category_monthly_normalized(t.order_headers, t.order_items, t.products)


def product_daily_outliers_at(spark, root):
    t = _t(spark, root)
    return product_daily_outliers(t.order_headers, t.order_items)


def payment_mix_by_store_at(spark, root):
    return payment_mix_by_store(_t(spark, root).order_headers)


def store_rank_monthly_at(spark, root):
    t = _t(spark, root)
    return store_rank_monthly(t.order_headers, t.order_items)


def payment_method_monthly_at(spark, root):
    t = _t(spark, root)
    return payment_method_monthly(t.order_headers, t.order_items)


def store_outliers_calendar_30d_at(spark, root):
    t = _t(spark, root)
    return store_outliers_calendar_30d(t.order_headers, t.order_items)


def category_daily_top_products_at(spark, root):
    t = _t(spark, root)
    return category_daily_top_products(t.order_headers, t.order_items, t.products)


def daily_store_sales_as_of_at(spark, root):
    t = _t(spark, root)
    return daily_store_sales_as_of(t.order_headers, t.order_items)


def curated_top_products_daily_at(spark, root):
    t = _t(spark, root)
    return curated_top_products_daily(t.order_headers, t.order_items)


def outlier_summary_at(spark, root):
    t = _t(spark, root)
    return outlier_summary(t.order_headers, t.order_items)


def category_outliers_daily_at(spark, root):
    t = _t(spark, root)
    return category_outliers_daily(t.order_headers, t.order_items, t.products)


def store_day_gaps_at(spark, root):
    t = _t(spark, root)
    return store_day_gaps(t.order_headers, t.order_items)


def payment_method_monthly_normalized_at(spark, root):
    t = _t(spark, root)
    return payment_method_monthly_normalized(t.order_headers, t.order_items)


def customer_repeat_rate_monthly_at(spark, root):
    return customer_repeat_rate_monthly(_t(spark, root).order_headers)


def revenue_reconciliation_at(spark, root):
    t = _t(spark, root)
    return revenue_reconciliation(t.order_headers, t.order_items, t.products)



# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements over the raw tables registered as views under their
# own names; money is summed as exact decimals and tickets and means are
# rounded half up in integer cents.

_LINES = reports.ORDER_LINES_SQL_CTE
_LATEST_HEADERS = """
latest_headers AS (
    SELECT * FROM order_headers
    QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
)"""
_DEDUPED_ITEMS = """
deduped_items AS (
    SELECT * FROM order_items
    QUALIFY ROW_NUMBER() OVER (PARTITION BY order_item_id ORDER BY loaded_at DESC) = 1
)"""


def _ticket(cents: str, count: str) -> str:
    return f"sign({cents}) * ((2 * abs({cents}) + {count}) // (2 * {count})) / 100.0"


def _outliers_sql(daily_sql: str, key: str, frame: str) -> str:
    return f"""
WITH daily AS ({daily_sql}),
framed AS (
    SELECT *, COUNT(cents) OVER w AS n, SUM(cents) OVER w AS s, STDDEV_SAMP(cents) OVER w AS sd
    FROM daily
    WINDOW w AS (PARTITION BY {key} ORDER BY sale_date ASC NULLS FIRST {frame})
),
baseline AS (
    SELECT *,
           CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) END AS mean_cents,
           CASE WHEN n >= 2 THEN CAST(floor(sd + 0.5) AS BIGINT) ELSE 0 END AS sd_cents
    FROM framed
)
SELECT {key}, sale_date, cents / 100.0 AS revenue, mean_cents / 100.0 AS trailing_mean,
       sd_cents / 100.0 AS trailing_stddev, COALESCE(cents > mean_cents + 2 * sd_cents, false) AS is_outlier
FROM baseline
"""


STORE_CITY_MONTHLY_SQL = f"""
WITH {_LINES}
SELECT s.city, strftime(l.order_date, '%Y-%m') AS sale_month, CAST(ROUND(SUM(l.amount), 2) AS DOUBLE) AS revenue,
       COUNT(DISTINCT l.order_id) AS order_count, COUNT(DISTINCT l.store_id) AS store_count
FROM lines l JOIN stores s ON l.store_id = s.store_id
GROUP BY 1, 2
"""

CUSTOMER_TOTALS_SQL = f"""
WITH {_LINES}
SELECT customer_id, COUNT(DISTINCT order_id) AS order_count, CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS revenue,
       MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

LATE_LINE_REVENUE_BY_STORE_SQL = """
SELECT h.store_id, strftime(h.order_date, '%Y-%m') AS sale_month, COUNT(*) AS late_line_count,
       CAST(ROUND(SUM(i.quantity * CAST(i.unit_price AS DECIMAL(18,6))), 2) AS DOUBLE) AS late_revenue
FROM order_headers h JOIN order_items i ON h.order_id = i.order_id
WHERE i.loaded_at >= CAST(h.order_date AS TIMESTAMPTZ) + INTERVAL 3 DAYS
GROUP BY 1, 2
"""

STORE_WEEKDAY_PROFILE_SQL = f"""
WITH {_LINES},
daily AS (
    SELECT store_id, order_date, CAST(ROUND(SUM(amount), 2) * 100 AS HUGEINT) AS cents
    FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2
),
profile AS (
    SELECT store_id, isodow(order_date) AS weekday, COUNT(*) AS sales_days, SUM(cents)::HUGEINT AS total, COUNT(cents) AS n
    FROM daily GROUP BY 1, 2
)
SELECT store_id, weekday, sales_days, sign(total) * ((2 * abs(total) + n) // (2 * n)) / 100 AS mean_revenue FROM profile
"""

SIGNUP_COHORTS_SQL = f"""
WITH {_LINES},
cohort AS (SELECT DISTINCT customer_id, strftime(signup_date, '%Y-%m') AS cohort_month FROM customers)
SELECT c.cohort_month, strftime(l.order_date, '%Y-%m') AS sale_month,
       COUNT(DISTINCT l.customer_id) AS active_customers, COUNT(DISTINCT l.order_id) AS order_count,
       CAST(ROUND(SUM(l.amount), 2) AS DOUBLE) AS revenue
FROM lines l JOIN cohort c ON l.customer_id = c.customer_id
GROUP BY 1, 2
"""

BASKET_SIZES_SQL = """
WITH orders_seen AS (SELECT DISTINCT order_id FROM order_headers),
sizes AS (
    SELECT o.order_id, COUNT(DISTINCT i.order_item_id) AS line_count
    FROM orders_seen o LEFT JOIN order_items i ON o.order_id = i.order_id
    GROUP BY o.order_id
)
SELECT CAST(line_count AS BIGINT) AS line_count, COUNT(*) AS order_count FROM sizes GROUP BY line_count
"""

ORDER_SUMMARY_SQL = f"""
WITH {_LATEST_HEADERS}, {_DEDUPED_ITEMS},
per_order AS (
    SELECT i.order_id, COUNT(DISTINCT i.order_item_id) AS line_count, CAST(SUM(i.quantity) AS BIGINT) AS units,
           ROUND(SUM(CAST(i.quantity AS DECIMAL(10,0)) * CAST(i.unit_price AS DECIMAL(18,6))), 2) AS basket_value,
           COUNT(DISTINCT p.category) AS category_count
    FROM deduped_items i LEFT JOIN products p ON i.product_id = p.product_id
    GROUP BY i.order_id
)
SELECT h.order_id, h.customer_id, h.store_id, h.order_date, o.line_count, o.units,
       CAST(o.basket_value AS DOUBLE) AS basket_value, o.category_count
FROM latest_headers h JOIN per_order o ON h.order_id = o.order_id
"""

DISCOUNT_GIVEN_MONTHLY_SQL = f"""
WITH {_LINES},
valued AS (
    SELECT strftime(l.order_date, '%Y-%m') AS sale_month, p.category,
           ROUND(SUM(CAST(l.quantity AS DECIMAL(10,0)) * CAST(p.list_price AS DECIMAL(18,6))), 2) AS list_value,
           ROUND(SUM(l.amount), 2) AS paid_value
    FROM lines l JOIN products p ON l.product_id = p.product_id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND p.list_price IS NOT NULL
    GROUP BY 1, 2
)
SELECT sale_month, category, CAST(list_value AS DOUBLE) AS list_value, CAST(paid_value AS DOUBLE) AS paid_value,
       CAST(list_value - paid_value AS DOUBLE) AS discount_given
FROM valued
"""

NEW_CUSTOMERS_MONTHLY_SQL = """
WITH active AS (
    SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS sale_month
    FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
firsts AS (SELECT customer_id, MIN(sale_month) AS first_month FROM active GROUP BY customer_id)
SELECT a.sale_month, COUNT(*) AS active_customers,
       COUNT(*) FILTER (WHERE a.sale_month = f.first_month) AS new_customers,
       COUNT(*) FILTER (WHERE a.sale_month <> f.first_month) AS returning_customers
FROM active a JOIN firsts f ON a.customer_id = f.customer_id
GROUP BY a.sale_month
"""

CATEGORY_MONTHLY_NORMALIZED_SQL = f"""
WITH {_LINES},
clean AS (SELECT product_id, NULLIF(lower(trim(category)), '') AS category FROM products),
monthly AS (
    SELECT strftime(l.order_date, '%Y-%m') AS sale_month, p.category,
           COUNT(DISTINCT l.customer_id) AS unique_customers, COUNT(DISTINCT l.order_id) AS order_count,
           CAST(ROUND(SUM(l.amount), 2) * 100 AS BIGINT) AS cents
    FROM lines l JOIN clean p ON l.product_id = p.product_id
    GROUP BY 1, 2
)
SELECT sale_month, category, unique_customers, order_count, cents / 100.0 AS revenue,
       {_ticket("cents", "order_count")} AS avg_ticket
FROM monthly
"""

PRODUCT_DAILY_OUTLIERS_SQL = _outliers_sql(
    f"""WITH {_LINES} SELECT product_id, order_date AS sale_date,
        CAST(ROUND(SUM(amount), 2) * 100 AS BIGINT) AS cents FROM lines GROUP BY product_id, order_date""",
    "product_id",
    "ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING",
)

STORE_OUTLIERS_CALENDAR_30D_SQL = _outliers_sql(
    f"""WITH {_LINES} SELECT store_id, order_date AS sale_date,
        CAST(ROUND(SUM(amount), 2) * 100 AS BIGINT) AS cents FROM lines WHERE order_date IS NOT NULL
        GROUP BY store_id, order_date""",
    "store_id",
    "RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING",
)

PAYMENT_MIX_BY_STORE_SQL = f"""
WITH {_LATEST_HEADERS},
counts AS (
    SELECT store_id, NULLIF(lower(trim(payment_method)), '') AS method, COUNT(*) AS order_count
    FROM latest_headers GROUP BY 1, 2
)
SELECT store_id, method, order_count, order_count / SUM(order_count) OVER (PARTITION BY store_id) AS share
FROM counts
"""

STORE_RANK_MONTHLY_SQL = f"""
WITH {_LINES},
monthly AS (
    SELECT strftime(order_date, '%Y-%m') AS sale_month, store_id, ROUND(SUM(amount), 2) AS revenue,
           COUNT(DISTINCT order_id) AS order_count
    FROM lines GROUP BY 1, 2
)
SELECT sale_month, store_id, CAST(revenue AS DOUBLE) AS revenue, order_count,
       CAST(RANK() OVER (PARTITION BY sale_month ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS store_rank
FROM monthly
"""

PAYMENT_METHOD_MONTHLY_SQL = f"""
WITH monthly AS (
    SELECT strftime(h.order_date, '%Y-%m') AS sale_month, h.payment_method,
           COUNT(DISTINCT h.order_id) AS order_count, COUNT(DISTINCT h.customer_id) AS unique_customers,
           CAST(ROUND(SUM(CAST(i.quantity AS DECIMAL(10,0)) * CAST(i.unit_price AS DECIMAL(18,6))), 2) * 100 AS BIGINT)
               AS cents
    FROM order_headers h JOIN order_items i ON h.order_id = i.order_id
    GROUP BY 1, 2
)
SELECT sale_month, payment_method, order_count, unique_customers, cents / 100.0 AS revenue,
       {_ticket("cents", "order_count")} AS avg_ticket
FROM monthly
"""

CATEGORY_DAILY_TOP_PRODUCTS_SQL = f"""
WITH {_LINES},
daily AS (
    SELECT l.order_date AS sale_date, p.category, l.product_id, CAST(SUM(l.quantity) AS BIGINT) AS units,
           ROUND(SUM(l.amount), 2) AS revenue
    FROM lines l JOIN products p ON l.product_id = p.product_id
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, RANK() OVER (PARTITION BY sale_date, category ORDER BY revenue DESC NULLS LAST) AS revenue_rank
    FROM daily
)
SELECT sale_date, category, product_id, units, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue_rank AS INTEGER) AS revenue_rank
FROM ranked WHERE revenue_rank <= 10
"""

DAILY_STORE_SALES_AS_OF_SQL = """
WITH h AS (SELECT * FROM order_headers WHERE loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
i AS (SELECT * FROM order_items WHERE loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT h.store_id, h.order_date AS sale_date,
       CAST(ROUND(SUM(CAST(i.quantity AS DECIMAL(10,0)) * CAST(i.unit_price AS DECIMAL(18,6))), 2) AS DOUBLE)
           AS revenue,
       COUNT(*) AS line_count
FROM h JOIN i ON h.order_id = i.order_id
GROUP BY 1, 2
"""

CURATED_TOP_PRODUCTS_DAILY_SQL = f"""
WITH {_LATEST_HEADERS}, {_DEDUPED_ITEMS},
daily AS (
    SELECT h.order_date AS sale_date, i.product_id, CAST(SUM(i.quantity) AS BIGINT) AS units,
           ROUND(SUM(CAST(i.quantity AS DECIMAL(10,0)) * CAST(i.unit_price AS DECIMAL(18,6))), 2) AS revenue
    FROM latest_headers h JOIN deduped_items i ON h.order_id = i.order_id
    GROUP BY 1, 2
),
ranked AS (SELECT *, RANK() OVER (PARTITION BY sale_date ORDER BY revenue DESC NULLS LAST) AS revenue_rank FROM daily)
SELECT sale_date, product_id, units, CAST(revenue AS DOUBLE) AS revenue, CAST(revenue_rank AS INTEGER) AS revenue_rank
FROM ranked WHERE revenue_rank <= 10
"""

OUTLIER_SUMMARY_SQL = f"""
SELECT store_id, COUNT(*) AS store_days, COUNT(*) FILTER (WHERE is_outlier) AS outlier_days,
       MIN(sale_date) FILTER (WHERE is_outlier) AS first_outlier_date,
       MAX(sale_date) FILTER (WHERE is_outlier) AS last_outlier_date
FROM ({reports.STORE_OUTLIERS_SQL})
GROUP BY store_id
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH {_LINES},
m AS (SELECT *, strftime(order_date, '%Y-%m') AS sale_month FROM lines),
line_level AS (SELECT sale_month, ROUND(SUM(amount), 2) AS line_revenue FROM m GROUP BY 1),
product_day AS (
    SELECT sale_month, SUM(r) AS product_day_revenue
    FROM (SELECT sale_month, ROUND(SUM(amount), 2) AS r FROM m GROUP BY sale_month, order_date, product_id)
    GROUP BY 1
),
store_day AS (
    SELECT sale_month, SUM(r) AS store_day_revenue
    FROM (SELECT sale_month, ROUND(SUM(amount), 2) AS r FROM m GROUP BY sale_month, order_date, store_id)
    GROUP BY 1
),
category AS (
    SELECT sale_month, SUM(r) AS category_revenue
    FROM (
        SELECT m.sale_month, ROUND(SUM(m.amount), 2) AS r
        FROM m JOIN products p ON m.product_id = p.product_id GROUP BY m.sale_month, p.category
    )
    GROUP BY 1
)
SELECT l.sale_month, CAST(l.line_revenue AS DOUBLE) AS line_revenue,
       CAST(p.product_day_revenue AS DOUBLE) AS product_day_revenue,
       CAST(s.store_day_revenue AS DOUBLE) AS store_day_revenue,
       CAST(c.category_revenue AS DOUBLE) AS category_revenue,
       CAST(l.line_revenue - c.category_revenue AS DOUBLE) AS gap
FROM line_level l
LEFT JOIN product_day p ON l.sale_month IS NOT DISTINCT FROM p.sale_month
LEFT JOIN store_day s ON l.sale_month IS NOT DISTINCT FROM s.sale_month
LEFT JOIN category c ON l.sale_month IS NOT DISTINCT FROM c.sale_month
"""

CATEGORY_OUTLIERS_DAILY_SQL = _outliers_sql(
    f"""WITH {_LINES} SELECT p.category, l.order_date AS sale_date,
        CAST(ROUND(SUM(l.amount), 2) * 100 AS BIGINT) AS cents
        FROM lines l JOIN products p ON l.product_id = p.product_id GROUP BY p.category, l.order_date""",
    "category",
    "ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING",
)

STORE_DAY_GAPS_SQL = f"""
WITH {_LINES},
days AS (SELECT DISTINCT store_id, order_date AS sale_date FROM lines WHERE order_date IS NOT NULL),
gaps AS (
    SELECT *, datediff('day', LAG(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date), sale_date) - 1 AS gap
    FROM days
)
SELECT store_id, MIN(sale_date) AS first_sale_date, MAX(sale_date) AS last_sale_date, COUNT(*) AS active_days,
       datediff('day', MIN(sale_date), MAX(sale_date)) + 1 - COUNT(*) AS days_without_sales,
       COALESCE(MAX(gap), 0) AS longest_gap_days
FROM gaps GROUP BY store_id
"""

PAYMENT_METHOD_MONTHLY_NORMALIZED_SQL = f"""
WITH monthly AS (
    SELECT strftime(h.order_date, '%Y-%m') AS sale_month, NULLIF(lower(trim(h.payment_method)), '') AS payment_method,
           COUNT(DISTINCT h.order_id) AS order_count, COUNT(DISTINCT h.customer_id) AS unique_customers,
           CAST(ROUND(SUM(CAST(i.quantity AS DECIMAL(10,0)) * CAST(i.unit_price AS DECIMAL(18,6))), 2) * 100 AS BIGINT)
               AS cents
    FROM order_headers h JOIN order_items i ON h.order_id = i.order_id
    GROUP BY 1, 2
)
SELECT sale_month, payment_method, order_count, unique_customers, cents / 100.0 AS revenue,
       {_ticket("cents", "order_count")} AS avg_ticket
FROM monthly
"""

CUSTOMER_REPEAT_RATE_MONTHLY_SQL = """
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month
    FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT strftime(a.month, '%Y-%m') AS sale_month, COUNT(*) AS active_customers,
       COUNT(p.customer_id) AS repeat_customers, COUNT(p.customer_id) / COUNT(*) AS repeat_share
FROM active a LEFT JOIN active p ON a.customer_id = p.customer_id AND p.month = a.month - INTERVAL 1 MONTH
GROUP BY 1
"""
