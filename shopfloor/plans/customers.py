"""Customer scores for campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.numbering import number_gapless
from shopfloor.plans.analytics import CUSTOMER_TOTALS_SQL, customer_totals
from shopfloor.sources.lake import new_work_folder, stored, work_folder
from shopfloor.sources.tables import RetailTables

SCORES = 5


def _score(customers: DataFrame, measure: str) -> Column:
    """1 to 5 by how many customers have a lower value; null is below any value.

    With n customers, a value scores above k if at least k * n / 5 customers are
    below it, that is, if it exceeds the value at that place of the ascending
    order. So four values settle all scores, and equal values score alike. The
    order is numbered in range partitions, not by one task.
    """
    numbered, n = number_gapless(customers.select(measure, "customer_id"), [measure, "customer_id"], "place")
    places = [-(-k * n // SCORES) for k in range(1, SCORES)]
    value = {r["place"]: r[measure] for r in numbered.where(F.col("place").isin(places)).select("place", measure).collect()}
    above = [
        F.col(measure).isNotNull() if value[p] is None else F.coalesce(F.col(measure) > F.lit(value[p]), F.lit(False))
        for p in places
        if n
    ]
    return sum((a.cast("int") for a in above), F.lit(1)).cast("int")


def customer_rfm_scores(headers: DataFrame, items: DataFrame, target: str | None = None) -> DataFrame:
    """Score every customer on recency, frequency and spend, 5 being best."""
    spark = headers.sparkSession
    with work_folder(spark, "customer_totals") as folder:
        totals = stored(customer_totals(headers, items), folder)
        latest = F.lit(totals.agg(F.max("last_order_date")).first()[0]).cast("date")
        scored = totals.select(
            "customer_id",
            F.date_diff(latest, "last_order_date").alias("recency_days"),
            "order_count",
            "revenue",
            _score(totals, "last_order_date").alias("recency_score"),
            _score(totals, "order_count").alias("frequency_score"),
            _score(totals, "revenue").alias("monetary_score"),
        )
        return stored(scored, target or new_work_folder(spark, "customer_rfm_scores"))


def customer_rfm_scores_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return customer_rfm_scores(t.order_headers, t.order_items)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_RFM_SCORES_SQL = f"""
WITH totals AS ({CUSTOMER_TOTALS_SQL}),
measured AS (
    SELECT *, date_diff('day', last_order_date, MAX(last_order_date) OVER ()) AS recency_days, COUNT(*) OVER () AS n
    FROM totals
)
SELECT customer_id, recency_days, order_count, revenue,
       1 + (5 * (RANK() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1)) // n AS recency_score,
       1 + (5 * (RANK() OVER (ORDER BY order_count NULLS FIRST) - 1)) // n AS frequency_score,
       1 + (5 * (RANK() OVER (ORDER BY revenue NULLS FIRST) - 1)) // n AS monetary_score
FROM measured
"""
