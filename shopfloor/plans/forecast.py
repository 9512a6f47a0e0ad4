"""Daily revenue of each store, forecast from its level and the rhythm of the week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.operators import aggregates, joins
from shopfloor.sources.lake import new_work_folder, stored, work_folder
from shopfloor.sources.tables import RetailTables

#: Days from which a store's level and the rhythm of the week are taken; whole weeks, so that each weekday counts alike.
LEVEL_DAYS = 28
RHYTHM_DAYS = 84


def _calendar(stores: DataFrame, first: dt.date, days: int) -> DataFrame:
    """Every store with each of `days` days from `first`."""
    dates = F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=days - 1)))
    return stores.select("store_id", F.explode(dates).alias("sale_date"))


def store_revenue_forecast(
    headers: DataFrame, items: DataFrame, first_day: dt.date | None = None, days: int = 30, target: str | None = None
) -> DataFrame:
    """Actual and forecast revenue of each store for `days` days from `first_day`.

    The forecast is the store's mean daily revenue over the last four weeks before
    `first_day`, days without sales counted as zero, times the weekday's share of
    an average day. That share is the mean of the store's own and that of all
    stores over the last twelve weeks. Only earlier days enter it. By default
    `first_day` is 29 days before the latest sale.
    """
    spark = headers.sparkSession
    lines = joins.order_lines(headers, items).where(F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
    with work_folder(spark, "forecast") as folder:
        daily = stored(aggregates.daily_store_sales(lines), f"{folder}/daily")
        if first_day is None:
            latest = daily.agg(F.max("sale_date")).first()[0]
            first_day = latest - dt.timedelta(days=days - 1) if latest else dt.date.today()
        history = daily.where(F.col("sale_date") < F.lit(first_day))
        stores = history.select("store_id").distinct()
        revenue = F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue")
        past = (
            _calendar(stores, first_day - dt.timedelta(days=RHYTHM_DAYS), RHYTHM_DAYS)
            .join(history, ["store_id", "sale_date"], "left")
            .select("store_id", "sale_date", F.weekday("sale_date").alias("weekday"), revenue)
        )
        recent = F.col("sale_date") >= F.lit(first_day - dt.timedelta(days=LEVEL_DAYS))
        levels = past.groupBy("store_id").agg(
            F.avg("revenue").alias("usual"), F.avg(F.when(recent, F.col("revenue"))).alias("level")
        )
        # At most seven rows for each store.
        weekdays = past.groupBy("store_id", "weekday").agg(F.avg("revenue").alias("on_weekday")).join(levels, "store_id")
        everywhere = Window.partitionBy("weekday")
        shared = F.sum("on_weekday").over(everywhere) / F.nullif(F.sum("usual").over(everywhere), F.lit(0.0))
        own = F.col("on_weekday") / F.nullif(F.col("usual"), F.lit(0.0))
        rhythm = weekdays.select(
            "store_id",
            "weekday",
            "level",
            ((F.coalesce(own, shared, F.lit(1.0)) + F.coalesce(shared, F.lit(1.0))) / 2).alias("share"),
        )
        forecast = (
            _calendar(stores, first_day, days)
            .withColumn("weekday", F.weekday("sale_date"))
            .join(rhythm, ["store_id", "weekday"])
            .join(daily, ["store_id", "sale_date"], "left")
            .select(
                "store_id",
                "sale_date",
                revenue.alias("actual_revenue"),
                F.round(F.col("level") * F.col("share"), 2).alias("forecast_revenue"),
            )
        )
        return stored(forecast, target or new_work_folder(spark, "store_revenue_forecast"))


def store_revenue_forecast_at(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return store_revenue_forecast(t.order_headers, t.order_items)
