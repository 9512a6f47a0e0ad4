"""Window operators: ranks, top-n with ties and trailing baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shopfloor.functions.money import CENTS, ratio_half_up


def rank_within(df: DataFrame, keys: Sequence[str], by: str, out: str = "rank") -> DataFrame:
    """Rank rows within each group by `by` descending, ties sharing a rank with gaps after.

    Rank is 1 plus the number of rows with a strictly higher value; nulls rank
    after every value and share that rank.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(by).desc_nulls_last())
    return df.withColumn(out, F.rank().over(w))


def top_n_per_group(df: DataFrame, keys: Sequence[str], by: str, n: int = 10, out: str = "rank") -> DataFrame:
    """Rows ranked `n` or better within their group, every row tied at the cut kept.

    Comparing the rank with a literal lets Spark plan a partial top-n
    (WindowGroupLimit) before the shuffle, so only candidate rows move.
    """
    return rank_within(df, keys, by, out).where(F.col(out) <= F.lit(n))


def _with_baseline(df: DataFrame, value: str, frame, mean_col: str, stddev_col: str) -> DataFrame:
    """Add the mean and sample deviation of the frame's non-null values, rounded half up to cents.

    Both are computed exactly from the count, sum and sum of squares of the
    values in whole cents. The mean is an integer division rounded half up.
    For the deviation a double square root of the sample variance picks a
    candidate k, and exact integer comparisons (k = 0 or (2k - 1)^2 * d <=
    4 * v, and 4 * v < (2k + 1)^2 * d, for variance v / d) move it by one
    where the double landed on the wrong side of a half cent.

    Intermediate results are separate columns so that each is computed once
    per row rather than repeated inside one large expression.
    """
    whole = DecimalType(38, 0)
    cents = (F.col(value).cast(CENTS) * 100).cast(whole)
    staged = df.select(
        "*",
        F.count(cents).over(frame).cast(whole).alias("_n"),
        F.sum(cents).over(frame).cast(whole).alias("_s1"),
        F.sum(cents * cents).over(frame).cast(whole).alias("_s2"),
    )
    n, s1 = F.col("_n"), F.col("_s1")
    staged = staged.select(
        "*",
        (n * F.col("_s2") - s1 * s1).alias("_v"),
        (n * (n - 1)).alias("_d"),
        ratio_half_up(s1, n, places=0).alias("_mean_cents"),
    )
    guess = F.floor(F.sqrt(F.col("_v").cast("double") / F.col("_d").cast("double")) + F.lit(0.5)).cast(whole)
    staged = staged.withColumn("_k", F.when(n >= 2, guess))
    k, v4, d = F.col("_k"), F.col("_v") * 4, F.col("_d")
    below = (k * 2 - 1) * (k * 2 - 1) * d
    above = (k * 2 + 1) * (k * 2 + 1) * d
    exact_k = F.when((k >= 1) & (below > v4), k - 1).when(above <= v4, k + 1).otherwise(k)
    return staged.select(
        *df.columns,
        (F.col("_mean_cents") / F.lit(100)).cast(CENTS).alias(mean_col),
        F.coalesce(exact_k / F.lit(100), F.lit(0)).cast(CENTS).alias(stddev_col),
    )


def trailing_stats(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    rows: int = 30,
    mean_col: str = "trailing_mean",
    stddev_col: str = "trailing_stddev",
) -> DataFrame:
    """Mean and sample deviation of the `rows` rows just before each row within its group.

    Rows, not days: gaps in `order` are skipped. Rows are ordered ascending
    with nulls first; the current row never enters its own frame. The mean is
    null for an empty frame and the deviation is 0 below two values.
    """
    frame = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first()).rowsBetween(-rows, -1)
    return _with_baseline(df, value, frame, mean_col, stddev_col)


def calendar_trailing_stats(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value: str,
    days: int = 30,
    mean_col: str = "trailing_mean",
    stddev_col: str = "trailing_stddev",
) -> DataFrame:
    """As trailing_stats, but the frame is every row dated 1 to `days` days earlier."""
    frame = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(F.col(date_col)))
        .rangeBetween(-days, -1)
    )
    return _with_baseline(df, value, frame, mean_col, stddev_col)
