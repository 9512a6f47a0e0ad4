"""Gapless numbering of rows in a key order, without a single-task global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.sources.lake import new_work_folder

# The partition id sits above this many bits of monotonically_increasing_id.
_ROW_BITS = 33


def number_gapless(
    df: DataFrame,
    order: Sequence[str],
    out: str,
    rows_per_bucket: int = 1_000_000,
    sizing: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Number the rows 1..N in `order` (a key that is unique per row), without gaps.

    Rows are range partitioned on the whole ordering key into buckets of
    about `rows_per_bucket` rows, so even a leading key value that holds a
    large share of the rows is split over several buckets, and sorted within
    each bucket. Each row's position inside its bucket is taken as the bucket
    is written once to the shared work folder; the bucket sizes (one row per
    bucket) then give running offsets, which are broadcast: their row count
    is the bucket count chosen here. Returns the numbered rows and N.

    `sizing`, when given, is a cheaper DataFrame with the same row count (for
    example the rows before a join that neither adds nor drops any), used to
    count the rows.
    """
    spark = df.sparkSession
    total = int((sizing if sizing is not None else df).count())
    if total == 0:
        return df.withColumn(out, F.lit(None).cast("long")), 0
    buckets = max(1, -(-total // rows_per_bucket))
    ranged = df.repartitionByRange(buckets, *order).sortWithinPartitions(*order)
    positioned = ranged.select(
        "*", F.spark_partition_id().alias("_bucket"), F.monotonically_increasing_id().alias("_row_id")
    )
    # Range boundaries are sampled each time a plan runs; writing the
    # positioned rows once makes the sizes and the numbers agree.
    folder = new_work_folder(spark, "numbering")
    positioned.write.parquet(folder)
    positioned = spark.read.parquet(folder)
    sizes = positioned.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_row_id") - F.shiftleft(F.col("_bucket").cast("long"), _ROW_BITS)
    numbered = positioned.join(F.broadcast(offsets), "_bucket").withColumn(
        out, (F.col("_offset") + within + 1).cast("long")
    )
    return numbered.drop("_bucket", "_row_id", "_offset"), total
