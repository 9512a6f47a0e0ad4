"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopfloor.llm.staging import Stages


def _hook(edges: DataFrame) -> DataFrame:
    """Link every node's neighbours (and itself) to the least of them; edges run from a larger `u` to a smaller `v`."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        both.join(least, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _flatten(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).where("u > v").distinct()


def connected_components(edges: DataFrame, stages: Stages, name: str) -> DataFrame:
    """The least node that each linked node reaches.

    edges: pairs of ids (`u`, `v`), in any order, repeats and loops allowed.
    Returns `node`, `component` for every node except each component's least.
    The number of rounds grows with the logarithm of the longest chain; every
    round is written to the shared folder, so lineage stays short.
    """
    now = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    now = stages.write(f"{name}-0", now)
    seen, turn = None, 0
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen, turn = mark, turn + 1
        now = stages.write(f"{name}-{turn}", _flatten(_hook(now)))
        stages.drop(f"{name}-{turn - 1}")
