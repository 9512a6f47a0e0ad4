"""Dealing rows to tasks by their number, so that a task needs no more memory when its tables grow."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that meet in one task, on average; more rows get more tasks.
ROWS_PER_TASK = 1_000_000


def tasks_for(*tables: DataFrame) -> int:
    """Partitions in which the rows of all `tables` can meet, at least one for each core.

    Spark sizes shuffle partitions by their compressed bytes, which hold many
    more rows of a few narrow columns than a sort or a hash table of one task
    should. Counting a stored table reads no columns.
    """
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(cores, sum(t.count() for t in tables) // ROWS_PER_TASK + 1)
