"""Folders of the lake: raw and analytics zones, work folders and report publishing."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RAW_ZONE = "raw"
CURATED_ZONE = "curated"
ANALYTICS_ZONE = "analytics"


def lake_paths(root: str) -> tuple[str, str]:
    """The raw and analytics zones under one root URI (any Hadoop file system)."""
    base = root.rstrip("/")
    return f"{base}/{RAW_ZONE}", f"{base}/{ANALYTICS_ZONE}"


def shared_work_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: the checkpoint directory.

    Work that must survive lost executors is written here, never to a
    machine-local temporary folder. The session must name it, through
    `spark.checkpoint.dir` or `SparkContext.setCheckpointDir`.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call setCheckpointDir) on the session"
        )
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared work root."""
    return f"{shared_work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def work_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder for intermediate tables, removed with all it holds at the end of the block."""
    folder = new_work_folder(spark, purpose)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, so that several users of it compute it once."""
    write_report(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Publish a report as Parquet, replacing whatever the folder held before."""
    df.write.mode("overwrite").parquet(path)


def read_report(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
