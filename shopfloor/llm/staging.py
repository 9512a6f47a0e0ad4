"""Intermediate tables in the cluster's shared work folder, where they outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.sources.lake import new_work_folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


class Stages:
    """Named tables written once and read back, under one new folder of this run."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_work_folder(spark, purpose)
        self._written: set[str] = set()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote and that nothing reads any more."""
        for name in names:
            self._written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
