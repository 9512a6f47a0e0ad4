"""Typed reads of the raw retail zone."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopfloor.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table (Parquet) under `root` with its declared schema.

    Passing the schema skips inference and makes a type drift fail at the scan.
    Only the columns a query uses are read: Catalyst prunes the rest.
    """
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


@dataclass
class RetailTables:
    """The raw tables under one root, read lazily on first use."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def item_uploads(self) -> DataFrame:
        return self.table("item_uploads")
