"""Columnar input tables, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<root>/<name>.parquet`` with its declared schema.

    Only the columns a query uses are read and filters reach the scan, since
    the plan is declarative.
    """
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """The input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def business(self) -> DataFrame:
        return read_table(self.spark, self.root, "business")

    def review(self) -> DataFrame:
        return read_table(self.spark, self.root, "review")

    def lexicon(self) -> DataFrame:
        return read_table(self.spark, self.root, "lexicon")

    def comments(self) -> DataFrame:
        return read_table(self.spark, self.root, "comments")

    def arrivals(self) -> DataFrame:
        return read_table(self.spark, self.root, "arrivals")
