"""Input tables of a run: the search log and the catalogue snapshots.

Each table is a Parquet dataset; in production every one is partitioned by
its day column ``pt``.  Reads select days with literal bounds on ``pt`` so
the filter reaches the scan as a partition or row-group filter.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = ("search_log", "item", "product", "category", "brand")
SERVING_TABLE = "served_profiles"


def table_path(folder: str, name: str) -> str:
    """Location of a table inside an input folder.

    A local folder may hold ``name.parquet`` (one file or a dataset folder)
    or a dataset folder ``name``; on a distributed file system the dataset
    folder ``name`` is used.
    """
    single = os.path.join(folder, f"{name}.parquet")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    if "://" not in local:
        return single if os.path.exists(os.path.join(local, f"{name}.parquet")) else os.path.join(folder, name)
    return os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A whole table; ``pt`` is read as bigint whatever the file says."""
    df = spark.read.parquet(table_path(folder, name))
    if "pt" in df.columns:
        df = df.withColumn("pt", F.col("pt").cast("bigint"))
    return df


def read_snapshot(df: DataFrame, day: int) -> DataFrame:
    """One day's partition of a table."""
    return df.where(F.col("pt") == F.lit(day).cast("bigint"))


def read_window(df: DataFrame, first: int, last: int) -> DataFrame:
    """The partitions ``first`` to ``last``, both included, as literal bounds."""
    return df.where(F.col("pt").between(F.lit(first).cast("bigint"), F.lit(last).cast("bigint")))


@dataclass
class Inputs:
    """The input tables of one run, read lazily from one folder."""

    spark: SparkSession
    folder: str
    _tables: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        """The table as a DataFrame, read (and its schema resolved) once per ``Inputs``."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    @property
    def search_log(self) -> DataFrame:
        return self.table("search_log")

    @property
    def item(self) -> DataFrame:
        return self.table("item")

    @property
    def product(self) -> DataFrame:
        return self.table("product")

    @property
    def category(self) -> DataFrame:
        return self.table("category")

    @property
    def brand(self) -> DataFrame:
        return self.table("brand")

    @property
    def served_profiles(self) -> DataFrame:
        return self.table(SERVING_TABLE)
