"""Stored result tables: dated Parquet tables under one root folder.

A ``Store`` owns a root path on a shared file system.  Each table is a
Parquet dataset ``<root>/<table>``; dated tables are partitioned by ``pt``.
Writes are whole-table replacements, named-partition replacements or
dynamic replacements of the days a frame holds.

Dated tables are also listed in the session's catalogue, under ``Store.name``, so that
other jobs read them by name.  Expiry drops partitions there: no reader of the table sees
them any more.  Removing their files is left to the storage system's lifecycle rules,
since the library deletes nothing it did not write in the same run.  A run itself reads
its days by path, so that an older day can be run again.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names for job data.

    ``spark.checkpoint.dir`` when set, else the SQL warehouse folder, unless that is a
    folder of one machine of a cluster, which the others cannot see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{root} is local to this machine; set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder of the session; set under the work root only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    path = configured or os.path.join(work_root(spark), "checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return path


def apply_retention(df: DataFrame, expired_through: int) -> DataFrame:
    """A dated table without its partitions at or before ``expired_through`` (pruned at the scan)."""
    return df.where(F.col("pt") > F.lit(expired_through).cast("bigint"))


def fresh_store(spark: SparkSession, prefix: str = "shelfmap") -> "Store":
    """A new, empty store in a folder of its own under the work root."""
    return Store(spark, os.path.join(work_root(spark), f"{prefix}-{uuid.uuid4().hex[:12]}"))


def named_store(spark: SparkSession, name: str) -> "Store":
    """The store of that name under the work root: the same folder each time, with what earlier runs left."""
    return Store(spark, os.path.join(work_root(spark), f"shelfmap-{hashlib.md5(name.encode()).hexdigest()[:12]}"))


@dataclass
class Store:
    spark: SparkSession
    root: str
    # Catalogue database of the dated tables; by default one named after the root folder.
    database: str | None = None

    def name(self, table: str) -> str:
        """The table's name in the catalogue."""
        root = self.root.rstrip("/")
        folder = re.sub(r"\W+", "_", os.path.basename(root)).strip("_").lower()
        return f"{self.database or f'{folder}_{hashlib.md5(root.encode()).hexdigest()[:8]}'}.{table}"

    def _expired_table(self, table: str) -> str:
        return self.path(f"_expired/{table}")

    def _first_live_day(self, table: str) -> int:
        try:
            marks = self.spark.read.schema("first_live long").json(self._expired_table(table))
            return marks.agg(F.max("first_live")).first()[0] or 0
        except AnalysisException:
            return 0

    def register(self, table: str, column: str = "pt") -> None:
        """Lists all stored days of a table in the catalogue, except expired ones."""
        name = self.name(table)
        if not self.spark.catalog.tableExists(name):
            fields = [f for f in self.spark.read.parquet(self.path(table)).schema if f.name != column]
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}, `{column}` BIGINT) USING parquet "
                f"PARTITIONED BY (`{column}`) LOCATION '{self.path(table)}'"
            )
        first = self._first_live_day(table)
        live = " ".join(f"PARTITION (`{column}` = {day})" for day in self.days(table, column) if day >= first)
        if live:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {live}")
        self.spark.catalog.refreshTable(name)

    def expire(self, table: str, through: int, column: str = "pt") -> None:
        """Drops the partitions at or before ``through`` for every reader of the table; files stay.

        The cutoff is stored too, for sessions whose catalogue starts empty.
        """
        if through >= self._first_live_day(table):
            mark = self.spark.createDataFrame([(through + 1,)], "first_live long")
            mark.coalesce(1).write.mode("append").json(self._expired_table(table))
        self.register(table, column)
        listed = [int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()]
        gone = ", ".join(f"PARTITION (`{column}` = {day})" for day in listed if day <= through)
        if gone:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {gone}")

    def table(self, table: str) -> DataFrame:
        """A dated table as its readers see it, without expired partitions."""
        self.register(table)
        return self.spark.table(self.name(table))

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(table)).schema
        except AnalysisException:
            return False
        return True

    def read(self, table: str, expired_through: int | None = None, fmt: str = "parquet") -> DataFrame:
        """A stored table; dated partitions at or before ``expired_through`` are left out."""
        df = self.spark.read.format(fmt).load(self.path(table))
        if "pt" in df.columns:
            df = df.withColumn("pt", F.col("pt").cast("bigint"))
            if expired_through is not None:
                df = apply_retention(df, expired_through)
        return df

    def days(self, table: str, column: str = "pt") -> list[int]:
        """The day values a dated table holds in ``column`` (a short list of dates)."""
        if not self.exists(table):
            return []
        rows = self.spark.read.parquet(self.path(table)).select(column).distinct().collect()
        return sorted(int(r[0]) for r in rows)

    def replace_table(self, df: DataFrame, table: str, partition_by: str | None = None) -> DataFrame:
        """Replace a table as a whole and return it read back."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(table))
        return self.read(table)

    def replace_partition(self, df: DataFrame, table: str, day: int, column: str = "pt") -> DataFrame:
        """Replace partition ``column=day`` only, even when ``df`` is empty, and return that day."""
        body = df.drop(column) if column in df.columns else df
        body.write.mode("overwrite").parquet(os.path.join(self.path(table), f"{column}={day}"))
        return self.read_day(table, day, column)

    def read_day(self, table: str, day: int, column: str = "pt") -> DataFrame:
        """One partition of a dated table, without its partition column."""
        df = self.spark.read.parquet(self.path(table))
        return df.where(F.col(column).cast("bigint") == F.lit(day).cast("bigint")).drop(column)

    def latest_before(self, table: str, day: int, column: str = "pt") -> int | None:
        """The newest partition value before ``day``, or None."""
        earlier = [d for d in self.days(table, column) if d < day]
        return earlier[-1] if earlier else None

    def replace_days(self, df: DataFrame, table: str) -> None:
        """Replace exactly the ``pt`` partitions present in ``df``, leaving the others.

        Rows are first dealt out by day in tasks of even size: small days share
        a task and a large one is written by several.
        """
        (
            df.hint("rebalance", "pt").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("pt")
            .parquet(self.path(table))
        )

    def built_table(self, table: str) -> str:
        return f"_built/{table}"

    def mark_built(self, table: str, days: list[int]) -> None:
        """Records days as built, including days that produced no rows.

        Written after the data, so a stop in between only rebuilds a day.
        """
        marks = self.spark.createDataFrame([(int(d),) for d in days], "pt long")
        marks.coalesce(1).write.mode("append").parquet(self.path(self.built_table(table)))

    def missing_days(self, table: str, days: list[int]) -> list[int]:
        """Days of ``days`` that a dated table neither holds nor has marked as built."""
        have = set(self.days(table)) | set(self.days(self.built_table(table)))
        return [d for d in days if d not in have]
