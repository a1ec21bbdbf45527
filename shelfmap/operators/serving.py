"""The key-value serving table of query profiles.

The serving store keeps cells ``(rowkey, write_ts, cate_info, pt)``; a
cell with a null value holds nothing.  These operators compute its current
state after a day's upsert, the versions it still retains, how stale each
key is, and what a day's publication changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmap.config import DEFAULT, RunConfig
from shelfmap.sources.key_value import KeyValueTable


def as_of_timestamp(config: RunConfig = DEFAULT):
    """The scoring time as a timestamp literal (UTC)."""
    return F.lit(dt.datetime.fromtimestamp(config.as_of / 1000, tz=dt.timezone.utc)).cast("timestamp")


def newest_cells(served: DataFrame) -> DataFrame:
    """Per rowkey, the non-null cell with the greatest ``write_ts``: ``(rowkey, cate_info, pt, write_ts)``."""
    valued = served.where(F.col("cate_info").isNotNull())
    newest = valued.groupBy("rowkey").agg(
        F.max_by(F.struct("cate_info", "pt"), "write_ts").alias("_cell"), F.max("write_ts").alias("write_ts")
    )
    return newest.select("rowkey", "_cell.cate_info", "_cell.pt", "write_ts")


def newest_backups(cells: DataFrame) -> DataFrame:
    """Per rowkey, the value of the newest day, and within it of the newest write; null is no value."""
    newest = F.max_by(F.struct("cate_info", "pt"), F.struct("pt", "write_ts"))
    valued = cells.where(F.col("cate_info").isNotNull()).groupBy("rowkey").agg(newest.alias("_cell"))
    return valued.select("rowkey", "_cell.cate_info", F.col("_cell.pt").cast("bigint").alias("pt"))


def turn_of(day: int, batch: int = 0) -> int:
    """Number of a batch of the served table: by run day, then by batch within the day."""
    return day * 1_000_000 + batch


class ServedTable:
    """The served profiles ``(rowkey, cate_info, pt)``, updated by batches that write only their own keys.

    The first batch ever finds the table empty and starts it with the newest value of each
    key among the serving store's cells, ``served``.
    """

    def __init__(self, table: KeyValueTable, served: DataFrame):
        self.table = table
        self.served = served

    def upsert(self, profiles: DataFrame, day: int, batch: int = 0) -> None:
        """Applies ``(rowkey, cate_info)`` of run day ``day``; a repeated batch changes nothing."""
        if not self.table.holds():
            cells = newest_cells(self.served).select("rowkey", "cate_info", F.col("pt").cast("bigint").alias("pt"))
            self.table.put(cells, 0)
        rows = profiles.select("rowkey", "cate_info", F.lit(day).cast("bigint").alias("pt"))
        self.table.put(rows, turn_of(day, batch))

    def state(self, day: int) -> DataFrame:
        """One row per key, as served after run day ``day``."""
        return self.table.state(turn_of(day + 1) - 1).select("rowkey", "cate_info", "pt")


def live_versions(served: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """Cells the store retains: newer than ``as_of - ttl``, at most ``versions`` per key, newest first."""
    cutoff = as_of_timestamp(config) - F.expr(f"INTERVAL {config.serving_ttl_days} DAYS")
    cells = served.where(F.col("cate_info").isNotNull() & (F.col("write_ts") > cutoff)).dropDuplicates(
        ["rowkey", "write_ts"]
    )
    order = Window.partitionBy("rowkey").orderBy(F.col("write_ts").desc())
    ranked = cells.withColumn("version", F.row_number().over(order)).where(F.col("version") <= config.serving_versions)
    return ranked.select("rowkey", "write_ts", F.col("version").cast("int"), "cate_info", F.col("pt").cast("bigint"))


def staleness(served: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """Per rowkey: cells, newest valued write time, its age in days and whether it has expired."""
    as_of = as_of_timestamp(config)
    per_key = served.groupBy("rowkey").agg(
        F.count_distinct("write_ts").alias("cells"),
        F.max(F.when(F.col("cate_info").isNotNull(), F.col("write_ts"))).alias("newest_write_ts"),
    )
    age = (F.unix_micros(as_of) - F.unix_micros("newest_write_ts")) / F.lit(86_400_000_000.0)
    cutoff = as_of - F.expr(f"INTERVAL {config.serving_ttl_days} DAYS")
    return per_key.select(
        "rowkey",
        "cells",
        "newest_write_ts",
        age.alias("age_days"),
        (F.col("newest_write_ts").isNull() | (F.col("newest_write_ts") <= cutoff)).alias("expired"),
    )


def top_leaf(cate_info) -> "F.Column":
    """Id of the first leaf entry of a profile document; null if absent or not such a document."""
    return F.get_json_object(cate_info, "$.leaf_cate[0].id")


def profile_changes(today: DataFrame, served: DataFrame) -> DataFrame:
    """Per rowkey on either side: ``new``, ``dropped``, ``changed`` or ``same`` top leaf.

    ``today`` has ``(rowkey, top_leaf)``, ``served`` the stored cells.
    """
    old = newest_cells(served).select("rowkey", top_leaf(F.col("cate_info")).alias("old_top_leaf"), F.lit(True).alias("_old"))
    new = today.select("rowkey", F.col("top_leaf").alias("new_top_leaf"), F.lit(True).alias("_new"))
    both = old.join(new, "rowkey", "full")
    status = (
        F.when(F.col("_old").isNull(), F.lit("new"))
        .when(F.col("_new").isNull(), F.lit("dropped"))
        .when(~F.col("old_top_leaf").eqNullSafe(F.col("new_top_leaf")), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select("rowkey", status.alias("status"), "old_top_leaf", "new_top_leaf")
