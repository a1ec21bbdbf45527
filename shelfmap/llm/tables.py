"""Reading input tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmap.sources.store import ensure_checkpoint_dir, fresh_store

ARROW_BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` on any file system that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with its session set to hand Python a few megabytes of rows at a time.

    Rows that hold whole texts would otherwise fill an executor's memory outside the heap.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    return docs


def evaluated_once(function):
    """A column function that Spark runs once for each row, also where a filter uses its result.

    Else the planner may copy the call into the filter, which doubles its work and the
    Python processes that a task holds.
    """
    return function.asNondeterministic()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` into a new folder on shared storage and reads it back.

    Later passes read the files instead of computing the rows again, also
    after an executor is lost.
    """
    return fresh_store(df.sparkSession, "llm").replace_table(df, name)


def cut(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a checkpoint on shared storage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
