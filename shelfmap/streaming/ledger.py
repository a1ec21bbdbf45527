"""Exactly-once micro-batch bookkeeping for streaming jobs.

Streaming jobs write with ``foreachBatch``.  Each micro-batch stores what it
contributes under ``<root>/<table>/batch_id=<id>``, replacing that folder if
the batch runs again.  The stream's checkpoint records committed batches, so
a restarted stream resumes after the last commit, and a batch that was
running when the stream stopped is rerun under the same id and overwrites
its own folder: no row is lost or counted twice.  Maintained results are
aggregations over the ledger, so they do not depend on how the input was
split into batches or in which order it arrived.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Ledger:
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def write(self, df: DataFrame, table: str, batch_id, partition_by: str | None = None) -> None:
        """Stores a batch's rows, replacing what an earlier run of the same batch stored.

        ``partition_by`` adds folders below the batch (for example ``pt``), so
        later reads of a few days prune the others.
        """
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(os.path.join(self.path(table), f"batch_id={batch_id}"))

    def read(
        self, table: str, schema: T.StructType | str | None = None, after: int | None = None, upto: int | None = None
    ) -> DataFrame:
        """The rows of all batches, or of those numbered above ``after`` and up to ``upto``.

        ``schema`` says what an empty result looks like when no batch has arrived.
        """
        try:
            df = self.spark.read.parquet(self.path(table))
        except AnalysisException:
            if schema is None:
                raise
            return self.spark.createDataFrame([], schema)
        if after is not None:
            df = df.where(F.col("batch_id") > after)
        if upto is not None:
            df = df.where(F.col("batch_id") <= upto)
        return df.drop("batch_id")

    def last_batch(self, table: str) -> int:
        """The number of the newest batch, or -1."""
        try:
            batches = self.spark.read.parquet(self.path(table)).select("batch_id")
        except AnalysisException:
            return -1
        newest = batches.agg(F.max("batch_id")).first()[0]
        return -1 if newest is None else int(newest)

    def read_batch(self, table: str, batch_id) -> DataFrame:
        """The rows that one batch stored."""
        return self.spark.read.parquet(os.path.join(self.path(table), f"batch_id={batch_id}"))

    def checkpoint_location(self, name: str) -> str:
        return os.path.join(self.root, "_checkpoints", name)


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a file stream: every Parquet file is new input, in arrival order.

    A local ``name.parquet`` single file is matched with a one-file glob; a
    dataset folder is streamed as it is.
    """
    from shelfmap.sources.tables import table_path

    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(path)
    if "pt" in df.columns:
        df = df.withColumn("pt", F.col("pt").cast("bigint"))
    return df


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Processes everything the source holds now with ``handler(batch_df, batch_id)``, then stops."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
