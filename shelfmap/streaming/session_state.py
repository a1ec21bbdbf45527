"""Session windows whose open sessions wait in the state of a stream.

A stream emits a session when its watermark has passed it, so the last
sessions of a finished input would wait forever.  A row far in the future,
written once the input is complete, moves the watermark past every event.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmap.streaming.ledger import Ledger, run_to_end

# Time of the row that tells a stream that no event follows (year 2100); later than any event.
END_OF_INPUT_MS = 4_102_444_800_000


def timed(ledger: Ledger, rows: DataFrame, fields: str, lateness_ms: int) -> DataFrame:
    """A stream of events with ``ts``, followed by the end of input, under a watermark of ``lateness_ms``.

    Several streams united after this call share the slowest watermark, so
    one may run ahead of the others.
    """
    end = ledger.spark.readStream.schema(fields).parquet(ledger.path("end_of_input"))
    return rows.unionByName(end).withColumn("time", F.timestamp_millis("ts")).withWatermark("time", f"{lateness_ms} milliseconds")


def emit_sessions(
    ledger: Ledger, read: Callable[[], DataFrame], fields: str, visitor: str, gap_ms: int, finished: bool, *counts: Column
) -> DataFrame:
    """Runs the stream that ``read`` opens and returns every session emitted so far.

    ``read`` gives ``timed`` events with the columns ``fields``.  With
    ``finished`` false, open sessions wait in the state for a later run on
    the same ledger; with ``finished`` true they are emitted as well, and
    the ledger takes no more events.
    """
    spark, end_rows = ledger.spark, ledger.path("end_of_input")
    spark.createDataFrame([], fields).write.mode("ignore").parquet(end_rows)
    # Times are whole milliseconds: half of one more keeps a pause of exactly the gap inside the session.
    gap = F.session_window("time", f"{gap_ms * 1000 + 500} microseconds")

    def handle(closed: DataFrame, batch_id: int) -> None:
        ledger.write(closed.where(F.col(visitor).isNotNull()), "sessions", batch_id)

    def process() -> None:
        closed = read().groupBy(visitor, gap).agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), *counts)
        run_to_end(closed.drop("session_window"), handle, ledger.checkpoint_location("sessions"))

    process()
    if finished:
        end = spark.range(1).select(F.lit(END_OF_INPUT_MS).cast("bigint").alias("ts"))
        blank = spark.createDataFrame([], fields)
        blank.unionByName(end, allowMissingColumns=True).write.mode("append").parquet(end_rows)
        process()
    return ledger.read("sessions")
