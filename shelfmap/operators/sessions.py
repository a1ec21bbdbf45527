"""Visitor search sessions split by inactivity gaps.

A session ends when a visitor is idle for more than ``gap_ms``.  A window
over each visitor's raw events would put a hot device's whole history in
one task, so sessions are built in two aggregation steps instead:

1. Events are grouped per (visitor, time slot) with slots ``gap_ms`` wide.
   Two events in one slot are less than ``gap_ms`` apart, so a slot never
   holds a session break; its summary is first and last time and counts.
2. Slot summaries of a visitor are ordered by time and a new session
   starts where the gap to the previous slot's last event exceeds
   ``gap_ms``.  A visitor has at most one summary per slot, so this window
   is bounded by the length of the time range, not by traffic.

A slot also keeps its distinct keywords, so the log is read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmap.config import CLICK_EVENT, IMPRESSION_EVENT

SESSION_GAP_MS = 1_800_000


def search_events(log: DataFrame) -> DataFrame:
    """Search events with a keyword and a known visitor: ``(raw_uid, ts, key_word, is_click)``."""
    rows = log.where(F.col("event_type").isin(IMPRESSION_EVENT, CLICK_EVENT))
    return rows.where(
        F.col("key_word").isNotNull() & (F.col("key_word") != "") & F.col("raw_uid").isNotNull()
    ).select("raw_uid", "ts", "key_word", (F.col("event_type") == CLICK_EVENT).alias("is_click"))


def slot_summaries(events: DataFrame, gap_ms: int = SESSION_GAP_MS, *more: Column) -> DataFrame:
    """Per (visitor, slot): first and last time, events, clicks and any ``more`` aggregates."""
    return events.groupBy("raw_uid", F.floor(F.col("ts") / F.lit(gap_ms)).alias("slot")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("is_click").alias("clicks"),
        *more,
    )


def assign_sessions(slots: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Adds ``session_start``: first time of the session each slot summary belongs to."""
    order = Window.partitionBy("raw_uid").orderBy("slot")
    prev_last = F.lag("last_ts").over(order)
    starts = slots.withColumn("_new", prev_last.isNull() | ((F.col("first_ts") - prev_last) > gap_ms))
    running = Window.partitionBy("raw_uid").orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn(
        "session_start", F.max(F.when(F.col("_new"), F.col("first_ts"))).over(running)
    ).drop("_new")


def sessions_from_events(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``(raw_uid, session_start, session_end, events, clicks, keywords)`` per session."""
    slots = assign_sessions(slot_summaries(events, gap_ms, F.collect_set("key_word").alias("words")), gap_ms)
    rows = slots.select("raw_uid", "session_start", "last_ts", "events", "clicks", F.posexplode("words").alias("place", "key_word"))

    def once(column: str) -> Column:
        """Sum over slots, each of which now has a row for every keyword."""
        return F.sum(F.when(F.col("place") == 0, F.col(column)).otherwise(0)).cast("bigint").alias(column)

    return rows.groupBy("raw_uid", "session_start").agg(
        F.max("last_ts").alias("session_end"), once("events"), once("clicks"), F.count_distinct("key_word").alias("keywords")
    )
