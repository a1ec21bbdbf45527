"""Streams of search requests and of the actions on their result lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.config import DAY_MS
from shelfmap.functions.columns import day_of_ts, pt_date
from shelfmap.operators.sessions import SESSION_GAP_MS
from shelfmap.streaming.ledger import Ledger, run_to_end, table_stream
from shelfmap.streaming.session_state import emit_sessions, timed


REQUEST_FIELDS = "request_id long, ts long, key_word string, shown array<long>"
ACTION_FIELDS = "request_id long, action string, item_id long, ts long"


def attributed(actions: DataFrame, requests: DataFrame) -> DataFrame:
    """The actions whose search is among ``requests``, with its keyword, their place in its list and their delay."""
    found = requests.dropDuplicates(["request_id"]).withColumnRenamed("ts", "searched")
    place = F.array_position("shown", F.col("item_id")).cast("int")
    return actions.join(found, "request_id").select(
        "request_id",
        "action",
        "item_id",
        "ts",
        "key_word",
        F.when(place > 0, place).alias("rank"),
        (F.col("ts") - F.col("searched")).alias("delay_ms"),
        F.lit(True).alias("matched"),
    )


def click_attribution(spark: SparkSession, folder: str, ledger: Ledger, max_files: int | None = None) -> DataFrame:
    """Every action with the keyword of its search, its place in the list and its delay.

    An action may arrive long before or after its search, so no watermark
    could close the pair.  Each stream resumes after its last committed
    batch.  Then a round settles what is new: new actions are looked up
    among all searches, and open ones, whose search was missing so far, only
    among the new searches.  Matched actions are stored and not joined again;
    a round that stopped midway is repeated.
    """

    def keep(table: str, *columns: str):
        return lambda batch, batch_id: ledger.write(batch.select(*columns), table, batch_id)

    run_to_end(
        table_stream(spark, folder, "search_request", max_files),
        keep("requests", "request_id", "ts", "key_word", "shown"),
        ledger.checkpoint_location("requests"),
    )
    run_to_end(
        table_stream(spark, folder, "search_action", max_files),
        keep("actions", "request_id", "action", "item_id", "ts"),
        ledger.checkpoint_location("actions"),
    )
    # One row for each round: the newest batches that it settled.
    rounds = ledger.read("rounds", "round long, requests long, actions long").orderBy(F.desc("round")).first()
    last, seen_requests, seen_actions = rounds or (-1, -1, -1)
    newest = [ledger.last_batch(table) for table in ("requests", "actions")]
    if last < 0 or [seen_requests, seen_actions] != newest:
        new_requests = ledger.read("requests", REQUEST_FIELDS, after=seen_requests)
        actions = ledger.read("actions", ACTION_FIELDS, after=seen_actions)
        settled = attributed(actions, ledger.read("requests", REQUEST_FIELDS))
        if last >= 0:
            still_open = ledger.read_batch("open", last)
            settled = settled.unionByName(attributed(still_open, new_requests))
            actions = actions.unionByName(still_open)
        ledger.write(settled, "attributed", last + 1)
        done = ledger.read_batch("attributed", last + 1).select("request_id").distinct()
        ledger.write(actions.join(done, "request_id", "left_anti"), "open", last + 1)
        # Written last: only now does the round count.
        last += 1
        ledger.write(spark.createDataFrame([(last, *newest)], "round long, requests long, actions long"), "rounds", last)
    missing = {"key_word": F.lit(None).cast("string"), "rank": F.lit(None).cast("int"), "delay_ms": F.lit(None).cast("long"), "matched": F.lit(False)}
    still_open = ledger.read_batch("open", last).select("request_id", "action", "item_id", "ts").withColumns(missing)
    return ledger.read("attributed", upto=last).unionByName(still_open)


def late_sessions(
    spark: SparkSession,
    folder: str,
    ledger: Ledger,
    max_late_days: int = 14,
    max_files: int | None = None,
    gap_ms: int = SESSION_GAP_MS,
    finished: bool = True,
) -> DataFrame:
    """Sessions over searches and actions that may be loaded up to ``max_late_days`` days late.

    Both tables arrive in load order.  Later events are in no session; they
    are kept in the ledger's table ``too_late``.  ``late`` counts a session's
    events that were more than four days late.  The watermark trails by two
    days more than the bound, for the rest of the load day and for clocks up
    to a day ahead.
    """
    fields = "visitor_id long, ts long, is_search boolean, days_late int"

    def loaded(table: str) -> DataFrame:
        days_late = F.date_diff(pt_date("pt"), pt_date(day_of_ts("ts")))
        return table_stream(spark, folder, table, max_files).where("visitor_id IS NOT NULL").select(
            "visitor_id", "ts", F.lit(table == "search_request").alias("is_search"), days_late.alias("days_late")
        )

    tables = ("search_request", "search_action")
    for table in tables:
        run_to_end(
            loaded(table).where(F.col("days_late") > max_late_days),
            lambda batch, batch_id, table=table: ledger.write(batch, f"too_late/source={table}", batch_id),
            ledger.checkpoint_location(f"too_late_{table}"),
        )

    def read() -> DataFrame:
        lateness_ms = (max_late_days + 2) * DAY_MS
        searched, acted = (
            timed(ledger, loaded(table).where(F.col("days_late") <= max_late_days), fields, lateness_ms) for table in tables
        )
        return searched.unionByName(acted)

    return emit_sessions(
        ledger, read, fields, "visitor_id", gap_ms, finished,
        F.count_if("is_search").alias("searches"),
        F.count_if(~F.col("is_search")).alias("actions"),
        F.count_if(F.col("days_late") > 4).alias("late"),
    )
