"""Streaming forms of the log jobs.

Every job reads the log (or the day's published profiles) as a file
stream, processes micro-batches with ``foreachBatch`` into a ``Ledger``, and
returns its maintained result once the available input is processed.  A
job may be stopped and started again on the same ledger root: the stream
checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.config import DEFAULT, RunConfig
from shelfmap.operators import events, scoring, serving, sessions
from shelfmap.sources.key_value import KeyValueTable, same_keys
from shelfmap.sources.tables import read_window
from shelfmap.streaming.ledger import Ledger, run_to_end, table_stream
from shelfmap.streaming.session_state import emit_sessions, timed

LATENESS_MS = 4 * 86_400_000


def _window_clicks(batch: DataFrame, config: RunConfig) -> DataFrame:
    return events.search_clicks(read_window(batch, config.window_start, config.bizdate), config)


def _window_impressions(batch: DataFrame, config: RunConfig) -> DataFrame:
    return events.search_impressions(read_window(batch, config.window_start, config.bizdate), config)


def _days(df: DataFrame) -> list[int]:
    """The load days a micro-batch touches (a short list)."""
    return sorted(int(r.pt) for r in df.select("pt").distinct().collect())


def keyword_click_counts(
    spark: SparkSession, folder: str, ledger: Ledger, config: RunConfig = DEFAULT, max_files: int | None = None
) -> DataFrame:
    """Running kept-click counts and distinct visitors per (load day, keyword)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        clicks = _window_clicks(batch, config)
        ledger.write(clicks.groupBy("pt", "key_word", "raw_uid").agg(F.count(F.lit(1)).alias("n")), "click_visitors", batch_id)

    run_to_end(table_stream(spark, folder, "search_log", max_files), handle, ledger.checkpoint_location("click_counts"))
    rows = ledger.read("click_visitors").groupBy("pt", "key_word", "raw_uid").agg(F.sum("n").alias("n"))
    return rows.groupBy("pt", "key_word").agg(
        F.sum("n").cast("bigint").alias("clicks"), F.count("raw_uid").alias("visitors")
    )


def add_to_groups(table: KeyValueTable, new: DataFrame, batch_id: int, merged: dict[str, Column]) -> None:
    """Merges a batch's groups with their stored ones and writes only the groups it touches.

    ``merged`` gives each value from the new column and the stored one, ``_old_<name>``,
    which is null for a new group.  A batch that runs again starts from the state before it.
    """
    if table.holds(batch_id - 1):
        before = table.state(batch_id - 1).where(F.col("pt").isin(_days(new)))
        before = before.select(*[F.col(c).alias(f"_key_{c}" if c in table.keys else f"_old_{c}") for c in before.columns])
        both = new.join(before, same_keys(new, before, table.keys), "left")
        new = both.select(*table.keys, *[value.alias(name) for name, value in merged.items()])
    table.put(new, batch_id)


def click_features(
    spark: SparkSession, folder: str, ledger: Ledger, config: RunConfig = DEFAULT, max_files: int | None = None
) -> DataFrame:
    """The click-feature table, maintained per touched (day, keyword, visitor, item) as clicks arrive.

    Clicks are stored once.  Their repeat counts and times live in a table of
    groups, to which each batch adds its own clicks: however many clicks a
    group holds, a batch writes one row for it.  Reading joins the two.
    """
    groups = KeyValueTable(spark, ledger.path("click_groups"), tuple(scoring.CLICK_KEYS))
    merged = {
        "raw_pv_cnt": F.col("raw_pv_cnt") + F.coalesce("_old_raw_pv_cnt", F.lit(0)),
        "min_ts": F.least("min_ts", "_old_min_ts"),
        "item_last_ts": F.greatest("item_last_ts", "_old_item_last_ts"),
    }

    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger.write(_window_clicks(batch, config), "clicks", batch_id)
        add_to_groups(groups, events.click_groups(ledger.read_batch("clicks", batch_id), scoring.CLICK_KEYS), batch_id, merged)

    run_to_end(table_stream(spark, folder, "search_log", max_files), handle, ledger.checkpoint_location("click_features"))
    return events.with_click_groups(ledger.read("clicks"), groups.state(), ["pt"])


def keyword_item_scores(
    spark: SparkSession, folder: str, ledger: Ledger, config: RunConfig = DEFAULT, max_files: int | None = None
) -> DataFrame:
    """Decayed keyword-item scores for a fixed scoring time, revised when late clicks move a last-click bonus.

    Decayed clicks of each (day, keyword, visitor, item) add up over the
    batches; the bonus is worked out when the scores are read.
    """
    groups = KeyValueTable(spark, ledger.path("decayed_clicks"), tuple(scoring.CLICK_KEYS))
    last, old_last = F.col("item_last_ts"), F.col("_old_item_last_ts")
    at_last, old_at_last = F.col("decayed_at_last"), F.col("_old_decayed_at_last")
    merged = {
        "clicks": F.col("clicks") + F.coalesce("_old_clicks", F.lit(0)),
        "decayed_clicks": F.col("decayed_clicks") + F.coalesce("_old_decayed_clicks", F.lit(0.0)),
        "item_last_ts": F.greatest(last, old_last),
        "decayed_at_last": F.when(last == old_last, at_last + old_at_last).when(last < old_last, old_at_last).otherwise(at_last),
    }

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_to_groups(groups, scoring.decayed_clicks(_window_clicks(batch, config), config), batch_id, merged)

    run_to_end(table_stream(spark, folder, "search_log", max_files), handle, ledger.checkpoint_location("item_scores"))
    return scoring.scores_of_groups(groups.state(), config)


def keyword_impressions(
    spark: SparkSession, folder: str, ledger: Ledger, config: RunConfig = DEFAULT, max_files: int | None = None
) -> DataFrame:
    """Per (load day, keyword): impression rows and exact distinct visitors, kept current."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        shown = _window_impressions(batch, config)
        ledger.write(shown.groupBy("pt", "key_word", "raw_uid").agg(F.count(F.lit(1)).alias("n")), "shown", batch_id)

    run_to_end(table_stream(spark, folder, "search_log", max_files), handle, ledger.checkpoint_location("impressions"))
    rows = ledger.read("shown").groupBy("pt", "key_word", "raw_uid").agg(F.sum("n").alias("n"))
    return rows.groupBy("pt", "key_word").agg(
        F.sum("n").cast("bigint").alias("show_pv"), F.count("raw_uid").alias("show_uv")
    )


def new_keywords(
    spark: SparkSession, folder: str, ledger: Ledger, config: RunConfig = DEFAULT, max_files: int | None = None
) -> DataFrame:
    """Each keyword once: first load day, first impression time and all its impressions."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        shown = _window_impressions(batch, config)
        firsts = shown.groupBy("key_word").agg(
            F.min("pt").alias("first_pt"), F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("show_pv")
        )
        ledger.write(firsts, "firsts", batch_id)

    run_to_end(table_stream(spark, folder, "search_log", max_files), handle, ledger.checkpoint_location("new_keywords"))
    return ledger.read("firsts").groupBy("key_word").agg(
        F.min("first_pt").alias("first_pt"), F.min("first_ts").alias("first_ts"), F.sum("show_pv").cast("bigint").alias("show_pv")
    )


def search_sessions(
    spark: SparkSession,
    folder: str,
    ledger: Ledger,
    config: RunConfig = DEFAULT,
    max_files: int | None = None,
    lateness_ms: int = LATENESS_MS,
    gap_ms: int = sessions.SESSION_GAP_MS,
    finished: bool = True,
) -> DataFrame:
    """Visitor sessions, each emitted once no event can still extend it.

    Open sessions are kept in the state of the stream.  An event may be up to
    ``lateness_ms`` older than the newest one seen, which is the stream's
    watermark.  ``finished`` says that the input is complete, so that the
    sessions still open are emitted too (see ``emit_sessions``).
    """
    fields = "raw_uid string, ts long, key_word string, is_click boolean"

    def read() -> DataFrame:
        log = read_window(table_stream(spark, folder, "search_log", max_files), config.window_start, config.bizdate)
        found = sessions.search_events(events.with_search_fields(log, config))
        return timed(ledger, found, fields, lateness_ms)

    return emit_sessions(
        ledger, read, fields, "raw_uid", gap_ms, finished,
        F.count(F.lit(1)).alias("events"),
        F.count_if("is_click").alias("clicks"),
        F.size(F.collect_set("key_word")).cast("bigint").alias("keywords"),
    )


def profile_upserts(
    spark: SparkSession,
    published_folder: str,
    served: DataFrame,
    ledger: Ledger,
    day: int,
    max_files: int | None = None,
) -> DataFrame:
    """Applies a stream of the day's published profiles to the served table; replays change nothing.

    Every micro-batch updates the table with its own keys, under its batch id.
    """
    schema = spark.read.parquet(published_folder).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    table = serving.ServedTable(KeyValueTable(spark, ledger.path("served"), ("rowkey",)), served)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, day, batch_id)

    run_to_end(reader.parquet(published_folder), handle, ledger.checkpoint_location("profile_upserts"))
    return table.state(day)
