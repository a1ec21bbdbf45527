"""Which category an item had on which days, as intervals, and what depends on it.

A history row says that item ``id`` had category ``cid`` from day
``valid_from`` until before ``valid_to`` (null while the interval is open).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmap.config import DEFAULT, RunConfig
from shelfmap.functions.columns import click_weight, day_of_ts, plain_int_id, time_decay
from shelfmap.sources.store import Store

HISTORY = "item_history"


def merge_snapshot(history: DataFrame, items: DataFrame, day: int) -> DataFrame:
    """The history after the item snapshot of ``day``: changed and missing items closed, new states opened.

    Rows that an earlier merge of the same day opened are built anew, so
    merging a snapshot twice changes nothing.
    """
    today = F.lit(day).cast("bigint")
    latest = F.max("valid_from").over(Window.partitionBy("id"))
    rows = history.where(F.col("valid_from") < today).distinct().select("id", "cid", "valid_from", "valid_to", latest.alias("latest"))
    is_open = (F.col("valid_from") == F.col("latest")) & F.col("valid_to").isNull()
    snapshot = items.select(F.col("id"), F.col("cid").alias("new_cid"), F.lit(True).alias("listed")).distinct()
    # One row of each id meets its snapshot row: the open one, or none.
    joined = rows.withColumn("current", is_open).join(
        snapshot.withColumnRenamed("id", "item_id"),
        (F.col("id") == F.col("item_id")) & (F.col("current") == F.col("listed")),
        "full",
    )
    same = F.col("current") & F.col("listed") & F.col("cid").eqNullSafe(F.col("new_cid"))
    old = F.struct(
        "id", "cid", "valid_from",
        F.when(F.col("current") & ~F.coalesce(same, F.lit(False)), today).otherwise(F.col("valid_to")).alias("valid_to"),
    )
    new = F.struct(
        F.col("item_id").alias("id"), F.col("new_cid").alias("cid"), today.alias("valid_from"), F.lit(None).cast("bigint").alias("valid_to")
    )
    has_old = F.col("id").isNotNull()
    has_new = F.col("listed").isNotNull() & ~F.coalesce(same, F.lit(False))
    both = F.array_compact(F.array(F.when(has_old, old), F.when(has_new, new)))
    return joined.select(F.inline(both))


def update_history(store: Store, first: DataFrame, items: DataFrame, day: int) -> DataFrame:
    """Stores the history as of ``day``, built from the newest earlier state, else from ``first``.

    Each day's state is a partition of its own, so a repeated run replaces
    its result and a failed one leaves the earlier state untouched.
    """
    before = store.latest_before(HISTORY, day, "run_day")
    history = first if before is None else store.read_day(HISTORY, before, "run_day")
    return store.replace_partition(merge_snapshot(history, items, day), HISTORY, day, "run_day")


def recategorised_clicks(
    features: DataFrame, history: DataFrame, items: DataFrame, config: RunConfig = DEFAULT
) -> DataFrame:
    """Clicks and score by the item's category when clicked and now, where the two differ.

    Clicks are summed per (item, day) before they meet the catalogue.
    """
    score = click_weight("ts", "max_ts", config) * time_decay("ts", config)
    per_day = (
        features.select(plain_int_id("item_id").alias("id"), day_of_ts("ts").alias("day"), score.alias("score"))
        .where("id IS NOT NULL")
        .groupBy("id", "day")
        .agg(F.count(F.lit(1)).alias("clicks"), F.sum("score").alias("score"))
    )
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    spans = history.distinct().select(
        "id", F.col("cid").alias("then_cid"), "valid_from", F.least(until, "valid_to").alias("until")
    )
    now = items.select("id", F.col("cid").alias("now_cid")).distinct()
    held = (F.col("c.id") == F.col("h.id")) & (F.col("day") >= F.col("valid_from")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    dated = per_day.alias("c").join(spans.alias("h"), held, "left").select("c.*", "then_cid").join(now, "id", "left")
    usable = [F.when(F.col(c) > 0, F.col(c)).alias(c) for c in ("then_cid", "now_cid")]
    moved = dated.select("id", "clicks", "score", *usable).where(~F.col("then_cid").eqNullSafe(F.col("now_cid")))
    return moved.groupBy("then_cid", "now_cid").agg(
        F.sum("clicks").alias("clicks"), F.count_distinct("id").alias("items"), F.sum("score").alias("click_score")
    )
