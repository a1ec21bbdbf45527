"""Search events: clicks, impressions and their per-visitor features.

The log is the largest input and is skewed: one keyword holds a tenth of
all rows, one device a percent, and the null visitor a large group.  Every
operator here therefore aggregates before it shuffles (partial, map-side
aggregation), and features that are wanted per row are computed
on aggregated groups and joined back, instead of with a window over raw
rows, whose hottest partition would be sorted by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmap.config import (
    CLICK_EVENT,
    CLICK_SUFFIX,
    DEFAULT,
    IMPRESSION_EVENT,
    IMPRESSION_SUFFIX,
    RunConfig,
)
from shelfmap.functions.columns import (
    on_search_surface,
    search_keyword,
    space_trim,
    supported_client,
    visitor_id,
)


def with_search_fields(log: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """Adds ``key_word`` and ``raw_uid`` to log rows."""
    return log.withColumn("key_word", search_keyword("kv", config.keyword_keys)).withColumn(
        "raw_uid", visitor_id()
    )


def search_clicks(log: DataFrame, config: RunConfig = DEFAULT, require_keyword_text: bool = True) -> DataFrame:
    """Kept search clicks: ``(pt, key_word, item_id, raw_uid, ts)``.

    A click is kept when it is an ``event_click`` from a supported client on
    a click search surface, with a non-empty ``kv['item_id']`` (tested before
    trimming) and a non-empty keyword.  ``require_keyword_text=False`` keeps
    an empty keyword as long as it is not null.
    """
    item_raw = F.col("kv")["item_id"]
    rows = with_search_fields(log, config).where(
        (F.col("event_type") == CLICK_EVENT)
        & supported_client("os", "version", config)
        & on_search_surface(CLICK_SUFFIX, "kv", config)
        & item_raw.isNotNull()
        & (item_raw != "")
        & F.col("key_word").isNotNull()
    )
    if require_keyword_text:
        rows = rows.where(F.col("key_word") != "")
    return rows.select(
        "pt", "key_word", space_trim(item_raw).alias("item_id"), "raw_uid", "ts"
    )


def search_impressions(log: DataFrame, config: RunConfig = DEFAULT, gate_client: bool = False) -> DataFrame:
    """Search impressions: ``list_show`` rows on an impression search surface with a keyword.

    Keeps ``pt, ts, key_word, raw_uid, kv``; ``gate_client`` adds the client test of clicks.
    """
    cond = (
        (F.col("event_type") == IMPRESSION_EVENT)
        & on_search_surface(IMPRESSION_SUFFIX, "kv", config)
        & F.col("key_word").isNotNull()
        & (F.col("key_word") != "")
    )
    if gate_client:
        cond = cond & supported_client("os", "version", config)
    return with_search_fields(log, config).where(cond).select("pt", "ts", "key_word", "raw_uid", "kv")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where nulls match nulls; right key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def click_groups(clicks: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: number of clicks, first and last time."""
    return clicks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("raw_pv_cnt"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("item_last_ts"),
    )


def with_click_groups(clicks: DataFrame, groups: DataFrame, day: list[str]) -> DataFrame:
    """Every click with the features of its group and the last time of its visitor, keyword and ``day``."""
    # One row per clicked item of a visitor group, so this window's largest
    # partition is bounded by the catalogue, not by the traffic.
    last = F.max("item_last_ts").over(Window.partitionBy(*day, "key_word", "raw_uid"))
    features = groups.withColumn("max_ts", last).drop("item_last_ts")
    out = null_safe_join(clicks, features, [*day, "key_word", "raw_uid", "item_id"])
    return out.select(*day, "key_word", "item_id", "raw_uid", "ts", "raw_pv_cnt", "min_ts", "max_ts")


def click_features(clicks: DataFrame, by_day: bool = True) -> DataFrame:
    """Every kept click with ``raw_pv_cnt``, ``min_ts`` and ``max_ts``.

    ``raw_pv_cnt`` and ``min_ts`` are over equal (day, keyword, visitor, item);
    ``max_ts`` is the visitor's last click for that keyword and day.  Null
    visitors form one group.  ``by_day=False`` is the one-day form: groups
    ignore ``pt`` and the column is left out.

    Clicks are read twice, for the groups and for the rows that get their
    features, so pass stored clicks rather than the log.
    """
    day = ["pt"] if by_day else []
    rows = clicks if by_day else clicks.drop("pt")
    return with_click_groups(rows, click_groups(rows, [*day, "key_word", "raw_uid", "item_id"]), day)


def keyword_impressions(impressions: DataFrame) -> DataFrame:
    """Views and distinct visitors per (day, keyword)."""
    return impressions.groupBy("pt", "key_word").agg(
        F.count(F.lit(1)).alias("show_pv"),
        F.count_distinct("raw_uid").alias("show_uv"),
    )


def item_impressions(impressions: DataFrame) -> DataFrame:
    """Per (item, keyword): pieces of ``kv['ids']`` shown and distinct visitors.

    The id list is split on commas and each piece space-trimmed; empty
    pieces are kept as ``''``; a row without ids contributes nothing.
    """
    pieces = impressions.select(
        F.explode(F.split(F.col("kv")["ids"], ",", -1)).alias("piece"), "key_word", "raw_uid"
    ).select(space_trim(F.col("piece")).alias("item_id"), "key_word", "raw_uid")
    return pieces.groupBy("item_id", "key_word").agg(
        F.count(F.lit(1)).alias("show_pv"),
        F.count_distinct("raw_uid").alias("show_uv"),
    )


def visitor_click_summary(clicks: DataFrame) -> DataFrame:
    """Per (keyword, item, visitor): clicks and the first click time in whole seconds, halves up."""
    return clicks.groupBy("key_word", "item_id", "raw_uid").agg(
        F.count(F.lit(1)).alias("raw_pv_cnt"),
        F.min("ts").alias("_min_ts"),
    ).select(
        "key_word",
        "item_id",
        "raw_uid",
        "raw_pv_cnt",
        F.floor((F.col("_min_ts") + F.lit(500)) / F.lit(1000)).cast("bigint").alias("ts"),
    )


def item_click_counts(summary: DataFrame) -> DataFrame:
    """Per (keyword, item): clicks and distinct clicking visitors, from the visitor summary.

    The summary has one row per visitor, so counting non-null ``raw_uid``
    is the distinct count without a second de-duplication.
    """
    return summary.groupBy("key_word", "item_id").agg(
        F.sum("raw_pv_cnt").cast("bigint").alias("click_pv"),
        F.count("raw_uid").alias("click_uv"),
    )
