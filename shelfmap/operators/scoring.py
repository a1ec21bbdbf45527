"""Click scoring: decayed keyword-by-item scores, categories and tree roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmap.config import DEFAULT, RunConfig
from shelfmap.functions.columns import plain_int_id, time_decay, valid_rows
from shelfmap.operators.taxonomy import tree_levels


VISITOR_KEYS = ["pt", "key_word", "raw_uid"]
CLICK_KEYS = [*VISITOR_KEYS, "item_id"]


def decayed_clicks(clicks: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """Per (day, keyword, visitor, item): clicks, decayed clicks, last time, and the decayed clicks at that time."""
    per_time = clicks.groupBy(*CLICK_KEYS, "ts").agg(F.count(F.lit(1)).alias("n"))
    decayed = F.col("n") * time_decay("ts", config)
    return per_time.groupBy(*CLICK_KEYS).agg(
        F.sum("n").alias("clicks"),
        F.sum(decayed).alias("decayed_clicks"),
        F.max("ts").alias("item_last_ts"),
        F.max_by(decayed, F.col("ts")).alias("decayed_at_last"),
    )


def totals_of_groups(groups: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """Clicks and score of each keyword and item from the groups that ``decayed_clicks`` gives."""
    groups = groups.withColumn("visitor_last_ts", F.max("item_last_ts").over(Window.partitionBy(*VISITOR_KEYS)))
    bonus = F.when(F.col("item_last_ts") == F.col("visitor_last_ts"), F.col("decayed_at_last")).otherwise(F.lit(0.0))
    score = F.lit(config.click_base) * F.col("decayed_clicks") + F.lit(config.last_click_bonus) * bonus
    return groups.groupBy("key_word", "item_id").agg(F.sum("clicks").alias("clicks"), F.sum(score).alias("click_score"))


def scores_of_groups(groups: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    return totals_of_groups(groups, config).drop("clicks")


def keyword_item_scores(clicks: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """Sum over a keyword's clicks on an item of weight x decay.

    Weight is the base per click plus the bonus when the click is at its
    visitor's last click time for that keyword and day (ties all get it).
    Works from kept clicks in three aggregation steps, each map-side
    combined, so that a hot keyword or the null visitor group never lands
    whole in one task: per (day, keyword, visitor, item, time) count, per
    (day, keyword, visitor, item) decayed sums and last time, and the
    visitor's last time as a window over those item rows.
    """
    return scores_of_groups(decayed_clicks(clicks, config), config)


def catalogue_items(item: DataFrame) -> DataFrame:
    """Run-day items usable for category mapping: id and cid both positive, any status."""
    return valid_rows(item, ["id", "cid"]).select(F.col("id").alias("item_key"), "cid")


def dictionary_days(dictionary: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """Per keyword of the query dictionary: its term text and the number of days it holds.

    Pre-aggregating the dictionary turns its one-row-per-day join into a
    one-row-per-keyword join with a multiplier.  With
    ``config.dictionary_days == 'once'`` the multiplier is 1.
    """
    rows = dictionary.where(F.col("term_query") != "")
    per_keyword = rows.groupBy("raw_query").agg(
        F.min("term_query").alias("term_query"),
        F.count_distinct("pt").alias("dict_days"),
    )
    if config.dictionary_days == "once":
        per_keyword = per_keyword.withColumn("dict_days", F.lit(1).cast("bigint"))
    return per_keyword


def keyword_category_scores(
    scores: DataFrame, item: DataFrame, dictionary: DataFrame, config: RunConfig = DEFAULT
) -> DataFrame:
    """``(key_word, term_query, cid, click_score)`` from keyword-item scores.

    An item id matches only as plain integer text; a keyword matches the
    dictionary rows whose raw text equals it, once per dictionary day.
    Unmatched scores are lost.  Scores are summed per (keyword, category)
    before the dictionary join, so that join sees one row per pair.
    """
    items = catalogue_items(item)
    mapped = scores.withColumn("item_key", plain_int_id("item_id")).join(items, "item_key")
    per_cid = mapped.groupBy("key_word", "cid").agg(F.sum("click_score").alias("click_score"))
    words = dictionary_days(dictionary, config).withColumnRenamed("raw_query", "key_word")
    joined = per_cid.join(words, "key_word")
    return joined.select(
        "key_word",
        "term_query",
        "cid",
        (F.col("click_score") * F.col("dict_days")).alias("click_score"),
    )


def query_category_rollup(category_scores: DataFrame, tree: DataFrame) -> DataFrame:
    """Scores per (segmented query, level, category) at leaf, level 2 and level 1.

    Keywords with the same ``term_query`` merge.  Scores are first summed per
    (query, cid), then joined once to the long form of the (small, broadcast)
    tree and summed per level, which is one aggregation for all three levels.
    """
    per_cid = category_scores.groupBy("term_query", "cid").agg(F.sum("click_score").alias("click_score"))
    levels = tree_levels(tree)
    joined = per_cid.join(levels, per_cid.cid == levels.leaf_cate_id)
    return joined.groupBy("term_query", "level", "cate_id").agg(
        F.first("cate_name", ignorenulls=True).alias("cate_name"),
        F.sum("click_score").alias("click_score"),
    ).select("term_query", "level", "cate_id", "cate_name", "click_score")
