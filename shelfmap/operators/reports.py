"""Traffic, data-quality and catalogue reports around the daily chain.

Each report is one or two aggregations over the log or the catalogue with
map-side combining; none of them sorts or windows raw log rows by a key
that the data can make hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmap.config import (
    CART_EVENT,
    CLICK_EVENT,
    CLICK_SUFFIX,
    DEFAULT,
    FEW_RESULT_STEMS,
    IMPRESSION_EVENT,
    IMPRESSION_SUFFIX,
    ZERO_RESULT_STEMS,
    RunConfig,
)
from shelfmap.functions.columns import (
    day_of_ts,
    on_search_surface,
    is_plain_int,
    plain_int_id,
    pt_date,
    search_keyword,
    space_trim,
    supported_client,
    visitor_id,
)
from shelfmap.functions.text import segment_terms
from shelfmap.operators.scoring import catalogue_items


def partition_ready(tables: dict[str, DataFrame], day: int) -> DataFrame:
    """One row per table: rows of partition ``day`` and whether there are any."""
    parts = [
        df.where(F.col("pt") == F.lit(day).cast("bigint"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), (F.col("row_count") > 0).alias("present"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keyword_click_through(keyword_impressions_day: DataFrame, clicks_day: DataFrame) -> DataFrame:
    """Per keyword on one day: impressions, kept clicks and clicks per impression."""
    shows = keyword_impressions_day.select("key_word", F.col("show_pv").alias("impressions"))
    clicks = clicks_day.groupBy("key_word").agg(F.count(F.lit(1)).alias("clicks"))
    both = shows.join(clicks, "key_word", "full")
    impressions = F.coalesce("impressions", F.lit(0)).cast("bigint")
    clicks_n = F.coalesce("clicks", F.lit(0)).cast("bigint")
    return both.select(
        "key_word",
        impressions.alias("impressions"),
        clicks_n.alias("clicks"),
        F.when(impressions > 0, clicks_n / impressions).alias("ctr"),
    )


def zero_result_keywords(impressions: DataFrame) -> DataFrame:
    """Keywords whose searches end on the no-result or few-result recommendation lists."""
    e_name = F.col("kv")["e_name"]
    zero = e_name.isin([s + IMPRESSION_SUFFIX for s in ZERO_RESULT_STEMS])
    few = e_name.isin([s + IMPRESSION_SUFFIX for s in FEW_RESULT_STEMS])
    per_word = impressions.groupBy("key_word").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.coalesce(zero, F.lit(False))).alias("zero_result"),
        F.count_if(F.coalesce(few, F.lit(False))).alias("few_result"),
    )
    return per_word.where(F.col("zero_result") + F.col("few_result") > 0).withColumn(
        "zero_share", F.col("zero_result") / F.col("impressions")
    )


def mapped_clicks(clicks: DataFrame, item_day: DataFrame, tree: DataFrame) -> DataFrame:
    """Clicks whose item maps to a leaf of the tree, with the leaf's level-1 category."""
    items = catalogue_items(item_day)
    leaves = tree.select(F.col("leaf_cate_id").alias("cid"), "cate1_id", "cate1_name")
    return clicks.withColumn("item_key", plain_int_id("item_id")).join(items, "item_key").join(leaves, "cid")


def category_daily_clicks(clicks: DataFrame, item_day: DataFrame, tree: DataFrame) -> DataFrame:
    """Per (day, level-1 category): mapped clicks and distinct clicking visitors."""
    mapped = mapped_clicks(clicks, item_day, tree)
    return mapped.groupBy("pt", "cate1_id").agg(
        F.first("cate1_name", ignorenulls=True).alias("cate1_name"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("raw_uid").alias("visitors"),
    )


def query_brand_affinity(scores: DataFrame, item_day: DataFrame) -> DataFrame:
    """Per segmented query and brand: decayed clicks and their share of the query's total."""
    items = item_day.where(F.col("id") > 0).select(F.col("id").alias("item_key"), F.col("brand").alias("brand_id"))
    items = items.where(F.col("brand_id").isNotNull() & (F.col("brand_id") > 0))
    words = scores.withColumn("term_query", segment_terms("key_word")).where(F.col("term_query") != "")
    mapped = words.withColumn("item_key", plain_int_id("item_id")).join(items, "item_key")
    per_brand = mapped.groupBy("term_query", "brand_id").agg(F.sum("click_score").alias("click_score"))
    # A query's brands are bounded by the brand dimension, so this window is small.
    total = F.sum("click_score").over(Window.partitionBy("term_query"))
    return per_brand.withColumn("share", F.col("click_score") / total)


def click_coverage(
    totals: DataFrame, item_day: DataFrame, dictionary_words: DataFrame, tree: DataFrame
) -> DataFrame:
    """Rows and decayed score of kept clicks after each matching stage: item, dictionary, leaf.

    ``totals`` has the clicks and score of each keyword and item, so that the joins see
    one row for each pair and not one for each click.
    """
    items = catalogue_items(item_day).withColumn("_item", F.lit(True))
    words = dictionary_words.select(F.col("raw_query").alias("key_word")).distinct().withColumn("_word", F.lit(True))
    leaves = tree.select(F.col("leaf_cate_id").alias("cid")).distinct().withColumn("_leaf", F.lit(True))
    scored = totals.select("key_word", plain_int_id("item_id").alias("item_key"), "clicks", F.col("click_score").alias("score"))
    flagged = (
        scored.join(items, "item_key", "left")
        .join(words, "key_word", "left")
        .join(leaves, "cid", "left")
    )
    at_item = F.col("_item").isNotNull()
    at_word = at_item & F.col("_word").isNotNull()
    at_leaf = at_word & F.col("_leaf").isNotNull()
    reached = enumerate((F.lit(True), at_item, at_word, at_leaf))
    sums = flagged.agg(*[F.sum(F.when(at, F.col(c))).alias(f"{c}{i}") for i, at in reached for c in ("clicks", "score")])
    stages = F.array(
        *[
            F.struct(
                F.lit(name).alias("stage"),
                F.coalesce(F.col(f"clicks{i}"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.col(f"score{i}"), F.lit(0.0)).alias("score"),
            )
            for i, name in enumerate(("clicks", "item", "dictionary", "leaf"))
        ]
    )
    return sums.select(F.inline(stages))


def item_category_reasons(item_day: DataFrame, tree: DataFrame, category_day: DataFrame) -> DataFrame:
    """The day's items with ``reason``: ``leaf`` if their category is a usable leaf, else what is wrong with it."""
    leaves = tree.select(F.col("leaf_cate_id").alias("cid")).distinct().withColumn("_leaf", F.lit(True))
    inner = (
        tree.select(F.col("cate1_id").alias("cid"))
        .unionByName(tree.select(F.col("cate2_id").alias("cid")))
        .where(F.col("cid") > 0)
        .distinct()
        .withColumn("_inner", F.lit(True))
    )
    known = category_day.select(F.col("id").alias("cid")).where(F.col("cid").isNotNull()).distinct().withColumn("_known", F.lit(True))
    items = item_day.where(F.col("id").isNotNull())
    joined = (
        items.join(leaves, "cid", "left")
        .join(inner, "cid", "left")
        .join(known, "cid", "left")
    )
    reason = (
        F.when(F.col("cid").isNull() | (F.col("cid") <= 0), F.lit("no_cid"))
        .when(F.col("_leaf").isNotNull(), F.lit("leaf"))
        .when(F.col("_inner").isNotNull(), F.lit("inner"))
        .when(F.col("_known").isNotNull(), F.lit("unreached"))
        .otherwise(F.lit("unknown"))
    )
    return joined.select(*item_day.columns, reason.alias("reason"))


def unmapped_items(item_day: DataFrame, tree: DataFrame, category_day: DataFrame) -> DataFrame:
    """Items of the day by whether their category is a usable leaf: counts and active counts."""
    return item_category_reasons(item_day, tree, category_day).groupBy("reason").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(F.col("status") == 1).alias("active")
    )


def suggested_categories(reasons: DataFrame, scores: DataFrame, leaf_intent: DataFrame, tree: DataFrame) -> DataFrame:
    """A leaf for each item without a usable one, by vote of the queries whose searchers click it.

    A query splits its click score on the item over its own leaves by their
    shares.  Votes are compared to 4 places; ties go to the smaller leaf id.
    """
    unmapped = reasons.where("reason != 'leaf' AND id > 0").select("id", "reason").distinct()
    clicked = scores.select(
        plain_int_id("item_id").alias("id"), segment_terms("key_word").alias("term_query"), "click_score"
    ).join(unmapped, "id")
    # A query has at most 15 graded leaves, so this window is small.
    share = F.col("wt_clk") / F.sum("wt_clk").over(Window.partitionBy("term_query"))
    shares = leaf_intent.select("term_query", "leaf_cate_id", share.alias("share"))
    votes = (
        clicked.groupBy("id", "reason", "term_query").agg(F.sum("click_score").alias("click_score"))
        .join(shares, "term_query")
        .groupBy("id", "reason", "leaf_cate_id")
        .agg(F.sum(F.col("click_score") * F.col("share")).alias("vote"))
    )
    best = votes.groupBy("id", "reason").agg(
        F.max_by(F.struct("leaf_cate_id", "vote"), F.struct(F.round("vote", 4), -F.col("leaf_cate_id"))).alias("best"),
        F.sum("vote").alias("total"),
    )
    names = tree.groupBy("leaf_cate_id").agg(F.min("leaf_cate_name").alias("leaf_cate_name"))
    return best.select(
        F.col("id").alias("item_id"), "reason", "best.leaf_cate_id", (F.col("best.vote") / F.col("total")).alias("confidence")
    ).join(names, "leaf_cate_id", "left").select("item_id", "reason", "leaf_cate_id", "leaf_cate_name", "confidence")


def prediction_hits(graded_leaves: DataFrame, mapped: DataFrame) -> DataFrame:
    """Per query: clicks, and those in its first-ranked and in any of its grade-A predicted leaves.

    ``graded_leaves`` are predictions with ``rank`` and ``cat_lv``; ``mapped``
    are later clicks with their leaf ``cid``.
    """
    clicks = (
        mapped.withColumn("term_query", segment_terms("key_word")).where("term_query != ''")
        .groupBy("term_query", F.col("cid").alias("cate_id")).agg(F.count(F.lit(1)).alias("clicks"))
    )
    # A query's predictions in one row: at most 15 leaves.
    predicted = graded_leaves.groupBy("term_query").agg(
        F.min_by("cate_id", "rank").alias("top"), F.collect_set(F.when(F.col("cat_lv") == "A", F.col("cate_id"))).alias("best")
    )
    hits = clicks.join(predicted, "term_query", "left")

    def total(hit) -> Column:
        return F.sum(F.when(hit, F.col("clicks")).otherwise(0))

    return hits.groupBy("term_query").agg(
        F.sum("clicks").alias("clicks"),
        total(F.col("cate_id") == F.col("top")).alias("top_hits"),
        total(F.array_contains("best", F.col("cate_id"))).alias("a_hits"),
        F.max(F.col("top").isNotNull()).alias("predicted"),
    )


def click_filter_quality(log: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """Per loaded day, click rows failing each rule of the click filter."""
    clicks = log.where(F.col("event_type") == CLICK_EVENT)
    item_raw = F.col("kv")["item_id"]
    keyword = search_keyword("kv", config.keyword_keys)
    bad_client = ~supported_client("os", "version", config)
    off_surface = ~on_search_surface(CLICK_SUFFIX, "kv", config)
    no_item = item_raw.isNull() | (item_raw == "")
    no_keyword = keyword.isNull() | (keyword == "")
    kept = ~bad_client & ~off_surface & ~no_item & ~no_keyword
    bad_id = kept & ~is_plain_int(space_trim(item_raw))
    return clicks.groupBy("pt").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(bad_client).alias("bad_client"),
        F.count_if(off_surface).alias("off_surface"),
        F.count_if(no_item).alias("no_item"),
        F.count_if(no_keyword).alias("no_keyword"),
        F.count_if(kept).alias("kept"),
        F.count_if(bad_id).alias("bad_item_id"),
    )


def duplicate_events(log: DataFrame) -> DataFrame:
    """Per loaded day: rows, distinct events, repeats and events seen more than once.

    Rows are the same event when every column is equal, nulls included, and
    ``kv`` holds the same pairs in any order; the map is compared as its
    sorted entry array.

    Only a hash of each row is shuffled at first.  Whole rows follow where a
    hash occurs more than once, to tell repeats from rows that merely share it.
    """
    cols = [c for c in log.columns if c != "kv"]
    keyed = log.select(*cols, F.array_sort(F.map_entries("kv")).alias("_kv"))
    keyed = keyed.withColumn("_hash", F.xxhash64(*cols, "_kv"))
    per_hash = keyed.groupBy("pt", "_hash").agg(F.count(F.lit(1)).alias("_n"))
    per_day = per_hash.groupBy("pt").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count_if(F.col("_n") == 1).alias("single")
    )
    suspects = keyed.join(per_hash.where(F.col("_n") > 1).select("pt", "_hash"), ["pt", "_hash"], "left_semi")
    per_event = suspects.groupBy(*cols, "_kv").agg(F.count(F.lit(1)).alias("_n"))
    compared = per_event.groupBy("pt").agg(
        F.count(F.lit(1)).alias("compared"), F.count_if(F.col("_n") > 1).alias("events_repeated")
    )
    distinct = F.col("single") + F.coalesce("compared", F.lit(0))
    return per_day.join(compared, "pt", "left").select(
        "pt",
        "rows",
        distinct.alias("distinct_rows"),
        (F.col("rows") - distinct).alias("repeats"),
        F.coalesce("events_repeated", F.lit(0)).cast("bigint").alias("events_repeated"),
    )


def late_arrivals(log: DataFrame) -> DataFrame:
    """Per (loaded day, lag in days from event day to load day): rows and clicks."""
    event_day = pt_date(day_of_ts("ts"))
    lag = F.datediff(pt_date("pt"), event_day).cast("int")
    return log.groupBy("pt", lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("event_type") == CLICK_EVENT).alias("clicks")
    )


def keyword_variants(dictionary: DataFrame) -> DataFrame:
    """Segmented queries reached from two or more raw keywords, with the variants and days."""
    rows = dictionary.where(F.col("term_query") != "")
    grouped = rows.groupBy("term_query").agg(
        F.count_distinct("raw_query").alias("variants"),
        F.array_sort(F.collect_set("raw_query")).alias("raw_queries"),
        F.count_distinct("pt").alias("days"),
    )
    return grouped.where(F.col("variants") >= 2)


def client_mix(log: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """Per (os, version): rows, clicks, distinct visitors and whether click scoring accepts it."""
    return log.groupBy("os", "version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_type") == CLICK_EVENT).alias("clicks"),
        F.count_distinct(visitor_id()).alias("visitors"),
    ).withColumn("supported", supported_client("os", "version", config))


def hot_keywords(log: DataFrame, total_rows: int, top: int = 20, config: RunConfig = DEFAULT) -> DataFrame:
    """The ``top`` keywords by log rows, ties by keyword, with their share of ``total_rows``."""
    words = log.select(search_keyword("kv", config.keyword_keys).alias("key_word")).where(
        F.col("key_word").isNotNull() & (F.col("key_word") != "")
    )
    counts = words.groupBy("key_word").agg(F.count(F.lit(1)).alias("rows"))
    best = counts.orderBy(F.col("rows").desc(), F.col("key_word").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("key_word").asc())))
    return ranked.select(
        F.col("rank").cast("int"), "key_word", "rows", (F.col("rows") / F.lit(float(max(total_rows, 1)))).alias("share")
    )


def category_name_conflicts(category_day: DataFrame) -> DataFrame:
    """Space-trimmed names held by two or more node ids, with the ids and levels."""
    named = category_day.where(F.col("name").isNotNull()).select(
        space_trim(F.col("name")).alias("name"), "id", F.col("cate_type").cast("int").alias("cate_type")
    )
    grouped = named.groupBy("name").agg(
        F.count_distinct("id").alias("nodes"),
        F.array_sort(F.collect_set("id")).alias("ids"),
        F.array_sort(F.collect_set("cate_type")).alias("levels"),
    )
    return grouped.where(F.col("nodes") >= 2)


def new_keywords(keyword_impressions: DataFrame, day: int, first_day: int) -> DataFrame:
    """Keywords with impressions on ``day`` and on no earlier day from ``first_day``."""
    today = keyword_impressions.where(F.col("pt") == day).select("key_word", "show_pv", "show_uv")
    earlier = keyword_impressions.where((F.col("pt") >= first_day) & (F.col("pt") < day)).select("key_word")
    return today.join(earlier, "key_word", "left_anti")


def inactive_item_clicks(clicks: DataFrame, item_day: DataFrame) -> DataFrame:
    """Clicked items that are not active on the run day: clicks, keywords and last click time."""
    items = item_day.where(F.col("id") > 0).select(F.col("id").alias("item_key"), "status")
    mapped = clicks.withColumn("item_key", plain_int_id("item_id")).join(items, "item_key")
    inactive = mapped.where(F.col("status") != 1)
    return inactive.groupBy(F.col("item_key").alias("item_id"), "status").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("key_word").alias("keywords"),
        F.max("ts").alias("last_ts"),
    ).select("item_id", F.col("status").cast("int"), "clicks", "keywords", "last_ts")


def search_funnel(log: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """Per keyword: impressions, kept clicks, add-to-cart events and distinct visitors of those rows."""
    keyword = search_keyword("kv", config.keyword_keys)
    rows = log.withColumn("key_word", keyword).withColumn("raw_uid", visitor_id())
    has_word = F.col("key_word").isNotNull() & (F.col("key_word") != "")
    item_raw = F.col("kv")["item_id"]
    is_impression = (F.col("event_type") == IMPRESSION_EVENT) & on_search_surface(IMPRESSION_SUFFIX, "kv", config)
    is_click = (
        (F.col("event_type") == CLICK_EVENT)
        & supported_client("os", "version", config)
        & on_search_surface(CLICK_SUFFIX, "kv", config)
        & F.coalesce(item_raw != "", F.lit(False))
    )
    is_cart = F.col("event_type") == CART_EVENT
    flagged = rows.where(has_word).select(
        "key_word", "raw_uid", is_impression.alias("i"), is_click.alias("c"), is_cart.alias("a")
    ).where(F.col("i") | F.col("c") | F.col("a"))
    return flagged.groupBy("key_word").agg(
        F.count_if("i").alias("impressions"),
        F.count_if("c").alias("clicks"),
        F.count_if("a").alias("carts"),
        F.count_distinct("raw_uid").alias("visitors"),
    )


def _changes(old: DataFrame, new: DataFrame, table: str, fields: list[str]) -> DataFrame:
    """Rows ``(table_name, id, change, old_value, new_value)`` between two snapshots keyed by id."""
    o = old.select("id", *[F.col(f).alias(f"o_{f}") for f in fields], F.lit(True).alias("_o"))
    n = new.select("id", *[F.col(f).alias(f"n_{f}") for f in fields], F.lit(True).alias("_n"))
    both = o.join(n, "id", "full")
    entries = [
        F.when(F.col("_o").isNull(), F.struct(F.lit("added").alias("change"), F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value"))),
        F.when(F.col("_n").isNull(), F.struct(F.lit("removed").alias("change"), F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value"))),
    ]
    labels = {"cid": "cid", "status": "status", "name": "name", "parent_id": "parent"}
    for f in fields:
        differs = F.col("_o").isNotNull() & F.col("_n").isNotNull() & ~F.col(f"o_{f}").eqNullSafe(F.col(f"n_{f}"))
        entries.append(
            F.when(
                differs,
                F.struct(
                    F.lit(labels[f]).alias("change"),
                    F.col(f"o_{f}").cast("string").alias("old_value"),
                    F.col(f"n_{f}").cast("string").alias("new_value"),
                ),
            )
        )
    exploded = both.select("id", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    return exploded.select(F.lit(table).alias("table_name"), "id", "e.change", "e.old_value", "e.new_value")


def snapshot_changes(item: DataFrame, category: DataFrame, old_day: int, new_day: int) -> DataFrame:
    """What changed in items (cid, status) and categories (name, status, parent) between two snapshots."""
    def day(df, d):
        return df.where((F.col("pt") == d) & F.col("id").isNotNull()).dropDuplicates(["id"])

    items = _changes(day(item, old_day), day(item, new_day), "item", ["cid", "status"])
    cats = _changes(day(category, old_day), day(category, new_day), "category", ["name", "status", "parent_id"])
    return items.unionByName(cats)
