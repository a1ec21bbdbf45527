"""Search requests and the actions on their result lists.

``search_request`` has one row per search with the list it showed, and
``search_action`` one row per click or add-to-cart on such a list.  Requests
may be logged more than once; every function here counts a request once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmap.functions.columns import day_of_ts
from shelfmap.functions.text import segment_terms
from shelfmap.operators.sessions import SESSION_GAP_MS, assign_sessions


def searches(requests: DataFrame) -> DataFrame:
    """Each request once, with its keyword as ``term_query``."""
    return requests.dropDuplicates(["request_id"]).withColumn("term_query", segment_terms("key_word"))


def clicks(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("action") == "click")


def daily_quality(requests: DataFrame, actions: DataFrame) -> DataFrame:
    """Per UTC day of the search: searches, empty and abandoned ones, reciprocal rank, time to the first click.

    A search's rank is the best place at which a clicked item stands in its
    list; a list without such an item adds 0 to the mean.  The median is
    exact and keeps one count per distinct delay of a day.
    """
    clicked = clicks(actions).groupBy("request_id").agg(
        F.min("ts").alias("first_click"), F.collect_set("item_id").alias("clicked_items")
    )
    found = requests.dropDuplicates(["request_id"]).select("request_id", "ts", "shown").join(clicked, "request_id", "left")
    filled = F.coalesce(F.size("shown") > 0, F.lit(False))
    no_click = F.col("first_click").isNull()
    places = F.transform("clicked_items", lambda item: F.array_position("shown", item))
    best = F.array_min(F.filter(places, lambda place: place > 0))
    return found.groupBy(day_of_ts("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(~filled).alias("empty"),
        F.count_if(filled & no_click).alias("abandoned"),
        F.avg(F.when(filled, F.coalesce(F.lit(1.0) / best, F.lit(0.0)))).alias("mrr"),
        F.median(F.col("first_click") - F.col("ts")).alias("median_ms"),
    )


def reformulations(requests: DataFrame, actions: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Pairs of queries where a search without a click was followed by a different one with a click.

    Only a visitor's very next search counts, at most ``gap_ms`` later.
    ``share`` relates the pair to all searches of the first query without a click.

    Searches are ordered within time slots of ``gap_ms``.  The next search lies in the same
    slot or is the first of the slot after it, so no task sorts all searches of a visitor.
    """
    clicked = clicks(actions).select("request_id").distinct().withColumn("hit", F.lit(True))
    known = searches(requests.where("visitor_id IS NOT NULL")).select(
        "request_id", "visitor_id", "ts", F.coalesce("term_query", F.lit("")).alias("from_query")
    )
    flagged = known.join(clicked, "request_id", "left").select(
        "visitor_id", F.floor(F.col("ts") / gap_ms).alias("slot"), F.struct("ts", "request_id", F.col("hit").isNotNull().alias("hit"), "from_query").alias("search")
    )
    firsts = flagged.groupBy("visitor_id", (F.col("slot") - 1).alias("slot")).agg(F.min("search").alias("later"))
    following = F.lead("search").over(Window.partitionBy("visitor_id", "slot").orderBy("search.ts", "search.request_id"))
    ordered = flagged.withColumn("next", following).join(firsts, ["visitor_id", "slot"], "left")
    missed = ordered.select("visitor_id", "search.*", F.coalesce("next", "later").alias("next")).where("NOT hit AND from_query != ''")
    to_query = F.when(
        F.col("next.hit")
        & (F.col("next.ts") - F.col("ts") <= gap_ms)
        & (F.col("next.from_query") != "")
        & (F.col("next.from_query") != F.col("from_query")),
        F.col("next.from_query"),
    )
    pairs = missed.groupBy("from_query", to_query.alias("to_query")).agg(
        F.count(F.lit(1)).alias("times"), F.count_distinct("visitor_id").alias("visitors")
    )
    # Searches without a follow-up form the pair with a null second query, so a query's rows sum to all its misses.
    misses = F.sum("times").over(Window.partitionBy("from_query"))
    return pairs.withColumn("share", F.col("times") / misses).where("to_query IS NOT NULL")


def item_appeal(requests: DataFrame, actions: DataFrame) -> DataFrame:
    """Clicks of each (query, item) against those its places in the lists would bring any item.

    An item shown twice in a list counts once, at its first place.  The click
    rate of a place is taken over all lists.
    """
    shown = searches(requests).where("term_query != ''").select(
        "request_id", "term_query", "shown", F.posexplode("shown").alias("place", "item_id")
    )
    firsts = shown.where(F.array_position("shown", F.col("item_id")) == F.col("place") + 1).drop("shown")
    hits = clicks(actions).where("item_id IS NOT NULL").select("request_id", "item_id").distinct()
    seen = firsts.join(hits.withColumn("hit", F.lit(1)), ["request_id", "item_id"], "left")
    per_place = seen.groupBy("term_query", "item_id", "place").agg(
        F.count(F.lit(1)).alias("impressions"), F.count("hit").alias("clicks")
    )
    rates = per_place.groupBy("place").agg((F.sum("clicks") / F.sum("impressions")).alias("rate"))
    totals = per_place.join(rates, "place").groupBy("term_query", "item_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum(F.col("impressions") * F.col("rate")).alias("expected"),
    )
    return totals.withColumn("appeal", F.when(F.col("expected") > 0, F.col("clicks") / F.col("expected")))


def visited_items(known: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``(visit, item_id)``: the distinct items of every visit.

    A visit ends when its visitor clicks nothing for more than ``gap_ms``.  Visits are cut
    from one row per visitor and time slot, so however much a visitor clicks, no task
    sorts all of it.
    """
    slotted = known.select(F.col("visitor_id").alias("raw_uid"), F.floor(F.col("ts") / gap_ms).alias("slot"), "ts", "item_id")
    slots = slotted.groupBy("raw_uid", "slot").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    visits = assign_sessions(slots, gap_ms).select("raw_uid", "slot", F.struct("raw_uid", "session_start").alias("visit"))
    return slotted.select("raw_uid", "slot", "item_id").distinct().join(visits, ["raw_uid", "slot"]).select("visit", "item_id").distinct()


def pairs_within(visits: DataFrame, block_items: int) -> DataFrame:
    """``(item_id, other_id)`` with ``item_id < other_id`` for every visit that holds both.

    The items of a visit are dealt into blocks of about ``block_items``, and each two
    blocks meet in a group of their own: a visit to thousands of items is spread over
    many tasks.
    """
    sizes = visits.groupBy("visit").agg(F.ceil(F.count(F.lit(1)) / block_items).alias("blocks"))
    dealt = visits.join(sizes, "visit").withColumn("own", F.pmod(F.xxhash64("item_id"), "blocks"))
    low = dealt.select("visit", "item_id", F.col("own").alias("low"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("high"))
    high = dealt.select("visit", F.col("item_id").alias("other_id"), F.explode(F.sequence(F.lit(0).cast("long"), "own")).alias("low"), F.col("own").alias("high"))
    both = low.join(high, ["visit", "low", "high"]).where("low < high OR item_id < other_id")
    return both.select(F.least("item_id", "other_id").alias("item_id"), F.greatest("item_id", "other_id").alias("other_id"))


def related_items(
    actions: DataFrame, gap_ms: int = SESSION_GAP_MS, least_visits: int = 2, listed: int = 10, block_items: int = 500
) -> DataFrame:
    """The ``listed`` items most often clicked in the same visits as each item.

    Similarity is the cosine of the two items' visits; ties go to the smaller id.  Items in
    fewer than ``least_visits`` visits have no partner and are left out before pairing.
    """
    visits = visited_items(clicks(actions).where("visitor_id IS NOT NULL AND item_id IS NOT NULL"), gap_ms)
    sizes = visits.groupBy("item_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least_visits)
    both = pairs_within(visits.join(sizes.select("item_id"), "item_id", "left_semi"), block_items)
    pairs = both.groupBy("item_id", "other_id").agg(F.count(F.lit(1)).alias("visits")).where(F.col("visits") >= least_visits)
    other_sizes = sizes.select(F.col("item_id").alias("other_id"), F.col("size").alias("other_size"))
    cosine = F.round(F.col("visits") / F.sqrt(F.col("size") * F.col("other_size")), 6)
    scored = pairs.join(sizes, "item_id").join(other_sizes, "other_id").withColumn("similarity", cosine)
    ways = F.array(F.struct("item_id", "other_id"), F.struct(F.col("other_id").alias("item_id"), F.col("item_id").alias("other_id")))
    mirrored = scored.select("visits", "similarity", F.inline(ways))
    best = Window.partitionBy("item_id").orderBy(F.col("similarity").desc(), "other_id")
    ranked = mirrored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed)
    return ranked.select("item_id", "rank", "other_id", "visits", "similarity")
