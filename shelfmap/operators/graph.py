"""The keyword-item click graph: connected communities and category propagation.

Both algorithms iterate DataFrame joins and aggregations to a fixed point
and cut lineage with ``checkpoint()`` every round, so a lost executor
recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYWORD_TAG = "0"
ITEM_TAG = "1"


def click_edges(clicks: DataFrame) -> DataFrame:
    """Distinct keyword-item edges ``(a, b)`` of tagged node names, keywords sorting first."""
    pairs = clicks.select("key_word", "item_id").distinct()
    return pairs.select(
        F.concat(F.lit(KEYWORD_TAG), "key_word").alias("a"), F.concat(F.lit(ITEM_TAG), "item_id").alias("b")
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every neighbour larger than a node to the node's smallest neighbourhood member."""
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    return both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    both = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    linked = both.join(low, "u")
    out = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return out.where(F.col("a") != F.col("b")).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node with an edge ``(a, b)`` to a smaller one has no other edge."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.max("up").alias("up"), F.count("*").alias("n")).where("up = 1 AND n > 1").count() == 0


def connected_labels(edges: DataFrame) -> DataFrame:
    """``(node, label)``: each node's component labelled by its smallest node.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn every component into a star around its smallest node, where the
    loop stops.
    """
    current = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).where(F.col("a") != F.col("b")).distinct().checkpoint()
    while not _all_stars(current):
        current = _small_star(_large_star(current)).checkpoint()
    both = _both_ways(current)
    labels = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("node"), F.least("u", "m").alias("label"))
    return labels


def keyword_components(clicks: DataFrame) -> DataFrame:
    """Per keyword: its community's least keyword, keywords and distinct items in it."""
    labels = connected_labels(click_edges(clicks))
    sized = labels.groupBy("label").agg(
        F.count_if(F.col("node").startswith(KEYWORD_TAG)).alias("keywords"),
        F.count_if(F.col("node").startswith(ITEM_TAG)).alias("items"),
    )
    words = labels.where(F.col("node").startswith(KEYWORD_TAG)).join(sized, "label")
    return words.select(
        F.expr("substring(node, 2)").alias("key_word"),
        F.expr("substring(label, 2)").alias("component"),
        "keywords",
        "items",
    )


def propagate_categories(
    item_scores: DataFrame,
    seeds: DataFrame,
    restart: float = 0.5,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Spreads level-1 category shares from seeded keywords over the click graph.

    ``item_scores`` is ``(key_word, item_id, click_score)``; ``seeds`` is
    ``(key_word, cate_id, share)`` with shares summing to 1 per keyword.
    Each round, an item takes the click-weighted mean of its keywords'
    shares, and a keyword takes ``restart`` of its own seed plus the rest
    from the click-weighted mean of its items (a random walk with restart).
    Unseeded keywords start empty and are filled by their neighbours, damped
    alike, so every round shrinks the changes by ``1 - restart`` at least.
    At the end each keyword's shares are scaled to sum to 1.
    A node's shares are one array with a place for each level-1 category, so a
    message along an edge is one row, and messages to a node are summed before
    and after a single shuffle.
    Stops when no share moves by more than ``tolerance``.
    """
    edges = item_scores.select("key_word", "item_id", F.col("click_score").alias("w")).where(F.col("w") > 0).checkpoint()
    seeds = seeds.select("key_word", "cate_id", "share").checkpoint()
    categories = [r["cate_id"] for r in seeds.select("cate_id").distinct().sort("cate_id").collect()] or [None]
    empty = F.array(*[F.lit(0.0) for _ in categories])

    def neighbours_mean(state: DataFrame, source: str, target: str) -> DataFrame:
        """Click-weighted mean of the shares of each ``target``'s neighbours."""
        sums = [F.sum(F.col("shares")[k] * F.col("w")).alias(f"sum_{k}") for k in range(len(categories))]
        summed = state.join(edges, source).groupBy(target).agg(F.sum("w").alias("weight"), *sums)
        return summed.select(target, F.array(*[F.col(f"sum_{k}") / F.col("weight") for k in range(len(categories))]).alias("shares"))

    own = [F.sum(F.when(F.col("cate_id").eqNullSafe(F.lit(c)), F.col("share")).otherwise(0.0)) for c in categories]
    seeded = seeds.groupBy("key_word").agg(F.array(*own).alias("seed"))
    # Every keyword has a row, if an empty one, as the means take the weights of all neighbours.
    seeded = edges.select("key_word").distinct().join(seeded, "key_word", "full").select("key_word", F.coalesce("seed", empty).alias("seed")).checkpoint()
    state = seeded.select("key_word", F.col("seed").alias("shares"))
    while True:
        walk = neighbours_mean(neighbours_mean(state, "key_word", "item_id"), "item_id", "key_word")
        merged = (
            seeded.join(state.withColumnRenamed("shares", "old"), "key_word")
            .join(walk.withColumnRenamed("shares", "walk"), "key_word", "left")
            .withColumn("shares", F.zip_with("seed", F.coalesce("walk", empty), lambda s, w: restart * s + (1 - restart) * w))
        )
        moved = F.array_max(F.zip_with("shares", "old", lambda new, old: F.abs(new - old)))
        state = merged.select("key_word", "shares", moved.alias("moved")).checkpoint()
        delta = state.agg(F.max("moved").alias("d")).first()["d"]
        state = state.drop("moved")
        if delta is None or delta <= tolerance:
            break
    total = F.aggregate("shares", F.lit(0.0), lambda a, b: a + b)
    places = F.array(*[F.lit(c) for c in categories])
    found = state.select("key_word", total.alias("total"), F.explode(F.arrays_zip(places.alias("cate_id"), F.col("shares").alias("share"))).alias("at"))
    ranked = found.where("at.share > 0").select("key_word", F.col("at.cate_id").alias("cate_id"), (F.col("at.share") / F.col("total")).alias("share"))
    return ranked.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key_word").orderBy(F.col("share").desc(), F.col("cate_id")))
    )
