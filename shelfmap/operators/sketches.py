"""Approximate answers with bounded memory: distinct counts, heavy hitters, quantiles, similar keyword pairs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keyword_visitors_estimate(impressions: DataFrame, lg_nominal_entries: int = 12) -> DataFrame:
    """``(key_word, visitors_est)``: theta-sketch distinct visitors per keyword.

    A theta sketch is exact until it holds ``2^lg_nominal_entries`` hashes
    and then keeps that many, with a relative standard error of about
    ``1 / sqrt(2^lg)`` (1.6% at 12).  So the long tail is counted exactly,
    the hot keyword costs a bounded buffer, and partial sketches merge
    map-side.
    """
    sketch = F.theta_sketch_agg(F.col("raw_uid"), lg_nominal_entries)
    return impressions.groupBy("key_word").agg(
        F.round(F.theta_sketch_estimate(sketch)).cast("bigint").alias("visitors_est")
    )


def heavy_hitters(words: DataFrame, report_share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Keywords whose estimated rows reach ``report_share`` of all rows, in one pass.

    ``words`` has one row per log row with its keyword, null where it has
    none.  A single aggregation computes the row count and ``approx_top_k``,
    a frequent-items sketch that tracks at most ``tracked`` keywords per
    partial aggregate and merges map-side; its count error is about
    ``3.5 / tracked`` of all rows.  At most ``1 / report_share`` keywords can
    reach the share; the sketch reports three times as many, as estimates may
    be too high.  Rows without a keyword count in the total only.
    """
    listed = math.ceil(3 / report_share)
    if listed >= tracked:
        raise ValueError(f"report_share {report_share} needs more than {listed} tracked keywords")
    summary = words.agg(
        F.call_function("approx_top_k", F.col("key_word"), F.lit(listed + 1), F.lit(tracked)).alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    found = summary.select("total", F.inline("top")).toDF("total", "key_word", "rows_est")
    return found.where(F.col("key_word").isNotNull() & (F.col("rows_est") >= F.lit(report_share) * F.col("total"))).select(
        "key_word", F.col("rows_est").cast("bigint")
    )


def score_quantiles(values: DataFrame, group: str, value: str, quantiles=(0.5, 0.9, 0.99), k: int = 2000) -> DataFrame:
    """``(group, q, value)``: KLL sketch quantiles per group.

    A KLL sketch with parameter ``k`` is exact for groups of up to ``k``
    values and otherwise has a normalised rank error of roughly ``1.7 / k``
    (below 0.1% at 2000), in a buffer bounded by ``k``.  The quantile is the
    smallest value whose inclusive rank reaches ``q``.
    """
    sketches = values.groupBy(group).agg(F.kll_sketch_agg_double(F.col(value).cast("double"), k).alias("_s"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = sketches.select(group, F.kll_sketch_get_quantile_double("_s", qs).alias("_v"))
    return est.select(group, F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))))


def minhash_signatures(sets: DataFrame, key: str, element: str, hashes: int) -> DataFrame:
    """``(key, i, h)``: the minimum of hash function ``i`` over each key's elements."""
    seeds = F.sequence(F.lit(1), F.lit(hashes))
    per_element = sets.select(key, F.posexplode(F.transform(seeds, lambda s: F.xxhash64(s, F.col(element)))).alias("i", "h"))
    return per_element.groupBy(key, "i").agg(F.min("h").alias("h"))


def similar_pairs(
    sets: DataFrame,
    key: str = "key_word",
    element: str = "item_id",
    min_size: int = 5,
    bands: int = 50,
    rows_per_band: int = 4,
    report_at: float = 0.5,
) -> DataFrame:
    """Pairs of keys whose element sets have Jaccard similarity at least ``report_at``.

    Keys with equal sets are compared as one and only listed pair by pair at
    the end.  Candidates come from MinHash banding: two sets are compared only
    when all ``rows_per_band`` hashes of some band agree, which finds a pair of
    similarity ``J`` with probability ``1 - (1 - J^r)^b`` (about 1 - 1e-6 at
    0.7 for the defaults) and rarely pairs dissimilar sets.  Each candidate's
    similarity is then computed exactly from the two sets.
    """
    members = sets.select(key, element).distinct()
    # Two hashes over all elements tell the sets apart, in any order of the elements.
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), F.col(element))).alias(f"mark{seed}") for seed in (1, 2)]
    keys = members.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *marks).where(F.col("n") >= min_size)
    same = Window.partitionBy("n", "mark1", "mark2")
    keys = keys.withColumn("set", F.min(key).over(same)).select(key, "set", "n")
    distinct_sets = members.join(keys.where(F.col(key) == F.col("set")), key).select("set", element, "n")
    sig = minhash_signatures(distinct_sets, "set", element, bands * rows_per_band)
    banded = sig.withColumn("band", (F.col("i") / F.lit(rows_per_band)).cast("int")).groupBy("set", "band").agg(
        F.xxhash64(F.array_sort(F.collect_list(F.struct("i", "h")))).alias("bucket")
    )
    a, b = (banded.select(F.col("set").alias(side), "band", "bucket") for side in "ab")
    candidates = a.join(b, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    ea, eb = (distinct_sets.select(F.col("set").alias(s), F.col(element).alias("e"), F.col("n").alias(f"n{s}")) for s in "ab")
    shared = candidates.join(ea, "a").join(eb, ["b", "e"]).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("inter"), F.first("na").alias("na"), F.first("nb").alias("nb")
    )
    jaccard = F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))
    alike = shared.select("a", "b", jaccard.alias("jaccard_est")).where(F.col("jaccard_est") >= report_at)
    ka, kb = (keys.select(F.col("set").alias(s), F.col(key).alias(f"key_{s}")) for s in "ab")
    across = alike.join(ka, "a").join(kb, "b").select("key_a", "key_b", "jaccard_est")
    within = ka.join(kb, F.col("a") == F.col("b")).where("key_a < key_b").select("key_a", "key_b", F.lit(1.0).alias("jaccard_est"))
    return across.unionByName(within).select(
        F.least("key_a", "key_b").alias(f"{key}_a"), F.greatest("key_a", "key_b").alias(f"{key}_b"), "jaccard_est"
    )
