"""Grading of a query's categories: entropy grades, threshold grades, JSON documents.

Grading works per (query, level) on at most ``candidates`` rows, so every
window here has a small, bounded partition.  The per-group top-k uses
``row_number() <= k``, which Spark plans as a ``WindowGroupLimit`` that
trims rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmap.config import DEFAULT, RunConfig
from shelfmap.functions.columns import encode_row_key

GROUP = ["term_query", "level"]


def select_candidates(rollup: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """The best ``k`` rounded scores per (query, level), with their rank.

    Scores are rounded to 4 places; those at or below 0 are dropped; ties
    order by numeric id ascending.
    """
    rounded = rollup.withColumn("wt_clk", F.round("click_score", 4)).where(F.col("wt_clk") > 0)
    order = Window.partitionBy(*GROUP).orderBy(F.col("wt_clk").desc(), F.col("cate_id").asc())
    ranked = rounded.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= config.candidates).drop("click_score")


def first_leaves(rollup: DataFrame) -> DataFrame:
    """``(rowkey, top_leaf)``: the first-ranked leaf of every query with leaf rows, null if none scores above 0.

    This is the first leaf of the query's JSON document, from one aggregation.
    """
    score = F.round("click_score", 4)
    best = F.max_by(F.col("cate_id").cast("string"), F.when(score > 0, F.struct(score, -F.col("cate_id"))))
    leaves = rollup.where(F.col("level") == "leaf").groupBy("term_query").agg(best.alias("top_leaf"))
    return leaves.select(encode_row_key("term_query").alias("rowkey"), "top_leaf")


def _entropy(n, total, wlogw):
    """Entropy in bits from the count, sum and sum of ``w log2 w`` of a group's scores."""
    h = F.greatest(F.lit(0.0), F.log2(total) - wlogw / total)
    return F.when(n == 1, F.lit(0.0)).otherwise(h)


def _top_n(n, entropy):
    """1 for a single candidate, else ``ceil(2^H)`` (tolerant at whole numbers) clamped to ``[2, n]``."""
    grown = F.ceil(F.pow(F.lit(2.0), entropy) - F.lit(1e-9)).cast("int")
    return F.when(n == 1, F.lit(1)).otherwise(F.greatest(F.lit(2), F.least(n, grown))).cast("int")


def entropy_stats(candidates: DataFrame) -> DataFrame:
    """Per (query, level): ``n``, ``total``, ``entropy`` in bits and ``top_n``."""
    stats = candidates.groupBy(*GROUP).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.sum("wt_clk").alias("total"),
        F.sum(F.col("wt_clk") * F.log2("wt_clk")).alias("_wlogw"),
    )
    stats = stats.withColumn("entropy", _entropy(F.col("n"), F.col("total"), F.col("_wlogw"))).drop("_wlogw")
    return stats.withColumn("top_n", _top_n(F.col("n"), F.col("entropy")))


def grade_by_entropy(candidates: DataFrame) -> DataFrame:
    """Candidates with ``nm_wt_clk``, ``cat_lv`` and ``is_peak``.

    Ranks up to ``top_n`` are ``A``; of the rest the last is ``C`` and the
    others ``B``.  Only a single-candidate list is a peak.  Group statistics
    are window aggregates over the partitioning the ranking already made,
    so grading adds no shuffle and no join.
    """
    group = Window.partitionBy(*GROUP)
    n = F.count(F.lit(1)).over(group)
    total = F.sum("wt_clk").over(group)
    wlogw = F.sum(F.col("wt_clk") * F.log2("wt_clk")).over(group)
    lo = F.min("wt_clk").over(group)
    hi = F.max("wt_clk").over(group)
    stats = candidates.select(
        "*", n.cast("int").alias("n"), total.alias("_total"), wlogw.alias("_wlogw"), lo.alias("_lo"), hi.alias("_hi")
    )
    top_n = _top_n(F.col("n"), _entropy(F.col("n"), F.col("_total"), F.col("_wlogw")))
    nm = F.when(F.col("_hi") == F.col("_lo"), F.lit(1.0)).otherwise((F.col("wt_clk") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    cat_lv = F.when(F.col("rank") <= top_n, F.lit("A")).when(F.col("rank") == F.col("n"), F.lit("C")).otherwise(F.lit("B"))
    peak = F.when(F.col("n") == 1, F.lit("Y")).otherwise(F.lit("N"))
    return stats.select(
        *GROUP, "rank", "cate_id", "cate_name", "wt_clk", nm.alias("nm_wt_clk"), cat_lv.alias("cat_lv"), peak.alias("is_peak")
    )


def graded_entry() -> Column:
    return F.struct(
        F.col("cate_id").cast("string").alias("id"),
        F.col("cate_name").alias("name"),
        F.col("wt_clk").alias("wt_clk"),
        F.col("nm_wt_clk").alias("nm_wt_clk"),
        F.col("cat_lv").alias("cat_lv"),
        F.col("is_peak").alias("is_peak"),
    )


def level_array(level: str) -> Column:
    """Aggregate: the graded entries of one level in rank order ([] when none)."""
    ranked = F.collect_list(F.when(F.col("level") == level, F.struct(F.col("rank").alias("r"), graded_entry().alias("e"))))
    return F.transform(F.array_sort(ranked), lambda x: x["e"])


def category_documents(graded: DataFrame, queries: DataFrame) -> DataFrame:
    """``(term_query, rowkey, cate_info)``: one JSON document per query of ``queries``.

    ``cate_info`` has exactly the arrays ``leaf_cate``, ``cate2`` and
    ``cate1``; a level without candidates is an empty array.  Null names are
    written as JSON null and non-ASCII text as is.
    """
    per_query = graded.groupBy("term_query").agg(
        level_array("leaf").alias("leaf_cate"), level_array("cate2").alias("cate2"), level_array("cate1").alias("cate1")
    )
    empty = F.array().cast("array<struct<id:string,name:string,wt_clk:double,nm_wt_clk:double,cat_lv:string,is_peak:string>>")
    docs = queries.join(per_query, "term_query", "left").select(
        "term_query",
        F.struct(
            F.coalesce("leaf_cate", empty).alias("leaf_cate"),
            F.coalesce("cate2", empty).alias("cate2"),
            F.coalesce("cate1", empty).alias("cate1"),
        ).alias("doc"),
    )
    return docs.select(
        "term_query",
        encode_row_key("term_query").alias("rowkey"),
        F.to_json("doc", {"ignoreNullFields": "false"}).alias("cate_info"),
    )


def top_leaf_categories(graded: DataFrame, queries: DataFrame) -> DataFrame:
    """``(term_query, cate_ids)``: ids of grade-A leaves in rank order, comma-joined; ``''`` if none."""
    leaf_a = graded.where((F.col("level") == "leaf") & (F.col("cat_lv") == "A"))
    per_query = leaf_a.groupBy("term_query").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("rank", F.col("cate_id").cast("string").alias("id")))),
                lambda x: x["id"],
            ),
            ",",
        ).alias("cate_ids")
    )
    return queries.join(per_query, "term_query", "left").select(
        "term_query", F.coalesce("cate_ids", F.lit("")).alias("cate_ids")
    )


def parse_ranked_list(packed: Column) -> Column:
    """``array<struct<id, name, wt_clk>>`` of a packed list's valid entries, in list order.

    Entries are split on ``,``, stripped of white space and split on ``:``;
    only three-field entries whose score parses as a number are kept, the
    score rounded to 4 places.  Null, empty or ``NULL`` text gives ``[]``.
    """
    entries = F.split(F.coalesce(packed, F.lit("")), ",", -1)
    fields = F.transform(entries, lambda e: F.split(F.regexp_replace(e, r"^\s+|\s+$", ""), ":", -1))
    parsed = F.transform(
        fields,
        lambda f: F.struct(
            F.get(f, 0).alias("id"),
            F.get(f, 1).alias("name"),
            F.round(F.get(f, 2).try_cast("double"), 4).alias("wt_clk"),
            F.size(f).alias("_fields"),
        ),
    )
    valid = F.filter(parsed, lambda p: (p["_fields"] == 3) & p["wt_clk"].isNotNull() & ~F.isnan(p["wt_clk"]))
    return F.transform(valid, lambda p: F.struct(p["id"].alias("id"), p["name"].alias("name"), p["wt_clk"].alias("wt_clk")))


def grade_by_threshold(profile: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """Grades the first entries of each packed list by click share.

    Per list, the first ``threshold_entries`` valid entries in list order:
    share >= 0.7 is ``A`` and a peak, >= 0.4 is ``B``, else ``C``; then a
    normalised score >= 0.6 promotes to ``A`` without making a peak.
    """
    k = config.threshold_entries
    lists = F.array(
        *[
            F.struct(F.lit(level).alias("level"), F.slice(parse_ranked_list(F.col(col)), 1, k).alias("entries"))
            for level, col in (("leaf", "leaf_cate_score"), ("cate2", "cate2_score"), ("cate1", "cate1_score"))
        ]
    )
    per_list = profile.select("term_query", F.inline(lists))
    per_list = per_list.where(F.size("entries") > 0).select(
        "term_query",
        "level",
        "entries",
        F.aggregate(F.col("entries"), F.lit(0.0), lambda acc, e: acc + e["wt_clk"]).alias("total"),
        F.array_min(F.transform("entries", lambda e: e["wt_clk"])).alias("lo"),
        F.array_max(F.transform("entries", lambda e: e["wt_clk"])).alias("hi"),
    )
    rows = per_list.select("term_query", "level", "total", "lo", "hi", F.posexplode("entries").alias("pos", "e"))
    share = F.when(F.col("total") != 0, F.col("e.wt_clk") / F.col("total"))
    nm = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise((F.col("e.wt_clk") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    base = F.when(share >= 0.7, F.lit("A")).when(share >= 0.4, F.lit("B")).otherwise(F.lit("C"))
    return rows.select(
        "term_query",
        "level",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.id").alias("cate_id"),
        F.col("e.name").alias("cate_name"),
        F.col("e.wt_clk").alias("wt_clk"),
        share.alias("share"),
        nm.alias("nm_wt_clk"),
        F.when(nm >= 0.6, F.lit("A")).otherwise(base).alias("cat_lv"),
        F.when(share >= 0.7, F.lit("Y")).otherwise(F.lit("N")).alias("is_peak"),
    )
