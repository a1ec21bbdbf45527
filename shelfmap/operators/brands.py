"""Brand profiles: which categories each brand alias sells in.

The brand table is a fixed-size dimension (a few thousand brands), so its
alias table is broadcast to the item aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmap.functions.columns import encode_row_key, valid_rows
from shelfmap.operators.profiles import pack_profiles


def brand_aliases(brand: DataFrame) -> DataFrame:
    """``(brand_id, brand_name)``: a brand's name split on ``/``, lower-cased, not trimmed.

    Empty pieces are dropped; several brands may share an alias.
    """
    named = valid_rows(brand, ["id"]).where(F.col("name").isNotNull() & (F.col("name") != ""))
    pieces = named.select(F.col("id").alias("brand_id"), F.explode(F.split("name", "/", -1)).alias("piece"))
    return pieces.where(F.col("piece") != "").select("brand_id", F.lower("piece").alias("brand_name")).distinct()


def brand_product_counts(item: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(brand_id, brand_name, leaf_cate_id, prod_num)``: distinct active products per brand and category.

    Products are counted per (brand, category) before the alias join, so
    the join sees one row per pair.
    """
    active = valid_rows(item, ["id", "product_id", "cid", "brand"], active_only=True)
    counts = active.groupBy("brand", "cid").agg(F.count_distinct("product_id").alias("prod_num"))
    joined = counts.join(aliases, counts.brand == aliases.brand_id)
    return joined.select("brand_id", "brand_name", F.col("cid").alias("leaf_cate_id"), "prod_num")


def brand_category_levels(counts: DataFrame, tree: DataFrame) -> DataFrame:
    """Long form ``(brand_name, level, cate_id, cate_name, score)`` of product counts.

    Leaf entries are the distinct (leaf, name, count) triples, not summed,
    so brands sharing an alias give separate entries; level 2 (sentinel
    kept) and level 1 sum the counts.
    """
    joined = counts.join(tree, "leaf_cate_id")
    leaf = joined.select(
        "brand_name",
        F.lit("leaf").alias("level"),
        F.col("leaf_cate_id").alias("cate_id"),
        F.col("leaf_cate_name").alias("cate_name"),
        F.col("prod_num").alias("score"),
    ).distinct()
    cate2 = joined.groupBy("brand_name", F.col("cate2_id").alias("cate_id"), F.col("cate2_name").alias("cate_name")).agg(
        F.sum("prod_num").alias("score")
    ).select("brand_name", F.lit("cate2").alias("level"), "cate_id", "cate_name", "score")
    cate1 = joined.groupBy("brand_name", F.col("cate1_id").alias("cate_id"), F.col("cate1_name").alias("cate_name")).agg(
        F.sum("prod_num").alias("score")
    ).select("brand_name", F.lit("cate1").alias("level"), "cate_id", "cate_name", "score")
    return leaf.unionByName(cate2).unionByName(cate1)


def brand_profile(counts: DataFrame, tree: DataFrame) -> DataFrame:
    """``(rowkey, brand_name, leaf_cate_score, cate2_score, cate1_score)`` per alias with a leaf entry."""
    long_scores = brand_category_levels(counts, tree)
    packed = pack_profiles(long_scores, "brand_name", F.col("score").cast("string"))
    return packed.select(
        encode_row_key("brand_name").alias("rowkey"), "brand_name", "leaf_cate_score", "cate2_score", "cate1_score"
    )


def brand_alias_collisions(aliases: DataFrame) -> DataFrame:
    """Aliases held by two or more brands, with the brand ids ascending."""
    grouped = aliases.groupBy("brand_name").agg(
        F.count_distinct("brand_id").alias("brands"),
        F.array_sort(F.collect_set("brand_id")).alias("brand_ids"),
    )
    return grouped.where(F.col("brands") >= 2)
