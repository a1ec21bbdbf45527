"""The category tree: three-level flattening and full parent-chain walks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ABSENT_ID = 0
ABSENT_NAME = "-1"

TREE_COLUMNS = [
    "leaf_cate_id",
    "leaf_cate_name",
    "cate1_id",
    "cate1_name",
    "cate2_id",
    "cate2_name",
    "cate3_id",
    "cate3_name",
]


def is_root(parent: str = "parent_id"):
    return F.col(parent).isNull() | (F.col(parent) == 0)


def flatten_categories(category: DataFrame) -> DataFrame:
    """One row per root-to-leaf path of at most three levels.

    ``category`` is one snapshot.  The leaf is the deepest level present;
    absent levels hold id 0 and name ``'-1'``, as does a null level-2 or
    level-3 name.  The leaf name is the first non-null of level 3, level 2
    and root.  Deeper nodes and nodes whose parent is missing appear nowhere.
    """
    nodes = category.where(F.col("id").isNotNull() & (F.col("id") > 0)).select("id", "name", "parent_id")
    roots = nodes.where(is_root()).select(F.col("id").alias("cate1_id"), F.col("name").alias("cate1_name"))
    level2 = nodes.select(
        F.col("id").alias("cate2_id"), F.col("name").alias("_name2"), F.col("parent_id").alias("_parent2")
    )
    level3 = nodes.select(
        F.col("id").alias("cate3_id"), F.col("name").alias("_name3"), F.col("parent_id").alias("_parent3")
    )
    paths = roots.join(level2, F.col("_parent2") == F.col("cate1_id"), "left").join(
        level3, F.col("_parent3") == F.col("cate2_id"), "left"
    )
    return paths.select(
        F.coalesce("cate3_id", "cate2_id", "cate1_id").alias("leaf_cate_id"),
        F.coalesce(
            F.when(F.col("cate3_id").isNotNull(), F.col("_name3")),
            F.when(F.col("cate2_id").isNotNull(), F.col("_name2")),
            F.col("cate1_name"),
        ).alias("leaf_cate_name"),
        "cate1_id",
        "cate1_name",
        F.coalesce("cate2_id", F.lit(ABSENT_ID).cast("bigint")).alias("cate2_id"),
        F.coalesce(F.when(F.col("cate2_id").isNotNull(), F.col("_name2")), F.lit(ABSENT_NAME)).alias("cate2_name"),
        F.coalesce("cate3_id", F.lit(ABSENT_ID).cast("bigint")).alias("cate3_id"),
        F.coalesce(F.when(F.col("cate3_id").isNotNull(), F.col("_name3")), F.lit(ABSENT_NAME)).alias("cate3_name"),
    )


def tree_levels(tree: DataFrame) -> DataFrame:
    """Long form of a flattened tree: ``(leaf_cate_id, level, cate_id, cate_name)``.

    Level ``leaf`` always, ``cate2`` unless its id is 0 or its name ``'-1'``,
    ``cate1`` unless its name is null.
    """
    entries = F.array(
        F.struct(F.lit("leaf").alias("level"), F.col("leaf_cate_id").alias("cate_id"), F.col("leaf_cate_name").alias("cate_name")),
        F.struct(F.lit("cate2").alias("level"), F.col("cate2_id").alias("cate_id"), F.col("cate2_name").alias("cate_name")),
        F.struct(F.lit("cate1").alias("level"), F.col("cate1_id").alias("cate_id"), F.col("cate1_name").alias("cate_name")),
    )
    long = tree.select("leaf_cate_id", F.inline(entries))
    keep = (
        (F.col("level") == "leaf")
        | ((F.col("level") == "cate2") & (F.col("cate_id") != ABSENT_ID) & (F.col("cate_name") != ABSENT_NAME))
        | ((F.col("level") == "cate1") & F.col("cate_name").isNotNull())
    )
    return long.where(keep)


def tree_depth(category: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Walk every node up its parent chain by pointer jumping.

    Each round joins the node table with itself and doubles the length of
    the walked path, so ``ceil(log2 n) + 1`` rounds settle every node.  A
    node reaching a root is ``ok`` with its root and depth (a root has depth
    1); a chain ending at a parent that names no node is ``orphan``; a chain
    that never ends is ``cycle``.  Lineage is cut with ``checkpoint()`` every
    few rounds.
    """
    nodes = (
        category.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.first("parent_id", ignorenulls=True).alias("parent_id"), F.first("cate_type").alias("stored_level"))
    )
    known = nodes.select(F.col("id").alias("_known"))
    start = nodes.join(known, F.col("parent_id") == F.col("_known"), "left").select(
        "id",
        "stored_level",
        F.when(is_root(), F.col("id")).when(F.col("_known").isNull(), F.col("id")).otherwise(F.col("parent_id")).alias("target"),
        F.when(is_root() | F.col("_known").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("steps"),
        F.when(is_root(), F.lit("ok")).when(F.col("_known").isNull(), F.lit("orphan")).alias("kind"),
    )
    n = max(nodes.count(), 1)
    rounds = int(math.ceil(math.log2(n))) + 1
    state = start
    for r in range(rounds):
        hop = state.select(
            F.col("id").alias("_h_id"),
            F.col("target").alias("_h_target"),
            F.col("steps").alias("_h_steps"),
            F.col("kind").alias("_h_kind"),
        )
        joined = state.join(hop, F.col("target") == F.col("_h_id"), "left")
        settled = F.col("kind").isNotNull()
        state = joined.select(
            "id",
            "stored_level",
            F.when(settled, F.col("target")).otherwise(F.col("_h_target")).alias("target"),
            F.when(settled, F.col("steps")).otherwise(F.col("steps") + F.col("_h_steps")).alias("steps"),
            F.when(settled, F.col("kind")).otherwise(F.col("_h_kind")).alias("kind"),
        )
        if (r + 1) % checkpoint_every == 0:
            state = state.checkpoint()
    status = F.coalesce(F.col("kind"), F.lit("cycle"))
    return state.select(
        "id",
        status.alias("status"),
        F.when(status == "ok", F.col("target")).alias("root_id"),
        F.when(status == "ok", F.col("steps") + 1).cast("int").alias("depth"),
        F.col("stored_level").cast("int").alias("stored_level"),
    )
