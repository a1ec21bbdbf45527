"""Packed ranked lists: ``id:name:score`` entries, best first, comma-joined.

Scores stay typed in long form ``(key, level, id, name, score)``; packing is
only the output format.  Each key's entries are sorted inside the key's
array, never with a total sort of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmap.functions.columns import encode_row_key, plain_decimal

LEVELS = ("leaf", "cate2", "cate1")
LIST_COLUMNS = {"leaf": "leaf_cate_score", "cate2": "cate2_score", "cate1": "cate1_score"}


def entry_text(cate_id: Column, name: Column, score_text: Column) -> Column:
    """``id:name:score``; a null name is skipped, leaving ``id:score``."""
    return F.concat_ws(":", cate_id.cast("string"), name, score_text)


def packed_level(level: str, score_text: Column) -> Column:
    """Aggregate: the packed list of one level, or null when the key has none.

    Entries sort by the score as written, descending, then by numeric id
    ascending, so the order of summation never shows in the list.
    """
    entry = F.when(
        F.col("level") == level,
        F.struct(
            (-score_text.cast("decimal(38,4)")).alias("neg_score"),
            F.col("cate_id").alias("cate_id"),
            entry_text(F.col("cate_id"), F.col("cate_name"), score_text).alias("text"),
        ),
    )
    items = F.array_sort(F.array_distinct(F.collect_list(entry)))
    return F.when(F.size(items) > 0, F.array_join(F.transform(items, lambda e: e["text"]), ","))


def pack_profiles(long_scores: DataFrame, key: str, score_text: Column) -> DataFrame:
    """One row per key with at least one leaf entry; the three lists side by side.

    ``long_scores`` has ``key, level, cate_id, cate_name, score``.  A level
    without entries is null.  One aggregation serves all three levels.
    """
    packed = long_scores.groupBy(key).agg(
        *[packed_level(level, score_text).alias(LIST_COLUMNS[level]) for level in LEVELS]
    )
    return packed.where(F.col("leaf_cate_score").isNotNull())


def query_profile(rollup: DataFrame) -> DataFrame:
    """``(term_query, rowkey, leaf_cate_score, cate2_score, cate1_score)``.

    Scores are written as plain decimals with four places; ``rowkey`` is the
    base64 of the query.
    """
    long_scores = rollup.withColumnRenamed("click_score", "score")
    packed = pack_profiles(long_scores, "term_query", plain_decimal(F.col("score")))
    return packed.select(
        "term_query", encode_row_key("term_query").alias("rowkey"), "leaf_cate_score", "cate2_score", "cate1_score"
    )
