"""A fixed sample of weak queries for inspection.

Strength is the sum of a query's best leaf scores.  The sample keeps every
``step``-th of the ``limit`` weakest queries; the ordered limit is planned
as a per-partition top-k followed by one merge of at most ``limit`` rows,
so no task ever sees more than ``limit`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmap.config import DEFAULT, RunConfig


def query_strength(leaf_rows: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """``(term_query, sum_click_score)``: sum of each query's ``k`` highest leaf scores."""
    order = Window.partitionBy("term_query").orderBy(F.col("click_score").desc())
    top = leaf_rows.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= config.sample_strength_top)
    return top.groupBy("term_query").agg(F.sum("click_score").alias("sum_click_score"))


def sample_queries(strength: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """``(term_query, rank)``: ranks ``offset``, ``offset + step``, ... of the weakest ``limit``.

    Ranks ascend by strength, ties by query text.
    """
    weakest = strength.orderBy(F.col("sum_click_score").asc(), F.col("term_query").asc()).limit(config.sample_limit)
    ranked = weakest.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("sum_click_score").asc(), F.col("term_query").asc()))
    )
    return ranked.where(F.col("rank") % config.sample_step == config.sample_offset % config.sample_step).select(
        "term_query", "rank"
    )


def sample_row(sample: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """Exactly one row ``(rowkey, query_info)``: the sampled queries sorted and comma-joined."""
    return sample.agg(F.array_join(F.array_sort(F.collect_list("term_query")), ",").alias("query_info")).select(
        F.lit(config.sample_rowkey).alias("rowkey"), F.coalesce("query_info", F.lit("")).alias("query_info")
    )
