"""Mixing sources to target weights without sorting documents.

Every document gets a fixed pseudo-random ticket. A source whose target is
``k`` times its words plus a remainder takes each document ``k`` times, and once
more those whose ticket lies below the source's threshold. The threshold comes
from histograms: words are summed per (source, leading bits of the ticket), the
bucket where the running sum passes the remainder is found, and only that bucket
is split by the next bits. A larger target therefore keeps all that a smaller one
took, and reruns agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmap.llm.tables import in_small_batches, stored
from shelfmap.llm.text import slices, word_spans

BUCKET_BITS = 12
LEVELS = 5
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Words of each text; none for null."""
    counts = [np.diff(word_spans(data, offsets)[2]) for _, data, offsets in slices(texts)]
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())


def ticket(doc_id: Column, text: Column) -> Column:
    """The leading 60 bits of a hash of the row, as a non-negative long."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - BUCKET_BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target of each source: (source, source_size, target) from rows (source, size).

    Sources in code-point order, null last, take the weights in turn and share the
    sum of all sizes. A target stops at ``max_repeats`` times its source's size and
    the excess is shared by the others. In the end every open source gets the same
    amount per weight, the largest of the levels that arise when the sources are
    closed one after another in the order of their limit per weight. The two
    windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limits = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_repeats))
    everyone = Window.partitionBy()
    later = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    closed = F.coalesce(F.sum("limit").over(later.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(later.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) - closed) / open_weight
    return (
        limits.withColumn("level", level)
        .withColumn("level", F.max("level").over(everyone))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``copies`` of every document, and one more below ticket ``below``.

    ``sized`` has (source, size, ticket). The last bucket holds one document, or
    exact repeats of it; it is taken when that brings the source nearer its target.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = stored(
        targets.withColumn("copies", copies.cast("long"))
        .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("below", F.lit(0).cast("long")),
        "budgets",
    )
    for level in range(1, LEVELS + 1):
        shift = BUCKET_BITS * (LEVELS - level)
        bound = found.select(F.col("source").alias("of"), "below", "rest")
        inside = F.shiftrightunsigned("ticket", shift + BUCKET_BITS) == F.shiftrightunsigned("below", shift + BUCKET_BITS)
        histogram = (
            sized.join(bound, F.col("source").eqNullSafe(F.col("of")) & inside)
            .groupBy("of", "rest", F.shiftrightunsigned("ticket", shift).alias("bucket"))
            .agg(F.sum("size").alias("size"))
        )
        upto = F.sum("size").over(Window.partitionBy("of").orderBy("bucket"))
        last = level == LEVELS
        passed = F.col("upto") - (F.col("size") / 2 if last else 0) > F.col("rest")
        step = (
            histogram.withColumn("upto", upto)
            .groupBy("of")
            .agg(
                F.min(F.when(passed, F.struct("bucket", (F.col("upto") - F.col("size")).alias("before")))).alias("hit"),
                F.max("bucket").alias("top"),
            )
            .select("of", "hit", "top")
        )
        # Without a bucket that passes the budget, all are below the threshold.
        bucket = F.coalesce(F.col("hit.bucket"), F.col("top") + 1)
        found = stored(
            found.join(step, F.col("source").eqNullSafe(F.col("of")), "left").select(
                "source",
                "source_size",
                "target",
                "copies",
                F.coalesce(F.col("rest") - F.col("hit.before"), F.when(F.col("top").isNull(), F.col("rest")), F.lit(0.0)).alias("rest"),
                F.coalesce(F.shiftleft(bucket, shift), F.col("below")).alias("below"),
            ),
            "budgets",
        )
    return found.drop("rest")


def mix_plan(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(narrow rows doc_id, source, size, ticket; per-source thresholds) for ``docs``."""
    sized = stored(
        in_small_batches(docs).select("doc_id", "source", word_count("text").alias("size"), ticket(F.col("doc_id"), F.col("text")).alias("ticket")),
        "sizes",
    )
    return sized, thresholds(sized, source_targets(sized))


def _times(rows: DataFrame, plan: DataFrame) -> DataFrame:
    bound = plan.withColumnRenamed("source", "of")
    return rows.join(bound, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "times", F.col("copies") + (F.col("ticket") < F.col("below")).cast("long")
    )


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, source_size, target, times) of every document.

    Texts that are null or without words have size 0. Equal rows share a ticket
    and are taken equally often. An empty table gives no rows.
    """
    sized, plan = mix_plan(docs)
    return _times(sized, plan).select("doc_id", "source", "size", "source_size", "target", "times")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, with its own columns."""
    _, plan = mix_plan(docs)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, "source", ticket(F.col("doc_id"), F.col("text")).alias("ticket"))
    return _times(rows, plan).where("times > 0").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
