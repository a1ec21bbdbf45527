"""Document quality from the text and from where it was found.

A linear model gives each text's own evidence. Sites and the sections inside them
get a posterior share of good documents by hierarchical empirical Bayes: a section
is shrunk toward its site and a site toward the global share, the more so the fewer
documents it has and the more alike such groups are in general. A document's odds
are its own evidence times what the rest of its section adds to the global odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmap.llm import linear, text
from shelfmap.llm.tables import evaluated_once, in_small_batches, stored
from shelfmap.llm.text import mix, slices, word_hashes, word_spans

LEVELS = ("source", "lang")
SHARES = (0.01, 0.05, 0.2, 0.5)
SHAPE = np.arange(256, dtype=np.uint64)
SHAPE[65:91] = 65
SHAPE[97:123] = 97
SHAPE[128:] = 97
SHAPE[48:58] = 48


def shape_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """How a text looks: (rows in slice, row, feature).

    A feature says that at least some share of the words end in a certain shape (such
    as two capitals, or a letter and an exclamation mark), or gives the size class of
    the text, or the share of its words that are distinct.
    """
    for _, data, offsets in slices(texts):
        starts, ends, first = word_spans(data, offsets)
        n, counts = len(first) - 1, np.diff(first)
        owner = np.repeat(np.arange(n), counts)
        before = np.where(ends - starts > 1, SHAPE[data[np.maximum(ends - 2, 0)]], np.uint64(0)) if len(starts) else np.zeros(0, np.uint64)
        shape = (before * np.uint64(256) + SHAPE[data[ends - 1]]).astype(np.int64)
        pairs, seen = np.unique(owner * 65536 + shape, return_counts=True)
        rows, shapes = [], []
        for level, share in enumerate(SHARES):
            passed = pairs[seen >= share * counts[pairs // 65536]]
            rows.append(passed // 65536)
            shapes.append(passed % 65536 + 65536 * (level + 1))
        words, _ = word_hashes(data, offsets, lower=True)
        kinds = np.bincount(text.distinct(mix(words) >> np.uint64(24) | (owner.astype(np.uint64) << np.uint64(40))) >> np.uint64(40), minlength=n)
        rows += [np.arange(n)] * 2
        shapes += [np.log2(counts + 1).astype(np.int64), 1000 + (20 * kinds / np.maximum(counts, 1)).astype(np.int64)]
        yield n, *linear.distinct(np.concatenate(rows), mix(np.concatenate(shapes).astype(np.uint64)) >> np.uint64(46))


def evidence(docs: DataFrame, labels: DataFrame, sample: int = linear.SAMPLE_ROWS):
    """A column function from text to the probability that it is good, fitted on ``labels.quality``."""
    rows, features, quality = linear.labelled_sample(in_small_batches(docs), labels, ["quality"], shape_features, sample)
    model = linear.fit(rows, features, quality[:, 0], np.zeros((len(quality), 0)))

    @F.arrow_udf(T.DoubleType())
    def probability(texts: pa.Array) -> pa.Array:
        odds = [model.logits(rows, found, n, np.zeros((n, 0))) for n, rows, found in shape_features(texts)]
        return pa.array(linear.sigmoid(np.concatenate(odds)) if odds else np.zeros(0))

    return evaluated_once(probability)


def strength(groups: DataFrame, share: Column) -> Column:
    """How many documents the prior of a group counts as: large when groups differ little.

    Compares the spread of the groups' shares with what chance alone would give.
    """
    spread = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - share, 2)) / F.sum("n")
    chance = F.max(share * (1 - share)) * F.count("*") / F.sum("n")
    return F.greatest(F.lit(2.0), F.least(F.lit(1000.0), F.max(share * (1 - share)) / F.greatest(spread - chance, F.lit(1e-6))))


def site_posteriors(scored: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """One row per group of ``levels``: n, good, ``base``, ``weight`` and the global ``share``.

    ``scored`` has the level columns and ``p``. The share of a group's other documents
    is shrunk toward ``base``, the posterior of the enclosing group, with ``weight``.
    """
    finest = stored(scored.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("p").alias("good")), "sites")
    total = finest.agg((F.sum("good") / F.sum("n")).alias("share")).first()["share"]
    share = F.lit(min(0.999, max(0.001, total if total is not None else 0.5)))
    outer = None
    for k in range(1, len(levels) + 1):
        names = levels[:k]
        groups = finest.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        weight = F.lit(groups.agg(strength(groups, share).alias("weight")).first()["weight"] or 2.0)
        if outer is None:
            groups = groups.withColumn("base", share)
        else:
            same = [groups[c].eqNullSafe(outer[f"outer_{c}"]) for c in names[:-1]]
            condition = same[0]
            for more in same[1:]:
                condition = condition & more
            groups = groups.join(outer, condition).select(*names, "n", "good", F.col("posterior").alias("base"))
        groups = groups.withColumn("weight", weight)
        posterior = (F.col("good") + F.col("weight") * F.col("base")) / (F.col("n") + F.col("weight"))
        outer = groups.select(*[F.col(c).alias(f"outer_{c}") for c in names], posterior.alias("posterior"))
    return groups.withColumn("share", share)


def judge(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with ``evidence``, ``section``, ``quality`` and ``kept``.

    ``section`` is the posterior share of good documents around the row, itself left
    out. Rows are kept when ``quality`` is at least one half. A null site or section is
    a group of its own; null and empty texts are judged as texts without words.
    """
    probability = evidence(docs, labels)
    sites = stored(site_posteriors(docs.select(*levels, probability("text").alias("p")), levels), "posteriors")
    sites = sites.select(F.struct(*levels).alias("site"), "n", "good", "base", "weight", "share")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    scored = docs.select(row, F.struct(*levels).alias("place"), probability("text").alias("evidence"))
    odds = lambda p: F.ln(p / (1 - p))
    around = (F.col("good") - F.col("evidence") + F.col("weight") * F.col("base")) / (F.col("n") - 1 + F.col("weight"))
    around = F.greatest(F.lit(0.001), F.least(F.lit(0.999), around))
    quality = 1 / (1 + F.exp(-(odds(F.col("evidence")) + odds(F.col("section")) - odds(F.col("share")))))
    return (
        scored.join(sites, F.col("place").eqNullSafe(F.col("site")), "left")
        .select("row", "evidence", around.alias("section"), "share")
        .select("row", "evidence", "section", quality.alias("quality"))
        .withColumn("kept", F.col("quality") >= 0.5)
    )
