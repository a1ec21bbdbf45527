"""Toxicity by a classifier chain.

One linear model per category, in a fixed order. Each also sees the log odds that
the earlier models give. In training these come from models fitted without the
document's own fold, so later models learn how far to trust real predictions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmap.llm import linear
from shelfmap.llm.tables import in_small_batches
from shelfmap.llm.text import LOWER, hash_spans, slices, word_spans

FOLDS = 3
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct words of each text, without case and punctuation: (rows in slice, row, feature)."""
    for _, data, offsets in slices(texts):
        data = LOWER[data]
        starts, ends, rows = word_spans(data, offsets, IS_LETTER)
        owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        yield len(rows) - 1, *linear.distinct(owner, hash_spans(data, starts, ends) >> np.uint64(46))


def fit_chain(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, folds: int = FOLDS) -> list[linear.LinearModel]:
    """One model per label column; ``rows`` ascend."""
    n = len(labels)
    fold = np.arange(n) % folds
    earlier = np.zeros((n, 0))
    models = []
    for k in range(labels.shape[1]):
        models.append(linear.fit(rows, features, labels[:, k], earlier))
        if k + 1 == labels.shape[1]:
            break
        held_out = np.zeros(n)
        for f in range(folds):
            place = np.cumsum(fold != f) - 1
            inside = fold[rows] != f
            part = linear.fit(place[rows[inside]], features[inside], labels[fold != f, k], earlier[fold != f])
            held_out[fold == f] = part.logits(rows, features, n, earlier)[fold == f]
        earlier = np.column_stack([earlier, held_out])
    return models


def chain_logits(models: list[linear.LinearModel], rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros((n, 0))
    for model in models:
        out = np.column_stack([out, model.logits(rows, features, n, out)])
    return out


def predict(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = linear.SAMPLE_ROWS) -> DataFrame:
    """doc_id and the probability of each category, ``p_<category>``, for every row.

    ``categories`` names 0/1 columns of ``labels`` in the order of the chain. The
    models are fitted on at most ``sample`` labelled documents. Null and empty texts
    get the probability of a text without words; without labels all are one half.
    """
    models = fit_chain(*linear.labelled_sample(in_small_batches(docs), labels, categories, word_features, sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [chain_logits(models, rows, found, n) for n, rows, found in word_features(batch["text"])]
            p = linear.sigmoid(np.concatenate(odds)) if odds else np.zeros((0, len(categories)))
            yield pa.record_batch({"doc_id": batch["doc_id"], **{f"p_{c}": p[:, k] for k, c in enumerate(categories)}})

    kinds = ", ".join(f"p_{c} double" for c in categories)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {kinds}")
