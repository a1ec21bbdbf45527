"""Logistic regression on sets of hashed features, fitted on a bounded labelled sample."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmap.llm import text

BUCKETS = 1 << 18
KEPT_FEATURES = 512
SAMPLE_ROWS = 12_000
Features = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, feature) pairs, by row."""
    pairs = text.distinct(rows.astype(np.int64) * BUCKETS + features.astype(np.int64))
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class LinearModel:
    features: np.ndarray
    weights: np.ndarray
    more: np.ndarray
    bias: float

    def logits(self, rows: np.ndarray, features: np.ndarray, n: int, more: np.ndarray) -> np.ndarray:
        """Log odds of ``n`` rows from their (row, feature) pairs and further columns."""
        table = np.zeros(BUCKETS, np.float32)
        table[self.features] = self.weights
        return np.bincount(rows, table[features], n) + more @ self.more + self.bias


def fit(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, more: np.ndarray, ridge: float = 1.0) -> LinearModel:
    """Newton's method on the features that differ most between the labels."""
    n, positive = len(labels), labels.sum()
    seen = np.bincount(features, minlength=BUCKETS)
    hits = np.bincount(features, labels[rows], BUCKETS)
    share = seen / max(n, 1)
    spread = np.sqrt(share * (1 - share) * n * max(positive, 1) * max(n - positive, 1)) / max(n, 1) + 1e-9
    gap = np.where((seen >= 3) & (seen < n), np.abs(hits - share * positive) / spread, 0)
    best = np.sort(np.argsort(-gap, kind="stable")[:KEPT_FEATURES])
    place = np.full(BUCKETS, -1)
    place[best] = np.arange(len(best))
    x = np.zeros((n, len(best) + more.shape[1] + 1))
    used = place[features] >= 0
    x[rows[used], place[features[used]]] = 1
    x[:, len(best) : -1] = more
    x[:, -1] = 1
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = sigmoid(x @ w)
        slope = x.T @ (p - labels) + penalty * w
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return LinearModel(best, w[: len(best)].astype(np.float32), w[len(best) : -1], float(w[-1]))


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], features: Features, size: int = SAMPLE_ROWS) -> tuple:
    """(rows, features, label matrix) of at most ``size`` labelled documents.

    Documents are chosen by a hash of their id, so reruns agree. Unlabelled values
    and repeated ids are left out.
    """
    chosen = labels.select("doc_id", *columns).dropna().groupBy("doc_id").agg(*[F.max(c).alias(c) for c in columns])
    chosen = chosen.orderBy(F.xxhash64("doc_id")).limit(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists: list = []
            for rows, found in each_slice(batch["text"], features):
                lists += np.split(found.astype(np.int32), np.cumsum(rows)[:-1])
            yield pa.record_batch({**{c: batch[c] for c in ["doc_id", *columns]}, "features": pa.array(lists, pa.list_(pa.int32()))})

    # The chosen rows are at most ``size``, each with a few numbers.
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", *columns, "text")
    kinds = ", ".join(f"{c} double" for c in columns)
    typed = joined.select("doc_id", *[F.col(c).cast("double").alias(c) for c in columns], "text")
    table = typed.mapInArrow(run, f"doc_id long, {kinds}, features array<int>").toArrow().combine_chunks()
    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    table = table.take(pa.array(order))
    lists = table["features"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int32()))
    lengths = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, int)
    return (
        np.repeat(np.arange(table.num_rows), lengths),
        lists.flatten().to_numpy(),
        np.stack([table[c].to_numpy() for c in columns], axis=1) if table.num_rows else np.zeros((0, len(columns))),
    )


def each_slice(texts: pa.Array, features: Features) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(features per row, features) for runs of rows."""
    for n, rows, found in features(texts):
        yield np.bincount(rows, minlength=n), found
