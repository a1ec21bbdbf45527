"""Stupid-backoff scores of documents under the n-grams of the whole corpus.

N-gram counts are partitioned by hash. The n-grams of every block of documents are
joined to them and the logarithms summed for each document. An n-gram seen only once
says nothing about other documents, so the score backs off from it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmap.llm.blocks import WHOLE_BYTES, Blocks, Counted, pack_counts, unpack_counts
from shelfmap.llm.tables import stored
from shelfmap.llm.text import places, slices, window_hashes, word_hashes

ORDER = 3
BACKOFF = 0.4
MIN_COUNT = 2
ALL_WORDS = np.uint64(0)


def grams(texts: pa.Array, order: int) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """(first row, first word of each row, hashes of the n-grams that end at each word) of slices.

    Near the start of a text the longer n-grams are 0, as there are none.
    """
    for row, data, offsets in slices(texts):
        words, rows = word_hashes(data, offsets, lower=True)
        place = np.arange(len(words)) - np.repeat(rows[:-1], np.diff(rows))
        by_size = []
        for size in range(1, order + 1):
            hashes = np.zeros(len(words), np.uint64)
            hashes[size - 1 :] = np.maximum(window_hashes(words, size), np.uint64(1))
            hashes[place < size - 1] = 0
            by_size.append(hashes)
        yield row, rows, by_size


def repeated_places(known: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(known, np.uint8)).astype(bool)


def counted_grams(texts: pa.Array, rounds: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams that come next after ``rounds``, and their numbers.

    First all words and pairs, with the number of words as ``ALL_WORDS``. Then one length
    in each round: those n-grams whose two shorter ones were both repeated.
    """
    size, words, found = len(rounds) + 2, 0, []
    repeated = repeated_places(rounds[-1][1]) if rounds else None
    for _, rows, by_size in grams(texts, size):
        if repeated is None:
            found += by_size
        else:
            own = repeated[words : words + rows[-1]]
            found.append(by_size[-1][own & np.concatenate([[False], own[:-1]])[: len(own)]])
        words += int(rows[-1])
    every = np.concatenate(found) if found else np.zeros(0, np.uint64)
    values, counts = np.unique(every[every > 0], return_counts=True)
    if rounds:
        return values, counts
    return np.concatenate([[ALL_WORDS], values]), np.concatenate([[words], counts])


def totals_at(values: np.ndarray, totals: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The total of each n-gram, 0 where there is none or it was not counted."""
    if not len(values):
        return np.zeros(len(hashes), np.int64)
    place = np.minimum(places(values, hashes), len(values) - 1)
    return np.where((values[place] == hashes) & (hashes > 0), totals[place], 0)


def score(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) of every row.

    The natural logarithms of the words' scores are summed; the mean is null for texts
    without words. A-Z count as lower case. Repeated rows count as often as they occur.

    Words and pairs are counted first. A longer n-gram can only be repeated if both
    shorter ones inside it are, so of the longer ones only these are counted.
    """

    def rounds_of(known: bytes) -> list[tuple[bytes, bytes]]:
        return pickle.loads(known) if known else []

    def ask(texts: pa.Array, known: bytes) -> tuple[np.ndarray, np.ndarray]:
        return counted_grams(texts, rounds_of(known))

    def keep(found: Counted) -> Iterator[pa.RecordBatch]:
        """The totals of this round, and at which words a repeated n-gram of its length ends."""
        rounds = rounds_of(found.known)
        ends = [totals_at(found.values, found.totals, by_size[-1]) >= MIN_COUNT for _, _, by_size in grams(found.texts, len(rounds) + 2)]
        rounds.append((pack_counts(found.totals) if len(found.totals) else b"", np.packbits(np.concatenate(ends or [np.zeros(0, bool)])).tobytes()))
        yield pa.record_batch({"block": pa.array([found.block], pa.int64()), "known": pa.array([pickle.dumps(rounds)], pa.binary())})

    def answer(found: Counted) -> Iterator[pa.RecordBatch]:
        rounds = rounds_of(found.known)
        tables = [(counted_grams(found.texts, rounds[:k])[0], unpack_counts(totals) if totals else np.zeros(0, np.int64)) for k, (totals, _) in enumerate(rounds)]
        tables.append((found.values, found.totals))
        for row, rows, by_size in grams(found.texts, order):
            counts = [totals_at(*tables[max(0, size - 2)], by_size[size - 1]) for size in range(1, order + 1)]
            best = np.log(np.maximum(counts[0], 1) / max(1, tables[0][1][0]))
            for size in range(2, order + 1):
                context = np.concatenate([[1], counts[size - 2][:-1]])
                seen = counts[size - 1] >= MIN_COUNT
                longer = np.log(np.where(seen, counts[size - 1], 1) / np.maximum(context, 1))
                best = np.where(seen, longer, best + np.where(by_size[size - 1] > 0, np.log(BACKOFF), 0))
            n = np.diff(rows)
            sums = np.diff(np.concatenate([[0.0], np.cumsum(best)])[rows])
            yield pa.record_batch(
                {
                    "doc_id": found.ids.slice(row, len(n)),
                    "n_words": pa.array(n, pa.int64()),
                    "log_score": sums,
                    "mean_log_score": pa.array(sums / np.maximum(n, 1), mask=n == 0),
                }
            )

    blocks, known = Blocks(docs), None
    # An n-gram taken for another would count as seen and no longer back off.
    for _ in range(3, order + 1):
        known = stored(blocks.counted(ask, keep, "block long, known binary", known, WHOLE_BYTES), "gram_counts")
    schema = "doc_id long, n_words long, log_score double, mean_log_score double"
    return stored(blocks.counted(ask, answer, schema, known, WHOLE_BYTES), "scores")
