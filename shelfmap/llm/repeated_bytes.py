"""Removing long byte strings that occur more than once, by counting hashed windows.

The hashes of the 100-byte strings at offsets 0, 100, 200 and 300 of a 400-byte window
are mixed into its bucket, which is counted over all documents. Before that, each
window looks only at the smallest hash among its 100-byte strings: equal windows have
the same one. If that string occurs once in all documents, the window does too and
leaves, so that only windows near repeated text are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmap.llm.blocks import WHOLE_BYTES, Blocks, Counted
from shelfmap.llm.tables import stored
from shelfmap.llm.text import distinct, mix, places, rolling_hashes, slices

LENGTH = 400
GRAM = 100
SCHEMA = "doc_id long, n_bytes long, n_removed long, starts array<long>, ends array<long>, kept binary"


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of every run of ``width`` values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.concatenate([values, np.full(-len(values) % width, values[-1])]).reshape(-1, width)
    upto = best.accumulate(padded, axis=1).ravel()
    onward = best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(onward[:n], upto[width - 1 : width - 1 + n])


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each 100-byte string; per window, its smallest hash and whether it lies in one text."""
    grams = rolling_hashes(data, GRAM)
    smallest = sliding(grams, LENGTH - GRAM + 1, np.minimum)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(smallest)]
    return grams, smallest, ends - np.arange(len(smallest)) >= LENGTH


def first_buckets(texts: pa.Array, _: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The strings that are the smallest of some window, and how often they occur as such."""
    found = []
    for _, data, offsets in slices(texts):
        grams, smallest, whole = windows(data, offsets)
        if whole.any():
            width = LENGTH - GRAM
            around = np.zeros(len(smallest) + 2 * width, np.uint64)
            around[width:-width] = np.where(whole, smallest, 0)
            found.append(grams[sliding(around, width + 1, np.maximum) == grams])
    return np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)


def refined(data: np.ndarray, offsets: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows whose first bucket is among ``repeated``, their refined buckets and 16 bits of a second one."""
    grams, smallest, whole = windows(data, offsets)
    if not len(repeated) or not whole.any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint16)
    changes = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    heads = smallest[changes]
    held = repeated[np.minimum(np.searchsorted(repeated, heads), len(repeated) - 1)] == heads
    starts = np.flatnonzero(whole & np.repeat(held, np.diff(np.append(changes, len(smallest)))))
    bucket, second = grams[starts], ~grams[starts]
    for offset in range(GRAM, LENGTH, GRAM):
        bucket, second = (mix(x) + grams[starts + offset] for x in (bucket, second))
    return starts, mix(bucket), (mix(second) >> np.uint64(48)).astype(np.uint16)


def last_buckets(texts: pa.Array, known: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The refined buckets, how often each occurs, and the further bits: 80 in all tell windows apart.

    Two windows taken for one would remove text that is not repeated.
    """
    repeated = np.frombuffer(known, np.uint64)
    found = [refined(data, offsets, repeated)[1:] for _, data, offsets in slices(texts)]
    buckets, more = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.uint16))
    values, counts = np.unique(buckets, return_counts=True)
    # The further bits in the order of the values: sorted in place of each bucket's last 16 bits.
    joined = distinct((buckets >> np.uint64(16) << np.uint64(16)) | more)
    leading = values >> np.uint64(16)
    if len(joined) == len(values) and (leading[1:] != leading[:-1]).all():
        return values, counts, (joined & np.uint64(0xFFFF)).astype(np.uint16)
    # Buckets that differ in these bits alone need the slower way.
    first = np.unique(buckets, return_index=True)[1]
    return values, counts, more[first]


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, starts, ends, kept) of every row.

    Every byte goes that is covered by a 400-byte string which also starts anywhere else,
    in the same text or another; rows with the same text are two texts. ``starts`` and
    ``ends`` are the removed spans, ``kept`` is what remains, which may cut through a
    character. Null is an empty text.
    """
    blocks = Blocks(docs)

    def shared(found: Counted) -> Iterator[pa.RecordBatch]:
        repeated = found.values[found.totals > 1].tobytes()
        yield pa.record_batch({"block": pa.array([found.block], pa.int64()), "known": pa.array([repeated], pa.binary())})

    def cut_out(found: Counted) -> Iterator[pa.RecordBatch]:
        repeated = np.frombuffer(found.known, np.uint64)
        for row, data, offsets in slices(found.texts):
            starts, buckets, _ = refined(data, offsets, repeated)
            starts = starts[found.totals[places(found.values, buckets)] > 1]
            change = np.zeros(len(data) + 1, np.int32)
            change[starts] += 1
            change[starts + LENGTH] -= 1
            gone = np.cumsum(change[:-1]) > 0
            out = {c: [] for c in ("n_bytes", "n_removed", "starts", "ends", "kept")}
            for a, b in zip(offsets, offsets[1:]):
                own = gone[a:b]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]])))
                for c, x in zip(out, (b - a, own.sum(), edges[::2], edges[1::2], data[a:b][~own].tobytes())):
                    out[c].append(x)
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            yield pa.record_batch({"doc_id": found.ids.slice(row, len(offsets) - 1), **{c: pa.array(x, kind) for (c, x), kind in zip(out.items(), kinds)}})

    known = stored(blocks.counted(first_buckets, shared, "block long, known binary"), "repeated_grams")
    return blocks.counted(last_buckets, cut_out, SCHEMA, known, WHOLE_BYTES)
