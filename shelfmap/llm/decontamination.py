"""Finding and removing text that also occurs in benchmarks.

The n-grams of the benchmark items form a hash set that every executor holds. All token
windows of the training texts are looked up in it, and the words behind each hit are
compared before it counts. Benchmarks above ``PART_BYTES`` of text are taken in parts of
about that size, one pass over the texts for each, so the set never outgrows an executor.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmap.llm.tables import evaluated_once, in_small_batches, stored
from shelfmap.llm.text import LOWER, hash_spans, slices, window_hashes, word_spans

WINDOW = 10
PART_BYTES = 16 << 20
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
IN_WORD = np.array([bool(WORD.fullmatch(bytes([b]))) for b in range(256)])

RANGE = T.StructType([T.StructField("first", T.LongType()), T.StructField("past", T.LongType())])
FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(RANGE)),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)
ARROW_RANGES = pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())]))


def normalised(text: bytes) -> bytes:
    """The words of a text in lower case, joined by one space."""
    return b" ".join(WORD.findall(text.lower()))


Words = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Start and end of every word, the first word of every text, and every word's hash."""
    starts, ends, first = word_spans(data, offsets, IN_WORD)
    return starts, ends, first, hash_spans(data, starts, ends)


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and whether it lies in one text."""
    _, _, first, hashes = words
    windows = window_hashes(hashes, size) + np.uint64(size)
    past = np.repeat(first[1:], np.diff(first))[: len(windows)]
    return windows, past - np.arange(len(windows)) >= size


@dataclass
class WindowSet:
    """Windows of some benchmark items: sorted hashes, where each lies in ``text``, and its item."""

    ids: list[str]
    text: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    sizes: list[int]

    @classmethod
    def of(cls, ids: list[str], texts: list[bytes], window: int) -> "WindowSet":
        clean = [normalised(t) for t in texts]
        joined = b"\n".join(clean)
        data = np.frombuffer(joined, np.uint8)
        offsets = np.cumsum([0, *[len(t) + 1 for t in clean]])
        offsets[-1] = len(data)
        words = hashed_words(data, offsets)
        starts, ends, first, _ = words
        owner, count = np.repeat(np.arange(len(clean)), np.diff(first)), np.diff(first)
        sizes = sorted({min(window, int(n)) for n in count if n})
        found = []
        for size in sizes:
            hashes, whole = windows_of(words, size)
            # Items with fewer words than the window are one window of their own size.
            at = np.flatnonzero(whole & ((size == window) | (count[owner[: len(whole)]] == size)))
            found.append((hashes[at], starts[at], ends[at + size - 1], owner[at]))
        hashes, starts, ends, items = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.uint64)] * 4
        order = np.lexsort((items, hashes))
        return cls(ids, joined, hashes[order], starts[order], ends[order], items[order], sizes)

    def holding(self, hashed: int, words: bytes) -> np.ndarray:
        """The items with exactly these words as a window."""
        low, high = np.searchsorted(self.hashes, np.uint64(hashed), "left"), np.searchsorted(self.hashes, np.uint64(hashed), "right")
        return np.unique([self.items[k] for k in range(low, high) if self.text[self.starts[k] : self.ends[k]] == words]).astype(np.int64)


def scan(texts: pa.Array, before: pa.Array | None, known: WindowSet) -> pa.Array:
    """What ``FOUND`` says of each text, added to what earlier parts of the benchmark gave."""
    n_words: list[np.ndarray] = []
    hits: list[list] = []
    items: list[list] = []
    verified: dict[tuple[int, bytes], np.ndarray] = {}
    for row, data, offsets in slices(texts):
        data = LOWER[data]
        words = hashed_words(data, offsets)
        starts, ends, first, _ = words
        change = np.zeros(len(starts) + 1, np.int64)
        owners: dict[int, set[str]] = {}
        for size in known.sizes:
            windows, whole = windows_of(words, size)
            place = np.minimum(np.searchsorted(known.hashes, windows), len(known.hashes) - 1)
            at = np.flatnonzero(whole & (known.hashes[place] == windows))
            for k, text in zip(at.tolist(), (np.searchsorted(first, at, "right") - 1).tolist()):
                key = int(windows[k]), normalised(data[starts[k] : ends[k + size - 1]].tobytes())
                if key not in verified:
                    verified[key] = known.holding(*key)
                if len(verified[key]):
                    change[k] += 1
                    change[k + size] -= 1
                    owners.setdefault(text, set()).update(known.ids[i] for i in verified[key])
        hit = np.cumsum(change[:-1]) > 0
        for k in range(len(offsets) - 1):
            earlier = before[row + k].as_py() if before is not None else None
            own = hit[first[k] : first[k + 1]]
            for r in earlier["hits"] if earlier else ():
                own[r["first"] : r["past"]] = True
            edges = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]]))).tolist() if own.any() else []
            hits.append([{"first": a, "past": b} for a, b in zip(edges[::2], edges[1::2])])
            items.append(sorted(owners.get(k, set()).union(earlier["items"] if earlier else ())))
        n_words.append(np.diff(first))
    counts = pa.array(np.concatenate(n_words) if n_words else [], pa.int64())
    return pa.StructArray.from_arrays([counts, pa.array(hits, ARROW_RANGES), pa.array(items, pa.list_(pa.string()))], ["n_words", "hits", "items"])


def find(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with what of it occurs in ``benchmark`` (item_id, text).

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    Two texts share a passage when ``window`` words in a row agree; an item with fewer
    words must occur as a whole. ``found`` holds ``n_words``, the ranges of word numbers
    that shared passages cover (``hits``, from ``first`` up to ``past``) and the sorted ids
    of their items (``items``). Null and wordless texts have no passages. Rows of the
    benchmark with the same id are one item; a missing id counts as an empty one.
    """
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.col("text").cast("binary").alias("text")).dropna()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = in_small_batches(docs).select(row, F.lit(None).cast(FOUND).alias("found"))
    for part in range(parts):
        # About ``part_bytes`` of text, or one longer item.
        own = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow()
        known = docs.sparkSession.sparkContext.broadcast(WindowSet.of(own["id"].to_pylist(), own["text"].to_pylist(), window))
        rows = rows.select("row", looked_up(known, F.col("row.text"), F.col("found") if part else None).alias("found"))
        if part < parts - 1:
            rows = stored(rows, "passages")
    return rows


def looked_up(known, text: Column, before: Column | None) -> Column:
    if before is None:

        @F.arrow_udf(FOUND)
        def first(texts: pa.Array) -> pa.Array:
            return scan(texts, None, known.value)

        return evaluated_once(first)(text)

    @F.arrow_udf(FOUND)
    def further(texts: pa.Array, before: pa.Array) -> pa.Array:
        return scan(texts, before, known.value)

    return evaluated_once(further)(text, before)


@F.arrow_udf(T.StringType())
def without_words(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Each text without the given ranges of words; what separates them from the rest stays."""
    out = []
    for text, ranges in zip(texts, hits):
        data = text.as_py()
        if data is not None and len(ranges):
            data = data.encode()
            spans = [m.span() for m in re.finditer(WORD.pattern, data, re.IGNORECASE)]
            at, kept = 0, []
            for r in ranges.as_py():
                kept.append(data[at : spans[r["first"]][0]])
                at = spans[r["past"] - 1][1]
            data = b"".join([*kept, data[at:]]).decode()
        out.append(data)
    return pa.array(out, pa.string())


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the passages that occur in ``benchmark`` cut out of their texts."""
    cleaned = find(docs, benchmark, window).select("row", without_words("row.text", "found.hits").alias("text"))
    return cleaned.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def without_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that share a passage with ``benchmark``."""
    return find(docs, benchmark, window).where(F.size("found.hits") == 0).select("row.*")
