"""Finding stretches of text that repeat with a period, by recompression.

A sequence of words is compressed level by level: runs of one symbol become one symbol
(block compression), then neighbours from two classes of symbols become one (pair
compression). Equal stretches are compressed alike but for their ends, so the grammar
answers how far two positions agree in a few steps for each level.

A stretch with period q and at least three turns must match itself q words later on a
grid whose step grows with q. These candidates are few, and the grammar extends them
exactly in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmap.llm.tables import in_small_batches
from shelfmap.llm.text import mix, slices, window_hashes, word_hashes

MIN_WORDS = 24
MIN_TURNS = 3
PROBE = 8
AT_ONCE = 1 << 20
SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, "
    "strongest struct<start:long,length:long,period:long>, collapsed string"
)
ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass
class Level:
    """One compression step: what each symbol was, its parent, and the first symbol below each parent.

    ``rest`` is the number of equal symbols from each one on, in a step that joins blocks.
    """

    symbols: np.ndarray
    begins: np.ndarray
    parent: np.ndarray
    child: np.ndarray
    rest: np.ndarray | None


class Grammar:
    """Run-length grammar of a sequence whose last symbol occurs nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        while len(symbols) > 1:
            symbols = self._join_pairs(self._join_blocks(symbols))

    def _add(self, symbols: np.ndarray, begins: np.ndarray, names: np.ndarray, rest: np.ndarray | None) -> np.ndarray:
        self.levels.append(Level(symbols, begins, np.cumsum(begins) - 1, np.flatnonzero(begins), rest))
        return np.unique(names, return_inverse=True)[1]

    def _join_blocks(self, symbols: np.ndarray) -> np.ndarray:
        begins = np.concatenate([[True], symbols[1:] != symbols[:-1]])
        if begins.all():
            return symbols
        child = np.flatnonzero(begins)
        past = np.append(child[1:], len(symbols))
        rest = np.repeat(past, past - child) - np.arange(len(symbols))
        return self._add(symbols, begins, symbols[child] * (len(symbols) + 1) + past - child, rest)

    def _join_pairs(self, symbols: np.ndarray) -> np.ndarray:
        first = mix(symbols.astype(np.uint64) + np.uint64(len(self.levels) + 1 << 40)) & np.uint64(1) == 0
        joined = first[:-1] & ~first[1:]
        if not joined.any():
            # The classes depend on the length of the list of levels, so the next try has other ones.
            return self._add(symbols, np.ones(len(symbols), bool), symbols, None) if len(symbols) > 1 else symbols
        begins = np.concatenate([[True], ~joined])
        child = np.flatnonzero(begins)
        second = np.where(np.append(joined, False)[child], symbols[np.minimum(child + 1, len(symbols) - 1)] + 1, 0)
        return self._add(symbols, begins, symbols[child] * (len(symbols) + 2) + second, None)

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` and from ``b`` on are equal, for pairs of different positions."""
        start, a, b = a, a.copy(), b.copy()
        open_pairs = np.arange(len(a))
        ended: list[np.ndarray] = []
        for level in self.levels:
            x, y = a[open_pairs], b[open_pairs]
            inside = ~(level.begins[x] & level.begins[y])
            same = level.symbols[x] == level.symbols[y]
            if level.rest is None:
                step, ends = inside & same, inside & ~same
            else:
                step = np.where(inside & same, np.minimum(level.rest[x], level.rest[y]), 0)
                ends = inside & (~same | (level.rest[x] != level.rest[y]))
            x, y = x + step, y + step
            ended.append(open_pairs[ends])
            a[open_pairs], b[open_pairs] = np.where(ends, x, level.parent[x]), np.where(ends, y, level.parent[y])
            open_pairs = open_pairs[~ends]
        # Both now stand before different symbols of some level; below them, less than one symbol agrees.
        going = np.zeros(0, np.int64)
        for level, more in zip(reversed(self.levels), reversed(ended)):
            x, y = level.child[a[going]], level.child[b[going]]
            same = level.symbols[x] == level.symbols[y]
            step = same.astype(np.int64) if level.rest is None else np.where(same, np.minimum(level.rest[x], level.rest[y]), 0)
            a[going], b[going] = x + step, y + step
            going = np.concatenate([going, more])
        return a - start


def candidates(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position, period) pairs on the grid where ``PROBE`` words recur one period later.

    Every run of each text between ``first`` and the next holds at least one of them.
    """
    windows = window_hashes(words, PROBE)
    counts = np.diff(first)
    most = np.where(counts >= MIN_WORDS, counts // MIN_TURNS, 0)
    text = np.repeat(np.arange(len(counts)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    step = np.maximum(MIN_WORDS, MIN_TURNS * period) - period - PROBE + 1
    points = (counts[text] - period - PROBE) // step + 1
    total = np.cumsum(points)
    a = 0
    while a < len(text):
        b = max(a + 1, int(np.searchsorted(total, (total[a - 1] if a else 0) + AT_ONCE, "right")))
        own = points[a:b]
        turn = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        periods = np.repeat(period[a:b], own)
        at = np.repeat(first[text[a:b]], own) + turn * np.repeat(step[a:b], own)
        held = windows[at] == windows[at + periods]
        yield at[held], periods[held]
        a = b


def runs_of(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs, by start and period; ``first`` starts each text."""
    found = list(candidates(words, first))
    at, period = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    if not len(at):
        return at, at, period
    text = np.searchsorted(first, at, "right") - 1
    used = np.unique(text)
    # Texts with candidates, each after a symbol of its own, and one more at the end.
    counts = np.diff(first)[used]
    begin = np.cumsum(counts + 1) - counts
    inside = np.ones(int(counts.sum()) + len(used) + 1, bool)
    inside[begin - 1] = inside[-1] = False
    symbols = np.empty(len(inside), np.int64)
    symbols[inside] = np.unique(np.concatenate([words[first[t] : first[t + 1]] for t in used]), return_inverse=True)[1]
    symbols[~inside] = len(inside) + np.arange(len(used) + 1)
    symbols = np.unique(symbols, return_inverse=True)[1]
    shift = first[text] - begin[np.searchsorted(used, text)]
    at = at - shift
    onward = Grammar(symbols).agree(at, at + period)
    back = Grammar(symbols[::-1]).agree(len(symbols) - at - period, len(symbols) - at)
    start, end = at - back + shift, at + period + onward + shift
    whole = end - start >= np.maximum(MIN_WORDS, MIN_TURNS * period)
    start, end, period = start[whole], end[whole], period[whole]
    # A multiple of the smallest period leads to the same stretch.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def find(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, strongest, collapsed) of every row of ``docs``.

    A run is a stretch of words with smallest period q that is at least 24 words and three
    periods long and that no neighbouring word extends; ``runs`` lists them by start, then
    period, with words numbered from 0. ``strongest`` has the most periods (ties: smallest
    start, then period) and is null without runs. ``collapsed`` holds the words that are in
    no run after its first period, joined by one space. Words are what white space
    separates, compared as they are; null has none.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch["text"]):
                words, first = word_hashes(data, offsets)
                start, end, period = runs_of(words, first)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                kept = np.cumsum(change[:-1]) == 0
                edges = np.searchsorted(start, first)
                runs, strongest, collapsed = [], [], []
                for k in range(len(offsets) - 1):
                    text = data[offsets[k] : offsets[k + 1]].tobytes().split()
                    own = slice(edges[k], edges[k + 1])
                    found = [{"start": s, "length": n, "period": q} for s, n, q in zip((start[own] - first[k]).tolist(), (end - start)[own].tolist(), period[own].tolist())]
                    runs.append(found)
                    strongest.append(max(found, key=lambda r: Fraction(r["length"], r["period"]), default=None))
                    collapsed.append(b" ".join(compress(text, kept[first[k] : first[k + 1]].tolist()) if found else text))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row, len(offsets) - 1),
                        "n_words": pa.array(np.diff(first), pa.int64()),
                        "runs": pa.array(runs, pa.list_(ARROW_RUN)),
                        "strongest": pa.array(strongest, ARROW_RUN),
                        "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
                    }
                )

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(search, SCHEMA)


def digest(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its strongest run, and hashes of all runs and of the collapsed text."""
    run = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    return find(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", lambda r: F.concat(run(r), F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
