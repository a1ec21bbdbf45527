"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Texts are handled in slices of a few megabytes, so memory stays bounded by the
slice, or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"

IS_WORD = np.ones(256, bool)
IS_WORD[list(SPACES)] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.Generator(np.random.PCG64(20))
_BYTE_VALUE = _RANDOM.integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[str, np.ndarray] = {}


def _powers_of(base: int, name: str, size: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < size:
        have = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[name] = have = np.multiply.accumulate(have)
    return have[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for runs of rows of about ``size`` bytes; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, inside_word: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word of every row (one more at the end).

    ``inside_word`` tells of each byte value whether words hold it.
    """
    inside = inside_word[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    starts_mask = inside & ~before
    starts_mask[borders] = inside[borders]
    starts = np.flatnonzero(starts_mask)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:] & ~starts_mask[1:]
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per span, equal for equal bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers_of(_BASE, "up", len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, "down", len(data) + 1)[starts])


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` bytes, by its first byte; the same as that of a span."""
    count = max(0, len(data) - size + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers_of(_BASE, "up", len(data)), out=sums[1:])
    return mix((sums[size:] - sums[:-size])[:count] * _powers_of(_BASE_INVERSE, "down", len(data) + 1)[:count])


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending; much faster on mostly distinct ones than numpy's own way."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def places(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of many ``wanted`` would stand in the ascending ``values``.

    Looking them up in order stays in the processor's cache, which pays for the sort.
    """
    order = np.argsort(wanted)
    out = np.empty(len(wanted), np.int64)
    out[order] = np.searchsorted(values, wanted[order])
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the first word of every row; ``lower`` folds A-Z."""
    starts, ends, rows = word_spans(data, offsets)
    return hash_spans(LOWER[data] if lower else data, starts, ends), rows


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, by the position of its first word."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    out = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        out = mix(out) + words[k : len(words) - size + 1 + k]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int, lower: bool = True) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes of its ``size``-word shingles).

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    for first, data, offsets in slices(texts):
        words, rows = word_hashes(data, offsets, lower)
        windows = window_hashes(words, size)
        for k in range(len(offsets) - 1):
            a, b = rows[k], rows[k + 1]
            if b - a >= size:
                yield first + k, distinct(windows[a : b - size + 1])
            elif b > a:
                yield first + k, window_hashes(words[a:b], int(b - a)) + np.uint64(b - a)
            else:
                yield first + k, np.zeros(0, np.uint64)
