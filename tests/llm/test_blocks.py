"""Counts of hashed values over blocks against a plain count."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from shelfmap.llm import blocks
from shelfmap.llm.text import slices, word_hashes


def test_counts_do_not_depend_on_the_number_of_parts(spark, docs, rows, monkeypatch):
    def ask(texts, _):
        words = [word_hashes(data, offsets)[0] for _, data, offsets in slices(texts)]
        return np.unique(np.concatenate(words), return_counts=True)

    def answer(found):
        yield pa.record_batch({"value": pa.array(found.values.view(np.int64)), "total": pa.array(found.totals)})

    few = blocks.Blocks(docs, 2000)
    monkeypatch.setattr(blocks, "PART_BLOCKS", 0.01)
    many = blocks.Blocks(docs, 2000)
    assert many.bits > few.bits + 2
    texts = pa.array([(r[1] or "").encode() for r in rows], pa.binary())
    want = Counter(v for _, data, offsets in slices(texts) for v in word_hashes(data, offsets)[0].view(np.int64).tolist())
    for table in (few, many):
        got = table.counted(ask, answer, "value long, total long", sent_bytes=blocks.WHOLE_BYTES).distinct().collect()
        assert len(got) == len(want) and {r["value"]: r["total"] for r in got} == want
