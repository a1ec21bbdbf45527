"""Stupid-backoff scores against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfmap.llm import language_model
from shelfmap.llm.blocks import Blocks


def expected(rows, order=3):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")) for r in rows]
    count = Counter(tuple(t[k : k + n]) for t in texts for n in range(1, order + 1) for k in range(len(t) - n + 1))
    total = sum(map(len, texts))
    out = []
    for r, t in zip(rows, texts):
        score = 0.0
        for k in range(len(t)):
            size, factor = min(order, k + 1), 0.0
            while size > 1 and count[tuple(t[k + 1 - size : k + 1])] < 2:
                size, factor = size - 1, factor + math.log(0.4)
            below = count[tuple(t[k + 1 - size : k])] if size > 1 else total
            score += factor + math.log(count[tuple(t[k + 1 - size : k + 1])] / below)
        out.append((r[0], len(t), score))
    return out


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_equal_plain_python(docs, rows, order):
    key = lambda x: (x[0] is None, x[0] or 0, x[1], x[2])
    got = sorted(((r["doc_id"], r["n_words"], r["log_score"]) for r in language_model.score(docs, order).collect()), key=key)
    want = sorted(expected(rows, order), key=key)
    assert [x[:2] for x in got] == [x[:2] for x in want]
    assert [x[2] for x in got] == pytest.approx([x[2] for x in want])


def test_empty_table(no_docs):
    assert language_model.score(no_docs).collect() == []


def test_totals_beyond_32_bits(docs):
    """Each block says that it holds two thousand million words, as a large corpus does in sum."""
    words = 2_000_000_000
    ask = lambda texts, known: (np.array([0, 1 << 40], np.uint64), np.array([words, 1]))
    answer = lambda found: iter([pa.record_batch({"words": found.totals[:1].astype(np.int64), "ones": found.totals[1:].astype(np.int64)})])
    rows = Blocks(docs).counted(ask, answer, "words long, ones long").collect()
    assert len(rows) > 1
    assert {tuple(r) for r in rows} == {(words * len(rows), len(rows))}


def test_words_with_nearly_equal_hashes(spark, docs):
    """The hashes of each pair of made-up words differ only in their last 15 bits."""
    rows = [(1, "jmkjne lpgdtm", "en", "host", 13), (2, "csthrm other", "en", "host", 12), (3, "aitfbe", "en", "host", 6)]
    got = {r["doc_id"]: r["log_score"] for r in language_model.score(spark.createDataFrame(rows, docs.schema)).collect()}
    assert got == {k: pytest.approx(score) for k, _, score in expected(rows)}
