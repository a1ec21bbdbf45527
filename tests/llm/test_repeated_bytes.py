"""Removal of repeated byte strings against comparing all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from shelfmap.llm import repeated_bytes
from shelfmap.llm.blocks import numbered


def expected(texts, length=400):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if count[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), sum(x > 0 for x in map(len, bytes(gone).split(b"\0"))), kept))
    return Counter(out)


def made_up_texts(seed=1):
    """Random text with passages around the limit in length, overlapping repeats and periods."""
    pick = random.Random(seed)
    text = lambda n: "".join(pick.choices("abcdé \n", k=n))
    passages = [text(n) for n in (330, 350, 360, 500, 1200)]
    texts = [text(pick.randint(0, 300)) + pick.choice(passages) + text(pick.randint(0, 300)) for _ in range(40)]
    texts += [None, "", "a" * 399, "b" * 400, "c" * 401, "d" * 2000, text(450) * 3, text(397)]
    texts += [texts[3], texts[3], passages[4][100:900], text(90) * 5, passages[3] + passages[3][50:]]
    return texts


def test_removed_bytes_equal_all_windows(spark, docs):
    texts = made_up_texts()
    table = spark.createDataFrame([(k, t, "en", "host", 0) for k, t in enumerate(texts)], docs.schema).repartition(5)
    rows = repeated_bytes.without_repeats(table).collect()
    assert Counter((r["n_bytes"], r["n_removed"], len(r["starts"]), bytes(r["kept"])) for r in rows) == expected(texts)


def test_odd_rows_and_empty_table(docs, rows, no_docs):
    got = repeated_bytes.without_repeats(docs).collect()
    assert Counter((r["n_bytes"], r["n_removed"], len(r["starts"]), bytes(r["kept"])) for r in got) == expected([r[1] for r in rows])
    assert repeated_bytes.without_repeats(no_docs).collect() == []


def test_windows_with_nearly_equal_hashes(spark, docs):
    """The first buckets of these two made-up texts differ only in their last 12 bits."""
    start = "".join(f"{k} and " for k in range(200))[:392]
    texts = [start + "ancpmhha", start + "kenkmkla"]
    table = spark.createDataFrame([(k, t, "en", "host", 400) for k, t in enumerate(texts)], docs.schema)
    assert [r["n_removed"] for r in repeated_bytes.without_repeats(table).collect()] == [0, 0]


def test_further_bits_tell_equal_values_apart():
    values, more = np.array([5, 7, 5, 5, 7], np.uint64), np.array([1, 2, 3, 1, 2], np.uint16)
    place = numbered(values, more)
    assert place[0] == place[3] != place[2] and place[1] == place[4] and len(set(place.tolist())) == 3
    assert numbered(values, None).tolist() == [0, 1, 0, 0, 1]


def test_passage_far_into_large_texts(spark, docs):
    """Made-up texts above a slice and a block in size that share 500 bytes near their ends."""
    pick = random.Random(4)
    passage = "".join(pick.choices("abcdefgh ", k=500))
    texts = ["".join(pick.choices("abcdefghijk ", k=2_100_000)) + passage + tail for tail in ("x", "yz")]
    table = spark.createDataFrame([(k, t, "en", "host", 0) for k, t in enumerate(texts)], docs.schema)
    rows = repeated_bytes.without_repeats(table).collect()
    assert [(r["n_removed"], r["starts"]) for r in rows] == [(500, [2_100_000])] * 2
