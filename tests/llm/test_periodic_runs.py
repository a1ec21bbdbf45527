"""Runs of repeated words against trying every period at every place."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np

from shelfmap.llm import periodic_runs


def expected(words):
    """(start, length, period) of all runs, by start and period."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        a = 0
        while a + q < len(words):
            b = a
            while b + q < len(words) and words[b] == words[b + q]:
                b += 1
            if b > a and b + q - a >= max(24, 3 * q):
                found.setdefault((a, b + q), q)
            a = b + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts(seed=3):
    """Texts made of nested, neighbouring and broken repeats over few words."""
    pick = random.Random(seed)
    draw = lambda n, kinds="abcdefgh": pick.choices(kinds, k=n)
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(pick.randint(1, 5)):
            unit = draw(pick.randint(1, 30), "ab" if pick.random() < 0.4 else "abcdefgh")
            if pick.random() < 0.3:
                unit = unit * pick.randint(3, 8) + draw(pick.randint(0, 3))
            parts += (unit * pick.randint(1, 9))[: pick.randint(1, 150)]
            if pick.random() < 0.5:
                parts[pick.randrange(len(parts))] = "x"
        texts.append(pick.choice([" ", "\n", " \t"]).join(parts))
    return texts + [None, "", " ", "a " * 23, "a " * 24, "a b c d e f g h " * 3, "a b c d e f g h i " * 2, "é É " * 12, *(" ".join(draw(400, "ab")) for _ in range(5))]


def test_grammar_agrees_with_comparing_symbols():
    pick = np.random.Generator(np.random.PCG64(5))
    for kinds, size in ((1, 50), (2, 300), (3, 1000), (50, 400)):
        symbols = np.append(pick.integers(0, kinds, size), kinds)
        a, b = pick.integers(0, size + 1, (2, 3000))
        a, b = a[a != b], b[a != b]
        true = [next(k for k in range(size + 1) if symbols[x + k] != symbols[y + k]) for x, y in zip(a.tolist(), b.tolist())]
        assert periodic_runs.Grammar(symbols).agree(a, b).tolist() == true


def test_runs_equal_all_periods(spark, docs):
    texts = made_up_texts()
    table = spark.createDataFrame([(k, t, "en", "host", 0) for k, t in enumerate(texts)], docs.schema).repartition(3)
    rows = {r["doc_id"]: r for r in periodic_runs.find(table).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = expected(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        assert [tuple(r) for r in rows[k]["runs"]] == runs
        assert rows[k]["strongest"] == best
        assert (rows[k]["n_words"], rows[k]["collapsed"]) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert sum(len(r["runs"]) for r in rows.values()) > 200


def test_long_text_repeated_and_missing_rows(spark, docs, no_docs):
    """A made-up text of over a megabyte that repeats in its second half."""
    head = " ".join(f"w{k}" for k in range(100_000))
    text = head + " again and" * 50_001
    table = spark.createDataFrame([(1, text, "en", "h", 0), (1, text, "en", "h", 0), (None, "b " * 30, None, None, None)], docs.schema)
    rows = periodic_runs.find(table).collect()
    assert sorted(tuple(r["strongest"]) for r in rows) == [(0, 30, 1), (100_000, 100_002, 2), (100_000, 100_002, 2)]
    assert {r["collapsed"] for r in rows} == {"b", head + " again and"}
    assert periodic_runs.find(no_docs).collect() == []
