"""Benchmark passages in texts, against looking for every window of every item in plain Python."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfmap.llm import decontamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=10):
    own = words(text)
    hit, found = set(), set()
    for item, other in items:
        other = words(other)
        size = min(window, len(other))
        for a in range(len(other) - size + 1 if size else 0):
            for b in range(len(own) - size + 1):
                if own[b : b + size] == other[a : a + size]:
                    hit |= set(range(b, b + size))
                    found.add("" if item is None else str(item))
    return len(own), sorted(hit), sorted(found)


def made_up_items(rows, seed=6):
    """Invented benchmark items: passages of the documents, other text, short and odd ones."""
    pick = random.Random(seed)
    items = []
    for k in range(25):
        text = (pick.choice(rows)[1] or "").split()
        at = pick.randrange(max(1, len(text)))
        items.append((k, "-".join(text[at : at + pick.randint(1, 30)]).upper() if k % 3 else " ".join(text[at : at + 12])))
    return items + [(7, "other text entirely, of more words than the window holds in a row"), (None, "ΟΔΟΣ"), (90, None), (91, ""), (92, " .,! "), (93, items[4][1])]


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 400])
def test_hits_equal_all_windows(spark, rows, docs, part_bytes):
    items = made_up_items(rows)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find(docs, benchmark, part_bytes=part_bytes).collect()
    hits = lambda r: [k for x in r["found"]["hits"] for k in range(x["first"], x["past"])]
    assert len(got) == len(rows)
    found = sorted((str(r["row"]["doc_id"]), r["row"]["text"] or "", r["found"]["n_words"], hits(r), r["found"]["items"]) for r in got)
    assert found == sorted((str(r[0]), r[1] or "", *expected(r[1], items)) for r in rows)
    assert any(x[3] for x in found) and not all(x[3] for x in found)


def test_passages_and_documents_go(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    texts = ["Before, it. " + passage.upper() + "! After it.", "one two three four five", None, passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "found long, text string")
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    cut = {r["found"]: r["text"] for r in decontamination.without_passages(docs, benchmark).collect()}
    assert cut == {0: "Before, it. ! After it.", 1: texts[1], 2: None, 3: ""}
    assert sorted(r["found"] for r in decontamination.without_documents(docs, benchmark).collect()) == [1, 2]


def test_texts_beyond_one_slice(spark):
    """A made-up text of over a megabyte, with the passage at its very end."""
    passage = " ".join(f"w{k}" for k in range(10))
    docs = spark.createDataFrame([(1, "filler text " * 100_000 + passage), (2, passage)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, passage)], "item_id long, text string")
    got = decontamination.find(docs, benchmark).select("row.doc_id", "found.*").orderBy("doc_id").collect()
    assert [(r["n_words"], [tuple(x) for x in r["hits"]]) for r in got] == [(200_010, [(200_000, 200_010)]), (10, [(0, 10)])]


def test_empty_tables(spark, docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find(no_docs, none).collect() == []
    assert decontamination.find(docs, none).where(F.size("found.hits") > 0).count() == 0
