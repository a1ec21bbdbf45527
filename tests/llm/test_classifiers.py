"""Toxicity chain and site quality: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfmap.llm import site_quality, toxicity


@pytest.fixture(scope="module")
def labelled(spark, docs):
    """Made-up texts: toxic ones hold one of two marked words, poor ones shout. Every third has no label."""
    pick = random.Random(8)
    rows, labels = [], []
    for k in range(900):
        words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(60)]
        toxic, good = int(pick.random() < 0.3), int(pick.random() < 0.7)
        if toxic:
            words[pick.randrange(60)] = pick.choice(["zzrude", "zzvile"]) + "!"
        text = " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)
        rows.append((k, text, "en", f"host{k % 4}", len(text)))
        labels.append((k, good, toxic))
    known = spark.createDataFrame([x for x in labels if x[0] % 3], "doc_id long, quality int, toxic int")
    return spark.createDataFrame(rows, docs.schema).repartition(4), known, {k: (g, t) for k, g, t in labels if k % 3 == 0}


def test_toxicity_of_texts_without_label(labelled):
    table, known, truth = labelled
    got = toxicity.predict(table, known.withColumn("poor", 1 - F.col("quality")), ["poor", "toxic"]).collect()
    right = sum((r["p_toxic"] >= 0.5) == truth[r["doc_id"]][1] for r in got if r["doc_id"] in truth)
    assert len(got) == 900 and right >= 0.95 * len(truth)


def test_quality_of_texts_without_label(labelled):
    table, known, truth = labelled
    got = site_quality.judge(table, known).select("row.doc_id", "kept").collect()
    right = sum(r["kept"] == truth[r["doc_id"]][0] for r in got if r["doc_id"] in truth)
    assert len(got) == 900 and right >= 0.95 * len(truth)


def test_odd_rows_and_empty_tables(labelled, docs, rows, no_docs):
    _, known, _ = labelled
    assert toxicity.predict(docs, known, ["toxic"]).where("p_toxic BETWEEN 0 AND 1").count() == len(rows)
    judged = site_quality.judge(docs.withColumn("evidence", F.lit(1)), known)
    assert judged.where("quality BETWEEN 0 AND 1").count() == len(rows)
    assert toxicity.predict(no_docs, known, ["toxic"]).collect() == []
    assert site_quality.judge(no_docs, known.limit(0)).collect() == []
    assert site_quality.judge(docs, known.limit(0)).count() == len(rows)
