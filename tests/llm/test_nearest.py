"""Nearest neighbours against comparing every query with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfmap.llm import nearest


def expected(rows, k=20):
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for q, x in good:
        if q % 20 == 0:
            scored = sorted((-float(np.dot(x, y)), i) for i, y in good if i != q)
            out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_few_rows_ties_and_odd_vectors(spark):
    odd = [(40, None), (41, [0.0, 0.0]), (42, [float("nan"), 1.0]), (43, [None, 1.0]), (60, [float("inf"), 0.0])]
    rows = [(k, [float(k % 3), 1.0]) for k in range(30)] + odd
    got = nearest.nearest(table(spark, rows).selectExpr("*", "1 AS leaf")).orderBy("query_id", "rank").collect()
    want = [(q, r, i, s) for q, found in sorted(expected(rows).items()) for r, (i, s) in enumerate(found, 1)]
    assert [tuple(r) for r in got] == want


def test_recall_on_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SAMPLE_ROWS", 1500)
    monkeypatch.setattr(nearest, "CHUNK_ROWS", 100)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 16))
    vectors = (centres[draw.integers(0, 40, 4000)] + 0.4 * draw.normal(size=(4000, 16))).astype(np.float32)
    vectors[500:1500] = vectors[7]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    got = {}
    for r in nearest.nearest(table(spark, rows).repartition(6)).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = expected(rows)
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    found = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert found >= 0.9 * 20 * len(want)
    assert got[500] == [(i, pytest.approx(s)) for i, s in want[500]]


def test_empty_table(spark):
    assert nearest.nearest(table(spark, [])).collect() == []


def test_queries_of_a_leaf_meet_its_rows_in_groups(spark, monkeypatch):
    monkeypatch.setattr(nearest, "GROUP_QUERIES", 100)
    rows = [(k, [float(k % 7), float(k % 5), 1.0]) for k in range(90)]
    index = nearest.Index(table(spark, rows), 20)
    assert len(index.chunks) == 1
    asked = spark.range(1000).selectExpr(f"{[*index.chunks][0]}L AS leaf", "0L AS chunk", "id AS query_id")
    parts, visitors = index.dealt(asked)
    sizes = [r["count"] for r in visitors.groupBy("leaf", "chunk", "group").count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 200
    assert parts.join(visitors, ["leaf", "chunk", "group"]).select("vec_id", "query_id").distinct().count() == 90 * 1000


def test_neighbours_do_not_depend_on_the_groups(spark, monkeypatch):
    monkeypatch.setattr(nearest, "GROUP_QUERIES", 3)
    monkeypatch.setattr(nearest, "CHUNK_ROWS", 40)
    rows = [(k, [float(k % 7), float(k % 5), 1.0]) for k in range(90)]
    got = nearest.nearest(table(spark, rows), every=2).where("query_id % 20 = 0").orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(q, r, i, s) for q, found in sorted(expected(rows).items()) for r, (i, s) in enumerate(found, 1)]


def test_large_products_keep_all_neighbours(spark):
    """One unit of rounding is about 0.002 here."""
    vectors = (1e6 * np.random.default_rng(5).normal(size=(100, 16))).astype(np.float32)
    got = {}
    for r in nearest.nearest(table(spark, list(enumerate(vectors.tolist()))), every=2).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = vectors.astype(float)
    products = {q: sorted((-math.fsum(v * exact[q]), i) for i, v in enumerate(exact) if i != q) for q in range(0, 100, 2)}
    assert got == {q: [i for _, i in found[:20]] for q, found in products.items()}
