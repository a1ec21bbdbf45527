"""Whitened vectors against exact sums and a full eigendecomposition."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from shelfmap.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors(n=300, size=24, seed=8):
    """Invented vectors with a few strong directions, copies, and odd rows."""
    draw = np.random.Generator(np.random.PCG64(seed))
    wide = draw.standard_normal((n, size)) @ np.diag(np.linspace(2, 0.1, size)) @ np.linalg.qr(draw.standard_normal((size, size)))[0]
    rows = [(k, v, 0) for k, v in enumerate(wide.astype(np.float32).tolist())]
    odd = [None, [], [None] + [0.0] * (size - 1), [math.nan] * size, [math.inf] * size, [1.0], [1e30] * size]
    rows += [(n + k, v, None) for k, v in enumerate(odd)] + [(900 + k, rows[7][1], 1) for k in range(100)] + [rows[3], (None, rows[5][1], None)]
    return rows


def usable(rows, size=24):
    kept = [(k, v) for k, v, _ in rows if v and len(v) == size and all(c is not None and abs(c) < 1e20 for c in v)]
    return [k for k, _ in kept], [[math.floor(64 * c) + 1_000_000 for c in v] for _, v in kept]


def test_rows_equal_full_decomposition(spark):
    rows = made_up_vectors()
    random.Random(1).shuffle(rows)
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    ids, x = usable(rows)
    fit = sorted(set(map(tuple, x)))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[(n * c - s) / n for c, s in zip(v, sums)] for v in fit])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    true = {}
    for k, v in zip(ids, x):
        white = np.array([(n * c - s) / n for c, s in zip(v, sums)]) @ vectors / np.sqrt(values)
        true[k] = (sum((n * c - s) ** 2 for c, s in zip(v, sums)), white)
    assert len(got) == 16 * len(ids)
    signs = {r["component"]: np.sign(r["whitened"] * true[0][1][r["component"] - 1]) for r in got if r["vec_id"] == 0}
    for r in got:
        far, white = true[r["vec_id"]]
        assert (r["n"], int(r["deviation"])) == (n, far)
        assert r["whitened"] * signs[r["component"]] == pytest.approx(white[r["component"] - 1], abs=1e-9)
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / np.trace(centred.T @ centred / n), rel=1e-9)
        assert r["identity_error"] < 1e-9


@pytest.mark.parametrize("values", [np.ones(40), np.repeat([5.0, 5.0 - 1e-9, 1.0, 0.0], 10), 2.0 ** -np.arange(30), [3.0], [2.0, 1.0], np.linspace(1, 1.001, 64)])
def test_components_of_hard_spectra(values):
    """Equal, nearly equal, vanishing and very different eigenvalues."""
    values = np.sort(np.array(values))[::-1]
    turn = np.linalg.qr(np.random.Generator(np.random.PCG64(2)).standard_normal((len(values), len(values))))[0]
    v = (turn * values) @ turn.T
    v = (v + v.T) / 2
    found, vectors = whitening.main_components(v)
    assert np.allclose(found, values[values > 1e-12][:16], rtol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
    assert np.allclose(v @ vectors, vectors * found, atol=1e-12 * len(v) * values[0])


def test_sums_beyond_64_bits():
    centre = whitening.Centre(10**13, np.array([10**19, 10**19 + 7], object))
    assert centre.deviations(np.array([[10**6, 10**6 + 1]])) == [(10**13 - 7) ** 2]


def test_equal_vectors_and_empty_table(spark):
    same = spark.createDataFrame([(k, [0.5, 0.25], 0) for k in range(5)], SCHEMA)
    assert whitening.whiten(same).collect() == []
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
