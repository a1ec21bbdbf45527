"""Whitening embeddings along the main components of their covariance, found with FEAST.

Spark counts every distinct vector once, sums, and adds up centred products, so only a
matrix of dimensions x dimensions reaches the driver. There, inertia counts say how many
eigenvalues lie in an interval. For each interval, a contour integral of shifted solves
projects random vectors onto its eigenvectors and a Rayleigh-Ritz step extracts them,
until as many have settled as the inertia counts ask for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmap.llm.tables import stored

COMPONENTS = 16
STEPS = 64
SHIFT = 1_000_000
LARGEST = 2**31
AT_MOST = 8
NODES = 8
ROUNDS = 40
SETTLED = 1e-14


def matrix(lists: pa.Array | pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(lists), -1)


def whole_steps(table: DataFrame) -> DataFrame:
    """(vec_id, x): each component c as the whole number floor(64 * c) + 1000000.

    Rows go when the vector is null or empty, holds null or non-finite components or ones
    beyond 2^31 steps, or has another length than most (ties: the longer one).
    """
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda c: c * STEPS)
    rows = table.select("vec_id", steps.alias("c")).where("c IS NOT NULL AND size(c) > 0")
    rows = rows.where(F.forall("c", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)))
    rows = rows.select("vec_id", F.transform("c", lambda c: F.floor(c) + SHIFT).alias("x"))
    size = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (size["size"] if size else 0))


@dataclass
class Centre:
    """Number of vectors and exact sums of their dimensions."""

    n: int
    sums: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean, rounded only once: whole numbers are taken off first."""
        near = self.sums // self.n
        return (x - near) - (self.sums - near * self.n) / self.n

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sums over the dimensions of (n * x - sum)^2."""
        if self.n * (LARGEST + SHIFT) >= 2**62:
            x = x.astype(object)
        off = x * self.n - self.sums
        if off.dtype == object or float(np.abs(off).max(initial=0)) ** 2 * x.shape[1] >= 2**62:
            off = off.astype(object)
        return (off * off).sum(1).tolist()


def centre_of(vectors: DataFrame, size: int) -> Centre:
    sums = vectors.agg(F.count("*").alias("n"), *[F.sum(F.col("x")[k].cast("decimal(20,0)")).alias(f"s{k}") for k in range(size)]).first()
    exact = [int(s) for s in sums[1:]]
    return Centre(sums["n"], np.array(exact, np.int64 if max(map(abs, exact)) < 2**62 else object))


def covariance(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Mean product of each two of the ``size`` centred columns that ``values`` gives for rows of x."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        n = 0
        for batch in batches:
            if batch.num_rows:
                rows = values(matrix(batch["x"]))
                total += rows.T @ rows
                n += batch.num_rows
        if n:
            yield pa.record_batch({"line": pa.array(range(size), pa.int32()), "n": pa.array([n] * size, pa.int64()), "products": pa.array(list(total), pa.list_(pa.float64()))})

    parts = vectors.select("x").mapInArrow(products, "line int, n long, products array<double>")
    lines = parts.groupBy("line").agg(F.sum("n").alias("n"), *[F.sum(F.col("products")[k]).alias(f"p{k}") for k in range(size)]).orderBy("line")
    table = np.array([tuple(r) for r in lines.collect()], float).reshape(-1, size + 2)
    total = table[:, 2:] / table[:, 1:2]
    return (total + total.T) / 2


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of ``v``."""
    v = v.copy()
    for k in range(len(v) - 2):
        u = v[k + 1 :, k].copy()
        u[0] += np.copysign(np.linalg.norm(u), u[0])
        length = np.linalg.norm(u)
        if length > 0:
            u /= length
            v[k + 1 :, k:] -= 2 * np.outer(u, u @ v[k + 1 :, k:])
            v[k:, k + 1 :] -= 2 * np.outer(v[k:, k + 1 :] @ u, u)
    return np.diag(v).copy(), np.diag(v, 1) ** 2


class Inertia:
    """How many eigenvalues of a symmetric matrix lie above a number."""

    def __init__(self, v: np.ndarray):
        self.diagonal, self.squares = tridiagonal(v)
        self.least = np.finfo(float).tiny + np.finfo(float).eps ** 2 * np.abs(v).max(initial=0)

    def above(self, shift: float) -> int:
        count, pivot = 0, 1.0
        for d, s in zip(self.diagonal - shift, [0.0, *self.squares]):
            pivot = d - s / pivot
            if abs(pivot) < self.least:
                pivot = -self.least
            count += pivot > 0
        return count


def intervals(inertia: Inertia, wanted: int, low: float, high: float) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues inside), from the top down, until at least ``wanted`` are inside.

    Intervals are halved while they hold more than ``AT_MOST``, unless those are nearly equal.
    """
    found: list[tuple[float, float, int]] = []
    waiting = [(low, high, inertia.above(low), inertia.above(high))]
    width = 1e-6 * (high - low)
    while waiting and sum(c for _, _, c in found) < wanted:
        a, b, above_a, above_b = waiting.pop()
        if above_a - above_b > AT_MOST and b - a > width:
            middle = (a + b) / 2
            above = inertia.above(middle)
            waiting += [(a, middle, above_a, above), (middle, b, above, above_b)]
        elif above_a > above_b:
            found.append((a, b, above_a - above_b))
    return found


def feast(v: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors.

    Raises an error when fewer settle.
    """
    size, scale = len(v), np.abs(v).max()
    draw = np.random.Generator(np.random.PCG64(11))
    basis = draw.standard_normal((size, min(size, 2 * count + 4)))
    places, weights = np.polynomial.legendre.leggauss(NODES)
    middle, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (1 - places) / 2)
    for _ in range(ROUNDS):
        # Half of a circle will do: the other half gives the conjugate.
        projected = np.zeros_like(basis)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((middle + radius * turn) * np.eye(size) - v, basis.astype(complex))
            projected += weight / 2 * (radius * turn * solved).real
        q, _ = np.linalg.qr(projected)
        values, rotation = np.linalg.eigh(q.T @ v @ q)
        basis = q @ rotation
        inside = np.flatnonzero((values > low) & (values <= high))[::-1]
        off = np.linalg.norm(v @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
        settled = inside[off <= SETTLED * size * scale]
        if len(settled) == count:
            return values[settled], basis[:, settled]
    raise ArithmeticError(f"{len(settled)} of {count} eigenvalues between {low} and {high} settled")


def main_components(v: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero up to rounding are left out.
    """
    trace = float(np.trace(v))
    if not trace > 0:
        return np.zeros(0), np.zeros((len(v), 0))
    inertia = Inertia(v)
    zero = 1e-12 * trace
    found = [feast(v, *own) for own in intervals(inertia, min(most, inertia.above(zero)), zero, 1.001 * trace)]
    values, vectors = np.concatenate([e for e, _ in found]), np.concatenate([u for _, u in found], axis=1)
    return values[:most], vectors[:, :most]


def whiten(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable row of ``table`` (vec_id, embedding) along each of the main components.

    Vectors are first rounded down to whole numbers (see ``whole_steps``). The covariance
    is that of the distinct vectors, each taken once. Returns (vec_id, component, n,
    deviation, whitened, explained, identity_error): the number n of distinct vectors, the
    exact squared distance from their mean times n^2, the row's unit-variance coordinate,
    the component's share of the variance, and how far the covariance of the coordinates
    is from the identity at most. There are as many components as directions in which the
    vectors differ, so no rows if all are equal.
    """
    rows = stored(whole_steps(table), "steps")
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    first = rows.select(F.size("x")).first()
    if first is None:
        return table.sparkSession.createDataFrame([], schema)
    size = first[0]
    distinct = stored(rows.select("x").distinct(), "distinct_vectors")
    centre = centre_of(distinct, size)
    v = covariance(distinct, centre.centred, size)
    values, vectors = main_components(v, components)
    to_white = vectors / np.sqrt(values)
    whitened = lambda x: centre.centred(x).astype(float) @ to_white
    count = len(values)
    off = float(np.abs(covariance(distinct, whitened, count) - np.eye(count)).max()) if count else 0.0
    shares = values / np.trace(v) if count else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n and count:
                x = matrix(batch["x"])
                far = np.repeat(np.array(centre.deviations(x), object), count)
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(n), count))),
                        "component": pa.array(np.tile(np.arange(1, count + 1), n), pa.int32()),
                        "n": pa.array(np.full(n * count, centre.n), pa.int64()),
                        "deviation": pa.array(far, pa.decimal128(38, 0)),
                        "whitened": whitened(x).ravel(),
                        "explained": np.tile(shares, n),
                        "identity_error": np.full(n * count, off),
                    }
                )

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, schema)
