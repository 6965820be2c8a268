"""Whiten embeddings: centred, uncorrelated components of variance one.

Entries are rounded down to whole steps, so that all sums are exact. Only
squares are summed: for every dimension and for the sum of every two
dimensions, over centred values. As var(x + y) = var(x) + var(y) + 2 cov(x, y),
differences of these variances give all covariances. The small matrix of them
is decomposed on the driver; its size depends on the dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.session import stored

# Beyond this many steps the squares of a block of rows don't fit 64 bits.
_LARGEST = 2**22
_BLOCK_ROWS = 8192
# Partial sums are added up in this many groups before the last one.
_LANES = 256
_PARTS = "part int, high array<long>, low array<long>"


@dataclass
class Whitening:
    """``n`` distinct vectors with the sums ``totals``; ``components`` has a
    unit eigenvector in each column, by falling eigenvalue."""

    n: int
    totals: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def in_steps(vectors: DataFrame, steps: int = 64) -> DataFrame:
    """(vec_id, x) with the entries of ``embedding`` in whole steps of
    1 / ``steps``, rounded down, as a table that is written once.

    Rows are left out if the vector or an entry is null or not finite, if an
    entry is 2**22 steps or larger, or if the length isn't the most frequent
    one (the smaller of two as frequent).
    """
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) * steps < _LARGEST, F.lit(False)))
    rows = stored(vectors.where(usable & (F.size("embedding") > 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("int")).alias("x")), "whitening-steps")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").head(1)
    return rows.where(F.size("x") == lengths[0].length) if lengths else rows


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            yield block, block["x"].flatten().to_numpy().astype(np.int64).reshape(block.num_rows, -1)


def _sum_parts(rows: DataFrame, parts_of) -> dict[int, list[int]]:
    """Add up the arrays of whole numbers that ``parts_of`` makes of each
    block of rows, exactly: upper and lower 32 bits have sums of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = {}, {}
        for _, x in _blocks(batches):
            for part, values in parts_of(x):
                high[part] = high.get(part, 0) + (values >> 32)
                low[part] = low.get(part, 0) + (values & 0xFFFFFFFF)
        yield _part_rows(high, low)

    def add(table: pa.Table) -> pa.Table:
        high, low = (np.sum([v.values.to_numpy() for v in table[c]], axis=0) for c in ("high", "low"))
        part = table["part"][0].as_py()
        return pa.Table.from_batches([_part_rows({part: high + (low >> 32)}, {part: low & 0xFFFFFFFF})])

    partial = rows.select("x").mapInArrow(run, _PARTS).withColumn("lane", F.spark_partition_id() % _LANES)
    sums = partial.groupBy("part", "lane").applyInArrow(add, _PARTS).groupBy("part").applyInArrow(add, _PARTS)
    return {r.part: [(h << 32) + l for h, l in zip(r.high, r.low)] for r in sums.collect()}


def _part_rows(high: dict, low: dict) -> pa.RecordBatch:
    longs = pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(list(high), pa.int32()), pa.array(list(high.values()), longs), pa.array(list(low.values()), longs)],
                                      ["part", "high", "low"])


def _squares(centre: np.ndarray):
    """For dimension i: the squares of it, of it plus i + 1, plus i + 2, ..."""
    def parts_of(x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        x = x - centre
        for i in range(x.shape[1]):
            sums = x[:, i:] + x[:, i:i + 1]
            sums[:, 0] = x[:, i]
            yield i, np.einsum("rd,rd->d", sums, sums)
    return parts_of


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each vector of ``in_steps`` once, so that copies carry no weight."""
    return stored(vectors.select("x").distinct(), "whitening-distinct")


def fit_whitening(fit: DataFrame, most: int = 16) -> Whitening:
    """Components of the vectors of ``distinct_vectors``, ``most`` at most.

    Directions in which all vectors agree can't be scaled to variance one and
    give no component, so a table with fewer than two vectors gives none.
    """
    n = fit.count()
    if not n:
        return Whitening(0, [], np.empty((0, 0)), np.empty(0), np.empty(0))
    totals = _sum_parts(fit, lambda x: [(0, x.sum(0))])[0]
    centre = [round(t / n) for t in totals]
    squares = _sum_parts(fit, _squares(np.array(centre)))
    rest = [t - n * c for t, c in zip(totals, centre)]
    d = len(totals)
    own = [n * squares[i][0] - rest[i] ** 2 for i in range(d)]
    covariance = np.empty((d, d))
    for i in range(d):
        covariance[i, i] = own[i] / n**2
        for j in range(i + 1, d):
            both = n * squares[i][j - i] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    values, components = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-values) if values[i] > 1e-12 * np.trace(covariance)][:most]
    return Whitening(n, totals, components[:, order], values[order], values[order] / np.trace(covariance))


def _centred(x: np.ndarray, model: Whitening) -> np.ndarray:
    """n * x - totals, exact: as Python numbers where 64 bits are too few."""
    centre = [round(t / model.n) for t in model.totals]
    rest = [t - model.n * c for t, c in zip(model.totals, centre)]
    x = x - np.array(centre)
    if (float(np.abs(x).max(initial=0)) + 1) ** 2 * model.n**2 * x.shape[1] >= 2**63:
        return x.astype(object) * model.n - np.array(rest, object)
    return x * model.n - np.array(rest)


def _project(centred: np.ndarray, model: Whitening) -> np.ndarray:
    return (centred / model.n).astype(float) @ model.components / np.sqrt(model.eigenvalues)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, whitened (array of components) and deviation: the squared
    distance from the mean, times the square of ``model.n``, in steps and exact."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, x in _blocks(batches):
            centred = _centred(x, model)
            deviation = (centred ** 2).sum(1)
            exact = pa.decimal128(38, 0)
            yield pa.RecordBatch.from_arrays(
                [block["vec_id"], pa.array(list(_project(centred, model)), pa.list_(pa.float64())),
                 pa.array([Decimal(v) for v in deviation.tolist()], exact)], ["vec_id", "whitened", "deviation"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(run, f"vec_id {kind}, whitened array<double>, deviation decimal(38,0)")


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest difference between the identity matrix and the covariances of
    the whitened vectors of ``fit``, measured over all of them."""
    k = len(model.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for _, x in _blocks(batches):
            y = _project(_centred(x, model), model)
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(k * k), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    sums = fit.select("x").mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    covariance = np.zeros(k * k)
    for place, value in sums:
        covariance[place] = value / model.n
    return float(np.abs(covariance.reshape(k, k) - np.eye(k)).max(initial=0))
