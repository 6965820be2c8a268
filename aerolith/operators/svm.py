"""Linear support vector machines, many at a time and in few passes.

Several training runs (prefixes, folds, feature maps), each with one machine
per class, are trained together: a row is read once for all of them, and a mask
says which runs it trains. Few rows are solved by dual coordinate ascent in one
task. More rows stay where they are: every pass over them adds up the losses and
gradients of all machines, from which L-BFGS finds the next weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from aerolith.session import cut_lineage

Map = Callable[[np.ndarray], np.ndarray]
_SUMS = "map int, task int, sums array<double>"
# A hinge is rounded off over this part of the margin, so that it has a gradient everywhere.
_ROUNDED = 0.05
# Lengths that every pass tries for the next step.
_STEPS = np.array([1.0, 0.3, 0.1])


@dataclass
class LinearSVMs:
    """``weights[m]`` has a row for each run and class under feature map
    ``m``, the offset last; ``sizes`` counts training rows by run and class."""

    classes: list
    sizes: np.ndarray
    maps: Sequence[Map | None]
    weights: list[np.ndarray]


def _mapped(x: np.ndarray, feature_map: Map | None) -> np.ndarray:
    """Features with a constant for the offset. With 2 in place of 1 an offset
    weighs a quarter in the objective, which helps where few features tell little."""
    return np.hstack([x if feature_map is None else feature_map(x), np.full((len(x), 1), 2.0)])


def _ascend(x: np.ndarray, signs: np.ndarray, limits: np.ndarray, epochs: int, tolerance: float) -> np.ndarray:
    """Minimise ``|w|^2 / 2 + sum(limits * hinge)`` for all machines at once,
    one row after the other in random order."""
    weights, duals = np.zeros((signs.shape[1], x.shape[1])), np.zeros(signs.shape)
    norms = np.einsum("nd,nd->n", x, x)
    rng = np.random.default_rng(len(x))
    for _ in range(epochs):
        largest = 0.0
        for i in rng.permutation(len(x)):
            new = np.minimum(np.maximum(duals[i] + (1 - signs[i] * (weights @ x[i])) / norms[i], 0), limits[i])
            change = new - duals[i]
            moved = float(np.abs(change).max())
            if moved > 0:
                duals[i] = new
                weights += np.multiply.outer(change * signs[i], x[i])
                largest = max(largest, moved)
        if largest < tolerance * limits.max():
            break
    return weights


def _blocks(batches: Iterator[pa.RecordBatch], rows_per_block: int, n_classes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features, signs by class and masks by run of up to ``rows_per_block`` rows."""
    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(held)
        x, trains = (np.array(table[c].combine_chunks().flatten()).reshape(table.num_rows, -1) for c in ("x", "trains"))
        return x.astype(float), np.where(np.array(table["class"])[:, None] == np.arange(n_classes), 1.0, -1.0), trains.astype(bool)
    held, size = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, rows_per_block - size)
            batch, size = batch.slice(part.num_rows), size + part.num_rows
            held.append(part)
            if size == rows_per_block:
                yield block()
                held, size = [], 0
    if held and size:
        yield block()


def _add(parts: pa.Table) -> pa.Table:
    """The sum of the arrays of one feature map, in the order of the tasks."""
    parts = parts.sort_by("task")
    total = sum(part.values.to_numpy() for part in parts["sums"])
    return pa.table({"map": parts["map"][:1], "task": parts["task"][:1], "sums": pa.array([total], pa.list_(pa.float64()))})


def _losses(x: np.ndarray, signs: np.ndarray, used: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each machine its summed hinge loss, the rounded loss and the gradient of that."""
    left = np.where(used, 1 - signs * (x @ weights.T), 0)
    pull = np.clip(left / _ROUNDED, 0, 1)
    return np.column_stack([np.maximum(left, 0).sum(0), (pull * (left - pull * _ROUNDED / 2)).sum(0), -(pull * signs).T @ x])


class _Descent:
    """L-BFGS for all machines of one feature map. ``trials`` are the weights
    whose losses it needs next, ``best`` those with the smallest objective."""

    def __init__(self, moments: np.ndarray, machines: int, C: float, memory: int = 10):
        self.C, self.memory, self.past = C, memory, []
        self.inverse = np.linalg.inv(np.eye(len(moments)) + C * moments)
        self.weights = self.best = np.zeros((machines, len(moments)))
        self.value, self.least, self.length = np.full(machines, np.inf), np.full(machines, np.inf), np.ones(machines)
        self.gradient, self.trials = None, self.weights[None]

    def take(self, losses: np.ndarray) -> bool:
        """Go on with the losses of ``trials``; false if this gained next to nothing."""
        half, each = (self.trials ** 2).sum(2) / 2, np.arange(len(self.weights))
        values = half + self.C * losses[:, :, 1]
        pick = values.argmin(0)
        better = values[pick, each] < self.value
        new = np.where(better[:, None], self.trials[pick, each], self.weights)
        objective = (half + self.C * losses[:, :, 0])[pick, each]
        self.best = np.where((better & (objective < self.least))[:, None], new, self.best)
        self.least = np.where(better, np.minimum(objective, self.least), self.least)
        slope = self.trials[pick, each] + self.C * losses[pick, each, 2:]
        if self.gradient is not None:
            slope = np.where(better[:, None], slope, self.gradient)
            moved, turned = new - self.weights, slope - self.gradient
            bend = (moved * turned).sum(1)
            self.past = [*self.past, (moved, turned, np.where(bend > 1e-12, 1 / np.maximum(bend, 1e-12), 0))][-self.memory:]
        gained = np.where(better, self.value - values[pick, each], 0) > 1e-4 * np.minimum(self.value, values[pick, each])
        self.value = np.where(better, values[pick, each], self.value)
        self.weights, self.gradient = new, slope
        self.length = np.where(better, 1, self.length * 0.03)
        self.trials = new - (_STEPS[:, None] * self.length)[:, :, None] * self._direction()
        return bool(gained.any())

    def _direction(self) -> np.ndarray:
        way, shares, scale = self.gradient.copy(), [], np.ones(len(self.weights))
        for moved, turned, inverse_bend in reversed(self.past):
            shares.append(inverse_bend * (moved * way).sum(1))
            way -= shares[-1][:, None] * turned
        for _, turned, inverse_bend in self.past:
            length = inverse_bend * ((turned @ self.inverse) * turned).sum(1)
            scale = np.where(length > 0, 1 / np.where(length > 0, length, 1), scale)
        way = scale[:, None] * (way @ self.inverse)
        for (moved, turned, inverse_bend), share in zip(self.past, reversed(shares)):
            way += (share - inverse_bend * (turned * way).sum(1))[:, None] * moved
        return way


def train_svms(rows: DataFrame, features: str, label: str, trains: Column | None = None, maps: Sequence[Map | None] = (None,),
               C: float = 1.0, rounds: int = 40, epochs: int = 40, tolerance: float = 0.02, rows_per_block: int = 5000) -> LinearSVMs:
    """One-vs-rest machines that minimise ``0.5 |w|^2 + C sum(hinge)``, half
    the offset counted as a weight.

    ``trains`` is an array of booleans, one for each run that the row may
    train (by default all rows train one run). Every run is trained under each
    of ``maps``, functions from a matrix of features to a new one. Rows without
    a label are left out. After the count, up to ``rows_per_block`` rows take a
    single pass of at most ``epochs`` rounds in one task. More rows are spread
    over all cores and take ``rounds`` passes at most, fewer if the objectives
    settle; the weights with the smallest objective are kept.
    """
    rows = rows.where(F.col(label).isNotNull()).select(
        F.col(features).cast("array<double>").alias("x"), F.col(label).alias("label"), (F.array(F.lit(True)) if trains is None else trains).alias("trains"))
    counts = rows.select("label", F.posexplode("trains").alias("run", "used")).groupBy("label", "run").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("used").alias("used")).collect()
    classes = sorted({r.label for r in counts if r.used})
    sizes = np.zeros((max((r.run for r in counts), default=0) + 1, len(classes)), np.int64)
    for r in counts:
        if r.used:
            sizes[r.run, classes.index(r.label)] = r.used
    if not classes:
        return LinearSVMs(classes, sizes, maps, [])
    blocks = -(-sum(r.rows for r in counts if r.run == 0) // rows_per_block)
    place = F.array_position(F.array(*map(F.lit, classes)), F.col("label")).cast("int") - 1
    # Each task sends one sum for each map, so there are no more tasks than keep all cores busy.
    dealt = rows.where(F.exists("trains", lambda t: t)).select("x", place.alias("class"), "trains").repartition(
        min(blocks, 2 * rows.sparkSession.sparkContext.defaultParallelism))
    dealt = cut_lineage(dealt) if blocks > 1 else dealt

    def total(of_block: Callable) -> list[np.ndarray]:
        """What ``of_block`` makes of each map and block of rows, added up by map."""
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [0.0] * len(maps)
            for x, signs, trains in _blocks(batches, rows_per_block, len(classes)):
                used, signs = np.repeat(trains, len(classes), axis=1), np.tile(signs, len(sizes))
                sums = [s + of_block(m, _mapped(x, f), signs, used) for m, (s, f) in enumerate(zip(sums, maps))]
            if np.ndim(sums[0]):
                yield pa.RecordBatch.from_arrays([pa.array(range(len(maps)), pa.int32()), pa.array([TaskContext.get().partitionId()] * len(maps), pa.int32()),
                                                  pa.array([s.ravel() for s in sums], pa.list_(pa.float64()))], ["map", "task", "sums"])
        added = dealt.mapInArrow(task, _SUMS)
        added = (added.groupBy("map").applyInArrow(_add, _SUMS) if blocks > 1 else added).toArrow().sort_by("map")
        return [s.values.to_numpy() for s in added["sums"]]

    if blocks == 1:
        solved = total(lambda m, x, signs, used: _ascend(x, signs, used * C, epochs, tolerance))
        return LinearSVMs(classes, sizes, maps, [w.reshape(sizes.size, -1) for w in solved])
    moments = total(lambda m, x, signs, used: x.T @ x)
    descents, idle = [_Descent(s.reshape(int(len(s) ** 0.5), -1), sizes.size, C) for s in moments], 0
    for _ in range(rounds):
        trials = [d.trials for d in descents]
        losses = total(lambda m, x, signs, used: np.stack([_losses(x, signs, used, w) for w in trials[m]]))
        gained = [d.take(found.reshape(*d.trials.shape[:2], -1)) for d, found in zip(descents, losses)]
        idle = 0 if any(gained) else idle + 1
        if idle == 3:
            break
    return LinearSVMs(classes, sizes, maps, [d.best for d in descents])


def predict_svms(models: LinearSVMs, df: DataFrame, features: str, out: str = "predictions") -> DataFrame:
    """Add the array of predicted labels: all runs under the first feature
    map, then under the second, and so on. Each is a class that the run was
    trained on, or null if it had no rows."""
    n_runs, n_classes = models.sizes.shape
    if not models.classes:
        return df.withColumn(out, F.array_repeat(F.lit(None).cast("int"), n_runs * len(models.maps)))
    absent = np.where(models.sizes > 0, 0, -np.inf)

    @pandas_udf("array<int>")
    def places(column: pd.Series) -> pd.Series:
        if not len(column):
            return column
        x, found = np.stack(column.to_numpy()).astype(float), []
        for feature_map, weights in zip(models.maps, models.weights):
            scores = (_mapped(x, feature_map) @ weights.T).reshape(len(x), n_runs, n_classes) + absent
            found.append(np.where(models.sizes.any(1), scores.argmax(2), -1))
        return pd.Series(list(np.hstack(found)))

    labels = F.array(*map(F.lit, models.classes))
    return df.withColumn(out, F.transform(places(F.col(features)), lambda i: F.get(labels, i)))
