"""Grade documents with ordinal regression over hashed text.

One weight per hashed word or trait is shared by all grades; ordered
thresholds cut the resulting score into grades (a cumulative-link model with
logistic link). It yields P(grade >= k) for every k, and so the expected grade
and the chance of the best grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.words import PUNCTUATION, word_blocks

_BITS = 18
_STEPS = 16
_TRAITS = [np.isin(np.arange(256), list(map(ord, group))) for group in ("!", "#$%&*", "|<>", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")]
N_FEATURES = (1 << _BITS) + (len(_TRAITS) + 1) * (_STEPS + 1)


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some rows at a time: the first row, the distinct features of all,
    and where each row's begin (and the end).

    Features are the hashed words that occur, and in 16 steps the square roots of the shares of
    exclamation marks, symbols, table bars and capitals among the characters
    and of repeats among the words. No text is cut off.
    """
    for block in word_blocks(texts, lower=True, between=PUNCTUATION):
        rows = len(block.bounds) - 1
        row = np.repeat(np.arange(rows), np.diff(block.bounds))
        words = np.unique(row.astype(np.int64) * N_FEATURES + (block.hashes >> np.uint64(64 - _BITS)).astype(np.int64))
        distinct = np.bincount(words // N_FEATURES, minlength=rows)
        shares = [np.diff(np.concatenate(([0], np.cumsum(kind[block.data])))[block.offsets]) / np.maximum(np.diff(block.offsets), 1)
                  for kind in _TRAITS]
        shares.append(1 - distinct / np.maximum(np.diff(block.bounds), 1))
        traits = [np.arange(rows) * N_FEATURES + (1 << _BITS) + k * (_STEPS + 1) + np.ceil(np.sqrt(share) * _STEPS).astype(np.int64)
                  for k, share in enumerate(shares)]
        found = np.sort(np.concatenate([words, *traits]))
        yield block.first, found % N_FEATURES, np.searchsorted(found, np.arange(rows + 1) * N_FEATURES)


@dataclass
class OrdinalModel:
    """``weights`` per feature and the ascending ``thresholds`` between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, found: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """P(grade >= k) per row, for k from 1 on."""
        scores = np.add.reduceat(self.weights[found], starts[:-1])
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -30, 30)))


def fit_ordinal(found: np.ndarray, starts: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = 1500,
                rate: float = 0.1, least_rows: int = 20, shrink: float = 1e-4, seed: int = 1) -> OrdinalModel:
    """Maximum likelihood by at least ``steps`` adaptive gradient steps, each
    over about 256 rows.

    Features in fewer than ``least_rows`` rows keep weight 0.
    """
    common = np.bincount(found, minlength=N_FEATURES) >= least_rows
    weights, seen = np.zeros(N_FEATURES), np.full(N_FEATURES, 1e-6)
    thresholds, seen_t = np.linspace(-1, 1, n_grades - 1) if n_grades > 2 else np.zeros(n_grades - 1), np.full(n_grades - 1, 1e-6)
    random = np.random.default_rng(seed)
    batches = max(1, len(grades) // 256)
    for _ in range(-(-steps // batches)):
        for rows in np.array_split(random.permutation(len(grades)), batches):
            sizes = starts[rows + 1] - starts[rows]
            ends = np.cumsum(sizes)
            own = found[np.repeat(starts[rows] - ends + sizes, sizes) + np.arange(ends[-1])]
            above = OrdinalModel(weights, thresholds).at_least(own, np.concatenate(([0], ends)))
            # P(grade >= k), with 1 before the first and 0 after the last grade.
            full = np.hstack([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))])
            at = np.arange(len(rows))
            low, high = full[at, grades[rows]], full[at, grades[rows] + 1]
            chance = np.maximum(low - high, 1e-9)
            up, down = low * (1 - low) / chance, high * (1 - high) / chance
            slope = np.bincount(own, np.repeat(up - down, sizes), N_FEATURES) / len(rows) * common - shrink * weights
            edge = np.zeros((len(rows), n_grades + 1))
            edge[at, grades[rows]] -= up
            edge[at, grades[rows] + 1] += down
            slope_t = edge[:, 1:-1].mean(0)
            seen += slope ** 2
            seen_t += slope_t ** 2
            weights = weights + rate * slope / np.sqrt(seen)
            thresholds = np.maximum.accumulate(thresholds + rate * slope_t / np.sqrt(seen_t))
    return OrdinalModel(weights.astype(np.float32), thresholds)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, found, starts in features(batch["text"]):
            yield pa.RecordBatch.from_arrays(
                [batch["grade"].slice(first, len(starts) - 1), pa.array([row.astype("<i4").tobytes() for row in np.split(found, starts[1:-1])])],
                ["grade", "found"])


def train_grades(docs: DataFrame, ratings: DataFrame, n_grades: int, sample_rows: int = 20_000) -> OrdinalModel:
    """Fit a model to documents rated 0 (worst) to ``n_grades - 1``.

    ``ratings`` holds doc_id and grade. About ``sample_rows`` of the rated
    documents are used, drawn by their ids, so the model and the driver's
    memory don't grow with the corpus. Without ratings every weight is 0.
    """
    rated = ratings.where(F.col("grade").isNotNull()).groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    share = min(1.0, sample_rows / max(rated.count(), 1))
    drawn = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("grade", "text").mapInArrow(
        _extract, "grade int, found binary").toArrow()
    if not len(rows):
        return OrdinalModel(np.zeros(N_FEATURES, np.float32), np.zeros(n_grades - 1))
    arrays = [np.frombuffer(row.as_py(), "<i4") for row in rows["found"]]
    # Tasks end in any order, so the rows are put in one that reruns repeat.
    order = sorted(range(len(arrays)), key=lambda i: arrays[i].tobytes())
    starts = np.concatenate(([0], np.cumsum([len(arrays[i]) for i in order])))
    return fit_ordinal(np.concatenate([arrays[i] for i in order]), starts, rows["grade"].to_numpy()[order], n_grades)


def grade_documents(docs: DataFrame, model: OrdinalModel, least_chance: float = 0.6) -> DataFrame:
    """``docs`` with expected_grade, best_chance (of the highest grade) and
    kept (whether that chance reaches ``least_chance``).

    All other columns and repeated rows stay. Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.concatenate([shared.value.at_least(found, starts) for _, found, starts in features(batch["text"])]
                                   or [np.zeros((0, len(shared.value.thresholds)))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(above.sum(1)), pa.array(above[:, -1])],
                                             [*batch.schema.names, "expected_grade", "best_chance"])

    own = [f for f in docs.schema if f.name not in ("expected_grade", "best_chance", "kept")]
    columns = type(docs.schema)(list(own)).add("expected_grade", "double").add("best_chance", "double")
    return docs.select([f.name for f in own]).mapInArrow(score, columns).withColumn("kept", F.col("best_chance") >= least_chance)
