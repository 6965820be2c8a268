"""Feature maps, kernel scores and accuracy for classification.

Feature maps are model-sized matrices drawn or fitted on the driver, broadcast,
and applied per Arrow batch with one matrix product, so no row-at-a-time Python
runs. Only model-sized data (means, landmarks) ever reaches the driver.
``aerolith.operators.svm`` trains the classifiers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql import types as T

_VECTOR = T.ArrayType(T.DoubleType())
# Rows that a feature map gets at a time.
MAPPED_ROWS = 1024


def feature_means(df: DataFrame, column: str, dim: int) -> np.ndarray:
    """Per-position means of an array column (one aggregate, ``dim`` numbers)."""
    row = df.agg(*[F.avg(F.col(column)[j]).alias(f"m{j}") for j in range(dim)]).collect()[0]
    return np.array([row[f"m{j}"] for j in range(dim)], dtype=float)


def center_array(df: DataFrame, column: str, means: np.ndarray, scale: float, out: str) -> DataFrame:
    """``column[j] / scale - means[j]`` for every position, as literals."""
    return df.withColumn(out, F.array(*[
        F.col(column)[j].cast("double") / F.lit(float(scale)) - F.lit(float(m)) for j, m in enumerate(means)]))


def _apply_matrix_map(df: DataFrame, column: str, out: str, fn) -> DataFrame:
    """Apply ``fn`` (an ``(n, d) -> (n, k)`` NumPy map) to ``MAPPED_ROWS`` at a
    time. A worker holds the features of one Arrow batch once, as one array."""

    @arrow_udf(_VECTOR)
    def mapped(rows: pa.Array) -> pa.Array:
        if len(rows) == 0:
            return pa.array([], pa.list_(pa.float64()))
        x, found = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1), None
        for start in range(0, len(x), MAPPED_ROWS):
            part = fn(x[start: start + MAPPED_ROWS].astype(float))
            found = np.empty((len(x), part.shape[1])) if found is None else found
            found[start: start + MAPPED_ROWS] = part
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    return df.withColumn(out, mapped(F.col(column)))


def fourier_weights(dim: int, components: int, gamma: float, seed: int):
    """Random Fourier weights for the Gaussian kernel exp(-gamma |x - y|^2):
    rows of ``w`` are N(0, 2 gamma I), offsets uniform on [0, 2 pi)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(components, dim))
    b = rng.uniform(0.0, 2.0 * np.pi, size=components)
    return w, b


def fourier_map(dim: int, components: int, gamma: float, seed: int):
    """``sqrt(2/D) cos(W x + b)`` as a function of a matrix of rows."""
    w, b = fourier_weights(dim, components, gamma, seed)
    return lambda x: np.sqrt(2.0 / components) * np.cos(x @ w.T + b)


def fourier_features(df: DataFrame, column: str, out: str, gamma: float, components: int, seed: int) -> DataFrame:
    """The features of ``fourier_map``; the same draw for every row."""
    dim = len(df.select(F.col(column)).first()[0]) if df.limit(1).count() else 0
    return _apply_matrix_map(df, column, out, fourier_map(dim, components, gamma, seed))


def rbf_kernel(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    sq = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T
    return np.exp(-gamma * np.maximum(sq, 0.0))


def nystroem_map(landmarks: np.ndarray, gamma: float, tol: float = 1e-12) -> np.ndarray:
    """``K(L, L)^(-1/2)`` over the positive part of the spectrum."""
    k = rbf_kernel(landmarks, landmarks, gamma)
    vals, vecs = np.linalg.eigh(k)
    keep = vals > tol * max(vals.max(), 1.0)
    inv_root = np.zeros_like(vals)
    inv_root[keep] = 1.0 / np.sqrt(vals[keep])
    return (vecs * inv_root) @ vecs.T


def landmark_map(landmarks: np.ndarray, gamma: float):
    """``K(x, L) K(L, L)^(-1/2)`` as a function of a matrix of rows."""
    norm = nystroem_map(landmarks, gamma)
    return lambda x: rbf_kernel(x, landmarks, gamma) @ norm


def nystroem_features(df: DataFrame, column: str, out: str, landmarks: np.ndarray, gamma: float) -> DataFrame:
    """The features of ``landmark_map`` for the given landmark matrix."""
    return _apply_matrix_map(df, column, out, landmark_map(landmarks, gamma))


def collect_vectors(df: DataFrame, column: str, max_rows: int) -> np.ndarray:
    """Bring at most ``max_rows`` vectors to the driver, refusing more."""
    rows = df.select(column).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} vectors; refusing to collect them")
    return np.array([r[0] for r in rows], dtype=float).reshape(len(rows), -1)


def labeled_vectors(df: DataFrame, features: str, label: str) -> DataFrame:
    """``label`` and ``features`` as the estimators of ``pyspark.ml`` take them."""
    return df.select(F.col(label).cast("double").alias("label"), array_to_vector(features).alias("features"))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label (NULL on no rows)."""
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def _blocks(df: DataFrame, key: str, rows_per_block: int, columns: list[str]) -> tuple[DataFrame, int]:
    """Rows packed into blocks of about ``rows_per_block``, and their number."""
    n = max(1, -(-df.count() // rows_per_block))
    block = F.pmod(F.xxhash64(key), F.lit(n)).cast("int").alias("block")
    return df.groupBy(block).agg(F.collect_list(F.struct(*columns)).alias("rows")), n


def kernel_decision(df: DataFrame, key: str, column: str, support: DataFrame, weight: str, gamma: float,
                    rho: float, out: str = "decision", rows_per_block: int = 2048) -> DataFrame:
    """``key`` and ``sum_i weight_i exp(-gamma |s_i - x|^2) + rho`` for each row.

    ``support`` has the columns ``key``, ``column`` and ``weight`` and may
    have any size: both sides are packed into blocks, each pair of blocks is
    scored with one matrix product, and the partial sums are added up.
    """
    asked, _ = _blocks(df, key, rows_per_block, [key, column])
    vectors, n = _blocks(support, key, rows_per_block, [column, weight])
    pairs = asked.select("rows", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("block")) \
        .join(vectors.select("block", F.col("rows").alias("support")), "block").select("rows", "support")
    schema = T.StructType([df.schema[key], T.StructField("_part", T.DoubleType())])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for rows, held in zip(pdf["rows"], pdf["support"]):
                x, s = (np.array([r[column] for r in side], dtype=float) for side in (rows, held))
                yield pd.DataFrame({key: [r[key] for r in rows],
                                    "_part": rbf_kernel(x, s, gamma) @ np.array([r[weight] for r in held], dtype=float)})

    sums = pairs.mapInPandas(score, schema).groupBy(key).agg(F.sum("_part").alias("_sum"))
    return df.select(key).join(sums, key, "left").select(key, (F.coalesce("_sum", F.lit(0.0)) + rho).alias(out))
