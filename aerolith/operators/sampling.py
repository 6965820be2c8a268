"""Repeatable samples. Randomness comes from a hash of the seed and a key, so
a sample depends on neither partitioning nor row order and needs no shuffle
beyond what the result itself requires."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.columns import uniform_hash
from aerolith.operators.ordering import ordered_position
from aerolith.session import cut_lineage


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a pure function of ``(seed, key)``: a filter that runs
    inside the scan stage, so the sample costs one pass and no shuffle.
    """
    return df.where(uniform_hash(seed, key) < F.lit(fraction))


def hashed_candidates(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Rows whose hashed uniform ``_u`` is small enough that the ``n``
    smallest are surely among them, materialised (about ``n`` rows).

    With ``N`` rows, a threshold of ``(n + 6 sqrt(n) + 20) / N`` keeps about
    ``n + 6 sqrt(n)`` rows; if fewer than ``min(n, N)`` survive (a six-sigma
    event) the threshold doubles. The final top-``n`` then runs on this small
    set instead of merging ``n`` rows from every task in one task.
    """
    tagged = df.withColumn("_u", uniform_hash(seed, key))
    total = df.count()
    need = min(n, total)
    threshold = (n + 6.0 * math.sqrt(n) + 20.0) / max(total, 1)
    while True:
        cand = cut_lineage(tagged.where(F.col("_u") < F.lit(threshold)) if threshold < 1.0 else tagged)
        if threshold >= 1.0 or cand.count() >= need:
            return cand
        threshold *= 2.0


def sample_exactly(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """A uniform sample of exactly ``min(n, rows)`` rows.

    Rows are ranked by a hashed uniform number (key as tie-break) and the
    first ``n`` kept: every subset of size ``n`` is equally likely. Only a
    thresholded candidate set of about ``n`` rows is ever sorted.
    """
    cand = hashed_candidates(df, n, seed, key)
    return cand.orderBy("_u", key).limit(n).drop("_u")


def nested_sample_ranks(df: DataFrame, n_max: int, seed: int, key: str,
                        rank_col: str = "sample_rank") -> DataFrame:
    """The first ``n_max`` rows in hashed order, with their rank.

    The first ``s`` ranks form a uniform sample of size ``s`` for every
    ``s <= n_max``, and smaller samples are subsets of larger ones. The
    ranking window runs over the bounded candidate set only.
    """
    cand = hashed_candidates(df, n_max, seed, key)
    w = Window.orderBy("_u", key)
    ranked = cand.withColumn(rank_col, F.row_number().over(w).cast("long"))
    return ranked.where(F.col(rank_col) <= n_max).drop("_u")


# Cumulative Poisson(1) probabilities P(X <= k) for k = 0..11; past 11 the
# remaining mass is below 1e-9.
_POISSON1_CDF = [
    0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
    0.9963401531726563, 0.9994058151824183, 0.9999167588507807, 0.9999897508033323,
    0.9999988747974514, 0.9999998885745217, 0.9999999899522336, 0.9999999991683892,
]


def poisson_one_weight(seed: int, *keys) -> "F.Column":
    """A Poisson(1) draw from a hashed uniform number (inverse CDF).

    Poisson(1) weights per row give the standard distributed bootstrap: each
    replicate is a weighted aggregate, with no resampling shuffle.
    """
    u = uniform_hash(seed, *keys)
    expr = F.lit(len(_POISSON1_CDF))
    for k in range(len(_POISSON1_CDF) - 1, -1, -1):
        expr = F.when(u < F.lit(_POISSON1_CDF[k]), F.lit(k)).otherwise(expr)
    return expr


def explode_replicates(df: DataFrame, replicates: int, column: str = "replicate") -> DataFrame:
    """One copy of each row per replicate id 1..``replicates`` (map side only)."""
    return df.withColumn(column, F.explode(F.sequence(F.lit(1), F.lit(replicates))))


def stratified_folds(df: DataFrame, label: str, key: str, k: int, seed: int,
                     fold_col: str = "fold") -> DataFrame:
    """Assign folds 1..k so each label's rows are spread evenly.

    Within a label, rows are numbered in hashed order and dealt round-robin,
    so any two folds differ by at most one row of that label. Numbering uses
    range-partitioned positions, so a label holding most rows is still split
    over many tasks.
    """
    hashed = df.withColumn("_u", uniform_hash(seed, key))
    placed = ordered_position(hashed, ["_u", key], partition=[label], position_col="_pos")
    return placed.withColumn(fold_col, (F.pmod(F.col("_pos") - 1, F.lit(k)) + 1).cast("int")).drop("_u", "_pos")
