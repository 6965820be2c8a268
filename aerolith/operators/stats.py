"""Statistical estimators built from one-pass aggregates.

Every estimator reduces rows to a few sufficient statistics with built-in
aggregates (partial on each task, merged after a small shuffle); only the
final algebra on those statistics runs in Python, on model-sized data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.operators.sampling import nested_sample_ranks


def _solve_centered(cxx: np.ndarray, cxy: np.ndarray, tol: float = 1e-10):
    """Solve the centred normal equations; ``None`` when rank-deficient.

    Rank is judged on the correlation form of ``cxx`` so that the unit of
    each regressor does not matter.
    """
    d = np.sqrt(np.clip(np.diag(cxx), 0.0, None))
    scale = max(float(d.max()), 1.0) if d.size else 1.0
    if d.size == 0 or np.any(d <= 1e-12 * scale) or not np.all(np.isfinite(cxx)):
        return None
    corr = cxx / np.outer(d, d)
    if float(np.linalg.eigvalsh(corr).min()) <= tol:
        return None
    return np.linalg.solve(corr, cxy / d) / d


def ols_by_group(df: DataFrame, keys: Sequence[str], y: str, xs: Sequence[str],
                 names: Sequence[str]) -> DataFrame:
    """Least squares ``y = b0 + sum(b_i x_i)`` per group, rows with any NULL dropped.

    Means, variances and covariances come from Spark's stable central-moment
    aggregates in one pass; a group of any size reduces to one row, and the
    small solve runs per group on that row. Returns ``keys, n, intercept,
    *names``; coefficients are NULL when the design has rank below
    ``len(xs) + 1``.
    """
    cols = [y, *xs]
    rows = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)]
    for i in range(k + 1):
        for j in range(i, k + 1):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"c_{i}_{j}"))
    moments = rows.groupBy(*keys).agg(*aggs)

    key_fields = [f for f in moments.schema.fields if f.name in keys]
    out_schema = T.StructType(key_fields + [T.StructField("n", T.LongType())] +
                              [T.StructField(c, T.DoubleType()) for c in ["intercept", *names]])

    def solve(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                cov = np.zeros((k + 1, k + 1))
                for i in range(k + 1):
                    for j in range(i, k + 1):
                        v = rec[f"c_{i}_{j}"]
                        cov[i, j] = cov[j, i] = np.nan if v is None else v
                coef = [None] * (k + 1)
                if rec["n"] > k:
                    b = _solve_centered(cov[1:, 1:], cov[1:, 0])
                    if b is not None:
                        means = np.array([rec[f"m_{i}"] for i in range(k + 1)], dtype=float)
                        coef = [float(means[0] - means[1:] @ b)] + [float(v) for v in b]
                out.append({**{kk: rec[kk] for kk in keys}, "n": int(rec["n"]),
                            **dict(zip(["intercept", *names], coef))})
            yield pd.DataFrame(out, columns=out_schema.fieldNames())

    return moments.mapInPandas(solve, out_schema)


def normal_log_likelihood_grid(df: DataFrame, value: str, mus: Sequence[float],
                               sigmas: Sequence[float]) -> DataFrame:
    """Normal log-likelihood of all values for each ``(mu, sigma)`` candidate.

    One pass computes ``n``, the mean and the centred sum of squares; each
    candidate then needs ``sum((x - mu)^2) = m2 + n (mean - mu)^2``, so the
    grid costs nothing per row and no join.
    """
    grid = F.array(*[F.struct(F.lit(float(m)).alias("mu"), F.lit(float(s)).alias("sigma"))
                     for m in mus for s in sigmas])
    v = F.col(value)
    stats = df.where(v.isNotNull()).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("m2"))
    g = stats.select("n", "mean", "m2", F.explode(grid).alias("c")).select("n", "mean", "m2", "c.mu", "c.sigma")
    ss = F.coalesce(F.col("m2"), F.lit(0.0)) + F.col("n") * (F.coalesce(F.col("mean"), F.lit(0.0)) - F.col("mu")) ** 2
    ll = (-F.col("n") * F.log("sigma") - F.col("n") * F.lit(0.5 * math.log(2 * math.pi))
          - ss / (F.lit(2.0) * F.col("sigma") ** 2))
    return g.select("mu", "sigma", F.col("n").cast("long").alias("n"), ll.alias("log_likelihood"))


def normal_density_grid(df: DataFrame, value: str, half_width: int = 200, step: int = 10) -> DataFrame:
    """Normal density with the sample mean and deviation on ``mean +- half_width``.

    No rows when fewer than two values exist (the deviation is undefined).
    """
    v = F.col(value)
    stats = df.where(v.isNotNull()).agg(F.count(v).alias("n"), F.avg(v).alias("m"), F.stddev_samp(v).alias("s"))
    g = stats.where(F.col("n") >= 2).select(
        "m", "s", F.explode(F.sequence(F.lit(-half_width), F.lit(half_width), F.lit(step))).alias("offset"))
    x = F.col("m") + F.col("offset")
    dens = F.exp(-((x - F.col("m")) ** 2) / (F.lit(2.0) * F.col("s") ** 2)) / (F.col("s") * F.lit(math.sqrt(2 * math.pi)))
    return g.select(F.col("offset").cast("int").alias("offset"), x.alias("x"), dens.alias("density"))


def sampling_precision(df: DataFrame, value: str, key: str, sizes: Sequence[int], seed: int) -> DataFrame:
    """Mean, deviation and standard error of nested uniform samples.

    The largest sample is drawn once (a hashed top-n); each smaller sample is
    its prefix in hashed order. Only ``max(sizes)`` rows leave the map tasks.
    """
    rows = df.where(F.col(value).isNotNull())
    ranked = nested_sample_ranks(rows.select(key, value), max(sizes), seed, key)
    levels = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(s).alias("s")) for k, s in enumerate(sizes, 1)])
    tagged = ranked.withColumn("lv", F.explode(levels)).where(F.col("sample_rank") <= F.col("lv.s"))
    out = tagged.groupBy(F.col("lv.k").alias("k")).agg(
        F.count(F.lit(1)).alias("size"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"))
    return out.select(F.col("k").cast("int"), F.col("size").cast("long"), "mean", "sd",
                      (F.col("sd") / F.sqrt("size")).alias("se"))


def bootstrap_mean_interval(df: DataFrame, value: str, key: str, replicates: int = 200,
                            seed: int = 42, level: float = 0.95) -> DataFrame:
    """Percentile bootstrap interval for the mean, with Poisson(1) weights.

    Each replicate gives every row an independent Poisson(1) weight and
    takes the weighted mean. Rows sharing a value can be merged first: the
    sum of ``c`` independent Poisson(1) weights is Poisson(c), so drawing
    one Poisson(c) weight per distinct value and replicate has exactly the
    same distribution. The work is therefore distinct values times
    replicates, not rows times replicates, and the draws are seeded by
    ``(seed, value)`` so they do not depend on partitioning. ``key`` is
    kept for the interface; rows are already one per key.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_x"))
    base = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("mean"))
    counts = rows.groupBy("_x").agg(F.count(F.lit(1)).alias("_c"))
    partial_schema = T.StructType([T.StructField("replicate", T.IntegerType()),
                                   T.StructField("sw", T.DoubleType()), T.StructField("swx", T.DoubleType())])

    def draw(batches):
        sw = np.zeros(replicates)
        swx = np.zeros(replicates)
        for pdf in batches:
            xs = pdf["_x"].to_numpy(float)
            cs = pdf["_c"].to_numpy(np.int64)
            for x, c in zip(xs, cs):
                bits = int(np.float64(x).view(np.uint64))
                w = np.random.default_rng([seed, bits]).poisson(float(c), size=replicates)
                sw += w
                swx += w * x
        yield pd.DataFrame({"replicate": np.arange(1, replicates + 1, dtype=np.int32), "sw": sw, "swx": swx})

    means = counts.mapInPandas(draw, partial_schema).groupBy("replicate").agg(
        (F.sum("swx") / F.sum("sw")).alias("rmean"))
    a = (1.0 - level) / 2.0
    bounds = means.agg(F.percentile("rmean", [a, 1.0 - a]).alias("b"), F.count(F.lit(1)).alias("replicates"))
    both = side_by_side(base, bounds)
    return both.select(F.col("n").cast("long"), "mean", F.col("b")[0].alias("lower"),
                       F.col("b")[1].alias("upper"), F.col("replicates").cast("int"))


def side_by_side(*rows: DataFrame) -> DataFrame:
    """Combine one-row frames with distinct columns into one row, by a union
    and a single aggregate (no join)."""
    cols = [c for r in rows for c in r.columns]
    types = {f.name: f.dataType for r in rows for f in r.schema.fields}
    parts = [r.select(*[F.col(c) if c in r.columns else F.lit(None).cast(types[c]).alias(c) for c in cols])
             for r in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def least_squares_from_sums(sums: np.ndarray) -> np.ndarray | None:
    """Intercept and slopes of y on x from the matrix of summed products of
    ``(1, x_1, ..., x_k, y)``, or None if the rows don't determine them."""
    n = sums[0, 0]
    if n < len(sums) - 1:
        return None
    means = sums[0, 1:] / n
    cov = sums[1:, 1:] / n - np.outer(means, means)
    spread = np.sqrt(np.clip(np.diag(cov)[:-1], 0, None))
    if np.any(spread <= 1e-6 * np.sqrt(np.diag(sums)[1:-1] / n)):
        return None
    corr = cov[:-1, :-1] / np.outer(spread, spread)
    if np.linalg.eigvalsh(corr).min() <= 1e-10:
        return None
    slopes = np.linalg.solve(corr, cov[:-1, -1] / spread) / spread
    return np.concatenate([[means[-1] - means[:-1] @ slopes], slopes])
