"""Windows over ordered rows: moving averages, sliding sums, rolling least
squares and running medians.

Spark evaluates a window partition in one task, so a window over all rows
(or over a hot group) would funnel everything through one task. These
operators first give rows their positions (``ordered_position``), then cut
each group into blocks of ``block_rows`` positions and copy the last
``width - 1`` rows of every block into the next one. A block then holds every
row its windows need, and blocks are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.operators.ordering import ordered_position


def moving_averages(series: DataFrame, order: str, value: str, widths: Sequence[int],
                    start_at: int = 1) -> DataFrame:
    """Trailing means over ``widths`` rows of a short ordered series.

    Meant for aggregated series whose length is bounded by the calendar
    (one row per day), where one ordered window is cheap. A mean over ``w``
    rows is NULL until ``w`` rows exist; rows before ``start_at`` are dropped.
    """
    w = Window.orderBy(order)
    out = series.withColumn("_pos", F.row_number().over(w))
    for width in widths:
        frame = w.rowsBetween(-(width - 1), 0)
        out = out.withColumn(f"ma{width}", F.when(F.col("_pos") >= width, F.avg(value).over(frame)))
    return out.where(F.col("_pos") >= start_at).drop("_pos")


def overlapping_blocks(df: DataFrame, position: str, block_rows: int, overlap: int,
                       block_col: str = "_blk", own_col: str = "_own") -> DataFrame:
    """Assign rows to blocks of ``block_rows`` positions, copying each block's
    last ``overlap`` rows into the next block (marked ``own = false``)."""
    b = F.floor((F.col(position) - 1) / F.lit(block_rows)).cast("long")
    tail = F.pmod(F.col(position) - 1, F.lit(block_rows)) >= F.lit(block_rows - overlap)
    blocks = F.when(tail & F.lit(overlap > 0), F.array(b, b + 1)).otherwise(F.array(b))
    return (df.withColumn("_home", b).withColumn(block_col, F.explode(blocks))
            .withColumn(own_col, F.col(block_col) == F.col("_home")).drop("_home"))


def sliding_sum_by_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                         width: int, out_col: str = "window_sum", block_rows: int = 1_000_000) -> DataFrame:
    """Per group, the sum of ``value`` over each trailing window of ``width``
    rows, for rows at position ``>= width``. NULL values add nothing.

    A window's sum is the running total at its last row less the total before
    its first one, so the cost doesn't depend on the width. Whole parts and
    fractions have totals of their own: those of whole numbers are exact, and
    those of fractions stay small. A window with an infinite value or NaN
    gives NaN and leaves others alone.
    """
    pos = ordered_position(df, list(order), partition=list(keys), position_col="_pos")
    blk = overlapping_blocks(pos, "_pos", block_rows, width - 1)
    w = Window.partitionBy(*keys, "_blk").orderBy("_pos")
    given = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    finite = F.abs(given) < float("inf")
    parts = {"_whole": F.when(finite, F.rint(given)).otherwise(0.0), "_rest": F.when(finite, given - F.rint(given)).otherwise(0.0),
             "_odd": F.when(finite, 0).otherwise(1)}
    totals = blk.select("*", *[F.sum(part).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(name) for name, part in parts.items()])
    whole, rest, odd = (F.col(name) - F.lag(name, width, 0).over(w) for name in parts)
    out = totals.withColumn("_sum", whole + rest).withColumn("_odd", odd)
    return out.where(F.col("_own") & (F.col("_pos") >= width)).select(
        *df.columns, F.when(F.col("_odd") == 0, F.col("_sum")).otherwise(float("nan")).alias(out_col))


def rolling_ols(df: DataFrame, order: Sequence[str], y: str, xs: Sequence[str], names: Sequence[str],
                id_col: str, width: int, block_rows: int = 200_000) -> DataFrame:
    """Least squares of ``y`` on an intercept and ``xs`` over every trailing
    window of ``width`` rows in ``order`` (rows with a NULL are dropped first).

    One row per window end at position ``>= width``: ``id_col``, intercept and
    ``names``. Coefficients are NULL when the window's design has rank below
    ``len(xs) + 1``. Inside a block, data are centred on the block means, the
    cross-products are prefix-summed once and every window's normal
    equations are a difference of two prefix sums, solved in one batch.
    """
    if block_rows < width:
        raise ValueError("block_rows must be at least the window width")
    cols = [y, *xs]
    rows = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))).select(id_col, *order, *cols)
    pos = ordered_position(rows, list(order), position_col="_pos")
    blk = overlapping_blocks(pos, "_pos", block_rows, width - 1).select("_blk", "_own", "_pos", id_col, *cols)

    id_type = rows.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type)] +
                          [T.StructField(c, T.DoubleType()) for c in ["intercept", *names]])
    k = len(xs)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos")
        ends = np.flatnonzero(pdf["_own"].to_numpy() & (pdf["_pos"].to_numpy() >= width))
        if ends.size == 0:
            return pd.DataFrame(columns=schema.fieldNames())
        data = pdf[cols].to_numpy(dtype=float)
        center = data.mean(axis=0)
        spread = data.var(axis=0)
        z = data - center
        m = z.shape[1]
        iu, ju = np.triu_indices(m)
        prod = z[:, iu] * z[:, ju]
        csum = np.vstack([np.zeros((1, m + prod.shape[1])), np.cumsum(np.hstack([z, prod]), axis=0)])
        win = csum[ends + 1] - csum[ends + 1 - width]
        s1 = win[:, :m]
        s2 = np.zeros((len(ends), m, m))
        s2[:, iu, ju] = win[:, m:]
        s2[:, ju, iu] = win[:, m:]
        cov = s2 - s1[:, :, None] * s1[:, None, :] / width
        cxx, cxy = cov[:, 1:, 1:], cov[:, 1:, 0]
        d = np.sqrt(np.clip(np.einsum("nii->ni", cxx), 0.0, None))
        floor = np.sqrt(1e-9 * width * spread[1:] + 1e-300)
        ok = np.all(d > floor, axis=1)
        coef = np.full((len(ends), k + 1), np.nan)
        if ok.any():
            dd = d[ok]
            corr = cxx[ok] / (dd[:, :, None] * dd[:, None, :])
            good = np.linalg.eigvalsh(corr).min(axis=1) > 1e-10
            idx = np.flatnonzero(ok)[good]
            if idx.size:
                b = np.linalg.solve(corr[good], (cxy[idx] / d[idx])[:, :, None])[:, :, 0] / d[idx]
                means = s1[idx] / width + center
                coef[idx, 1:] = b
                coef[idx, 0] = means[:, 0] - np.einsum("ni,ni->n", means[:, 1:], b)
        out = pd.DataFrame(coef, columns=["intercept", *names])
        out.insert(0, id_col, pdf[id_col].to_numpy()[ends])
        return out.astype({c: "float64" for c in ["intercept", *names]})

    return blk.groupBy("_blk").applyInPandas(fit, schema)


def running_median_by_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                            carry: Sequence[str], out_col: str = "running_median",
                            block_rows: int = 200_000) -> DataFrame:
    """For each row, the exact median of ``value`` over its group's rows up
    to and including it in ``order`` (rows with a NULL value are dropped).

    Groups are cut into blocks of ``block_rows`` positions. A block receives
    its own rows plus the value counts of all earlier blocks of its group
    (one row per distinct earlier value), and walks its rows keeping counts
    in a Fenwick tree over the sorted distinct values. Work per block is
    bounded by ``block_rows`` plus the number of distinct values, which for
    counts such as passengers or heart rates is small.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(*keys, *order, *carry, F.col(value).cast("double").alias("_v"))
    pos = ordered_position(rows, list(order), partition=keys, position_col="_pos")
    pos = pos.withColumn("_blk", F.floor((F.col("_pos") - 1) / F.lit(block_rows)).cast("long"))

    hist = pos.groupBy(*keys, "_blk", "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    last = pos.groupBy(*keys).agg(F.max("_blk").alias("_last"))
    w = Window.partitionBy(*keys, "_v").orderBy("_blk")
    hist = hist.withColumn("_cum", F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_next", F.lead("_blk").over(w)).join(last, keys)
    # The count of a value before block b is its running count at its latest
    # block before b, so each (value, block) entry serves the blocks up to and
    # including the value's next appearance.
    carried = hist.where(F.col("_blk") < F.coalesce(F.col("_next"), F.col("_last"))).select(
        *keys, F.explode(F.sequence(F.col("_blk") + 1, F.coalesce(F.col("_next"), F.col("_last")))).alias("_blk"),
        "_v", F.col("_cum").alias("_cnt"))

    own = pos.select(*keys, "_blk", "_pos", "_v", *carry, F.lit(None).cast("long").alias("_cnt"))
    hist_rows = carried.select(*keys, "_blk", F.lit(None).cast("long").alias("_pos"), "_v",
                               *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in carry], "_cnt")
    both = own.unionByName(hist_rows)

    schema = T.StructType([rows.schema[c] for c in keys] + [rows.schema[c] for c in carry] +
                          [T.StructField(out_col, T.DoubleType())])

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        h = pdf[pdf["_pos"].isna()]
        r = pdf[pdf["_pos"].notna()].sort_values("_pos")
        values = np.unique(np.concatenate([h["_v"].to_numpy(float), r["_v"].to_numpy(float)]))
        size = len(values)
        tree = [0] * (size + 1)  # a Fenwick tree of counts over the sorted distinct values
        top = 1 << max(size.bit_length(), 1)

        def add(i: int, c: int) -> None:
            i += 1
            while i <= size:
                tree[i] += c
                i += i & -i

        def kth(k: int) -> int:  # index of the k-th smallest counted value (1-based k)
            idx, step = 0, top
            while step:
                nxt = idx + step
                if nxt <= size and tree[nxt] < k:
                    idx = nxt
                    k -= tree[nxt]
                step >>= 1
            return idx

        total = 0
        for v, c in zip(np.searchsorted(values, h["_v"].to_numpy(float)).tolist(), h["_cnt"].astype("int64").tolist()):
            add(v, c)
            total += c
        vals = values.tolist()
        medians = []
        for v in np.searchsorted(values, r["_v"].to_numpy(float)).tolist():
            add(v, 1)
            total += 1
            if total % 2:
                medians.append(vals[kth((total + 1) // 2)])
            else:
                medians.append((vals[kth(total // 2)] + vals[kth(total // 2 + 1)]) / 2.0)
        out = r[[*keys, *carry]].copy()
        out[out_col] = np.array(medians, dtype=float)
        return out

    return both.groupBy(*keys, "_blk").applyInPandas(walk, schema)
