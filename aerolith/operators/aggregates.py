"""Grouped aggregates. Every one is planned by Spark as a partial aggregate
on each map task followed by a final aggregate after the shuffle, so a hot
key sends at most one partial row per task across the network."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep one of each set of identical rows.

    For exports whose repeated rows are exact copies (equal key means equal
    row) this is the same as one row per key, but it groups on all selected
    columns with no aggregate function, so Spark uses a hash aggregate (no
    sort), filters on any column are pushed below it to the scan, and the
    map-side partial aggregate collapses copies before the shuffle: even a
    row copied a billion times moves one row per task.
    """
    return df.distinct()


def argmax_by_group(df: DataFrame, keys: Sequence[str], value: str,
                    payload: Sequence[str], value_alias: str | None = None) -> DataFrame:
    """Per group, the largest ``value`` and the ``payload`` of a row holding it.

    NULL values are skipped. Ties go to the greatest payload, compared field
    by field, which makes the answer independent of reduce order. Without
    keys the result is one row, all NULL when no value exists.
    """
    best = F.max(F.struct(F.col(value), *[F.col(p) for p in payload])).alias("_best")
    rows = df.where(F.col(value).isNotNull())
    agg = rows.groupBy(*keys).agg(best) if keys else rows.agg(best)
    return agg.select(*keys, F.col("_best")[value].alias(value_alias or value),
                      *[F.col("_best")[p].alias(p) for p in payload])


def moment_summary(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Mergeable per-group summary ``(n, mean, m2)`` of ``value``.

    ``m2`` is the sum of squared deviations from the mean, computed with
    Spark's numerically stable central-moment aggregate.
    """
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        (F.var_pop(v) * F.count(v)).alias("m2"),
    )


def merge_moment_summaries(summaries: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge ``(n, mean, m2)`` summaries of disjoint batches.

    Uses the pairwise update of Chan, Golub and LeVeque generalised to many
    parts: ``m2 = sum(m2_i) + sum(n_i (mean_i - mean)^2)``. Summaries are one
    row per group and batch, so the window below is over small data.
    """
    parts = summaries[0]
    for s in summaries[1:]:
        parts = parts.unionByName(s)
    parts = parts.withColumn("n", F.coalesce("n", F.lit(0)))
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    total_n = F.sum("n").over(w)
    pooled = F.try_divide(F.sum(F.col("n") * F.col("mean")).over(w), total_n)
    parts = parts.withColumn("_mean", pooled)
    dev = F.when(F.col("n") > 0, F.col("m2") + F.col("n") * (F.col("mean") - F.col("_mean")) ** 2)
    merged = parts.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.first("_mean").alias("mean"), F.sum(dev).alias("m2"))
    return merged.withColumn("n", F.col("n").cast("long"))


def finalize_moments(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``n, mean, var_pop, var_samp`` from a moment summary."""
    n = F.col("n")
    return summary.select(
        *keys, n.cast("long").alias("n"),
        F.when(n > 0, F.col("mean")).alias("mean"),
        F.when(n > 0, F.col("m2") / n).alias("var_pop"),
        F.when(n > 1, F.col("m2") / (n - 1)).alias("var_samp"),
    )


def map_reduce(df: DataFrame, keys: Sequence[str], mapper: dict[str, Column],
               reducer: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """User-written map and reduce over rows.

    ``mapper`` turns each row into named fields; ``reducer`` names, for each
    field, an associative and commutative combining aggregate such as
    ``F.sum`` or ``F.max``. Spark runs the reduce twice, once per map task on
    that task's rows and once per key on the partial results, which is only
    correct because the reduce is associative and commutative.
    """
    mapped = df.select(*keys, *[expr.alias(name) for name, expr in mapper.items()])
    aggs = [combine(F.col(name)).alias(name) for name, combine in reducer.items()]
    return mapped.groupBy(*keys).agg(*aggs) if keys else mapped.agg(*aggs)


def reduce_by_key(df: DataFrame, mapper: Callable[[tuple], Iterable[tuple[tuple, tuple]]],
                  reducer: Callable[[tuple, tuple], tuple], keys: str, values: str, held_keys: int = 100_000) -> DataFrame:
    """Map and reduce with Python functions that the user writes.

    ``mapper`` turns a row, the tuple of the columns of ``df``, into any
    number of ``(key, value)`` pairs, and ``reducer`` joins two values into
    one. Keys and values are tuples with the fields that ``keys`` and
    ``values`` declare (``"origin string, dest string"``). The reducer must be
    associative and commutative. It runs first inside each task, so a hot key
    sends few partial values, and then over each key's sorted partial values,
    of which a task holds one at a time.
    """
    key_type, value_type = T.DataType.fromDDL(keys), T.DataType.fromDDL(values)
    out = T.StructType([*key_type.fields, *value_type.fields])
    arrow, n_keys = to_arrow_schema(out), len(key_type)

    def as_batch(pairs: Iterable[tuple[tuple, tuple]]) -> pa.RecordBatch:
        rows = [(*key, *value) for key, value in pairs]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(arrow)], schema=arrow)

    def as_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(*(column.to_pylist() for column in batch.columns))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple] = {}
        for batch in batches:
            for row in as_rows(batch):
                for key, value in mapper(row):
                    held[key] = reducer(held[key], value) if key in held else value
            if len(held) >= held_keys:
                yield as_batch(held.items())
                held = {}
        yield as_batch(held.items())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            done = []
            for row in as_rows(batch):
                key, value = row[:n_keys], row[n_keys:]
                if last and last[0] == key:
                    last = key, reducer(last[1], value)
                else:
                    done += [last] if last else []
                    last = key, value
            yield as_batch(done)
        yield as_batch([last] if last else [])

    names = key_type.fieldNames()
    return df.mapInArrow(partial, out).repartition(*names).sortWithinPartitions(*names).mapInArrow(merge, out)


def crosstab_counts(df: DataFrame, row: str, col: str, values: Sequence, names: Sequence[str]) -> DataFrame:
    """Row-by-column table of row counts with 0 in empty cells.

    The column values are given, so Spark needs no extra job to discover
    them, and the pivot runs as one grouped aggregate.
    """
    pivoted = df.groupBy(row).pivot(col, list(values)).count()
    cells = [F.coalesce(F.col(str(v)), F.lit(0)).cast("long").alias(n) for v, n in zip(values, names)]
    return pivoted.select(row, *cells)


def cube_means(df: DataFrame, dims: Sequence[str], measures: Sequence[str],
               count_alias: str = "records") -> DataFrame:
    """Means of ``measures`` for every subset of ``dims``.

    A rolled-up dimension is NULL; ``level`` is the grouping id, a bit mask
    of the rolled-up dimensions (0 for the finest grouping).
    """
    return df.cube(*dims).agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias(count_alias),
        *[F.avg(m).alias(f"mean_{m}") for m in measures],
    )


def window_counts(sdf: DataFrame, time_col: str, size: str, slide: str | None = None,
                        count_col: str = "records") -> DataFrame:
    """Rows per event-time window of ``size`` (sliding every ``slide``);
    windows are aligned to the epoch, ``[start, end)``."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return sdf.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias(count_col)).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), count_col)
