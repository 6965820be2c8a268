"""Sorting, top-k and positions in a total order without a single big task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``k`` rows per task, so no full sort happens. The rank is numbered
    over the ``k`` surviving rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    Spark pushes the ``rank <= k`` limit below the shuffle (a group limit on
    each map task), so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def range_count(df: DataFrame, bytes_per_range: int = 256 << 20) -> int:
    """How many ranges to cut ``df`` into: the optimizer's size estimate
    divided by ``bytes_per_range``, and at least the session's shuffle
    partition count."""
    spark = df.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:  # an estimate is optional; fall back to the floor
        return floor
    return max(floor, min(-(-size // bytes_per_range), 100_000))


def ordered_position(df: DataFrame, order: Sequence[str], partition: Sequence[str] = (),
                     position_col: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` within ``partition``.

    ``order`` (with ``partition`` in front) must be a total order. Rows are
    range-partitioned on the full key, so a hot group is spread over many
    tasks, sorted within each range, and written once to the checkpoint
    folder so every later step sees the same ranges. Each row's number inside
    its range comes from ``monotonically_increasing_id``; a small table of
    per-range counts (one row per range and group that meet) turns those into
    positions. No step holds more than one range in a task.
    """
    keys = list(partition) + list(order)
    n = num_partitions or range_count(df)
    ranged = cut_lineage(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys))
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_mid", mid).select(
        "*", F.shiftright("_mid", _LOCAL_BITS).alias("_range"),
        F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"))
    groups = list(partition)
    counts = tagged.groupBy("_range", *groups).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1) \
        if groups else Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_prior", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    renamed = [f"_g{i}" for i in range(len(groups))]
    offsets = offsets.select("_range", *[F.col(g).alias(r) for g, r in zip(groups, renamed)], "_prior", "_first")
    if not groups:
        # One row per range: bounded by the range count.
        offsets = F.broadcast(offsets)
    cond = tagged["_range"] == offsets["_range"]
    for g, r in zip(groups, renamed):
        cond = cond & tagged[g].eqNullSafe(offsets[r])  # NULL groups keep their rows
    out = tagged.join(offsets, cond).drop(offsets["_range"]).drop(*renamed)
    pos = F.col("_prior") + F.col("_local") - F.col("_first") + F.lit(1)
    return out.withColumn(position_col, pos.cast("long")).drop("_mid", "_range", "_local", "_prior", "_first")
