"""Exact, approximate and order-statistic quantiles.

``exact_quantile_by_group`` (one statistic) and ``exact_order_statistics``
(several in one pass) answer exact interpolated quantiles and k-th order
statistics without ever gathering a group's values in one task: an
approximate quantile sketch brackets the target ranks, the rows below the
bracket are only counted, equal-width histograms narrow a bracket that is
still too wide, and only the distinct values left inside the final bracket
are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.session import cut_lineage

_BINS = 1024


def exact_quantile_sql(spark: SparkSession, df: DataFrame, column: str, view: str,
                       p: float = 0.5) -> DataFrame:
    """Row count and exact interpolated quantile, by SQL over a temporary view.

    ``percentile`` keeps a count per distinct value in each task, so it suits
    columns with few distinct values (counts, small integers).
    """
    df.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT count(`{column}`) AS n, percentile(`{column}`, {float(p)}) AS median FROM `{view}`")


def approx_quantile(df: DataFrame, column: str, p: float = 0.5, rel_error: float = 1e-5) -> DataFrame:
    """An observed value whose rank is within ``rel_error * n`` of ``p * n``."""
    accuracy = int(math.ceil(1.0 / rel_error))
    return df.agg(F.lit(float(p)).alias("p"),
                  F.percentile_approx(column, float(p), accuracy).cast("double").alias("value"))


def interpolated_ranks(n: Column, p: float) -> tuple[Column, Column, Column]:
    """1-based ranks and weight of the interpolated quantile (R type 7)."""
    h = (n - 1) * F.lit(float(p))
    j = F.floor(h)
    r1 = (j + 1).cast("long")
    frac = h - j
    r2 = F.when(frac > 0, r1 + 1).otherwise(r1).cast("long")
    return r1, r2, frac.cast("double")


def exact_quantile_by_group(df: DataFrame, value: str, keys: Sequence[str] = (), p: float = 0.5,
                            ranks=None, accuracy: int = 10000, max_bracket_rows: int = 1_000_000,
                            max_rounds: int = 6) -> DataFrame:
    """Exact quantile (or order statistic) of ``value`` per group.

    ``ranks`` maps the group's count column to ``(r1, r2, frac)``; the
    answer is ``v(r1) + frac * (v(r2) - v(r1))``. By default it is the
    interpolated quantile at ``p``. Groups whose ``r1`` falls outside
    ``1..n`` get no row. Returns ``keys, n, value``.
    """
    spec = ranks or (lambda n: interpolated_ranks(n, p))
    out = exact_order_statistics(df, value, keys, {"value": spec}, p, accuracy, max_bracket_rows, max_rounds)
    return out.where(F.col("value").isNotNull())


def exact_order_statistics(df: DataFrame, value: str, keys: Sequence[str], specs: dict, p: float = 0.5,
                           accuracy: int = 10000, max_bracket_rows: int = 1_000_000,
                           max_rounds: int = 6) -> DataFrame:
    """Several exact order statistics of ``value`` per group in one pass.

    ``specs`` maps an output column to a function of the group's count
    giving ``(r1, r2, frac)``; every target rank should lie near rank
    ``p * n`` (a wider spread only costs a fallback pass). A spec whose
    ranks fall outside ``1..n`` gives NULL. Returns ``keys, n, *specs``.
    """
    keys = list(keys)
    gkeys = keys or ["_g"]
    names = list(specs)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not keys:
        vals = vals.withColumn("_g", F.lit(0))
    vals = cut_lineage(vals)

    d = 2.0 / accuracy
    lo_p, hi_p = max(p - d, 0.0), min(p + d, 1.0)
    stats = vals.groupBy(*gkeys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", [lo_p, hi_p], accuracy).alias("_br"))
    n = F.col("_n")
    spec_cols = []
    for i, name in enumerate(names):
        r1, r2, frac = specs[name](n)
        valid = (r1 >= 1) & (r2 <= n) & (r1 <= r2)
        spec_cols += [F.when(valid, r1).alias(f"_a{i}"), F.when(valid, r2).alias(f"_b{i}"), frac.alias(f"_f{i}")]
    stats = stats.select(*gkeys, "_n", "_min", "_max", *spec_cols,
                         F.col("_br")[0].alias("_lo"), F.col("_br")[1].alias("_hi"))
    firsts = [F.col(f"_a{i}") for i in range(len(names))]
    lasts = [F.col(f"_b{i}") for i in range(len(names))]
    stats = stats.withColumn("_r1", F.least(*firsts) if len(firsts) > 1 else firsts[0]) \
        .withColumn("_r2", F.greatest(*lasts) if len(lasts) > 1 else lasts[0]) \
        .where(F.col("_r1").isNotNull())
    carried = [f"_{c}{i}" for i in range(len(names)) for c in "abf"]

    # Count rows below and inside each bracket; widen any bracket that
    # misses a target rank to the group's whole range.
    counts = _bracket_counts(vals, stats, gkeys)
    stats = cut_lineage(stats.join(counts, gkeys, "left").fillna(0, ["_below", "_inside"]))
    missed = (F.col("_below") >= F.col("_r1")) | (F.col("_below") + F.col("_inside") < F.col("_r2"))
    stats = stats.select(
        *gkeys, "_n", "_min", "_max", "_r1", "_r2", *carried,
        F.when(missed, F.col("_min")).otherwise(F.col("_lo")).alias("_lo"),
        F.when(missed, F.col("_max")).otherwise(F.col("_hi")).alias("_hi"),
        F.when(missed, F.lit(0)).otherwise(F.col("_below")).alias("_below"),
        F.when(missed, F.col("_n")).otherwise(F.col("_inside")).alias("_inside"))

    for _ in range(max_rounds):
        # A bracket of one value can't shrink, and needs not.
        if not stats.where((F.col("_inside") > max_bracket_rows) & (F.col("_lo") < F.col("_hi"))).head(1):
            break
        stats = cut_lineage(_narrow(vals, stats, gkeys, max_bracket_rows, carried))

    inside = _with_bracket(vals, stats, gkeys) \
        .where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))) \
        .groupBy(*gkeys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*gkeys).orderBy("_v")
    ranked = inside.withColumn("_cum", F.sum("_c").over(w)).join(
        stats.select(*gkeys, "_n", "_below", *carried), gkeys)
    prev = F.col("_cum") - F.col("_c")
    picks = []
    for i in range(len(names)):
        t1 = F.col(f"_a{i}") - F.col("_below")
        t2 = F.col(f"_b{i}") - F.col("_below")
        picks += [F.max(F.when((prev < t1) & (F.col("_cum") >= t1), F.col("_v"))).alias(f"_v1_{i}"),
                  F.max(F.when((prev < t2) & (F.col("_cum") >= t2), F.col("_v"))).alias(f"_v2_{i}"),
                  F.first(f"_f{i}").alias(f"_fr{i}")]
    picked = ranked.groupBy(*gkeys).agg(F.first("_n").alias("n"), *picks)
    results = [(F.col(f"_v1_{i}") + F.col(f"_fr{i}") * (F.col(f"_v2_{i}") - F.col(f"_v1_{i}"))).alias(name)
               for i, name in enumerate(names)]
    return picked.select(*keys, F.col("n").cast("long").alias("n"), *results)


def _with_bracket(vals: DataFrame, stats: DataFrame, gkeys: list[str]) -> DataFrame:
    """Each value with its group's bracket. The small table of brackets is
    repeated for every salt, so that a group's values, if Spark has to
    shuffle them, are spread over as many tasks as a shuffle has."""
    salts = int(vals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = vals.withColumn("_salt", F.floor(F.rand(1) * salts).cast("int"))
    brackets = stats.select(*gkeys, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    return salted.join(brackets, [*gkeys, "_salt"]).drop("_salt")


def _bracket_counts(vals: DataFrame, stats: DataFrame, gkeys: list[str]) -> DataFrame:
    j = _with_bracket(vals, stats, gkeys)
    return j.groupBy(*gkeys).agg(
        F.sum(F.when(F.col("_v") < F.col("_lo"), 1).otherwise(0)).cast("long").alias("_below"),
        F.sum(F.when((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")), 1)
              .otherwise(0)).cast("long").alias("_inside"))


def _narrow(vals: DataFrame, stats: DataFrame, gkeys: list[str], max_rows: int,
            carried: Sequence[str] = ()) -> DataFrame:
    """Shrink brackets holding more than ``max_rows`` rows with one pass of
    equal-width histograms (``_BINS`` bins per group)."""
    wide = stats.where((F.col("_inside") > max_rows) & (F.col("_lo") < F.col("_hi")))
    span = F.col("_hi") - F.col("_lo")
    j = _with_bracket(vals, wide, gkeys) \
        .where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    binned = j.withColumn("_bin", F.when(span > 0, F.least(
        F.floor((F.col("_v") - F.col("_lo")) / span * _BINS), F.lit(_BINS - 1))).otherwise(0))
    hist = binned.groupBy(*gkeys, "_bin").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"))
    w = Window.partitionBy(*gkeys).orderBy("_bin")
    hist = hist.withColumn("_cum", F.sum("_c").over(w)).join(
        wide.select(*gkeys, "_r1", "_r2", "_below"), gkeys)
    t1 = F.col("_r1") - F.col("_below")
    t2 = F.col("_r2") - F.col("_below")
    prev = F.col("_cum") - F.col("_c")
    chosen = hist.groupBy(*gkeys).agg(
        F.max(F.when((prev < t1) & (F.col("_cum") >= t1), F.col("_bmin"))).alias("_nlo"),
        F.max(F.when((prev < t1) & (F.col("_cum") >= t1), prev)).alias("_skip"),
        F.max(F.when((prev < t2) & (F.col("_cum") >= t2), F.col("_bmax"))).alias("_nhi"),
        F.max(F.when((prev < t2) & (F.col("_cum") >= t2), F.col("_cum"))).alias("_upto"))
    new = stats.join(chosen, gkeys, "left")
    narrowed = F.col("_nlo").isNotNull()
    return new.select(
        *gkeys, "_n", "_min", "_max", "_r1", "_r2", *carried,
        F.when(narrowed, F.col("_nlo")).otherwise(F.col("_lo")).alias("_lo"),
        F.when(narrowed, F.col("_nhi")).otherwise(F.col("_hi")).alias("_hi"),
        F.when(narrowed, F.col("_below") + F.col("_skip")).otherwise(F.col("_below")).alias("_below"),
        F.when(narrowed, F.col("_upto") - F.col("_skip")).otherwise(F.col("_inside")).alias("_inside"))


def lower_middle_ranks(n: Column):
    """Rank ``floor(n / 2)`` (1-based), the sort-and-pick median."""
    k = F.floor(n / 2).cast("long")
    return k, k, F.lit(0.0)
