"""Operator laws: results do not depend on partitioning or block size."""

from __future__ import annotations

import numpy as np
import pytest

from aerolith.operators.ordering import ordered_position
from aerolith.operators.sampling import bernoulli_sample, sample_exactly


def _data(spark, n=500, seed=5):
    rng = np.random.default_rng(seed)
    groups = rng.choice(["hot", "b", "c", None], size=n, p=[0.6, 0.2, 0.1, 0.1])
    rows = [(int(i), None if g is None else str(g), float(rng.integers(0, 50))) for i, g in enumerate(groups)]
    return spark.createDataFrame(rows, "id long, g string, v double")


def test_positions_do_not_depend_on_partitions(spark):
    df = _data(spark)
    pdf = df.toPandas()
    pdf["gk"] = pdf["g"].fillna("\x00")
    pdf = pdf.sort_values(["gk", "v", "id"])
    pdf["pos"] = pdf.groupby("gk").cumcount() + 1
    want = dict(zip(pdf["id"], pdf["pos"]))
    for parts in (1, 3, 17):
        got = {r.id: r.position for r in ordered_position(df.repartition(5), ["v", "id"], ["g"], num_partitions=parts).collect()}
        assert got == want
    glob = {r.id: r.position for r in ordered_position(df, ["v", "id"], num_partitions=7).collect()}
    assert sorted(glob.values()) == list(range(1, df.count() + 1))


def test_samples_do_not_depend_on_partitions(spark):
    df = _data(spark, 3000)
    a = {r.id for r in bernoulli_sample(df, 0.1, 42, "id").collect()}
    b = {r.id for r in bernoulli_sample(df.repartition(11), 0.1, 42, "id").collect()}
    assert a == b and 150 < len(a) < 450
    c = {r.id for r in sample_exactly(df.repartition(3), 100, 42, "id").collect()}
    d = {r.id for r in sample_exactly(df.repartition(13), 100, 42, "id").collect()}
    assert c == d and len(c) == 100


def test_edge_cases(spark):
    from aerolith.operators.aggregates import argmax_by_group, finalize_moments, moment_summary
    from aerolith.operators.quantiles import exact_quantile_by_group
    from aerolith.operators.rolling import rolling_ols, running_median_by_group, sliding_sum_by_group
    empty = spark.createDataFrame([], "g string, id long, v double")
    assert exact_quantile_by_group(empty, "v", ["g"]).count() == 0
    assert sliding_sum_by_group(empty, ["g"], ["id"], "v", 3).count() == 0
    assert running_median_by_group(empty, ["g"], ["id"], "v", ["id"]).count() == 0
    assert rolling_ols(empty.withColumn("x", empty.v), ["id"], "v", ["x"], ["b"], "id", 3, block_rows=3).count() == 0
    row = argmax_by_group(empty, [], "v", ["g"]).collect()
    assert [tuple(r) for r in row] == [(None, None)]

    one = spark.createDataFrame([("a", 1, 4.0)], "g string, id long, v double")
    assert [tuple(r) for r in exact_quantile_by_group(one, "v", ["g"]).collect()] == [("a", 1, 4.0)]
    assert [tuple(r) for r in running_median_by_group(one, ["g"], ["id"], "v", ["id"]).collect()] == [("a", 1, 4.0)]
    assert sliding_sum_by_group(one, ["g"], ["id"], "v", 3).count() == 0

    nulls = spark.createDataFrame([("a", 1, None), ("a", 2, None), ("b", 3, 1.0)], "g string, id long, v double")
    got = {r.g: tuple(r)[1:] for r in finalize_moments(moment_summary(nulls, ["g"], "v"), ["g"]).collect()}
    assert got == {"a": (0, None, None, None), "b": (1, 1.0, 0.0, None)}
    sums = {r.id: r.window_sum for r in sliding_sum_by_group(nulls, ["g"], ["id"], "v", 2).collect()}
    assert sums == {2: 0.0}

    ties = spark.createDataFrame([("a", i, 7.0) for i in range(6)] + [("a", 9, 1.0)], "g string, id long, v double")
    assert exact_quantile_by_group(ties, "v", ["g"]).collect()[0].value == 7.0
    best = argmax_by_group(spark.createDataFrame([("x", 5.0, "b"), ("x", 5.0, "c"), ("x", 2.0, "z")],
                                                 "k string, v double, p string"), ["k"], "v", ["p"]).collect()
    assert [tuple(r) for r in best] == [("x", 5.0, "c")]


def test_row_poisson_weights(spark):
    from pyspark.sql import functions as F
    from aerolith.operators.sampling import explode_replicates, poisson_one_weight
    df = explode_replicates(spark.range(20000).withColumnRenamed("id", "k"), 3)
    w = df.select(poisson_one_weight(42, "k", "replicate").alias("w"))
    m, v = w.agg(F.avg("w"), F.var_samp("w")).collect()[0]
    assert abs(m - 1.0) < 0.03 and abs(v - 1.0) < 0.05


def test_sliding_sums_of_any_width(spark):
    from aerolith.operators.rolling import sliding_sum_by_group
    rng = np.random.default_rng(6)
    values = np.where(rng.random(500) < 0.1, np.nan, rng.normal(0, 1e6, 500).round(3))
    values[7], values[200] = 1e15, 0.1
    rows = [("a", i, None if np.isnan(v) else float(v)) for i, v in enumerate(values)] + [("b", 0, float("inf")), ("b", 1, 2.5), ("b", 2, 1.0), ("b", 3, -1.0)]
    df = spark.createDataFrame(rows, "g string, id long, v double").repartition(4)
    for width in (1, 2, 37):
        got = {(r.g, r.id): r.s for r in sliding_sum_by_group(df, ["g"], ["id"], "v", width, "s", block_rows=60).collect()}
        expected = {("a", i): np.nansum(values[i - width + 1: i + 1]) for i in range(width - 1, 500)}
        assert all(got[k] == pytest.approx(v, rel=1e-12, abs=1e-6) for k, v in expected.items())
        if width == 2:
            assert np.isnan(got["b", 1]) and got["b", 2] == 3.5 and got["b", 3] == 0
