"""Digit jobs: centring law, split, feature-map error bounds, classifier
quality, and the matrix jobs against SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerolith.operators import ml, svm
from aerolith.operators.svm import predict_svms, train_svms
from aerolith.session import cut_lineage


def test_svm_with_missing_and_single_classes(spark):
    # Made-up two-feature points: classes 3 and 7 only, then class 5 alone.
    pts = [(i, 3, [1.0 + 0.01 * i, 0.0]) for i in range(10)] + [(100 + i, 7, [-1.0 - 0.01 * i, 0.0]) for i in range(10)]
    df = spark.createDataFrame(pts, "image_id long, label int, features array<double>")
    got = {r.image_id: r.predictions for r in predict_svms(train_svms(df, "features", "label"), df, "features").collect()}
    assert {p for (p,) in got.values()} == {3, 7} and got[0] == [3] and got[100] == [7]
    # One run has every row, one a single class, one nothing.
    trains = F.array(F.lit(True), F.col("label") == 7, F.lit(False))
    runs = predict_svms(train_svms(df, "features", "label", trains), df, "features").collect()
    assert all(r.predictions == [r.label, 7, None] for r in runs)
    empty = predict_svms(train_svms(df.limit(0), "features", "label"), df, "features").collect()
    assert all(r.predictions == [None] for r in empty)


def test_svm_blocks_agree_with_one_block(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 6))
    labels = (x @ rng.normal(size=(6, 3)) + rng.normal(0, 0.5, (3000, 3))).argmax(1)
    df = spark.createDataFrame([(int(l), v.tolist()) for l, v in zip(labels, x)], "label int, x array<double>")
    trains = F.array(F.lit(True), F.col("x")[0] > 0)

    def losses(models):
        signs = np.where(labels[:, None] == np.arange(3), 1, -1)
        both = np.hstack([x, np.full((len(x), 1), 2)])
        for run, used in enumerate((slice(None), x[:, 0] > 0)):
            w = models.weights[0][3 * run: 3 * run + 3]
            yield (w ** 2).sum() / 2 + np.maximum(1 - signs * (both @ w.T), 0)[used].sum()

    whole = list(losses(train_svms(df, "x", "label", trains, epochs=200, tolerance=1e-3)))
    parts = list(losses(train_svms(df, "x", "label", trains, rows_per_block=700)))
    assert all(w <= p * 1.001 and p <= w * 1.03 for w, p in zip(whole, parts)), (whole, parts)


def test_kernel_scores_do_not_depend_on_the_blocks(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=3).tolist(), float(rng.normal())) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, x array<double>, w double")
    x, w = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    expected = np.exp(-0.5 * ((x[:, None] - x) ** 2).sum(-1)) @ w + 1
    for size in (1, 7, 100):
        got = dict(map(tuple, ml.kernel_decision(df.select("id", "x"), "id", "x", df, "w", 0.5, 1.0, rows_per_block=size).collect()))
        assert [got[i] for i in range(40)] == pytest.approx(expected.tolist())
    none = ml.kernel_decision(df.select("id", "x"), "id", "x", df.limit(0), "w", 0.5, 1.0).collect()
    assert len(none) == 40 and {r.decision for r in none} == {1.0}


def test_svms_of_many_rows_keep_every_core_busy(spark, monkeypatch):
    # Each task gets its own part of the rows, and all runs still reach the smallest objective.
    rng = np.random.default_rng(3)
    x = rng.normal(size=(12_000, 4))
    labels = (x[:, 0] + rng.normal(0, 0.3, len(x)) > 0).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"label": labels, "x": list(x)}))
    kept = []
    monkeypatch.setattr(svm, "cut_lineage", lambda rows: kept.append(cut_lineage(rows)) or kept[-1])
    models = train_svms(df, "x", "label", maps=[None, lambda v: v[:, :2]])
    assert kept[0].rdd.getNumPartitions() == 3
    both = np.hstack([x, np.full((len(x), 1), 2)])
    signs = np.where(labels[:, None] == np.arange(2), 1, -1)

    def objective(w):
        return (w ** 2).sum(1) / 2 + np.maximum(1 - signs * (both @ w.T), 0).sum(0)

    found = models.weights[0]
    assert [w.shape for w in models.weights] == [(2, 5), (2, 3)]
    for _ in range(20):
        assert (objective(found) <= objective(found + rng.normal(0, 0.1, found.shape)) * 1.002).all()


def test_feature_maps_get_few_rows_at_a_time(spark):
    df = spark.range(0, 9000, 1, 1).select("id", F.array(F.col("id").cast("double"), F.lit(1.0)).alias("x"))
    rows = ml._apply_matrix_map(df, "x", "y", lambda x: np.column_stack([x[:, 0], np.full(len(x), len(x))])).collect()
    assert all(r.y[0] == r.id for r in rows) and max(r.y[1] for r in rows) <= ml.MAPPED_ROWS
