"""Calibration, the network kernels and the sealed bundle."""

from __future__ import annotations

import math
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.operators import network as N


def test_network_gradient_matches_finite_differences():
    cfg = N.NetConfig(hidden=(5, 3), dropout=0.0, l2=1e-2)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(7, 4))
    y = (rng.uniform(size=7) < 0.4).astype(float)
    w = np.where(y == 1, 2.0, 0.7)
    weights = N.init_weights(cfg, 4, seed=1)
    weights = [a + rng.normal(scale=0.1, size=a.shape) for a in weights]

    def loss(ws):
        p = np.clip(N.forward(x, ws), 1e-12, 1 - 1e-12)
        ce = -(w * (y * np.log(p) + (1 - y) * np.log(1 - p))).mean()
        return ce + cfg.l2 * sum(np.sum(ws[2 * i] ** 2) for i in range(len(ws) // 2 - 1))

    g = N.gradients(x, y, w, weights, cfg, rng, None)
    eps = 1e-6
    for k, a in enumerate(weights):
        for idx in [tuple(0 for _ in a.shape), tuple(s - 1 for s in a.shape)]:
            plus = [b.copy() for b in weights]
            minus = [b.copy() for b in weights]
            plus[k][idx] += eps
            minus[k][idx] -= eps
            num = (loss(plus) - loss(minus)) / (2 * eps)
            assert g[k][idx] == pytest.approx(num, rel=1e-4, abs=1e-8)


def test_linear_first_layer_gradient_matches_finite_differences():
    cfg = N.NetConfig(hidden=(3, 4), dropout=0.0, l2=1e-2, linear_first=True, blocks=(((0, 2), (0, 2)), ((2, 4), (2, 3))))
    rng = np.random.default_rng(5)
    x = rng.normal(size=(9, 4))
    y = (rng.uniform(size=9) < 0.5).astype(float)
    w = np.ones(9)
    mask = N.first_layer_mask(cfg, 4)
    weights = [a + rng.normal(scale=0.1, size=a.shape) for a in N.init_weights(cfg, 4, seed=3)]
    weights[0] = weights[0] * mask

    def loss(ws):
        p = np.clip(N.forward(x, ws, linear_first=True), 1e-12, 1 - 1e-12)
        ce = -(w * (y * np.log(p) + (1 - y) * np.log(1 - p))).mean()
        return ce + cfg.l2 * sum(np.sum(ws[2 * i] ** 2) for i in range(len(ws) // 2 - 1))

    g = N.gradients(x, y, w, weights, cfg, rng, mask)
    eps = 1e-6
    for k in (0, 1, 2):
        idx = (0, 0) if weights[k].ndim == 2 else (0,)
        plus = [b.copy() for b in weights]
        minus = [b.copy() for b in weights]
        plus[k][idx] += eps
        minus[k][idx] -= eps
        assert g[k][idx] == pytest.approx((loss(plus) - loss(minus)) / (2 * eps), rel=1e-4, abs=1e-8)


def test_masked_first_layer_stays_block_structured():
    cfg = N.NetConfig(hidden=(4, 2), dropout=0.0, blocks=(((0, 3), (0, 3)), ((3, 5), (3, 4))))
    ws = N.init_weights(cfg, 5, seed=2)
    rng = np.random.default_rng(0)
    x, y, w = rng.normal(size=(32, 5)), (rng.uniform(size=32) < 0.5).astype(float), np.ones(32)
    mask = N.first_layer_mask(cfg, 5)
    out, _, _, _ = N.adam_epoch(x, y, w, ws, [np.zeros_like(a) for a in ws], [np.zeros_like(a) for a in ws], 0, 1e-2, cfg, rng, mask)
    assert np.all(out[0][mask == 0] == 0)


def _toy(spark, n, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 6))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=0.5, size=n) > 0.8).astype(int)
    rows = [(f"k{seed}_{i}", [float(v) for v in x[i]], int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "crash_code string, features array<float>, label int")


def test_training_learns_a_separable_signal(spark):
    from riskloom.session import ship_library

    ship_library(spark)
    train = _toy(spark, 600, 1).withColumn("weight", F.lit(1.0)).repartition(2, "crash_code")
    valid = _toy(spark, 300, 2)
    cfg = N.NetConfig(hidden=(8,), dropout=0.1, l2=1e-4, learning_rate=1e-2)
    settings = N.TrainSettings(max_epochs=8, patience=3)
    states, history = N.train_trials(train, valid, [N.Trial("t", cfg, 7)], settings)
    assert history and max(h["valid_ap"] for h in history) > 0.8
    assert states["t"].best_epoch >= 1


TRAINING = """
import sys
import numpy as np
from riskloom.operators import network as N
from riskloom.session import local_session, ship_library
spark = local_session(cores=int(sys.argv[1]))
ship_library(spark)
x = np.random.default_rng(1).normal(size=(900, 3))
rows = spark.createDataFrame([(f"{i:04d}", a.tolist(), int(a[0] > 0), 1.0) for i, a in enumerate(x)], "crash_code string, features array<double>, label int, weight double")
train = N.prepare_rows(rows.where("crash_code < '0700'"), "crash_code")
states, history = N.train_trials(train, rows.where("crash_code >= '0700'"), [N.Trial("t", N.NetConfig(hidden=(5,)), 7)], N.TrainSettings(max_epochs=2, training_curve=True))
print("RESULT", [a.tolist() for a in states["t"].weights], history)
"""


def test_same_network_on_one_and_four_cores(tmp_path):
    script = tmp_path / "training.py"
    script.write_text(TRAINING)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = [subprocess.run([sys.executable, script, cores], env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, check=True).stdout.partition("RESULT")[2] for cores in ("1", "4")]
    assert out[0] == out[1] and "train_ap" in out[0]


def test_more_rows_are_trained_in_more_parts(spark, monkeypatch):
    """Parts don't grow with the rows, every part counts, and a trial learns the same alone and beside others."""
    monkeypatch.setattr(N, "SHARD_ROWS", 50)
    train = N.prepare_rows(_toy(spark, 600, 1).withColumn("weight", F.lit(1.0)), "crash_code")
    assert train.rdd.getNumPartitions() == 12
    trials = [N.Trial(str(seed), N.NetConfig(hidden=(8,), dropout=0.1, learning_rate=3e-2, batch_size=8), seed) for seed in (7, 8, 9)]
    settings, valid = N.TrainSettings(max_epochs=6), _toy(spark, 300, 2)
    together, history = N.train_trials(train, valid, trials, settings)
    alone, _ = N.train_trials(train, valid, trials[1:2], settings)
    assert all(np.array_equal(a, b) for a, b in zip(together["8"].weights, alone["8"].weights, strict=True))
    assert max(h["valid_ap"] for h in history) > 0.8


def test_average_precision_from_bins(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 2))
    label = (x[:, 0] + rng.normal(size=500) > 1).astype(int)
    weights = [np.array([[1.0], [0.0]]), np.zeros(1)]
    rows = spark.createDataFrame([(a.tolist(), int(b), "p") for a, b in zip(x, label)], "features array<double>, label int, part string")
    hits = label[np.argsort(-x[:, 0])]
    want = (hits * np.cumsum(hits) / np.arange(1, 501)).sum() / hits.sum()
    assert N.average_precisions(rows, {"m": (weights, False)})["m", "p"] == pytest.approx(want, rel=0.01)


def test_folds_hold_both_labels_evenly(spark):
    from riskloom.plans.decisions import stratified_folds

    rows = spark.createDataFrame([(f"{i:04d}", "network", 42, 0.5, int(i % 7 == 0)) for i in range(350)], "crash_code string, model string, seed int, score double, label int")
    sizes = {(r.fold, r.label): r["count"] for r in stratified_folds(rows).groupBy("fold", "label").count().collect()}
    assert sizes == {(f, y): (60, 10)[y] for f in range(5) for y in (0, 1)}
