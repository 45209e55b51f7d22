"""Training steps compute in the precision of their rows, and share the work evenly."""

from __future__ import annotations

import numpy as np

from riskloom.operators import network as N


def test_steps_stay_in_single_precision():
    cfg = N.NetConfig(hidden=(16, 8), dropout=0.0, batch_size=16)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(160, 5))
    y, w, weights = (x[:, 0] > 0).astype(float), np.ones(160), N.init_weights(cfg, 5, 1)
    zeros = [np.zeros_like(a) for a in weights]
    single, double = (N.adam_epoch(x.astype(kind), y, w, weights, zeros, zeros, 0, 1e-2, cfg, np.random.default_rng(1), None) for kind in (np.float32, np.float64))
    assert {a.dtype for arrays in single[:3] for a in arrays} == {np.dtype(np.float32)}
    assert all(np.allclose(a, b, atol=1e-4) for a, b in zip(single[0], double[0], strict=True))


def test_large_trials_do_not_share_a_task_with_others(spark):
    blocks = spark.sparkContext.parallelize(range(2), 2)
    copies, groups = N._side_by_side(blocks, {"large": 900, **{f"small{i}": 10 for i in range(40)}})
    assert ["large"] in groups and copies.getNumPartitions() == 2 * len(groups)
    assert sorted(t for g in groups for t in g) == sorted(["large", *(f"small{i}" for i in range(40))])
