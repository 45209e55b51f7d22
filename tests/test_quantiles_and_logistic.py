"""Exact quantiles and Newton steps against numpy; all rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.operators import quantiles


@pytest.mark.parametrize("most", [20, 20_000])
def test_exact_quantiles(spark, monkeypatch, most):
    monkeypatch.setattr(quantiles, "MOST_VALUES", most)
    monkeypatch.setattr(quantiles, "ACCURACY", 100)
    rng = np.random.default_rng(1)
    rows = [(float(a), float(b), None if i % 3 else float(i), None, 5.0) for i, (a, b) in enumerate(zip(rng.normal(size=5000), rng.integers(0, 4, 5000)))]
    table = spark.createDataFrame(rows, "a double, b double, c double, empty double, same double").repartition(7)
    found = quantiles.exact_quantiles(table, table.columns, [0.0, 0.25, 0.5, 0.75, 1.0])
    for i, c in enumerate("abc"):
        assert found[c] == pytest.approx(np.quantile([r[i] for r in rows if r[i] is not None], [0, 0.25, 0.5, 0.75, 1]).tolist())
    assert found["empty"] == [None] * 5 and found["same"] == [5.0] * 5
    assert quantiles.exact_quantiles(spark.createDataFrame([(3.5,)], "a double"), ["a"], [0.5]) == {"a": [3.5]}
