"""Evaluation jobs on a few rows whose results are worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.operators import features as FE
from riskloom.operators import metrics as M
from riskloom.operators.ranking import spearman
from riskloom.plans import design, evaluation

#: (label, score): 2 hits, 1 miss, 1 false alarm and 3 rightly left alone at a threshold of 0.5.
SCORED = [(1, 0.95), (1, 0.85), (1, 0.25), (0, 0.75), (0, 0.15), (0, 0.35), (0, 0.45)]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("network", 42, f"c{i}", s, y, "LIMA" if i < 4 else "PUNO", None, "X", "holdout", datetime.date(2024 + i % 2, 1, 5), 2024 + i % 2) for i, (y, s) in enumerate(SCORED)]
    return spark.createDataFrame(rows, "model string, seed int, crash_code string, score double, label int, department string, zone string, crash_class string, role string, event_date date, year int")


@pytest.fixture
def frozen(monkeypatch, spark, scored):
    """The jobs see the rows above and a threshold of 0.5."""
    limits = spark.createDataFrame([("network", 42, 0.5)], "model string, seed int, threshold double")
    monkeypatch.setattr(evaluation, "scored_context", lambda *_: scored)
    monkeypatch.setattr(evaluation, "holdout_scores", lambda *_: scored)
    monkeypatch.setattr(evaluation, "choose_threshold", lambda *_: limits)


def test_classification_report(scored):
    got = {r["class"]: r for r in M.classification_report(scored, ["model"], 0.5).collect()}
    assert (got["1"].tp, got["1"].fp, got["1"].fn, got["1"].support) == (2, 1, 1, 3)
    assert (got["0"].tp, got["0"].fp, got["0"].fn, got["0"].support) == (3, 1, 1, 4)
    assert [got[c].f1 for c in ("1", "0", "macro", "weighted")] == pytest.approx([2 / 3, 3 / 4, 17 / 24, 5 / 7])
    assert all(r.accuracy == pytest.approx(5 / 7) for r in got.values())


def test_reliability_and_histogram(spark, scored):
    more = scored.select("model", "score", "label").union(spark.createDataFrame([("network", 0.91, 0)], "model string, score double, label int"))
    got = {r["bin"]: r for r in M.reliability_table(more, ["model"]).collect()}
    assert set(got) == {2, 3, 4, 5, 8, 9, 10}
    top = got[10]
    assert (top.n, top.mean_score, top.observed) == (2, pytest.approx(0.93), 0.5)
    assert (top.wilson_low, top.wilson_high) == (pytest.approx(0.0945, abs=1e-4), pytest.approx(0.9055, abs=1e-4))
    cells = {(r.label, r["bin"]): r.n for r in M.score_histogram(more, ["model"], 4).collect()}
    assert cells == {(0, 0): 1, (0, 1): 2, (0, 2): 0, (0, 3): 2, (1, 0): 0, (1, 1): 1, (1, 2): 0, (1, 3): 2}


def test_curves_and_equal_groups(spark):
    rows = spark.createDataFrame([("a", k, s, y) for k, s, y in (("p", 0.9, 1), ("q", 0.8, 0), ("r", 0.8, 1), ("s", 0.1, 0))], "g string, k string, score double, label int")
    got = {r.score: (r.precision, r.recall, r.fpr) for r in M.pr_roc_points(rows, ["g"]).collect()}
    assert got == {0.9: (1.0, 0.5, 0.0), 0.8: (pytest.approx(2 / 3), 1.0, 0.5), 0.1: (0.5, 1.0, 1.0)}
    six = spark.createDataFrame([("a", f"k{i}", i / 10, i % 2) for i in range(6)], "g string, k string, score double, label int")
    got = {r["group"]: (r.n, r.mean_score, r.observed) for r in M.score_quantile_groups(six, ["g"], "k").collect()}
    assert got == {1: (2, pytest.approx(0.05), 0.5), 2: (1, 0.2, 0.0), 3: (1, 0.3, 1.0), 4: (1, 0.4, 0.0), 5: (1, 0.5, 1.0)}


def test_examples_near_the_threshold(frozen, spark):
    got = {(r.kind, r.position): r.crash_code for r in evaluation.error_examples(spark, "").collect()}
    assert got == {("false_negative", 1): "c2", ("false_positive", 1): "c3"}
    assert {r.cell: r.crash_code for r in evaluation.exemplar_cases(spark, "").collect()} == {"TP": "c0", "TN": "c4", "FP": "c3", "FN": "c2"}


def test_segments_and_periods(frozen, spark):
    got = {(r.dimension, r.segment): r for r in evaluation.segment_lift(spark, "", min_n=2).collect()}
    assert set(got) == {("department", "LIMA"), ("zone", None), ("crash_class", "X")}  # PUNO has no positives
    lima = got["department", "LIMA"]
    assert (lima.n, lima.positives, lima.average_precision) == (4, 3, pytest.approx((1 + 1 + 3 / 4) / 3))
    assert lima.lift == pytest.approx(lima.average_precision / 0.75)
    years = {r.year: (r.n, r.positives, r.precision, r.recall) for r in evaluation.annual_stability(spark, "").collect()}
    assert years == {2024: (4, 2, 1.0, 0.5), 2025: (3, 1, 0.5, 1.0)}
    views = {(r.view, r.department, str(r.month)): (r.n, r.observed) for r in evaluation.observed_vs_predicted(spark, "", min_n=2, min_months=2).collect()}
    assert views == {
        ("month", None, "2024-01-01"): (4, 0.5), ("month", None, "2025-01-01"): (3, pytest.approx(1 / 3)),
        ("department", "LIMA", "None"): (4, 0.75), ("department", "PUNO", "None"): (3, 0.0),
        ("department_month", "LIMA", "2024-01-01"): (2, 1.0), ("department_month", "LIMA", "2025-01-01"): (2, 0.5),
    }


def test_metric_leaders(monkeypatch, spark):
    names = ["average_precision", "roc_auc", "f1", "precision", "recall", "brier", "ece"]
    rows = [("b", 1, 0.5, 0.7, 0.3, None, 0.5, 0.2, 0.1), ("a", 2, 0.5, 0.6, 0.4, None, 0.5, 0.1, 0.3), ("a", 1, 0.4, 0.6, 0.4, None, 0.5, 0.3, 0.1)]
    monkeypatch.setattr(evaluation, "binary_metrics", lambda *_: spark.createDataFrame(rows, "model string, seed int, " + ", ".join(f"{n} double" for n in names)))
    got = {r.metric: (r.model, r.seed, r.value) for r in evaluation.metric_leaders(spark, "").collect()}
    assert got == {"average_precision": ("a", 2, 0.5), "roc_auc": ("b", 1, 0.7), "f1": ("a", 1, 0.4), "recall": ("a", 1, 0.5), "brier": ("a", 2, 0.1), "ece": ("a", 1, 0.1)}


def test_rank_correlation_with_ties(spark):
    rows = spark.createDataFrame([("g", 1.0, 10.0), ("g", 2.0, 20.0), ("g", 2.0, 40.0), ("g", 4.0, 30.0), ("g", None, 1.0), ("h", 1.0, 1.0), ("h", 1.0, 2.0)], "k string, x double, y double")
    got = {r.k: r.spearman for r in spearman(rows, ["k"], "x", "y").collect()}
    assert got["g"] == pytest.approx(np.corrcoef([1, 2.5, 2.5, 4], [1, 2, 4, 3])[0, 1]) and got["h"] is None


def test_input_contract(spark):
    rows = spark.createDataFrame([("x", None, 1), ("y", 2.0, None)], "a string, b double, c int")
    assert {r.input: (r.type, r.nullable) for r in FE.input_contract(rows, ["a", "b", "c"], ["c"]).collect()} == {"a": ("string", False), "b": ("double", True), "c": ("integer", False)}


def test_features_of_the_small_table(spark, small_dir):
    """Flags mark missing inputs, scaled inputs have mean 0 and deviation 1 over the fit rows, and each category has one place at most."""
    derived, state = design.fitted_state(spark, small_dir)
    wrong = derived.where((F.col("missing_hour") != F.col("hour").isNull().cast("int")) | (F.col("missing_coordinates") != (F.col("latitude").isNull() | F.col("longitude").isNull()).cast("int")))
    assert wrong.isEmpty() and not derived.where("missing_hour = 1").isEmpty()
    names = state.feature_names()
    fit = FE.transform_features(derived.where("role = 'fit'"), state, ["crash_code"]).toPandas()
    x = np.stack(fit["features"])
    assert x.shape[1] == len(names) and np.isfinite(x).all()
    whole = [names.index(f"num__{c}") for c in FE.COUNT_INPUTS]
    assert np.allclose(x[:, whole].mean(axis=0), 0, atol=1e-4)
    assert all(v == pytest.approx(1, abs=1e-3) or v == 0 for v in x[:, whole].std(axis=0))
    for field in FE.ONE_HOT_FIELDS:
        of = [i for i, n in enumerate(names) if n in {f"{field}__{level}" for level in state.vocabularies[field]}]
        assert set(np.unique(x[:, of].sum(axis=1))) <= {0.0, 1.0}, field
    sparse = {r.field: r for r in design.feature_sparsity(spark, small_dir).collect()}
    zone = x[:, [names.index(f"zone__{v}") for v in state.vocabularies["zone"]]].sum(axis=0)
    assert (sparse["zone"]["columns"], sparse["zone"].rare, sparse["zone"].never) == (len(zone), (zone < 30).sum(), (zone == 0).sum())
