"""Frozen decisions against a plain numpy version, exact CSV tables, and published crash sheets."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.functions.stats import portable_uniform_int
from riskloom.plans import decisions, evaluation
from riskloom.sources.report_sheets import HEADINGS, read_report_sheets
from riskloom.sources.tables import read_exact_csv, write_exact_csv


def logit(score):
    p = np.clip(score, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def platt(score, label):
    """Minimizer of the penalized log loss, by Newton steps."""
    x = np.stack([logit(score), np.ones(len(score))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (p - label) + w)
    return lambda s: 1 / (1 + np.exp(-(w[0] * logit(s) + w[1])))


def best_threshold(score, label):
    def quality(t):
        tp, alerts = ((score >= t) & (label == 1)).sum(), (score >= t).sum()
        return 2 * tp / max(alerts + label.sum(), 1), tp / max(label.sum(), 1), tp / max(alerts, 1), t

    return max(quality(k / 100) for k in range(5, 100, 5))[3]


def test_frozen_decisions(spark, small_dir):
    got = {(r.model, r.seed, r.scale): r for r in decisions.evaluate_frozen_decisions(spark, small_dir).collect()}
    assert len(got) == 10
    rows = evaluation.scores_with_context(spark, small_dir).where("model = 'network' and seed = 42")
    rows = rows.withColumn("u", portable_uniform_int(decisions.FOLD_SEED, rows.crash_code)).toPandas().sort_values(["u", "crash_code"])
    past, later = rows[rows.role == "calibrate"].copy(), rows[rows.role == "holdout"]
    past["fold"] = past.groupby("label").cumcount() % 5
    held = np.zeros(len(past))
    for k in range(5):
        others = past[past.fold != k]
        held[past.fold == k] = platt(others.score.to_numpy(), others.label.to_numpy())(past.score[past.fold == k].to_numpy())
    label, scaled = later.label.to_numpy(), platt(past.score.to_numpy(), past.label.to_numpy())(later.score.to_numpy())
    for scale, seen, score in (("raw", past.score.to_numpy(), later.score.to_numpy()), ("calibrated", held, scaled)):
        r = got["network", 42, scale]
        assert r.threshold == best_threshold(seen, past.label.to_numpy())
        assert r.n == len(later) and r.positives == label.sum()
        assert r.brier == pytest.approx(((score - label) ** 2).mean())
        assert r.recall == pytest.approx(((score >= r.threshold) & (label == 1)).sum() / label.sum())


def test_exact_csv_keeps_every_value(spark, tmp_path):
    # Made-up values that plain CSV settings would change.
    rows = [("", 0.1 + 0.2, 1), (None, None, None), (' a,"b"\r\nñ ', 1e-300, 2), ("\t", float("inf"), 3), ("x\\", 1 / 3, 3), ("x\\", 1 / 3, 3)]
    table = spark.createDataFrame(rows, "text string, number double, n int")
    back = read_exact_csv(spark, write_exact_csv(table, str(tmp_path / "table")), table.schema)
    assert sorted(back.collect(), key=str) == sorted(table.collect(), key=str)
    empty = read_exact_csv(spark, write_exact_csv(table.limit(0), str(tmp_path / "empty")), table.schema)
    assert empty.count() == 0 and empty.columns == table.columns


def test_sheets_with_titles_and_moved_columns(spark, tmp_path):
    # Two made-up sheets; the second has its columns in reverse order.
    columns = list(HEADINGS)
    for name, order in (("a.csv", columns), ("b.csv", columns[::-1])):
        heads = ",".join([f'" {HEADINGS[c]} "' for c in order] + ["OTRA"])
        cells = ",".join([f'"{c}\n ""1"" "' if c != "zone" else '""' for c in order] + ["x"])
        (tmp_path / name).write_text(f"TITULO\n\nx,y\n-\n{heads}\n{cells}\n{cells}\n", encoding="utf-8")
    got = read_report_sheets(spark, str(tmp_path), out_dir=str(tmp_path / "_out")).collect()
    assert sorted(r.source_file for r in got) == ["a.csv", "a.csv", "b.csv", "b.csv"]
    assert all(r[c] == (None if c == "zone" else f'{c}\n "1" ') for r in got for c in columns)
    assert spark.read.json(str(tmp_path / "_out" / "headings")).count() == 2 * (len(columns) + 1)
    (tmp_path / "c.csv").write_text("no headings\n", encoding="utf-8")
    with pytest.raises(ValueError, match="c.csv"):
        read_report_sheets(spark, str(tmp_path), out_dir=str(tmp_path / "_again"))
