"""Ranking metrics with null groups, threshold ties, and inputs that change within a session."""

from __future__ import annotations

import pytest

from riskloom.operators import metrics as M
from riskloom.operators.ranking import spearman
from riskloom.sources.tables import input_version


def test_ranking_of_rows_in_memory(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.8), ("a", 1, 0.7), ("a", 0, 0.1)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    got = M.ranking_metrics(df, ["g"]).first()
    assert got.average_precision == pytest.approx(5 / 6) and got.roc_auc == pytest.approx(0.75)


def test_null_is_a_group_of_its_own(spark):
    rows = [(g, y, s) for g in ("a", None) for y, s in ((1, 0.9), (0, 0.8), (1, 0.7), (0, 0.1))]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    assert {r.g: round(r.average_precision, 4) for r in M.ranking_metrics(df, ["g"]).collect()} == {"a": 0.8333, None: 0.8333}
    assert {r.g for r in M.binary_metrics(df, ["g"]).collect()} == {"a", None}
    assert {r.g for r in M.choose_threshold(df, ["g"]).collect()} == {"a", None}
    assert {r.g for r in spearman(df, ["g"], "label", "score").collect()} == {"a", None}


def test_equal_f1_goes_to_the_larger_recall(spark):
    # Two of four alerts at 0.9 and four of twelve at 0.3 both give one half.
    rows = [(1, 0.9)] * 2 + [(0, 0.9)] * 2 + [(1, 0.3)] * 2 + [(0, 0.3)] * 6
    df = spark.createDataFrame([("x", y, s) for y, s in rows], "g string, label int, score double")
    best = M.choose_threshold(df, ["g"]).first()
    assert best.f1 == 0.5 and best.recall == 1.0 and best.threshold == pytest.approx(0.3)


def test_version_follows_the_files(spark, tmp_path):
    path = f"{tmp_path}/t.parquet"
    spark.range(5).write.parquet(path)
    before = input_version(spark, str(tmp_path), ["t"])
    assert input_version(spark, str(tmp_path), ["t"]) == before
    spark.range(7).write.mode("overwrite").parquet(path)
    assert input_version(spark, str(tmp_path), ["t"]) != before
