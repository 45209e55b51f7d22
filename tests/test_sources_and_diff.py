"""Record diff, delimited and JSON sources, and GeoJSON regions (files made up for the test)."""

from __future__ import annotations

import json

import pytest

from riskloom.operators import diff as D
from riskloom.sources import files as S

KINDS = {"event_date": "date", "event_time": "hour", "road_code": "text", "latitude": "number", "zone": "text"}


def test_record_diff_lists_only_real_changes(spark):
    cols = "k string, event_date string, event_time string, road_code string, latitude string, zone string"
    left = spark.createDataFrame([
        ("a", "5/3/2024", "10:15", "pe-1n", "-12.0", "URBANA"),
        ("b", "2024-03-05", "7:00", "PE-2", "-12.0", None),
        ("c", "2024-03-05", "07:00", "PE-3", "-12.0", "RURAL"),
    ], cols)
    right = spark.createDataFrame([
        ("a", "2024-03-05", "1015", " PE-1N ", "-12.0000000001", "urbana"),
        ("b", "2024-03-06", "8:00", "PE-2", "-12.5", None),
        ("d", "2024-03-05", "07:00", "PE-3", "-12.0", "RURAL"),
    ], cols)
    got = {r["k"]: (r["status"], list(r["changed"])) for r in D.record_diff(left, right, "k", KINDS).collect()}
    assert got["a"] == ("both", [])
    assert got["b"] == ("both", ["event_date", "event_time", "latitude"])
    assert got["c"] == ("left_only", [])
    assert got["d"] == ("right_only", [])


def test_delimited_with_preamble_and_required_columns(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("Report of crashes\nexported 2024\n\n key , value\nx,1\ny,2\n")
    df = S.read_delimited(spark, str(path), required=["key", "value"], skip_rows=3)
    assert sorted((r["key"], r["value"]) for r in df.collect()) == [("x", "1"), ("y", "2")]
    with pytest.raises(S.MissingColumnsError):
        S.read_delimited(spark, str(path), required=["key", "absent"], skip_rows=3)


def test_json_table(spark, tmp_path):
    path = tmp_path / "t.json"
    path.write_text('{"a": 1, "b": "x"}\n{"a": 2, "b": "y"}\n')
    df = S.read_json_table(spark, str(path), "a long, b string", required=["a"])
    assert df.count() == 2


def test_text_like_the_null_mark_reads_back(spark, tmp_path):
    from riskloom.sources.tables import read_exact_csv, write_exact_csv

    rows = spark.createDataFrame([(r"\N", 1.5), (None, None), ("", 0.1), ("\\", 2.0), (r"\\N", 3.0), (' a,"b"\nc ', 4.0)], "t string, x double")
    write_exact_csv(rows, f"{tmp_path}/out")
    back = read_exact_csv(spark, f"{tmp_path}/out", rows.schema)
    assert sorted(back.collect(), key=str) == sorted(rows.collect(), key=str)
