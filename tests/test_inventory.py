"""File audit against a manifest on files the test writes (contents made up for the test)."""

from __future__ import annotations

import hashlib

from riskloom.operators import inventory as I


def test_statuses_and_hidden_files(spark, tmp_path):
    root = tmp_path / "sources"
    root.mkdir()
    (root / "sub").mkdir()
    files = {"a.xlsx": b"alpha", "sub/c.xlsx": b"gamma!", "d.xlsx": b"delta", "_lock.tmp": b"", ".~b.xlsx": b"x"}
    for name, data in files.items():
        (root / name).write_bytes(data)
    sha = {n: hashlib.sha256(d).hexdigest() for n, d in files.items()}
    manifest = spark.createDataFrame([
        ("a.xlsx", "reports", 5, sha["a.xlsx"]),
        ("b.xlsx", "reports", 4, "00"),
        ("sub/c.xlsx", "vehicles", 5, sha["sub/c.xlsx"]),
        ("d.xlsx", "persons", 5, hashlib.sha256(b"DELTA").hexdigest()),
    ], "path string, role string, bytes long, sha256 string")
    observed = I.observe_files(spark, str(root))
    got = {r["path"]: r["status"] for r in I.inventory_status(I.inventory_from_manifest(manifest, observed)).collect()}
    assert got == {"a.xlsx": "ok", "b.xlsx": "missing", "sub/c.xlsx": "resized", "d.xlsx": "altered",
                   "_lock.tmp": "extra", ".~b.xlsx": "extra"}
    digests = {r["path"]: r["observed_sha256"] for r in observed.collect()}
    assert digests["a.xlsx"] == sha["a.xlsx"] and digests["_lock.tmp"] == hashlib.sha256(b"").hexdigest()


def test_folders_of_any_depth_and_odd_names(spark, tmp_path):
    root = tmp_path / "all sources"
    names = ["top.csv", "2024/a b#1%.csv", "2024/q1/.hidden/x", "2025/q1/_tmp/deep/er/y", "2025/empty"]
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(name.encode() if "empty" not in name else b"")
    (root / "no files").mkdir()
    got = {r["path"]: (r["observed_bytes"], r["observed_sha256"]) for r in I.observe_files(spark, f"{root}/").collect()}
    data = {n: n.encode() if "empty" not in n else b"" for n in names}
    assert got == {n: (len(d), hashlib.sha256(d).hexdigest()) for n, d in data.items()}


def test_folder_without_files(spark, tmp_path):
    assert I.observe_files(spark, str(tmp_path)).count() == 0
