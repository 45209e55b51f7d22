"""The filter audit against its SQL and a count by hand; all texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter

from riskloom.llm import filter_audit
from tests.compare import assert_same

LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [LONG, LONG, LONG + " $", "SHORT ONE", "", None, "a " * 80, LONG.upper(), LONG.upper() + " #", LONG, None, " ".join(["same"] * 50 + ["x|y"])]
SCHEMA = "doc_id long, text string, source string, n long, mask int, part string"


def failed(text: str, copied: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    out = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words)) + "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text))
    return out + "D" * bool(re.search(r"[#$%&*|]", text)) + "E" * copied


def test_every_order_by_hand(spark):
    rows = [(i, t, (None, "", "web")[i % 3], 1, 2, "x") for i, t in enumerate(TEXTS)] + [(0, LONG, None, 1, 2, "x"), (None, LONG, "web", 1, 2, "x"), (None, None, "web", 1, 2, "x")]
    labels = [(0, 1, 0), (1, 1, 1), (3, 0, 1), (3, 0, 1), (None, 1, 1)]
    found = filter_audit.audit(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == 2 * 600
    held = [(r[2] or "", r[0], failed(r[1] or "", r[0] is not None and any(q[0] is not None and q[0] < r[0] and (q[1] or "") == (r[1] or "") for q in rows))) for r in rows]
    good, toxic = {0, 1}, {1, 3}
    shapley = Counter()
    for part, _, fails in held:
        for order in itertools.permutations("ABCDE"):
            first = next((f for f in order if f in fails), None)
            shapley[part, first] += 1
    for r in found:
        mine = [(i, f) for part, i, f in held if part == r.part]
        now, earlier = r.filter_order[r.step - 1], set(r.filter_order[: r.step - 1])
        here = [(i, f) for i, f in mine if now in f and not earlier & set(f)]
        assert r.removed == len(here)
        assert r.kept == sum(not (earlier | {now}) & set(f) for _, f in mine)
        assert r.redundant == sum(now in f and bool(earlier & set(f)) for _, f in mine)
        assert r.unique_fails == sum(f == now for _, f in mine)
        assert (r.good_lost, r.toxic_lost) == (sum(i in good for i, _ in here), sum(i in toxic for i, _ in here))
        assert r.shapley == shapley[r.part, now]


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(docs, labels).count() == 0
    assert filter_audit.audit(spark.createDataFrame([(1, "x", None, 1, 2, "x")], SCHEMA), labels).count() == 600


def test_same_as_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        assert_same(filter_audit.audit(read("documents"), read("labels")), filter_audit.FILTER_AUDIT_SQL, folder)
