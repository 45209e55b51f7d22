"""Groups of similar sets of n-grams against a comparison of all pairs; all texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from riskloom.llm import shingle_join


def shingles(text: str | None, size: int) -> frozenset[str]:
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return frozenset(" ".join(w[i : i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


def expected(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    sets = [shingles(r[1], size) for r in rows]
    part = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        a, b = sets[i], sets[j]
        if a and b and part[i] != part[j] and 100 * len(a & b) >= percent * len(a | b):
            part = [part[i] if p == part[j] else p for p in part]
    least = lambda p: min((r[0] for r, q in zip(rows, part) if q == p and r[0] is not None), default=None)
    return sorted(((r[0], len(s), least(p) if s else r[0]) for r, s, p in zip(rows, sets, part)), key=str)


def made_up(rng: random.Random) -> list[tuple]:
    word = lambda: f"W{rng.randrange(3000)}"
    texts = [None, "", " \n ", "One", "one", "one two", "ONE\ttwo", "a b c"]
    for length, copies, most in ((9, 6, 1), (12, 10, 1), (25, 15, 1), (70, 30, 3), (150, 40, 4), (300, 20, 9), (2000, 6, 60)):
        first = [word() for _ in range(length)]
        for _ in range(copies):
            text = list(first)
            for _ in range(rng.randrange(most + 1)):
                at = rng.randrange(len(text))
                text[at : at + rng.randrange(2)] = [word()]
            texts.append(" ".join(text))
    rows = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[0], rows[9], (None, rows[10][1]), (None, "only here"), (None, None)]


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 2048), (5, 80, 2048), (3, 90, 7)])
def test_same_groups_as_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", block)
    rows = made_up(random.Random(size + block))
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "doc_id long, text string, n long, key string, root int").repartition(5)
    found = sorted((tuple(r) for r in shingle_join.similar_groups(docs, size, percent).collect()), key=str)
    assert found == expected(rows, size, percent)


def test_empty_table(spark):
    assert shingle_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_partial_overlaps():
    rng = np.random.default_rng(3)
    sets = [np.unique(np.concatenate([rng.integers(0, 40, 30), rng.integers(0, 4000, 60)])).astype(np.uint64) for _ in range(120)]
    one, other = sets[:50], sets[50:]
    flat = lambda s: (np.repeat(np.arange(len(s)), [len(x) for x in s]), np.concatenate(s))
    a, b = flat(one), flat(other)
    found = shingle_join.overlaps(*a, len(one), *b, len(other))
    assert np.array_equal(found, [[len(np.intersect1d(x, y)) for y in other] for x in one])


def test_similar_sets_have_a_common_mark():
    """Also sets of the least similarity and of sizes on both sides of a power of two."""
    rng = np.random.default_rng(4)
    for percent in (80, 90):
        for n in [*range(4, 80), 127, 128, 129, 250, 1000]:
            a = rng.integers(0, 2**64, n, dtype=np.uint64)
            for more in range(n * 100 // percent - n + 1):
                # As many n-grams replaced as the similarity allows beside ``more`` added ones.
                gone = next((k for k in range(n, -1, -1) if 100 * (n - k) >= percent * (n + more + k)), 0)
                if 100 * (n - gone) < percent * (n + more + gone):
                    continue
                b = np.concatenate([a[gone:], rng.integers(0, 2**64, more + gone, dtype=np.uint64)])
                if gone + more == 0:
                    continue
                owner, each = np.repeat([0, 1], [len(a), len(b)]), np.concatenate([np.sort(a), np.sort(b)])
                number, marks = shingle_join.fragment_marks(owner, each, np.array([len(a), len(b)]), percent)
                assert np.intersect1d(marks[number == 0], marks[number == 1]).size, (percent, n, more)
