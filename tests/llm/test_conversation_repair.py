"""Conversation repair against all possible edits; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from riskloom.llm.conversation_repair import Prefixes, cheapest, digests, repair

WHOLE = re.compile("(s?(ua)+)?")
INSERTS = [("", "", 0), ("u", "I", 5), ("a", "I", 5), ("ua", "II", 10), ("au", "II", 10)]


def every_edit(turns: str) -> tuple[int, str]:
    """The cheapest of all lists of edits, and of those the least."""
    choices = [INSERTS]
    for t in turns:
        more = 5 if t.isupper() else 0
        own = [("", "D", 2)]
        if t != "x":
            own += [(t.lower(), "K", more), ("u", "R", 1 + more), ("a", "R", 1 + more)]
        choices += [own, INSERTS]
    return min((sum(c for *_, c in way), "".join(e for _, e, _ in way)) for way in itertools.product(*choices) if WHOLE.fullmatch("".join(r for r, *_ in way)))


def test_cheapest_of_all_edits():
    rng = random.Random(1)
    cases = {"", "s", "u", "a", "o", "x", "us", "uu", "sua", "SUA", "aUx"} | {"".join(rng.choice("suaoSUAOx") for _ in range(rng.choice([2, 3, 3]))) for _ in range(40)}
    assert [(c, cheapest(c)) for c in sorted(cases)] == [(c, every_edit(c)) for c in sorted(cases)]


def test_order_of_prefixes():
    rng, tree, texts = random.Random(2), Prefixes(), {0: ""}
    for _ in range(3000):
        node, letter = rng.choice(list(texts)[-40:]), rng.choice("DIKR")
        texts[tree.add(node, letter)] = texts[node] + letter
    assert len(set(texts.values())) == len(texts)
    for _ in range(3000):
        a, b = rng.choice(list(texts)), rng.choice(list(texts))
        assert tree.less(a, b) == (texts[a] < texts[b])


def test_equal_hashes_of_different_letters(monkeypatch):
    monkeypatch.setattr("riskloom.llm.conversation_repair._MODULUS", 3)
    assert cheapest("uUaxsuua") == (lambda: (monkeypatch.undo(), cheapest("uUaxsuua"))[1])()


def test_long_conversation():
    cost, edits = cheapest("s" + "ua" * 20_000 + "u")
    assert (cost, len(edits), edits[-1]) == (2, 40_002, "D")


def test_repair(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."), (1, 5, "user", "And now?"),
        (2, 0, "assistant", "Yes."), (2, 1, "assistant", "Well, it"), (3, 0, None, None), (4, None, "user", "Really?"), (4, 0, "tool", "Found it!"),
        (None, 3, "user", "What?"), (None, 4, "assistant", "That."),
    ]
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id long, turn long, role string, text string, audit string, at int")
    found, left = repair(table)
    got = {r.conv_id: r for r in found.collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()} == {
        1: (2, 0, 1, 0, 1, 4, "KKKDD"), 2: (0, 0, 0, 1, 1, 4, "DD"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 1, 1, "KR"), None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    lines = {k: [f"{r.role}:{r.text}" for r in sorted(left.collect(), key=lambda r: r.place) if r.conv_id == k] for k in got}
    assert lines[1] == ["system:Be kind.", "user:Hello?", "assistant:Hi."] and lines[4] == ["user:Really?", "assistant:Found it!"] and lines[2] == []
    assert {r.conv_id: r.sha256 for r in digests(left).collect()} == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items() if v}
    found, left = repair(table.limit(0))
    assert found.count() == left.count() == digests(left).count() == 0
