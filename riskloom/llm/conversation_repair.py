"""Conversations with missing, broken or repeated turns: the cheapest edits that mend them.

A whole conversation may begin with a system turn; then user and assistant turns
take turns and the assistant has the last word. Turns are kept, given another role,
deleted, or inserted. Of equally cheap lists of edits, the least by its letters wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.words import SPACES
from riskloom.session import ensure_checkpoint_dir, ship_library

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: What may follow: 0 nothing so far, 1 a system turn, 2 a user turn, 3 an assistant turn.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
WHOLE = (0, 3)
_MODULUS = (1 << 61) - 1


class Prefixes:
    """Beginnings of edit lists as linked nodes, each a letter after a shorter one.

    A rolling hash finds a node that has the same letters already; its last letter
    and the node before are compared, so equal hashes of different letters do no
    harm. Equal lists are therefore one node. Each node also knows its ancestors
    1, 2, 4, ... letters back.
    """

    def __init__(self) -> None:
        self.letter, self.depth, self.hash = [""], [0], [1]
        self.back: list[list[int]] = [[]]
        self.known: dict[int, list[int]] = {}

    def add(self, node: int, letter: str) -> int:
        value = (self.hash[node] * 1_000_003 + ord(letter)) % _MODULUS
        same = self.known.setdefault(value, [])
        for other in same:
            if self.letter[other] == letter and self.back[other][0] == node:
                return other
        back = [node]
        while len(self.back[back[-1]]) >= len(back):
            back.append(self.back[back[-1]][len(back) - 1])
        same.append(len(self.letter))
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append(value)
        self.back.append(back)
        return len(self.letter) - 1

    def at_depth(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.back[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether the letters of ``a`` come before those of ``b``: the first letters after their longest common beginning decide."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.at_depth(a, depth), self.at_depth(b, depth)
        if x == y:
            return self.depth[a] < self.depth[b]
        for i in reversed(range(len(self.back[x]))):
            if i < len(self.back[x]) and self.back[x][i] != self.back[y][i]:
                x, y = self.back[x][i], self.back[y][i]
        return self.letter[x] < self.letter[y]

    def letters(self, node: int) -> str:
        out = []
        while node:
            out.append(self.letter[node])
            node = self.back[node][0]
        return "".join(reversed(out))


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and edits (K keep, R other role, D delete, I insert) for turns given by a letter each.

    s, u and a stand for their roles and o for any other; a capital for a turn that
    is cut short, and x for one that has to go.
    """
    tree = Prefixes()
    best = {0: (0, 0)}

    def offer(table: dict[int, tuple[int, int]], state: int | None, cost: int, node: int, letter: str) -> None:
        if state is None or (state in table and table[state][0] < cost):
            return
        node = tree.add(node, letter)
        if state not in table or cost < table[state][0] or tree.less(node, table[state][1]):
            table[state] = (cost, node)

    def insert(table: dict[int, tuple[int, int]]) -> None:
        for role, states in (("u", (0, 1, 3)), ("a", (2,))):
            for state in states:
                if state in table:
                    offer(table, NEXT[state, role], table[state][0] + INSERT, table[state][1], "I")

    insert(best)
    for turn in turns:
        after: dict[int, tuple[int, int]] = {}
        more = TRUNCATED if turn.isupper() else 0
        for state, (cost, node) in best.items():
            offer(after, state, cost + DELETE, node, "D")
            if turn != "x":
                offer(after, NEXT.get((state, turn.lower())), cost + more, node, "K")
                for role in "ua":
                    offer(after, NEXT.get((state, role)), cost + more + REROLE, node, "R")
        insert(after)
        best = after
    ends = [best[s] for s in WHOLE if s in best]
    least = min(cost for cost, _ in ends)
    winner = None
    for cost, node in ends:
        if cost == least and (winner is None or tree.less(node, winner)):
            winner = node
    return least, tree.letters(winner)


def outcome(turns: str, edits: str) -> list[dict[str, object]]:
    """The turns that the edits leave: number of the turn, from 1, or None if inserted; and the new role, or None if kept."""
    out, at, state = [], 0, 0
    for edit in edits:
        at += edit != "I"
        if edit == "D":
            continue
        role = turns[at - 1].lower() if edit == "K" else "a" if state == 2 else "u"
        state = NEXT[state, role]
        out.append({"at": None if edit == "I" else at, "role": None if edit == "K" else ROLES[role]})
    return out


@lru_cache(maxsize=1 << 14)
def _short(turns: str) -> tuple[int, str]:
    return cheapest(turns)


def checked(turns: DataFrame) -> DataFrame:
    """Adds to each turn its number ``at`` in the conversation, its first ``fault`` (or null), and whether it may follow the one before (``illegal``).

    Turns are in the order of ``turn``, null first, then role and text. A turn is
    blank without a word, duplicate if an earlier one has the same role and
    text, and truncated if it doesn't end with a full stop or another end of
    a sentence.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("at")
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(ordered)
    # Numbered first: rows that tie in everything get different numbers, so one of them comes first.
    rows = rows.withColumns({"at": F.row_number().over(ordered), "illegal": before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")})
    text = F.btrim("text", F.lit(SPACES))
    fault = F.when(text == "", "blank").when(F.row_number().over(alike) > 1, "duplicate").when(~F.substring(text, -1, 1).isin(*".!?"), "truncated")
    return rows.withColumn("fault", fault)


def audits(rows: DataFrame) -> DataFrame:
    """A row for each conversation of checked turns: its faults, the cost of mending it, the edits as letters, and the turns that they leave.

    Only a letter for each turn comes together in one place, never the texts.
    """
    ship_library(rows.sparkSession)
    initial = F.substring("role", 1, 1)
    own = F.when(initial.isin(*ROLES), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(own)).otherwise(own)
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    found = rows.withColumn("letter", letter).groupBy("conv_id").agg(
        gaps, count("blank"), count("duplicate"), count("truncated"), F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "letter"))), lambda x: x["letter"]), "").alias("letters"),
    )

    def run(turns: pa.Array) -> pa.Array:
        out = []
        for x in turns.to_pylist():
            cost, edits = _short(x) if len(x) <= 64 else cheapest(x)
            out.append({"cost": cost, "audit": edits, "left": outcome(x, edits)})
        return pa.array(out, pa.struct({"cost": pa.int64(), "audit": pa.string(), "left": pa.list_(pa.struct({"at": pa.int32(), "role": pa.string()}))}))

    mended = F.arrow_udf(run, "cost long, audit string, left array<struct<at: int, role: string>>")("letters")
    return found.withColumn("mended", mended).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "mended.*")


def mended_turns(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The mended conversations as turns (conv_id, place, role, text), from checked turns and their audits."""
    left = found.select("conv_id", F.posexplode("left").alias("place", "step")).select(F.col("conv_id").alias("_conv"), "place", F.col("step.at").alias("_at"), F.col("step.role").alias("_role"))
    own = rows.select("conv_id", "at", "role", "text")
    joined = left.join(own, F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("_at") == F.col("at")), "left")
    return joined.select(F.col("_conv").alias("conv_id"), "place", F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """Columns (conv_id, sha256): of each conversation's lines ``role:text``, read one after the other in order."""
    kind = dict(turns.dtypes)["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, state, done = None, None, []
        for batch in batches:
            for key, line in zip(batch["conv_id"].to_pylist(), batch["line"].cast(pa.binary()).to_pylist()):
                if state is None or key != ids:
                    if state is not None:
                        done.append((ids, state.hexdigest()))
                    ids, state = key, hashlib.sha256(line)
                else:
                    state.update(b"\n" + line)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch["conv_id"].type), pa.array([d[1] for d in done])], names=["conv_id", "sha256"])
                done = []
            last = batch["conv_id"].type
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([ids], last), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])

    lines = turns.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line").mapInArrow(run, f"conv_id {kind}, sha256 string")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audits and mended turns of conversations given as rows (conv_id, turn, role, text).

    The first table has a row for each conversation: gaps (missing turn numbers),
    blank, duplicate, truncated, illegal (roles that can't follow each other),
    cost, audit and left. The second has the turns that remain. Null roles and
    texts count as empty; null ids are one conversation; other columns are
    ignored. A conversation of which nothing can be kept has no mended turns.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    rows = checked(turns).checkpoint()
    found = audits(rows).checkpoint()
    return found, mended_turns(rows, found)
