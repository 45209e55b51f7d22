"""Long passages that documents share, also with small changes.

Every document is sampled for seeds: runs of five words whose hash is the least
of those in some window, so that twelve equal words in a row share a seed. Each
seed is matched with its first document only, so common passages cost no more than
their length. Matches of two documents that lie in the same order are chained, and
the words around each chain are aligned.

A passage can be made of common lines that each have another first document. Where
no chain explains 50 words that are covered by matches, all runs of 50 words are
matched as well, each with the first document that holds all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.words import hashed_words, read_portions, run_hashes, unused
from riskloom.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from riskloom.session import ensure_checkpoint_dir, materialize, ship_library

SEED_WORDS = 5
#: Runs of words in a window, a power of two.
WINDOW = 8
#: Words of a phrase whose repeats are numbered, at most.
PHRASE = 16
#: Words between two matches of a chain, at most, and words around a chain that are aligned.
MOST_GAP = 40
LEAST_WORDS = 50
LEAST_SIMILARITY = 0.8


def numbered(number: np.ndarray, at: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """The hashes; where one soon comes again in a text, with its running number added.

    So the n-th repeat of a phrase matches the n-th one elsewhere. Numbers begin anew
    after 64, so that a longer repetition also matches a shorter one to its end.
    """
    again, part = np.zeros(len(seed), dtype=bool), np.zeros(len(seed), dtype=bool)
    for d in range(1, min(PHRASE + 1, len(seed))):
        same = (seed[d:] == seed[:-d]) & (number[d:] == number[:-d]) & (at[d:] - at[:-d] <= PHRASE)
        again[d:] |= same
        part[d:] |= same
        part[:-d] |= same
    places = np.flatnonzero(part)
    places = places[np.lexsort((places, seed[places], number[places]))]
    order = np.arange(len(places))
    n = order - np.maximum.accumulate(np.where(again[places], 0, order))
    out = seed.copy()
    out[places] += (n % 64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return out


def seeds(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word and hash of each seed, in order."""
    number, found = hashed_words(texts)
    n = len(found) - SEED_WORDS + 1
    if n < 1:
        return number[:0], number[:0], found[:0]
    runs, whole = run_hashes(found, SEED_WORDS), number[:n] == number[SEED_WORDS - 1 :]
    # The greatest of the windows' least values is a run's own if it is the least of a window.
    top = np.uint64(2**64 - 1)
    level = np.where(whole, runs, top)
    for pick in (np.minimum, np.maximum):
        step = 1
        while step < WINDOW:
            moved = np.full(len(level), top if pick is np.minimum else np.uint64(0))
            if step < len(level) and pick is np.minimum:
                moved[:-step] = level[step:]
            elif step < len(level):
                moved[step:] = level[:-step]
            level, step = pick(level, moved), step * 2
    chosen = np.flatnonzero((level == runs) & whole)
    at = chosen - np.searchsorted(number, number[chosen])
    return number[chosen], at, numbered(number[chosen], at, runs[chosen])


def seed_table(texts: DataFrame) -> DataFrame:
    """Columns (seed, text_key, at); ``at`` is -1 - the place where a text has had the seed before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            for a, data in read_portions(batch["text"]):
                number, at, seed = seeds(data)
                order = np.lexsort((at, seed, number))
                again = order[1:][(seed[order[1:]] == seed[order[:-1]]) & (number[order[1:]] == number[order[:-1]])]
                at[again] = -1 - at[again]
                yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), pa.array(keys[a + number]), pa.array(at.astype(np.int32))], names=["seed", "text_key", "at"])

    return texts.mapInArrow(run, "seed long, text_key long, at int")


def first_matches(found: DataFrame) -> DataFrame:
    """Columns (text_key, other_key, at, other_at): each seed with its place in the first text that has it."""
    same = Window.partitionBy("seed")  # the seeds of all texts are many, so they are made and moved only once
    first_place = F.min_by("at", F.when(F.col("at") >= 0, F.col("text_key")))
    shared = found.select("*", F.min("text_key").over(same).alias("other_key"), first_place.over(same).alias("other_at")).where("text_key != other_key")
    return shared.select("text_key", "other_key", F.expr("if(at < 0, -1 - at, at)").alias("at"), "other_at")


class Fenwick:
    """Greatest value up to a place, with the item it came from."""

    def __init__(self, n: int):
        self.best = [(-np.inf, -1)] * (n + 1)

    def put(self, place: int, value: float, item: int) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], (value, item))
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        found, place = (-np.inf, -1), place + 1
        while place:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chained(blocks: list[tuple[int, int, int, int]], gap_cost: float = 0.2) -> list[tuple[int, int, int, int]]:
    """Ordered chains of blocks (p, end of p, q, end of q), in the same form.

    A block follows the best chain that ends before it in both texts, less a cost
    for each word skipped; a wide gap begins a new chain.
    """
    blocks = sorted(blocks)
    places = sorted({b[3] for b in blocks} | {b[2] for b in blocks})
    rank = {x: i for i, x in enumerate(places)}
    tree, score, before = Fenwick(len(places)), [0.0] * len(blocks), [-1] * len(blocks)
    waiting, done = sorted(range(len(blocks)), key=lambda i: blocks[i][1]), 0
    for i, (p0, p1, q0, q1) in enumerate(blocks):
        while done < len(waiting) and blocks[waiting[done]][1] <= p0:
            j = waiting[done]
            tree.put(rank[blocks[j][3]], score[j] + gap_cost * (blocks[j][1] + blocks[j][3]), j)
            done += 1
        value, j = tree.up_to(rank[q0])
        value -= gap_cost * (p0 + q0)
        if j >= 0 and value > 0 and max(p0 - blocks[j][1], q0 - blocks[j][3]) <= MOST_GAP:
            before[i] = j
        score[i] = p1 - p0 + max(0.0, value if before[i] >= 0 else 0.0)
    out, used = [], set()
    for i in sorted(range(len(blocks)), key=lambda i: -score[i]):
        last, first = i, -1
        while i >= 0 and i not in used:
            used.add(i)
            first, i = i, before[i]
        if first >= 0:
            out.append((blocks[first][0], blocks[last][1], blocks[first][2], blocks[last][3]))
    return out


def chains(group: np.ndarray, p: np.ndarray, q: np.ndarray, seed_words: int = SEED_WORDS) -> np.ndarray:
    """Rows (group, first p, end of p, first q, end of q): ordered chains of the matches (p, q) within each group.

    Matches at a constant distance that are close together are one block; only
    groups of several blocks need chaining.
    """
    shift = q - p
    order = np.lexsort((p, shift, group))
    group, p, q, shift = group[order], p[order], q[order], shift[order]
    begins = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (shift[1:] != shift[:-1]) | (p[1:] - p[:-1] > MOST_GAP))[: len(p)])
    ends = np.append(begins[1:], len(p)) - 1
    blocks = np.stack([group[begins], p[begins], p[ends] + seed_words, q[begins], q[ends] + seed_words], axis=1)
    cuts = np.flatnonzero(np.append(True, blocks[1:, 0] != blocks[:-1, 0])[: len(blocks)])
    size = np.diff(np.append(cuts, len(blocks)))
    out = [blocks[cuts[size == 1]]]
    for a, n in zip(cuts[size > 1].tolist(), size[size > 1].tolist()):
        found = chained([tuple(b) for b in blocks[a : a + n, 1:].tolist()])
        out.append(np.array([(blocks[a, 0], *c) for c in found], np.int64).reshape(-1, 5))
    return np.concatenate(out)


def unexplained(text: np.ndarray, at: np.ndarray, found: np.ndarray, n_words: int) -> list[tuple[int, int, int]]:
    """Ranges (text, first, end) of places from which matches cover ``n_words`` words, but none of the chains ``found`` (text, at, end) does."""
    order = np.lexsort((at, text))
    text, at = text[order], at[order]
    begins = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (at[1:] - at[:-1] > WINDOW))[: len(at)])
    ends = np.append(begins[1:], len(at)) - 1
    wide = at[ends] + SEED_WORDS - at[begins] >= n_words - 2 * WINDOW
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    out = []
    for t, first, last in zip(text[begins[wide]].tolist(), at[begins[wide]].tolist(), at[ends[wide]].tolist()):
        place, end = max(first - WINDOW, 0), last + SEED_WORDS + WINDOW - n_words + 1
        a, b = np.searchsorted(found[:, 0], [t, t + 1])
        for _, begin, stop in found[a:b].tolist():
            if stop - begin < n_words - 2 * WINDOW or begin - WINDOW >= end:
                continue
            if begin - WINDOW > place:
                out.append((t, place, begin - WINDOW))
            place = max(place, stop + WINDOW - n_words + 1)
        if place < end:
            out.append((t, place, end))
    return out


def chain_table(matches: DataFrame, seed_words: int = SEED_WORDS, n_words: int | None = None) -> DataFrame:
    """Columns (text_key, other_key, at, end, other_at, other_end), one row per chain of two texts' matches.

    With ``n_words`` there are also rows without other_key for the ranges of a text
    from where so many words are covered, but by no single chain.
    """
    names = ["text_key", "other_key", "at", "end", "other_at", "other_end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, 4), np.int64)

        def found(rows: np.ndarray) -> pa.RecordBatch:
            begins = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))
            out = chains(np.cumsum(begins) - 1, rows[:, 2], rows[:, 3], seed_words)
            table = np.concatenate([rows[np.flatnonzero(begins)[out[:, 0]], :2], out[:, 1:]], axis=1)
            rest = np.zeros((0, 6), np.int64)
            if n_words:
                texts, number = np.unique(rows[:, 0], return_inverse=True)
                spans = np.stack([np.searchsorted(texts, table[:, 0]), table[:, 2], table[:, 3]], axis=1)
                rest = np.array([(texts[t], 0, a, b, 0, 0) for t, a, b in unexplained(number, rows[:, 2], spans, n_words)], np.int64).reshape(-1, 6)
            whole = np.concatenate([table, rest])
            columns = [pa.array(c) for c in whole.T.copy()]
            columns[1] = pa.array(whole[:, 1].copy(), mask=np.arange(len(whole)) >= len(table))
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            rows = np.concatenate([kept, np.stack([batch[c].to_numpy() for c in ("text_key", "other_key", "at", "other_at")], axis=1).astype(np.int64)])
            if not len(rows):
                continue
            last = np.flatnonzero(rows[:, 0] != rows[-1, 0])
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield found(rows[:cut])
            kept = rows[cut:]
        if len(kept):
            yield found(kept)

    sorted_ = matches.repartition("text_key").sortWithinPartitions("text_key", "other_key")
    return sorted_.mapInArrow(run, ", ".join(f"{x} long" for x in names))


def long_runs(texts: DataFrame, ranges: DataFrame, n_words: int) -> DataFrame:
    """Columns (seed, text_key, at), as of a seed table, for all runs of ``n_words`` words that start in the texts' ranges (text_key, at, end)."""
    each = ranges.groupBy("text_key").agg(F.collect_list(F.struct("at", "end")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, keys, where = batch["text"].cast(pa.binary()).to_pylist(), batch["text_key"].to_numpy(), batch["ranges"].to_pylist()
            for i, text in enumerate(data):
                words = hashed_words([text])[1]
                for r in where[i]:
                    part = words[r["at"] : r["end"] + n_words - 1]
                    if len(part) < n_words:
                        continue
                    at = np.arange(len(part) - n_words + 1) + r["at"]
                    seed = numbered(np.zeros(len(at), np.int64), at, run_hashes(part, n_words))
                    yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), pa.array(np.full(len(at), keys[i])), pa.array(at.astype(np.int32))], names=["seed", "text_key", "at"])

    return texts.join(bounded_broadcast(each), "text_key").select("text", "text_key", "ranges").mapInArrow(run, "seed long, text_key long, at int")


#: Ways to go on after a difference: words to skip in either text, nearest first, and words that have to be equal then.
STEPS = [(1, 1, 2), (1, 0, 2), (0, 1, 2), (1, 1, 1), (2, 2, 2)] + sorted(
    ((a, b, 2 if max(a, b) < 4 else 3) for a in range(13) for b in range(13) if max(a, b) > 1 and (a, b) != (2, 2)), key=lambda s: (max(s[:2]), abs(s[0] - s[1]))
)


def equal_words(x: np.ndarray, y: np.ndarray) -> int:
    """Length of the common beginning."""
    n, at, size = min(len(x), len(y)), 0, 64
    while at < n:
        differ = np.flatnonzero(x[at : min(at + size, n)] != y[at : min(at + size, n)])
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, 2 * size
    return n


def follow(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of equal words (place in x, place in y, words) from the start of both, until they have nothing more in common nearby."""
    i = j = 0
    out = []
    while True:
        n = equal_words(x[i:], y[j:])
        if n:
            out.append((i, j, n))
        i, j = i + n, j + n
        a, b = x[i : i + 15].tolist(), y[j : j + 15].tolist()
        step = next((s for s in STEPS if len(a) >= s[0] + s[2] and a[s[0] : s[0] + s[2]] == b[s[1] : s[1] + s[2]]), None)
        if step is None:
            return out
        i, j = i + step[0], j + step[1]


def stretches(runs: np.ndarray, least_words: int, least_similarity: float) -> list[tuple[int, int, float]]:
    """Longest stretches (place in x, words of x, similarity) that are similar enough, from runs of equal words in order."""
    if not len(runs):
        return []
    x, y, n = runs.T
    skipped = np.append(0, np.maximum(x[1:] - x[:-1] - n[:-1], y[1:] - y[:-1] - n[:-1]))
    after = np.cumsum(n) - least_similarity * (np.cumsum(n) + np.cumsum(skipped))
    before = after - (1 - least_similarity) * n
    out, parts = [], [(0, len(n))]
    while parts:
        a, b = parts.pop()
        if a >= b or x[b - 1] + n[b - 1] - x[a] < least_words:
            continue
        # For each end, the first start from which enough words are equal.
        start = a + np.searchsorted(-np.minimum.accumulate(before[a:b]), -after[a:b] - 1e-9)
        words = x[a:b] + n[a:b] - x[start]
        best = int(words.argmax())
        if words[best] < least_words:
            continue
        first, last = int(start[best]), a + best
        other = y[last] + n[last] - y[first]
        out.append((int(x[first]), int(words[best]), float(n[first : last + 1].sum() / max(words[best], other))))
        parts += [(a, first), (last + 1, b)]
    return out


def align(x: np.ndarray, y: np.ndarray, i: int, j: int, least_words: int = LEAST_WORDS, least_similarity: float = LEAST_SIMILARITY) -> list[tuple[int, int, float]]:
    """Long and similar stretches of x around the match at x[i] and y[j]."""
    behind = [(i - a - n, j - b - n, n) for a, b, n in reversed(follow(x[:i][::-1], y[:j][::-1]))]
    ahead = [(i + a, j + b, n) for a, b, n in follow(x[i:], y[j:])]
    return stretches(np.array(behind + ahead, np.int64).reshape(-1, 3), least_words, least_similarity)


def word_table(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Columns (key, words): 16-bit hashes of the words of the texts with these keys, at least. Each text is split once.

    Where the keys are too many to be sent to all tasks, all texts get a row, as
    moving texts to their keys costs more than their words do.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, data in read_portions(batch["text"]):
                number, found = hashed_words(data)
                ends = np.append(0, np.cumsum(np.bincount(number, minlength=len(data)))).astype(np.int32)
                words = pa.ListArray.from_arrays(pa.array(ends), pa.array((found >> np.uint64(48)).astype(np.uint16).view(np.int16)))
                yield pa.RecordBatch.from_arrays([batch["text_key"].slice(a, len(data)), words], names=["key", "words"])

    few = keys.count() <= BROADCAST_ROW_LIMIT
    rows = texts.join(F.broadcast(keys), "text_key", "left_semi") if few else texts
    return rows.select("text", "text_key").mapInArrow(run, "key long, words array<short>")


def shared_passages(docs: DataFrame, least_words: int = LEAST_WORDS, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Rows (doc_id, other_doc_id, text_key, at, n_words, similarity) for passages that another document has first.

    ``at`` is the passage's first word in the document, from 0. Of documents that
    share a passage, the one with the smallest text_key counts as the first and
    gets no row for it. ``similarity`` is the share of words that are equal,
    of the longer side. Passages repeated only within one text don't count, nor
    do rows that repeat both id and text. Null and short texts share nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_library(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    texts = docs.select("text", "text_key")
    linked = materialize(chain_table(first_matches(seed_table(texts)), n_words=least_words), "passage-chains")
    ranges = linked.where("other_key is null").select("text_key", "at", "end").distinct()
    linked = linked.where("other_key is not null")
    if not ranges.isEmpty():
        linked = linked.union(materialize(chain_table(first_matches(long_runs(texts, ranges, least_words)), least_words), "passage-runs"))
    linked = linked.distinct()
    side = lambda key, at, end, mine: F.struct(F.col(key).alias("key"), F.greatest(F.col(at) - MOST_GAP, F.lit(0)).alias("from"), (F.col(end) + MOST_GAP).alias("to"), F.lit(mine).alias("mine"))
    sides = linked.select(F.struct(*linked.columns).alias("chain"), F.explode(F.array(side("text_key", "at", "end", True), side("other_key", "other_at", "other_end", False))).alias("side"))
    keys = materialize(linked.select(F.explode(F.array("text_key", "other_key")).alias("text_key")).distinct(), "passage-texts")
    part = F.slice("words", (F.col("side.from") + 1).cast("int"), (F.col("side.to") - F.col("side.from")).cast("int"))
    parts = sides.join(word_table(texts, keys), F.col("side.key") == F.col("key")).select("chain", F.when(F.col("side.mine"), part).alias("mine"), F.when(~F.col("side.mine"), part).alias("other"))
    pairs = parts.groupBy("chain").agg(F.first("mine", True).alias("mine"), F.first("other", True).alias("other")).select("chain.*", "mine", "other")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], [], []]
            cells = [batch[c].to_numpy(zero_copy_only=False) for c in ("text_key", "other_key", "at", "other_at", "mine", "other")]
            for key, other_key, at, other_at, x, y in zip(*cells):
                i, j = int(min(at, MOST_GAP)), int(min(other_at, MOST_GAP))
                for first, n, similarity in align(x, y, i, j, least_words, least_similarity):
                    for column, value in zip(out, (key, other_key, at - i + first, n, similarity)):
                        column.append(value)
            types = [pa.int64()] * 4 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names=["text_key", "other_key", "at", "n_words", "similarity"])

    found = pairs.mapInArrow(run, "text_key long, other_key long, at long, n_words long, similarity double").distinct()
    names = docs.select("doc_id", "text_key").distinct()
    found = found.join(names, "text_key").join(names.select(F.col("doc_id").alias("other_doc_id"), F.col("text_key").alias("other_key")), "other_key")
    return found.select("doc_id", "other_doc_id", "text_key", "at", "n_words", "similarity")


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """The documents, each without the passages that another document has first.

    Texts that lose nothing stay as they are, null and empty ones too. Others have
    their remaining words joined by spaces, and documents of which nothing remains
    are left out. Repeated rows are treated alike. All columns are kept.
    """
    key, spans = unused(docs, "text_key"), unused(docs, "spans")
    found = shared_passages(docs, least_words, least_similarity).groupBy(F.col("text_key").alias(key)).agg(F.collect_set(F.struct("at", "n_words")).alias(spans))

    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, cuts in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
            if text is None or cuts is None:
                out.append(None)
                continue
            words = text.split()
            keep = np.ones(len(words), dtype=bool)
            for s in cuts:
                keep[s["at"] : s["at"] + s["n_words"]] = False
            out.append(b" ".join(words[i] for i in np.flatnonzero(keep)).decode())
        return pa.array(out, pa.string())

    cut = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(found, key, "left")
    rest = F.when(F.col(spans).isNull(), F.col("text")).otherwise(F.arrow_udf(run, "string")("text", spans))
    return cut.withColumn("text", rest).where(F.col(spans).isNull() | (F.col("text") != "")).select(docs.columns)
