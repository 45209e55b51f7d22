"""Likelihood of texts under a hidden Markov model over words, next to plain word frequencies.

Frequent words are observed as themselves, all others as one class, within which
a word's probability follows its count. Words are known by 64-bit hashes. Each
text ends with an end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.chains import forward, posterior
from riskloom.llm.words import hash_bound, hashed_words, mix_bits, portions
from riskloom.session import materialize, ship_library

STATES = 6
#: Most frequent words, which the states emit one by one.
EMITTED = 1 << 15
#: Words whose counts every task holds; counts of the others are joined.
HELD = 1 << 18
#: Passes over all training texts that re-estimate the model.
PASSES = 3
#: Passages for a first guess of the states, and their characters.
GUESS_ROWS, GUESS_PASSAGE = 500, 2000
END = np.uint64(1)
SMOOTH = 0.1

_SLOT = np.uint64(43)  # leaves 21 bits


class Held:
    """Places of the held words by rank. Of words that fall into one slot, the more frequent one is held.

    Only the words and counts are sent to tasks, which set up the slots again.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        self.words, self.counts = words, counts
        self.keys, self.places = np.zeros(1 << 21, np.uint64), np.full(1 << 21, -1, np.int32)
        slots = (words >> _SLOT)[::-1]
        self.keys[slots], self.places[slots] = words[::-1], np.arange(len(words), dtype=np.int32)[::-1]

    def __reduce__(self) -> tuple:
        return Held, (self.words, self.counts)

    def find(self, words: np.ndarray) -> np.ndarray:
        slots = words >> _SLOT
        return np.where(self.keys[slots] == words, self.places[slots], -1)


class Model(NamedTuple):
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # (EMITTED + 1, states); the last row is the class of all other words


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each word and of each text's end."""
    number, words = hashed_words(texts)
    sizes = np.bincount(number, minlength=len(texts)) + 1
    out = np.full(sizes.sum(), END)
    inner = np.ones(len(out), dtype=bool)
    inner[np.cumsum(sizes) - 1] = False
    out[inner] = words
    return np.repeat(np.arange(len(texts)), sizes), out


def binary_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Parts of the batches with bounded text, and their texts."""
    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for a, b in portions([len(t or b"") for t in texts]):
            yield batch.slice(a, b - a), texts[a:b]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (word, n), summed up until they are many."""
    def merged(parts):
        words, n = (np.concatenate(x) for x in zip(*parts))
        words, at = np.unique(words, return_inverse=True)
        return words, np.bincount(at, n).astype(np.int64)

    parts, rows = [], 0
    for _, texts in binary_batches(batches):
        parts.append(np.unique(tokens(texts)[1], return_counts=True))
        rows += len(parts[-1][0])
        if rows > 2_000_000:
            parts = [merged(parts)]
            rows = len(parts[0][0])
            if rows > 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(parts[0][0].view(np.int64)), pa.array(parts[0][1])], names=["word", "n"])
                parts, rows = [], 0
    if parts:
        words, n = merged(parts)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])


def expectations(model: Model, number: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Expected emissions, moves and starts, one row for each symbol, state and start."""
    k = len(model.start)
    first = np.append(True, number[1:] != number[:-1])
    states, moves, _ = posterior(model.emit[symbols], first, model.move, model.start)
    emitted = np.stack([np.bincount(symbols, states[:, y], minlength=len(model.emit)) for y in range(k)], axis=1)
    return np.concatenate([emitted, moves, states[first].sum(axis=0)[None]])


def estimated(counts: np.ndarray) -> Model:
    """The model with these expected counts. A little of the words' overall frequency goes to every state."""
    k = counts.shape[1]
    emitted, moves, start = counts[: -k - 1], counts[-k - 1 : -1] + 1, counts[-1] + 1
    overall = emitted.sum(axis=1, keepdims=True) + SMOOTH
    emitted = emitted + 0.01 * emitted.sum(axis=0) * overall / overall.sum() + 1e-9
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emitted / emitted.sum(axis=0))


def guess(texts: list[bytes], held: Held, states: int, passes: int = 20) -> Model:
    """States that tell the texts apart: each text starts out in one of them."""
    number, words = tokens(texts)
    symbols = held.find(words)
    symbols = np.where((symbols < 0) | (symbols >= EMITTED), EMITTED, symbols)
    begun = mix_bits(np.arange(len(texts), dtype=np.uint64)) % np.uint64(states)
    weights = np.full((len(symbols), states), 0.1)
    weights[np.arange(len(symbols)), begun[number].astype(int)] = 1
    emitted = np.stack([np.bincount(symbols, weights[:, y], minlength=EMITTED + 1) for y in range(states)], axis=1)
    model = estimated(np.concatenate([emitted, np.eye(states) * len(symbols) / states + len(symbols) / 50, np.ones((1, states))]))
    for _ in range(passes):
        model = estimated(expectations(model, number, symbols))
    return model


def symbols_of(held: Held, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    places = held.find(words)
    return places, np.where((places < 0) | (places >= EMITTED), EMITTED, places)


def frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and counts of the most frequent words, at most so many, by falling count.

    Words are sorted into classes of similar counts, and only whole classes are
    taken, so that no task or driver gets more words than asked for.
    """
    kind = F.floor(F.log2("n") * 64)
    sizes, least = dict(counts.groupBy(kind.alias("kind")).count().collect()), 1 << 20
    for k in sorted(sizes, reverse=True):
        most -= sizes[k]
        if most < 0:
            break
        least = k
    found = counts.where(kind >= least).toArrow()
    words, n = found["word"].to_numpy(), found["n"].to_numpy()
    order = np.lexsort((words, -n))
    return words[order].view(np.uint64), n[order]


def train(texts: DataFrame, n_texts: int, held: Held, states: int, passes: int) -> Model:
    """Baum-Welch over all rows of ``texts``; each task sums up its expected counts."""
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - GUESS_PASSAGE + 1, F.lit(1))) + 1
    few = texts.where("text is not null").select(F.substring("text", start.cast("int"), F.lit(GUESS_PASSAGE)).alias("text"), F.xxhash64("text").alias("order"))
    few = sorted(few.where(F.col("order") <= hash_bound(GUESS_ROWS, n_texts)).distinct().collect(), key=lambda r: (r.order, r.text))
    model = guess([r.text.encode() for r in few[:GUESS_ROWS]] or [b""], held, states)
    names = [f"s{y}" for y in range(states)]
    for _ in range(passes):
        def run(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(model.emit) + states + 1, states))
            for _, part in binary_batches(batches):
                number, words = tokens(part)
                total += expectations(model, number, symbols_of(held, words)[1])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, y]) for y in range(states))], names=["at", *names])

        summed = texts.mapInArrow(run, "at long, " + ", ".join(f"{x} double" for x in names)).groupBy("at").agg(*[F.sum(x).alias(x) for x in names]).toArrow()
        counts = np.zeros((EMITTED + 1 + states + 1, states))
        counts[summed["at"].to_numpy()] = np.stack([summed[x].to_numpy() for x in names], axis=1)
        model = estimated(counts)
    return model


def score(docs: DataFrame, held_out: Column, states: int = STATES, passes: int = PASSES) -> DataFrame:
    """Rows (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score), one per row of ``docs``.

    Rows for which ``held_out`` is false or null train. ``n_known`` tokens occur
    in training texts. Both scores are log10 probabilities of the whole text: by
    the smoothed frequencies of its tokens, and by the forward recursion of the
    hidden Markov model. Null and empty texts consist of their end. Without
    training texts every token counts as unseen.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    training = docs.where("not held_out").select("text")
    counts = materialize(training.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens_seen, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top, n = frequent(counts, HELD)
    held = Held(top, n)
    # Every text has one end.
    n_texts = int(n[top == END].sum())
    model = train(training, n_texts, held, states, passes)
    emitted = held.find(top[:EMITTED])
    emitted = emitted[emitted >= 0]
    emitted = np.unique(emitted[emitted < EMITTED])
    other = np.log10(tokens_seen - held.counts[emitted].sum() + SMOOTH * (distinct - len(emitted) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in binary_batches(batches):
            number, words = tokens(texts)
            places, symbols = symbols_of(held, words)
            first = np.append(True, number[1:] != number[:-1])
            _, scale = forward(model.emit[symbols], first, model.move, model.start)
            logs = np.where(places >= 0, np.log10(held.counts[places] + SMOOTH) if len(held.counts) else 0.0, 0.0)
            total = lambda x: pa.array(np.bincount(number, x, minlength=len(texts)))
            rest = places < 0
            ends = np.append(0, np.cumsum(np.bincount(number[rest], minlength=len(texts)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], total(np.ones(len(words))).cast(pa.int64()), total(places >= 0).cast(pa.int64()), total(logs),
                 total(np.log10(scale) + np.where(symbols == EMITTED, logs - other, 0)), pa.ListArray.from_arrays(pa.array(ends), pa.array(words[rest].view(np.int64)))],
                names=["doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "rest"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    scored = docs.mapInArrow(run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, logs double, score double, rest array<long>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    # The words that tasks don't hold, with their counts, summed up for each text.
    rest = scored.select("row", F.explode("rest").alias("word")).join(counts, "word", "left")
    rest = rest.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("more"), F.count("n").alias("known"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(int(tokens_seen)).alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(tokens_seen + SMOOTH * (distinct + 1)))).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
