"""Language of each word and of each text, by a linear-chain conditional random field.

Features of a word are the word itself, its first and last bytes and the runs of
three bytes in it, all hashed. Learned weights for neighbouring languages let a
text switch between languages without letting single odd words do so.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.chains import posterior
from riskloom.llm.words import Spans, blocks, hash_bound, mix_bits, portions, word_bounds
from riskloom.session import ship_library

BUCKETS = 1 << 17
#: Labelled documents to learn from, shared equally by the languages: of each, those with the smallest hashes.
TRAINING_ROWS = 4000
#: Documents of each language, at least, if it has them.
LEAST_ROWS = 20
#: Characters of a passage from each of them; where it starts is set by a hash.
PASSAGE = 400
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # (BUCKETS, languages)
    moves: np.ndarray  # (languages, languages), logarithms


def features(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, its own features (n, 5), and the feature of the three bytes from each byte on."""
    start, end = word_bounds(block)
    spans, kinds = Spans(block), []
    for i, (a, b) in enumerate(((start, end), (start, np.minimum(start + 2, end)), (start, np.minimum(start + 3, end)), (np.maximum(end - 2, start), end), (np.maximum(end - 4, start), end))):
        kinds.append(mix_bits(spans.hash(a, b) + np.uint64(i)))
    wide = np.zeros(len(block) + 2, np.uint64)
    wide[: len(block)] = block
    runs = mix_bits((wide[:-2] << np.uint64(16)) + (wide[1:-1] << np.uint64(8)) + wide[2:] + np.uint64(1 << 32))
    return start, end, (np.stack(kinds, axis=1) % np.uint64(BUCKETS)).astype(np.int64), (runs % np.uint64(BUCKETS)).astype(np.int64)


def word_scores(block: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word and the sum of its features' weights for each language."""
    start, end, own, runs = features(block)
    total = np.zeros((len(block) + 1, weights.shape[1]))
    np.cumsum(weights[runs], axis=0, out=total[1:])
    scores = total[np.maximum(end - 2, start)] - total[start]
    for i in range(own.shape[1]):
        scores += weights[own[:, i]]
    return start, scores


def fit(passages: list[bytes], languages: list[str], steps: int = 30, rate: float = 0.5) -> Model:
    """Learns from passages in one language each, put in a mixed order so that languages switch between them."""
    names = sorted(set(languages))
    order = np.argsort(mix_bits(np.arange(len(passages), dtype=np.uint64)))
    data = b"\n".join(passages[i] for i in order).lower()
    begins = np.cumsum([0] + [len(passages[i]) + 1 for i in order[:-1]])
    label_of = np.array([names.index(languages[i]) for i in order])
    ids, words_of, truth, n = [], [], [], 0
    for at, block in blocks(data):
        start, end, own, runs = features(block)
        truth.append(label_of[np.searchsorted(begins, start + at, side="right") - 1])
        inner = np.maximum(end - start - 2, 0)
        ids += [own.ravel(), runs[np.repeat(start, inner) + np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner)]]
        words_of += [np.repeat(np.arange(len(start)) + n, own.shape[1]), np.repeat(np.arange(len(start)) + n, inner)]
        n += len(start)
    ids, words_of, truth = np.concatenate(ids), np.concatenate(words_of), np.concatenate(truth)
    k = len(names)
    weights, moves = np.zeros((BUCKETS, k)), np.zeros((k, k))
    seen, seen_moves = np.full((BUCKETS, k), 1e-2), np.full((k, k), 1.0)
    first = np.zeros(n, dtype=bool)
    first[::2000] = True
    pairs = np.zeros((k, k))
    inner = np.flatnonzero(~first[1:])
    np.add.at(pairs, (truth[inner], truth[inner + 1]), 1)
    for _ in range(steps):
        scores = np.stack([np.bincount(words_of, weights[ids, y], minlength=n) for y in range(k)], axis=1)
        likelihood = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
        states, expected, _ = posterior(likelihood, first, np.exp(moves), np.ones(k))
        error = -states
        error[np.arange(n), truth] += 1
        slope = np.stack([np.bincount(ids, error[words_of, y], minlength=BUCKETS) for y in range(k)], axis=1) / np.sqrt(n) - 1e-3 * weights
        seen += slope**2
        weights += rate * slope / np.sqrt(seen)
        slope = (pairs - expected) / np.sqrt(n)
        seen_moves += slope**2
        moves += rate * slope / np.sqrt(seen_moves)
    return Model(names, weights.astype(np.float32), moves)


def shares(texts: list[bytes], model: Model) -> np.ndarray:
    """Mean probability of each language over the words of each text; zeros without words."""
    data = b"\n".join(texts).lower()
    begins = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    found = np.zeros((len(texts), len(model.languages)))
    parts = [(start + at, scores) for at, block in blocks(data) for start, scores in [word_scores(block, model.weights)]]
    if parts and sum(len(start) for start, _ in parts):
        start, scores = (np.concatenate(x) for x in zip(*parts))
        number = np.searchsorted(begins, start, side="right") - 1
        likelihood = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
        first = np.append(True, number[1:] != number[:-1])
        states, _, _ = posterior(likelihood, first, np.exp(model.moves), np.ones(len(model.languages)))
        for y in range(len(model.languages)):
            found[:, y] = np.bincount(number, states[:, y], minlength=len(texts))
        found /= np.maximum(found.sum(axis=1, keepdims=True), 1e-300)
    return found


def quotas(sizes: dict[str, int]) -> dict[str, int]:
    """Rows to take of each language; what small languages leave over goes to the others."""
    out, left = {}, TRAINING_ROWS
    for i, (lang, n) in enumerate(sorted(sizes.items(), key=lambda x: (x[1], x[0]))):
        out[lang] = min(n, max(left // (len(sizes) - i), LEAST_ROWS))
        left -= out[lang]
    return out


def train(labelled: DataFrame) -> Model:
    """``labelled`` has doc_id, text and lang. A passage of each of a bounded number of rows of each language is collected."""
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - PASSAGE + 1, F.lit(1))) + 1
    rows = rows.select("lang", F.substring("text", start.cast("int"), F.lit(PASSAGE)).alias("text"), F.xxhash64("doc_id", "lang", "text").alias("order"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Model([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros((1, 1)))
    left = quotas(sizes)
    bound = {lang: hash_bound(n, sizes[lang]) for lang, n in left.items()}
    bounds = F.create_map(*[F.lit(x) for pair in bound.items() for x in pair])
    near, rows = rows.where(F.col("order") <= bounds[F.col("lang")]).distinct().collect(), []
    for r in sorted(near, key=lambda r: (r.order, r.text)):
        if left[r.lang]:
            left[r.lang] -= 1
            rows.append(r)
    # Many copies of one text can all have a hash beyond the bound.
    return fit([r.text.encode() for r in rows], [r.lang for r in rows]) if rows else Model([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros((1, 1)))


def identify(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Columns (doc_id, held_out, lang_pred, score), one row per row of ``docs``.

    Only rows for which ``learn_from`` holds are learned from, and only their text
    and lang. ``score`` is the share of the text's words, by probability, that
    are in the predicted language. A null text, or one without letters, is "und"
    with score 0. So is every text if there is nothing to learn from.
    """
    learn_from = F.coalesce(learn_from, F.lit(True))
    model = train(docs.where(learn_from))
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            found = [np.zeros((0, len(model.languages)))] + [shares(texts[a:b], model) for a, b in portions([len(t) for t in texts])]
            found = np.concatenate(found)
            best = found.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array([model.languages[i] for i in best], pa.string()), pa.array(found.max(axis=1)), batch["letters"]],
                names=["doc_id", "held_out", "lang_pred", "score", "letters"],
            )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", (~learn_from).alias("held_out"), letters.alias("letters"), "text")
    kind = dict(docs.dtypes)["doc_id"]
    found = rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, lang_pred string, score double, letters boolean")
    known = F.col("letters") & (F.col("score") > 0)
    return found.select(
        "doc_id", "held_out", F.when(known, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.least(F.round("score", 6), F.lit(1.0))).otherwise(0.0).alias("score"),
    )
