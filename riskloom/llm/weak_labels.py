"""Quality of texts, learned without labels from rules of thumb that vote.

Each rule says good, bad or nothing. Expectation-maximisation over how often the
votes occur together estimates how far each rule can be trusted; the votes'
posterior then labels documents, and a linear scorer on hashed runs of bytes
learns from these labels to judge every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import hash_bound, hashed_words, mix_bits, portions, read_portions
from riskloom.session import ensure_checkpoint_dir, ship_library

BUCKETS = 1 << 16
#: Documents that train the scorer, at most: those with the smallest hashes of their texts, half of them good if there are enough.
TRAINING_ROWS = 4000
#: Characters of a passage from each of them; where it starts is set by a hash.
PASSAGE = 3000
#: Documents with a lower probability of being good are rejected.
LEAST_QUALITY = 0.3

_CLASS = np.zeros(256, np.int64)
for _i, _members in enumerate((b"#*$%&|<>{}[]\\^~=+_@", bytes(range(65, 91)), bytes(range(97, 123)), b"!?", b"0123456789" + bytes(range(128, 256))), 1):
    _CLASS[list(_members)] = _i

RULES = ("symbols", "words with symbols", "letters and digits", "capitals", "marks", "repeated words", "vocabulary")


def vocabulary(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, words that repeat the one before, and different words divided by the root of all."""
    number, words = hashed_words(texts)
    n = np.bincount(number, minlength=len(texts))
    again = np.bincount(number[1:][(words[1:] == words[:-1]) & (number[1:] == number[:-1])], minlength=len(texts))
    first = np.unique(mix_bits(words + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    return n, again, np.bincount(number[first], minlength=len(texts)) / np.sqrt(np.maximum(n, 1))


def votes(texts: list[bytes]) -> np.ndarray:
    """1 good, -1 bad, 0 nothing; a row for each text and a column for each rule."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    owner, kind = np.repeat(np.arange(len(texts)), sizes), _CLASS[data]
    seen = np.bincount(owner * 6 + kind, minlength=6 * len(texts)).reshape(-1, 6)
    begins = np.append(True, (kind[:-1] != 1) | (owner[1:] != owner[:-1]))[: len(kind)]
    marked = np.bincount(owner[begins & (kind == 1)], minlength=len(texts))
    n, again, variety = vocabulary(texts)
    some, size, letters = np.maximum(n, 1), np.maximum(sizes, 1), seen[:, 2] + seen[:, 3] + seen[:, 5]
    rule = lambda x, good, bad: np.where(x <= good, 1, np.where(x >= bad, -1, 0))
    return np.stack([
        rule(seen[:, 1] / size, 0.005, 0.03), rule(marked / some, 0.02, 0.2), rule(-letters / size, -0.75, -0.72),
        rule(seen[:, 2] / np.maximum(seen[:, 2] + seen[:, 3], 1), 0.15, 0.5), rule(seen[:, 4] / some, 0.05, 0.3),
        rule(again / some, 0.02, 0.2), np.where(n < 30, 0, rule(-variety, -5, -2.5)),
    ], axis=1)


def accuracies(patterns: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Probability of good for each pattern of votes, by expectation-maximisation."""
    good = np.where((patterns == -1).any(axis=1), 0.1, 0.95)  # at first, any rule's objection counts
    for _ in range(steps):
        evidence = np.zeros(len(good))
        for column in patterns.T:
            shares = np.array([[(counts * w * (column == v)).sum() + 1 for v in (-1, 0, 1)] for w in (1 - good, good)])
            shares /= shares.sum(axis=1, keepdims=True)
            evidence += np.log(shares[1] / shares[0])[column + 1]
        share = np.clip((counts * good).sum() / counts.sum(), 0.01, 0.99)
        good = 1 / (1 + np.exp(-np.clip(evidence + np.log(share / (1 - share)), -30, 30)))
    return good


def runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every run of three bytes within a text."""
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    bucket = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    inner = owner[:-2] == owner[2:]
    return owner[:-2][inner], bucket[inner]


def evidence(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of the runs, each text's divisor, and its lack of different words from 0 to 1.

    The divisor is the number of runs and a constant, so that short texts are judged by less.
    """
    owner, bucket = runs(texts)
    n, _, variety = vocabulary(texts)
    return owner, bucket, np.bincount(owner, minlength=len(texts)) + 100.0, np.where(n < 30, 0, np.clip(1 - variety / 5, 0, 1))


def probability(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Of being good. The last two weights are for a lack of different words and for texts as such."""
    out = [np.zeros(0)]
    for a, b in portions([len(t) for t in texts], 1 << 20):
        owner, bucket, size, lack = evidence(texts[a:b])
        out.append(np.bincount(owner, weights[bucket], minlength=b - a) / size + lack * weights[-2] + weights[-1])
    return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -30, 30)))


def fit(texts: list[bytes], good: np.ndarray, steps: int = 150, rate: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression."""
    owner, bucket, size, lack = evidence(texts)
    cells, n = np.unique(owner * BUCKETS + bucket, return_counts=True)
    owner, bucket = cells // BUCKETS, cells % BUCKETS
    share = n / size[owner]
    weights, seen = np.zeros(BUCKETS + 2), np.full(BUCKETS + 2, 1e-8)
    for _ in range(steps):
        level = np.bincount(owner, share * weights[bucket], minlength=len(texts)) + lack * weights[-2] + weights[-1]
        error = (good - 1 / (1 + np.exp(-np.clip(level, -30, 30)))) / len(texts)
        slope = np.concatenate([np.bincount(bucket, share * error[owner], minlength=BUCKETS), [lack @ error, error.sum()]])
        seen += slope**2
        weights += rate * slope / np.sqrt(seen)
    return weights


def vote_codes(texts: pa.Array) -> pa.Array:
    """The votes on each text as one number, a digit from 0 to 2 for each rule."""
    found = [np.zeros((0, len(RULES)), np.int64)] + [votes([t or b"" for t in part]) for _, part in read_portions(texts)]
    return pa.array(((np.concatenate(found) + 1) * 3 ** np.arange(len(RULES))).sum(axis=1))


def vote_column(text: str):
    return F.arrow_udf(vote_codes, "long")(text)


def train(docs: DataFrame) -> np.ndarray:
    """The votes of all documents are counted; at most 3**7 patterns come to the driver."""
    voted = docs.select(vote_column("text").alias("votes"), F.xxhash64("text").alias("order"), F.col("text"))
    counted = voted.groupBy("votes").agg(F.count("*").alias("count"), F.count_if(F.col("text") != "").alias("filled")).collect()
    if not counted:
        return np.zeros(BUCKETS + 2)
    codes = np.array([r["votes"] for r in counted])
    good = accuracies(codes[:, None] // 3 ** np.arange(len(RULES)) % 3 - 1, np.array([r["count"] for r in counted], float))
    bad_codes = [int(c) for c in codes[good < 0.5]]
    start = F.pmod("order", F.greatest(F.length("text") - PASSAGE + 1, F.lit(1))) + 1
    passage = F.substring("text", start.cast("int"), F.lit(PASSAGE)).alias("text")
    # Hashes are spread evenly, so those up to a bound are enough rows, however many there are. Copies count once.
    filled = [sum(r["filled"] for r in counted if (r["votes"] in bad_codes) == bad) for bad in (True, False)]
    most = F.when(F.col("votes").isin(bad_codes), F.lit(hash_bound(TRAINING_ROWS // 2, filled[0]))).otherwise(F.lit(hash_bound(TRAINING_ROWS // 2, filled[1])))
    near = sorted(voted.where("text != ''").where(F.col("order") <= most).select("votes", "order", passage).distinct().collect(), key=lambda r: (r.order, r.text))
    rows = [r for bad in (True, False) for r in [r for r in near if (r.votes in bad_codes) == bad][: TRAINING_ROWS // 2]]
    if not rows:
        return np.zeros(BUCKETS + 2)
    posterior = dict(zip(codes.tolist(), good))
    return fit([r.text.encode() for r in rows], np.array([posterior[r.votes] for r in rows]))


def quality(docs: DataFrame) -> Column:
    """Probability that a row's text is good, learned from all rows of ``docs``. Null and empty texts have 0."""
    ensure_checkpoint_dir(docs.sparkSession)
    ship_library(docs.sparkSession)
    weights = train(docs)

    def run(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)] + [probability([t or b"" for t in part], weights) for _, part in read_portions(texts)]
        return pa.array(np.round(np.concatenate(found), 6))

    return F.when(F.coalesce(F.trim("text"), F.lit("")) == "", 0.0).otherwise(F.arrow_udf(run, "double")("text"))


def judge(docs: DataFrame) -> DataFrame:
    """Columns (doc_id, quality, kept), one row per row of ``docs``. Equal texts are judged alike."""
    return docs.select("doc_id", quality(docs).alias("quality")).withColumn("kept", F.col("quality") >= LEAST_QUALITY)


def good_only(docs: DataFrame) -> DataFrame:
    """The documents that are good enough."""
    return docs.where(quality(docs) >= LEAST_QUALITY)
