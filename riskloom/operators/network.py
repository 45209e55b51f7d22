"""A class-weighted feed-forward classifier trained data-parallel on Spark.

Model: dense ReLU layers with inverted dropout after each hidden layer, L2 on
the hidden kernels, and one sigmoid output; loss is the class-weighted binary
cross-entropy, optimized with Adam in mini-batches. Weights start
Glorot-uniform, biases at zero. An optional mask on the first kernel makes
it block-structured (separate branches for groups of inputs).

Training is local SGD: the training rows lie in parts of limited size. Every epoch
broadcasts the weights and Adam moments of all trials; for each part and trial a
task runs seeded mini-batch steps from that common start. The results are averaged
per trial, weighted by row count, so the driver only holds model-sized vectors.
With one part this is ordinary Adam. Trials don't touch each other, so they share
tasks only where there are more parts than cores. Tasks compute in single precision
and averages are taken in double precision. Per epoch the model scores the
validation rows (and the training rows, if their curve is wanted) in one pass for
all trials; labels are counted in fine bins of the score, from which the average
precision of each trial follows. Early stopping on validation average precision,
learning-rate halving on plateaus and best weights restored are decided on the
driver from those few numbers.

Rows are turned into compressed blocks of arrays once, as each epoch reads them again.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from riskloom.session import ensure_checkpoint_dir

ADAM_B1, ADAM_B2, ADAM_EPS = 0.9, 0.999, 1e-7
#: Most training rows in one part, on average.
SHARD_ROWS = 1 << 16


@dataclass(frozen=True)
class NetConfig:
    """Architecture and optimizer settings of one network."""

    hidden: tuple[int, ...] = (64, 32)
    dropout: float = 0.35
    l2: float = 3e-4
    learning_rate: float = 5e-4
    batch_size: int = 64
    # First-layer blocks: ((first input, end input), (first unit, end unit)) pairs; empty means dense.
    blocks: tuple[tuple[tuple[int, int], tuple[int, int]], ...] = ()
    # A linear first layer (no activation, no dropout): embeddings of one-hot blocks.
    linear_first: bool = False

    def name(self) -> str:
        return "-".join(str(h) for h in self.hidden)


@dataclass(frozen=True)
class Trial:
    trial_id: str
    config: NetConfig
    seed: int
    # With a share, the trial learns only from rows whose column ``u`` is below it, with these weights for labels 0 and 1.
    share: float | None = None
    label_weights: tuple[float, float] = (1.0, 1.0)


@dataclass
class TrainSettings:
    max_epochs: int = 180
    patience: int = 20
    plateau_patience: int = 8
    plateau_factor: float = 0.5
    min_learning_rate: float = 1e-5
    early_stopping: bool = True
    # Least number of parts of the training rows that are trained side by side and averaged after each epoch.
    # There are more if a part would have more rows than ``SHARD_ROWS``. The result depends on the parts, but not on the cluster's size.
    shards: int = 4
    # Also measure the average precision on training rows after each epoch.
    training_curve: bool = False


@dataclass
class TrialState:
    trial: Trial
    weights: list[np.ndarray]
    m: list[np.ndarray]
    v: list[np.ndarray]
    steps: int = 0
    learning_rate: float = 0.0
    best_ap: float = -1.0
    best_epoch: int = 0
    best_weights: list[np.ndarray] = field(default_factory=list)
    since_best: int = 0
    since_improve_lr: int = 0
    stopped: bool = False


def first_layer_mask(config: NetConfig, n_inputs: int) -> np.ndarray | None:
    if not config.blocks:
        return None
    mask = np.zeros((n_inputs, config.hidden[0]))
    for (i0, i1), (u0, u1) in config.blocks:
        mask[i0:i1, u0:u1] = 1.0
    return mask


def init_weights(config: NetConfig, n_inputs: int, seed: int) -> list[np.ndarray]:
    """Glorot-uniform kernels and zero biases: [W1, b1, ..., Wout, bout]."""
    rng = np.random.default_rng(seed)
    sizes = [n_inputs, *config.hidden, 1]
    out = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        limit = math.sqrt(6.0 / (a + b))
        out += [rng.uniform(-limit, limit, size=(a, b)), np.zeros(b)]
    mask = first_layer_mask(config, n_inputs)
    if mask is not None:
        out[0] = out[0] * mask
    return out


def raw_logit(x: np.ndarray, weights: Sequence[np.ndarray], linear_first: bool = False) -> np.ndarray:
    """Output-layer pre-activation; hidden layers are ReLU except a linear first layer when asked."""
    h = x
    n_layers = len(weights) // 2
    for i in range(n_layers):
        z = h @ weights[2 * i] + weights[2 * i + 1]
        h = z if i == n_layers - 1 or (i == 0 and linear_first) else np.maximum(z, 0.0)
    return h[:, 0]


def forward(x: np.ndarray, weights: Sequence[np.ndarray], linear_first: bool = False) -> np.ndarray:
    """Inference: probability of the positive class."""
    return 1.0 / (1.0 + np.exp(-raw_logit(x, weights, linear_first)))


def gradients(x: np.ndarray, y: np.ndarray, w: np.ndarray, weights: Sequence[np.ndarray], config: NetConfig,
              rng: np.random.Generator, mask: np.ndarray | None, out: list[np.ndarray] | None = None) -> list[np.ndarray]:
    """Gradient of mean weighted cross-entropy plus L2 on hidden kernels, with dropout; written to ``out`` if given."""
    n_layers = len(weights) // 2
    grads = [np.empty_like(a) for a in weights] if out is None else out
    scale = weights[0].dtype.type(1.0 / (1.0 - config.dropout))
    acts, h = [x], x
    for i in range(n_layers):
        h = h @ weights[2 * i]
        h += weights[2 * i + 1]
        if i < n_layers - 1:
            if i or not config.linear_first:
                np.maximum(h, 0, out=h)
                if config.dropout > 0:
                    h *= (rng.random(h.shape) >= config.dropout) * scale
            acts.append(h)
    # The logistic function by tanh, which never overflows.
    delta = ((0.5 + 0.5 * np.tanh(0.5 * h[:, 0]) - y) * (w / len(y)))[:, None]
    for i in reversed(range(n_layers)):
        np.matmul(acts[i].T, delta, out=grads[2 * i])
        np.sum(delta, axis=0, out=grads[2 * i + 1])
        if i < n_layers - 1 and config.l2:
            grads[2 * i] += (2.0 * config.l2) * weights[2 * i]
        if i > 0:
            delta = delta @ weights[2 * i].T
            if i > 1 or not config.linear_first:
                # Only units that are above zero and not dropped pass anything on.
                delta *= (acts[i] > 0) * scale
    if mask is not None:
        grads[0] *= mask
    return grads


def adam_epoch(x, y, w, weights, m, v, steps, lr, config: NetConfig, rng, mask):
    """One pass over the rows in shuffled mini-batches, in the precision of ``x``; returns updated (weights, m, v, steps)."""
    # All arrays of a model lie in one vector, so a step updates them together.
    flat, m, v = (np.concatenate([a.ravel() for a in arrays]).astype(x.dtype) for arrays in (weights, m, v))
    ends = np.cumsum([a.size for a in weights])[:-1]

    def shaped(vector):
        return [part.reshape(a.shape) for part, a in zip(np.split(vector, ends), weights)]

    # The moments are kept without their constant factors, which the step size takes in.
    m /= 1.0 - ADAM_B1
    v /= 1.0 - ADAM_B2
    root = math.sqrt(1.0 - ADAM_B2)
    g, change = np.empty_like(flat), np.empty_like(flat)
    now, grads = shaped(flat), shaped(g)
    y, w = y.astype(x.dtype), w.astype(x.dtype)
    order = rng.permutation(len(y))
    for start in range(0, len(order), config.batch_size):
        idx = order[start:start + config.batch_size]
        gradients(x.take(idx, 0), y[idx], w[idx], now, config, rng, mask, grads)
        steps += 1
        m *= ADAM_B1
        m += g
        v *= ADAM_B2
        g *= g
        v += g
        np.sqrt(v, out=change)
        change += ADAM_EPS / root
        np.divide(m, change, out=change)
        change *= lr * math.sqrt(1.0 - ADAM_B2 ** steps) / (1.0 - ADAM_B1 ** steps) * (1.0 - ADAM_B1) / root
        flat -= change
    m *= 1.0 - ADAM_B1
    v *= 1.0 - ADAM_B2
    return shaped(flat), shaped(m), shaped(v), steps


def _matrix(pdf: pd.DataFrame) -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros((0, 0))
    return np.stack(pdf["features"].to_numpy()).astype(np.float64)


def in_blocks(rows: DataFrame) -> DataFrame:
    """The rows as compressed blocks of arrays, partition by partition, written to the checkpoint folder.

    Columns are features, label and, where given, weight, u and part.
    """
    ensure_checkpoint_dir(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = {c: np.asarray(batch[c]) for c in batch.schema.names if c not in ("features", "part")}
            own["features"] = np.asarray(batch["features"].flatten()).reshape(batch.num_rows, -1)
            if "part" in batch.schema.names:
                names = np.asarray(batch["part"].to_pylist())
                own["parts"] = {str(p): np.flatnonzero(names == p) for p in np.unique(names)}
            raw = pickle.dumps(own, protocol=pickle.HIGHEST_PROTOCOL)
            packed = [[own["features"].shape[1]], [len(raw)], [pa.compress(raw, "lz4", asbytes=True)]]
            yield pa.RecordBatch.from_arrays([pa.array(a, t) for a, t in zip(packed, (pa.int32(), pa.int64(), pa.binary()))], names=["width", "size", "block"])

    return rows.mapInArrow(run, "width int, size long, block binary").checkpoint()


def _opened(record) -> dict:
    own = pickle.loads(pa.decompress(bytes(record["block"]), record["size"], "lz4"))
    own["features"] = own["features"].astype(np.float32, copy=False)
    return own


def _side_by_side(blocks: RDD, sizes: dict[str, int]) -> tuple[RDD, list[list[str]]]:
    """The blocks once for each of several groups of trials, so that all cores have work, and these groups.

    ``sizes`` has each trial's number of weights; groups have about as much work each, the largest trials first.
    """
    parts = max(1, blocks.getNumPartitions())
    groups: list[list[str]] = [[] for _ in range(min(len(sizes), math.ceil(4 * blocks.context.defaultParallelism / parts)))]
    load = [0] * len(groups)
    for tid in sorted(sizes, key=lambda t: -sizes[t]):
        least = load.index(min(load))
        groups[least].append(tid)
        load[least] += sizes[tid]
    return blocks.context.union([blocks] * len(groups)), groups


def _single(arrays: Sequence[np.ndarray]) -> list[np.ndarray]:
    """In single precision, as tasks compute."""
    return [a.astype(np.float32) for a in arrays]


def _add_up(results) -> tuple:
    """Sum of (rows, vectors, steps) in the order of their parts, so that it is the same in every run."""
    n, total, steps = 0.0, None, 0
    for _, (n_, vectors, steps_) in sorted(results, key=lambda r: r[0]):
        total = vectors if total is None else [a + b for a, b in zip(total, vectors)]
        n, steps = n + n_, max(steps, steps_)
    return n, total, steps


def _epoch_updates(blocks: RDD, states: dict, epoch: int) -> dict[str, tuple]:
    """Run one local-SGD epoch in every partition for every live trial; average per trial."""
    payload = blocks.context.broadcast({k: (s.trial, *map(_single, (s.weights, s.m, s.v)), s.steps, s.learning_rate) for k, s in states.items()})
    copies, groups = _side_by_side(blocks, {k: parameter_count(s.weights) for k, s in states.items()})
    shards = parts = blocks.getNumPartitions()

    def run(index: int, records: Iterator) -> Iterator[tuple]:
        pid, own_trials = index % shards, groups[index // shards]
        n = dict.fromkeys(own_trials, 0)
        now = {tid: payload.value[tid][1:5] for tid in own_trials}
        # One block of rows is in memory at a time; each goes on from where the last one ended.
        for number, record in enumerate(records):
            own = _opened(record)
            x, y, w = own["features"], own["label"], own["weight"]
            for tid in own_trials:
                trial, *_, lr = payload.value[tid]
                rng = np.random.default_rng([trial.seed, epoch, pid, number])
                rows = (x, y, w)
                if trial.share is not None:
                    used = own["u"] < trial.share
                    rows = (x[used], y[used], np.asarray(trial.label_weights)[y[used].astype(int)])
                n[tid] += len(rows[1])
                now[tid] = adam_epoch(*rows, *now[tid], lr, trial.config, rng, first_layer_mask(trial.config, x.shape[1]))
        for tid, (*arrays, steps) in now.items():
            if n[tid]:
                yield (tid, pid), (float(n[tid]), [a.astype(np.float64) * n[tid] for some in arrays for a in some], steps)

    results = copies.mapPartitionsWithIndex(run)
    while parts > 4:
        # Eight neighbours each are added up on the cluster, until a few are left for the driver.
        results = results.map(lambda r: ((r[0][0], r[0][1] // 8), (r[0][1], r[1]))).groupByKey(min(blocks.context.defaultParallelism, len(states) * math.ceil(parts / 8))).mapValues(_add_up)
        parts = math.ceil(parts / 8)
    found: dict[str, list] = {}
    for (tid, part), result in results.collect():
        found.setdefault(tid, []).append((part, result))
    payload.destroy()
    out = {}
    for tid, own in found.items():
        n, total, steps = _add_up(own)
        k = len(states[tid].weights)
        out[tid] = (*([a / n for a in total[i:i + k]] for i in (0, k, 2 * k)), steps)
    return out


SCORE_SCHEMA = "trial_id string, key string, part string, label int, score double"


def score_trials(rows: DataFrame, weights_by_trial: dict[str, list[np.ndarray]], key: str = "crash_code",
                 part: str = "part", logit: bool = False, linear_first: dict[str, bool] | None = None) -> DataFrame:
    """(trial_id, key, part, label, score) for every row and trial, in one pass."""
    spark = rows.sparkSession
    flags = linear_first or {}
    bc = spark.sparkContext.broadcast({k: (w, flags.get(k, False)) for k, w in weights_by_trial.items()})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _matrix(pdf)
            for tid, (weights, lin) in bc.value.items():
                s = raw_logit(x, weights, lin) if logit else forward(x, weights, lin)
                yield pd.DataFrame({"trial_id": tid, "key": pdf[key].astype(str).to_numpy(), "part": pdf[part].to_numpy(),
                                    "label": pdf["label"].to_numpy(dtype=np.int32), "score": s})

    cols = rows.select(F.col(key).cast("string").alias(key), F.col(part).cast("string").alias(part),
                       F.coalesce(F.col("label").cast("int"), F.lit(0)).alias("label"), "features")
    return cols.mapInPandas(run, SCORE_SCHEMA)


#: Bins of the raw score between -16 and 16.
SCORE_BINS = 1 << 14


def average_precisions(rows: DataFrame, models: dict[str, tuple[list[np.ndarray], bool]]) -> dict[tuple[str, str], float]:
    """Average precision of each model on each ``part`` of the rows; scores in one fine bin count as equal."""
    return block_precisions(in_blocks(_measured(rows)).rdd, models)


def _measured(rows: DataFrame) -> DataFrame:
    return rows.select("features", F.coalesce(F.col("label").cast("int"), F.lit(0)).alias("label"), "part")


def precision_of(counts: np.ndarray) -> float | None:
    """Average precision from the numbers of negatives and positives in each bin, by ascending score; None without positives."""
    negative, positive = counts.reshape(-1, 2)[::-1].T
    seen = np.maximum(np.cumsum(positive + negative), 1)
    return float((positive * np.cumsum(positive) / seen).sum() / positive.sum()) if positive.sum() else None


def block_precisions(blocks: RDD, models: dict[str, tuple[list[np.ndarray], bool]]) -> dict[tuple[str, str], float]:
    """As :func:`average_precisions`, for rows in blocks.

    Only counts of labels by bin leave a task, so the result doesn't depend on how
    the rows are dealt out.
    """
    bc = blocks.context.broadcast({tid: (_single(weights), linear_first) for tid, (weights, linear_first) in models.items()})
    copies, groups = _side_by_side(blocks, {tid: parameter_count(weights) for tid, (weights, _) in models.items()})
    parts = blocks.getNumPartitions()

    def run(index: int, records: Iterator) -> Iterator[tuple]:
        total: dict[tuple[str, str], np.ndarray] = {}
        for record in records:
            own = _opened(record)
            for tid in groups[index // parts]:
                level = np.clip((raw_logit(own["features"], *bc.value[tid]) + 16) / 32, 0, 1 - 1e-12)
                spot = (level * SCORE_BINS).astype(int) * 2 + own["label"].astype(int)
                for p, used in own["parts"].items():
                    total[tid, p] = total.get((tid, p), 0) + np.bincount(spot[used], minlength=2 * SCORE_BINS)
        yield from total.items()

    sums = copies.mapPartitionsWithIndex(run).reduceByKey(np.add, min(blocks.context.defaultParallelism, 2 * len(models)))
    out = sums.mapValues(precision_of).collectAsMap()
    bc.destroy()
    return {key: value for key, value in out.items() if value is not None}


def prepare_rows(train: DataFrame, key: str) -> DataFrame:
    """The training rows in parts of at most ``SHARD_ROWS`` rows or so, each in a fixed order.

    Parts depend on the rows alone, whatever the number of cores, so the same rows
    give the same network everywhere.
    """
    parts = max(TrainSettings().shards, math.ceil(train.count() / SHARD_ROWS))
    return train.repartition(parts, F.xxhash64(F.col(key))).sortWithinPartitions(F.xxhash64(F.lit(7), F.col(key)), key)


def train_trials(train: DataFrame, valid: DataFrame, trials: Sequence[Trial], settings: TrainSettings,
                 key: str = "crash_code") -> tuple[dict[str, TrialState], list[dict]]:
    """Train every trial; returns final states (best weights restored) and per-epoch history rows.

    ``train`` needs (key, features, label, weight) and is used as given (fix
    its partitioning first, see :func:`prepare_rows`); ``valid`` needs (key,
    features, label).
    """
    used = ["features", "label", "weight", *(["u"] if any(t.share is not None for t in trials) else [])]
    stored = in_blocks(train.select(*used, F.lit("train").alias("part")))
    first = stored.select("width").first()
    if first is None:
        raise ValueError("no training rows")
    n_inputs = first[0]
    blocks = stored.rdd
    states = {
        t.trial_id: TrialState(t, init_weights(t.config, n_inputs, t.seed), [], [], learning_rate=t.config.learning_rate)
        for t in trials
    }
    for s in states.values():
        s.m = [np.zeros_like(a) for a in s.weights]
        s.v = [np.zeros_like(a) for a in s.weights]
    history: list[dict] = []
    measured = in_blocks(_measured(valid.withColumn("part", F.lit("valid")))).rdd
    if settings.training_curve:
        measured = measured.union(blocks)
    for epoch in range(1, settings.max_epochs + 1):
        live = {k: s for k, s in states.items() if not s.stopped}
        if not live:
            break
        updates = _epoch_updates(blocks, live, epoch)
        for tid, (w_, m_, v_, steps) in updates.items():
            s = states[tid]
            s.weights, s.m, s.v, s.steps = w_, m_, v_, steps
        got = block_precisions(measured, {k: (s.weights, s.trial.config.linear_first) for k, s in live.items()})
        for tid, s in live.items():
            tr, va = got.get((tid, "train")), got.get((tid, "valid"))
            history.append({"trial_id": tid, "epoch": epoch, "train_ap": tr, "valid_ap": va, "learning_rate": s.learning_rate})
            va = -1.0 if va is None else va
            if va > s.best_ap:
                s.best_ap, s.best_epoch, s.best_weights, s.since_best, s.since_improve_lr = va, epoch, [a.copy() for a in s.weights], 0, 0
            else:
                s.since_best += 1
                s.since_improve_lr += 1
                if s.since_improve_lr >= settings.plateau_patience:
                    s.learning_rate = max(settings.min_learning_rate, s.learning_rate * settings.plateau_factor)
                    s.since_improve_lr = 0
                if settings.early_stopping and s.since_best >= settings.patience:
                    s.stopped = True
    for s in states.values():
        if settings.early_stopping and s.best_weights:
            s.weights = s.best_weights
        s.stopped = True
    return states, history


def score_rows(rows: DataFrame, weights: list[np.ndarray], keep: Sequence[str], logit: bool = False,
               linear_first: bool = False) -> DataFrame:
    """``keep`` columns plus ``score`` from one model, as an Arrow-batched pass with broadcast weights."""
    spark = rows.sparkSession
    bc = spark.sparkContext.broadcast(weights)
    out_schema = StructType([*[rows.schema[c] for c in keep], StructField("score", DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _matrix(pdf)
            s = raw_logit(x, bc.value, linear_first) if logit else forward(x, bc.value, linear_first)
            if not np.all(np.isfinite(s)):
                raise ValueError("non-finite model output")
            out = pdf[list(keep)].copy()
            out["score"] = s
            yield out

    return rows.select(*keep, "features").mapInPandas(run, out_schema)


def parameter_count(weights: Sequence[np.ndarray], config: NetConfig | None = None) -> int:
    total = sum(a.size for a in weights)
    if config is not None and config.blocks:
        total -= int((weights[0] == 0).sum())
    return int(total)


HISTORY_SCHEMA = StructType([
    StructField("trial_id", StringType()), StructField("epoch", IntegerType()), StructField("train_ap", DoubleType()),
    StructField("valid_ap", DoubleType()), StructField("learning_rate", DoubleType()),
])
