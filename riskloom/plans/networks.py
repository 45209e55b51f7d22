"""Network jobs: training, curves, grid search and branch variants on the feature matrix.

All jobs encode the clean base with features fitted on the fit period,
train on fit-period rows with balanced class weights, stop early on the
selection period, and score the later crashes. The feature matrix and the
fixed-partition training rows are stored once per job so every epoch reads
storage, not the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as FE
from riskloom.operators import metrics as M
from riskloom.operators import network as N
from riskloom.plans import design
from riskloom.session import materialize, ship_library

INCUMBENT = N.NetConfig(hidden=(64, 32), dropout=0.35, l2=3e-4, learning_rate=5e-4)
# Search grid: hidden layers, dropout, L2, learning rate (batch 64 throughout).
GRID = {
    "a_32_16": N.NetConfig(hidden=(32, 16), dropout=0.25, l2=1e-4, learning_rate=1e-3),
    "b_64_32": INCUMBENT,
    "c_32": N.NetConfig(hidden=(32,), dropout=0.20, l2=1e-4, learning_rate=5e-4),
}
SEEDS = (42, 314, 2718)
LATER = "2023-01-01"


def design_matrix(spark: SparkSession, root: str, before: str | None = None) -> tuple[DataFrame, FE.FeatureState]:
    """Stored (crash_code, role, label, event_date, features) of the base crashes dated earlier than ``before``, or all, and the fitted state."""
    derived, state = design.fitted_state(spark, root, before)
    m = FE.transform_features(derived, state, ["crash_code", "role", "label", "event_date"])
    return materialize(m, "network_matrix"), state


def with_class_weights(rows: DataFrame) -> DataFrame:
    """Balanced weights n / (2 * class count) from the rows themselves (two numbers on the driver)."""
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    w = {k: total / (2.0 * v) for k, v in counts.items()}
    return rows.withColumn("weight", F.when(F.col("label") == 1, F.lit(w.get(1, 1.0))).otherwise(F.lit(w.get(0, 1.0))))


def training_sets(spark: SparkSession, root: str, train_roles=("fit",), valid_roles=("select",), before: str | None = None):
    ship_library(spark)
    matrix, state = design_matrix(spark, root, before)
    train = with_class_weights(matrix.where(F.col("role").isin(*train_roles)))
    fixed = N.prepare_rows(train, "crash_code")
    valid = matrix.where(F.col("role").isin(*valid_roles))
    return matrix, state, fixed, valid


def _fit(spark, root, trials, settings=None, **kw):
    matrix, state, train, valid = training_sets(spark, root, **kw)
    states, history = N.train_trials(train, valid, trials, settings or N.TrainSettings())
    return matrix, state, states, history


def _scored_later(matrix: DataFrame, weights) -> DataFrame:
    later = matrix.where(F.col("event_date") >= F.lit(LATER).cast("date"))
    return N.score_rows(later, weights, ["crash_code", "role", "label"])


def train_risk_network(spark: SparkSession, root: str, config: N.NetConfig = INCUMBENT, seed: int = 42) -> DataFrame:
    """The incumbent network fitted on 2021, early-stopped on 2022; scores of crashes from 2023 on."""
    matrix, _, states, _ = _fit(spark, root, [N.Trial("network", config, seed)])
    s = states["network"]
    out = _scored_later(matrix, s.weights)
    return out.withColumn("best_epoch", F.lit(s.best_epoch)).withColumn("model", F.lit(config.name()))


def early_stopping_curve(spark: SparkSession, root: str, config: N.NetConfig = INCUMBENT, seed: int = 42) -> DataFrame:
    """Per-epoch training and validation average precision of the incumbent fit, and the epoch kept."""
    _, _, states, history = _fit(spark, root, [N.Trial("network", config, seed)], N.TrainSettings(training_curve=True))
    best = states["network"].best_epoch
    rows = [(h["epoch"], h["train_ap"], h["valid_ap"], h["learning_rate"], h["epoch"] == best) for h in history]
    return spark.createDataFrame(rows, "epoch int, train_ap double, valid_ap double, learning_rate double, best boolean")


def run_table(spark: SparkSession, matrix: DataFrame, states: dict, history: list[dict], valid_role: str = "select",
              role_col: str = "role") -> DataFrame:
    """One row per trial: best epoch, epochs run, threshold chosen on validation scores and validation metrics."""
    valid = matrix.where(F.col(role_col) == valid_role)
    scored = N.score_trials(valid.withColumn("part", F.lit("valid")), {k: s.weights for k, s in states.items()})
    scored = scored.withColumnRenamed("key", "crash_code")
    t = M.choose_threshold(scored, ["trial_id"]).select("trial_id", "threshold")
    j = scored.join(F.broadcast(t), "trial_id")
    c = M.with_prf(M.confusion(j, ["trial_id", "threshold"], F.col("threshold")))
    metrics = c.join(M.ranking_metrics(j, ["trial_id"]), "trial_id").join(M.brier(j, ["trial_id"]), "trial_id")
    ran: dict[str, int] = {}
    for h in history:
        ran[h["trial_id"]] = max(ran.get(h["trial_id"], 0), h["epoch"])
    meta = spark.createDataFrame(
        [(k, k.split("/")[0], s.trial.config.name(), s.trial.config.dropout, s.trial.config.l2, s.trial.config.learning_rate,
          s.trial.seed, s.best_epoch, ran.get(k, 0), N.parameter_count(s.weights, s.trial.config)) for k, s in states.items()],
        "trial_id string, config_id string, hidden_layers string, dropout double, l2 double, learning_rate double, seed int, "
        "best_epoch int, epochs_ran int, parameters int",
    )
    return meta.join(metrics, "trial_id").select(
        "trial_id", "config_id", "hidden_layers", "dropout", "l2", "learning_rate", "seed", "best_epoch", "epochs_ran", "parameters",
        "threshold", F.col("average_precision").alias("pr_auc"), "roc_auc", "f1", "precision", "recall", "brier",
    )


def grid_trials() -> list[N.Trial]:
    return [N.Trial(f"{cid}/{seed}", cfg, seed) for cid, cfg in GRID.items() for seed in SEEDS]


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Every configuration of the grid with seeds 42, 314 and 2718, all advancing in the same passes.

    One row per run: best epoch, epochs run, the threshold chosen on the
    validation scores and validation metrics at that threshold.
    """
    matrix, _, states, history = _fit(spark, root, grid_trials())
    return run_table(spark, matrix, states, history).drop("trial_id")


def epoch_curve(spark: SparkSession, root: str, epochs: int = 70, config: N.NetConfig = INCUMBENT) -> DataFrame:
    """A fixed number of epochs without stopping, three seeds; median and range of both curves per epoch."""
    trials = [N.Trial(f"seed_{s}", config, s) for s in SEEDS]
    settings = N.TrainSettings(max_epochs=epochs, early_stopping=False, plateau_patience=10**9, training_curve=True)
    _, _, _, history = _fit(spark, root, trials, settings)
    h = spark.createDataFrame(history, N.HISTORY_SCHEMA)
    return h.groupBy("epoch").agg(
        F.median("train_ap").alias("train_ap_median"), F.min("train_ap").alias("train_ap_min"), F.max("train_ap").alias("train_ap_max"),
        F.median("valid_ap").alias("valid_ap_median"), F.min("valid_ap").alias("valid_ap_min"), F.max("valid_ap").alias("valid_ap_max"),
    )


def _runs(idx: list[int]) -> list[tuple[int, int]]:
    """Contiguous [start, end) runs of sorted indices."""
    out: list[tuple[int, int]] = []
    for i in idx:
        if out and out[-1][1] == i:
            out[-1] = (out[-1][0], i + 1)
        else:
            out.append((i, i + 1))
    return out


def branch_config(state: FE.FeatureState, context_units: int = 24, count_units: int = 8, joint_units: int = 16,
                  dropout: float = 0.25) -> N.NetConfig:
    """Two branches in the first layer: vehicle counts to their own units, every other input to the rest."""
    names = state.feature_names()
    counts = {f"num__{c}" for c in FE.COUNT_INPUTS}
    total = context_units + count_units
    blocks = []
    for is_count, units in ((False, (0, context_units)), (True, (context_units, total))):
        idx = [i for i, n in enumerate(names) if (n in counts) == is_count]
        blocks += [(run, units) for run in _runs(idx)]
    return N.NetConfig(hidden=(total, joint_units), dropout=dropout, l2=INCUMBENT.l2, learning_rate=INCUMBENT.learning_rate, blocks=tuple(blocks))


def multibranch_network(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Context and vehicle-count branches joined before the output; scores of crashes from 2023 on."""
    ship_library(spark)
    matrix, state = design_matrix(spark, root)
    cfg = branch_config(state)
    train = with_class_weights(matrix.where(F.col("role") == "fit"))
    fixed = N.prepare_rows(train, "crash_code")
    states, _ = N.train_trials(fixed, matrix.where(F.col("role") == "select"), [N.Trial("multibranch", cfg, seed)], N.TrainSettings())
    s = states["multibranch"]
    return _scored_later(matrix, s.weights).withColumn("best_epoch", F.lit(s.best_epoch)).withColumn(
        "parameters", F.lit(N.parameter_count(s.weights, cfg))
    )


def embedding_width(size: int) -> int:
    """Embedding width of a field with ``size`` levels: min(8, max(2, round(sqrt(size + 1))))."""
    return min(8, max(2, round((size + 1) ** 0.5)))


def embedding_config(state: FE.FeatureState, trunk: tuple[int, ...] = (64, 32)) -> N.NetConfig:
    """A linear first layer: each numeric input scaled on its own unit, each one-hot field
    projected to its own embedding; then the dense trunk."""
    names = state.feature_names()
    blocks = []
    unit = 0
    n_numeric = len(FE.SCALED_INPUTS) + len(FE.PASS_THROUGH)
    for i in range(n_numeric):
        blocks.append(((i, i + 1), (unit, unit + 1)))
        unit += 1
    start = n_numeric
    for fld in FE.ONE_HOT_FIELDS:
        size = len(state.vocabularies[fld])
        if size == 0:
            continue
        width = embedding_width(size)
        blocks.append(((start, start + size), (unit, unit + width)))
        start += size
        unit += width
    if start != len(names):
        raise ValueError("feature layout does not match the vocabularies")
    return N.NetConfig(hidden=(unit, *trunk), dropout=INCUMBENT.dropout, l2=INCUMBENT.l2,
                       learning_rate=INCUMBENT.learning_rate, blocks=tuple(blocks), linear_first=True)


def embedding_network(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """One learned embedding per categorical field beside the numeric inputs; scores of crashes from 2023 on."""
    ship_library(spark)
    matrix, state = design_matrix(spark, root)
    cfg = embedding_config(state)
    train = with_class_weights(matrix.where(F.col("role") == "fit"))
    fixed = N.prepare_rows(train, "crash_code")
    states, _ = N.train_trials(fixed, matrix.where(F.col("role") == "select"), [N.Trial("embedding", cfg, seed)], N.TrainSettings())
    s = states["embedding"]
    later = matrix.where(F.col("event_date") >= F.lit(LATER).cast("date"))
    out = N.score_rows(later, s.weights, ["crash_code", "role", "label"], linear_first=True)
    return out.withColumn("best_epoch", F.lit(s.best_epoch)).withColumn("parameters", F.lit(N.parameter_count(s.weights, cfg)))


# Architectures of the capacity sweep (hidden layer widths), all with the
# incumbent's dropout, L2 and learning rate.
CAPACITY_ARCHITECTURES = [(32,), (64,), (128,), (32, 16), (64, 32), (128, 64), (256, 128), (64, 32, 16), (128, 64, 32)]


def summarize_runs(runs: DataFrame, incumbent: str) -> DataFrame:
    """Median and IQR of five validation metrics per configuration, and the margin over the incumbent."""
    metrics = ["pr_auc", "roc_auc", "f1", "brier", "precision"]
    aggs = []
    for m in metrics:
        aggs += [F.median(m).alias(f"{m}_median"), (F.percentile(m, 0.75) - F.percentile(m, 0.25)).alias(f"{m}_iqr")]
    g = runs.groupBy("config_id", "hidden_layers", "dropout", "l2").agg(
        F.first("parameters").alias("parameters"), F.count(F.lit(1)).cast("int").alias("runs"), *aggs)
    row = g.where(F.col("config_id") == incumbent).select("pr_auc_median").first()
    base = None if row is None else row[0]
    return g.withColumn("pr_auc_margin", F.col("pr_auc_median") - F.lit(base).cast("double"))


def _experiment(spark: SparkSession, root: str, configs: dict[str, N.NetConfig], incumbent: str) -> DataFrame:
    trials = [N.Trial(f"{cid}/{seed}", cfg, seed) for cid, cfg in configs.items() for seed in SEEDS]
    matrix, _, states, history = _fit(spark, root, trials)
    runs = materialize(run_table(spark, matrix, states, history), "experiment_runs")
    return summarize_runs(runs, incumbent)


def capacity_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Nine architectures x three seeds trained in shared passes; summary per architecture."""
    configs = {
        "-".join(map(str, h)): N.NetConfig(hidden=h, dropout=INCUMBENT.dropout, l2=INCUMBENT.l2, learning_rate=INCUMBENT.learning_rate)
        for h in CAPACITY_ARCHITECTURES
    }
    return _experiment(spark, root, configs, INCUMBENT.name())


def regularization_ablation(spark: SparkSession, root: str) -> DataFrame:
    """L2 on or off x dropout on or off for the incumbent architecture, three seeds each; summary per setting."""
    configs = {}
    for l2_on in (True, False):
        for drop_on in (True, False):
            cid = f"l2_{'on' if l2_on else 'off'}__dropout_{'on' if drop_on else 'off'}"
            configs[cid] = N.NetConfig(hidden=INCUMBENT.hidden, dropout=INCUMBENT.dropout if drop_on else 0.0,
                                       l2=INCUMBENT.l2 if l2_on else 0.0, learning_rate=INCUMBENT.learning_rate)
    return _experiment(spark, root, configs, "l2_on__dropout_on")


# Epochs for each share of the rows: enough to compare shares, not to train to the end.
SAMPLE_EPOCHS = 14


def sample_size_curve(spark: SparkSession, root: str, fractions: tuple[float, ...] = (0.25, 0.5, 0.75, 1.0),
                      settings: N.TrainSettings | None = None) -> DataFrame:
    """Validation quality when training on growing shares of the fit rows, three seeds each.

    Each share is a reproducible sample (a portable hash of the crash code
    below the share), so a smaller sample is contained in every larger one;
    features stay fitted on all fit rows. Shares whose sample holds a single
    class are skipped. One summary row per share.
    """
    from riskloom.functions.stats import portable_uniform_int

    ship_library(spark)
    matrix, _ = design_matrix(spark, root)
    u = portable_uniform_int(7, F.col("crash_code")).cast("double") / float(1 << 52)
    fit = materialize(matrix.where(F.col("role") == "fit").withColumn("u", u), "sample_curve_fit")
    valid = matrix.where(F.col("role") == "select")
    # All shares train in the same passes; each trial skips the rows outside its share.
    counts = fit.agg(*[F.count_if((F.col("u") < s) & (F.col("label") == y)).alias(f"{i}_{y}") for i, s in enumerate(fractions) for y in (0, 1)]).first()
    trials = []
    for i, share in enumerate(fractions):
        no, yes = counts[f"{i}_0"], counts[f"{i}_1"]
        if no and yes:
            weights = ((no + yes) / (2.0 * no), (no + yes) / (2.0 * yes))
            trials += [N.Trial(f"{share}/{s}", INCUMBENT, s, share, weights) for s in SEEDS]
    if not trials:
        raise ValueError("no share of the fit rows holds both classes")
    train = N.prepare_rows(with_class_weights(fit), "crash_code")
    states, history = N.train_trials(train, valid, trials, settings or N.TrainSettings(max_epochs=SAMPLE_EPOCHS))
    runs = run_table(spark, matrix, states, history).withColumn("share", F.split_part("trial_id", F.lit("/"), F.lit(1)).cast("double"))
    return runs.groupBy("share").agg(
        F.count(F.lit(1)).cast("int").alias("runs"), F.median("pr_auc").alias("pr_auc_median"),
        (F.percentile("pr_auc", 0.75) - F.percentile("pr_auc", 0.25)).alias("pr_auc_iqr"),
        F.median("roc_auc").alias("roc_auc_median"), F.median("f1").alias("f1_median"), F.median("brier").alias("brier_median"),
    )
