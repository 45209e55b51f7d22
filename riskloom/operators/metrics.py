"""Evaluation of scored rows: threshold metrics, exact ranking metrics, bins.

Every operator takes a DataFrame with group columns, a ``score`` and a 0/1
``label``, so models, seeds, years, segments and bootstrap replicates share
one implementation. Predictions are always ``score >= threshold``.

Ranking metrics (average precision, ROC AUC, curves) aggregate rows to
distinct scores first and take running sums with the two-level prefix sum of
``riskloom.operators.ranking``, so no window holds a whole group.
Threshold grids are bounded (at most a hundred cells), so their running sums
run over the aggregated grid only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.stats import f1_score, safe_ratio, wilson_bounds
from riskloom.operators.joins import join_groups
from riskloom.operators.ranking import prefix_totals


def edge_bin(x: Column, k: int, right_closed: bool = False) -> Column:
    """Index of the equal-width bin of x in [0, 1] with edges i/k computed exactly.

    Left-closed bins [i/k, (i+1)/k) are numbered 0..k-1 with the last closed
    at 1. Right-closed bins (i/k, (i+1)/k] are numbered 1..k with the first
    closed at 0. The floor of x*k is corrected against the exact edges, so a
    value equal to an edge always lands on the side the edge belongs to.
    """
    kk = float(k)
    if not right_closed:
        b = F.floor(x * kk)
        b = F.when(x < b / kk, b - 1).when(x >= (b + 1) / kk, b + 1).otherwise(b)
        return F.least(F.greatest(b, F.lit(0)), F.lit(k - 1)).cast("int")
    c = F.ceil(x * kk)
    c = F.when(x <= (c - 1) / kk, c - 1).when(x > c / kk, c + 1).otherwise(c)
    return F.least(F.greatest(c, F.lit(1)), F.lit(k)).cast("int")


def confusion(df: DataFrame, group_cols: Sequence[str], threshold: Column | float) -> DataFrame:
    """tp, fp, fn, tn, n, positives per group at ``score >= threshold``."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.col("score") >= t
    y = F.col("label") == 1

    def cnt(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        cnt(y).alias("positives"),
        cnt(pred & y).alias("tp"),
        cnt(pred & ~y).alias("fp"),
        cnt(~pred & y).alias("fn"),
        cnt(~pred & ~y).alias("tn"),
    )


def with_prf(df: DataFrame) -> DataFrame:
    p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return df.withColumn("precision", p).withColumn("recall", r).withColumn("f1", f1_score(F.col("precision"), F.col("recall")))


def score_counts(df: DataFrame, group_cols: Sequence[str], weight: str | None = None) -> DataFrame:
    """(group..., score, pos, neg): positives and negatives at each distinct score."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    return df.groupBy(*group_cols, "score").agg(
        F.sum(F.when(F.col("label") == 1, w).otherwise(0.0)).alias("pos"),
        F.sum(F.when(F.col("label") == 1, 0.0).otherwise(w)).alias("neg"),
    )


def curve_points(df: DataFrame, group_cols: Sequence[str], weight: str | None = None) -> DataFrame:
    """Per distinct score s: pos, neg at s and cum_pos, cum_neg for score >= s, with totals."""
    counts = score_counts(df, group_cols, weight)
    cum = prefix_totals(counts, group_cols, "score", ["pos", "neg"], descending=True)
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return join_groups(cum, totals, group_cols)


def ranking_metrics(df: DataFrame, group_cols: Sequence[str], weight: str | None = None) -> DataFrame:
    """Exact average precision (step-wise) and ROC AUC (ties count half) per group.

    Both are null when the group has only one class.
    """
    pts = curve_points(df, group_cols, weight)
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    below_neg = F.col("N") - F.col("cum_neg")
    agg = pts.groupBy(*group_cols).agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(F.col("pos") * prec).alias("ap_num"),
        F.sum(F.col("pos") * (below_neg + 0.5 * F.col("neg"))).alias("auc_num"),
    )
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(
        *group_cols,
        F.when(ok, F.col("ap_num") / F.col("P")).alias("average_precision"),
        F.when(ok, F.col("auc_num") / (F.col("P") * F.col("N"))).alias("roc_auc"),
    )


def calibration_error(df: DataFrame, group_cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Size-weighted mean |mean score - observed rate| over non-empty left-closed bins."""
    b = df.withColumn("__bin", edge_bin(F.col("score"), bins))
    per_bin = b.groupBy(*group_cols, "__bin").agg(
        F.count(F.lit(1)).alias("nb"), F.avg("score").alias("ms"), F.avg("label").alias("ml")
    )
    agg = per_bin.groupBy(*group_cols).agg(
        F.sum(F.col("nb") * F.abs(F.col("ms") - F.col("ml"))).alias("num"), F.sum("nb").alias("n")
    )
    return agg.select(*group_cols, (F.col("num") / F.col("n")).alias("ece"))


def brier(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier"))


def binary_metrics(df: DataFrame, group_cols: Sequence[str], threshold: float | Column = 0.5) -> DataFrame:
    """n, positives, prevalence, precision, recall, F1, AP, ROC AUC, Brier and ECE per group."""
    c = with_prf(confusion(df, group_cols, threshold))
    out = c
    for part in (ranking_metrics(df, group_cols), brier(df, group_cols), calibration_error(df, group_cols)):
        out = join_groups(out, part, group_cols)
    return out.select(
        *group_cols, "n", "positives", (F.col("positives") / F.col("n")).alias("prevalence"),
        "precision", "recall", "f1", "average_precision", "roc_auc", "brier", "ece",
    )


def threshold_sweep(df: DataFrame, group_cols: Sequence[str], ks: Sequence[int], denom: int = 100) -> DataFrame:
    """alerts, tp, precision, recall, F1 at every grid threshold k/denom, per group.

    Rows are aggregated to the grid cell just below their score, then a
    reverse running sum over the (bounded) grid gives counts at or above.
    """
    ks = sorted(int(k) for k in ks)
    lo = ks[0]
    # Highest grid index whose threshold is <= score; lo - 1 when below the grid.
    raw = F.floor(F.col("score") * float(denom))
    j = F.when(F.col("score") < raw / float(denom), raw - 1).when(F.col("score") >= (raw + 1) / float(denom), raw + 1).otherwise(raw)
    step = ks[1] - ks[0] if len(ks) > 1 else 1
    # Snap down to the grid (grids are arithmetic sequences).
    j = F.when(j < lo, F.lit(lo - step)).otherwise(F.least(F.floor((j - lo) / step) * step + lo, F.lit(ks[-1])))
    cells = df.groupBy(*group_cols, j.cast("int").alias("k")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("label").alias("pos")
    )
    totals = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("P"))
    grid = F.array(*[F.struct(F.lit(int(k)).alias("k"), F.lit(k / denom).alias("threshold")) for k in ks])
    dense = totals.select(*group_cols, F.explode(grid).alias("__g")).select(*group_cols, "__g.k", "__g.threshold")
    full = join_groups(dense, cells, [*group_cols, "k"], "left").fillna(0, ["cnt", "pos"])
    w = Window.partitionBy(*group_cols).orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    run = full.select(*group_cols, "k", "threshold", F.sum("cnt").over(w).alias("alerts"), F.sum("pos").over(w).alias("tp"))
    run = join_groups(run, totals, group_cols)
    p = safe_ratio(F.col("tp"), F.col("alerts"))
    r = safe_ratio(F.col("tp"), F.col("P"))
    return run.select(
        *group_cols, "threshold", F.col("alerts").cast("long").alias("alerts"), F.col("tp").cast("long").alias("tp"),
        p.alias("precision"), r.alias("recall"),
        # From the counts, so that equal values are equal to the last digit and ties are seen.
        safe_ratio(2 * F.col("tp"), F.col("alerts") + F.col("P")).alias("f1"),
    )


def choose_threshold(df: DataFrame, group_cols: Sequence[str], ks: Sequence[int] = tuple(range(5, 100, 5))) -> DataFrame:
    """Best F1 on the grid; ties to larger recall, then precision, then threshold."""
    sweep = threshold_sweep(df, group_cols, ks)
    best = sweep.groupBy(*group_cols).agg(
        F.max(F.struct("f1", "recall", "precision", "threshold")).alias("b")
    )
    return best.select(*group_cols, "b.threshold", "b.f1", "b.precision", "b.recall")


def classification_report(df: DataFrame, group_cols: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Per-class, macro and weighted precision / recall / F1 with supports and accuracy."""
    c = confusion(df, group_cols, threshold)
    p1 = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r1 = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    p0 = safe_ratio(F.col("tn"), F.col("tn") + F.col("fn"))
    r0 = safe_ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    c = c.select(
        *group_cols, "n", "tp", "fp", "fn", "tn",
        p1.alias("p1"), r1.alias("r1"), f1_score(p1, r1).alias("f1_1"),
        p0.alias("p0"), r0.alias("r0"), f1_score(p0, r0).alias("f1_0"),
        (F.col("tp") + F.col("fn")).alias("s1"), (F.col("tn") + F.col("fp")).alias("s0"),
        safe_ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
    )

    def row(name, p, r, f, s, tp, fp, fn):
        return F.struct(
            F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
            s.cast("long").alias("support"), tp.cast("long").alias("tp"), fp.cast("long").alias("fp"), fn.cast("long").alias("fn"),
        )

    s0, s1, n = F.col("s0"), F.col("s1"), F.col("n")
    nul = F.lit(None).cast("long")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), s0, F.col("tn"), F.col("fn"), F.col("fp")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), s1, F.col("tp"), F.col("fp"), F.col("fn")),
        row("macro", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (F.col("f1_0") + F.col("f1_1")) / 2, n, nul, nul, nul),
        row(
            "weighted", safe_ratio(F.col("p0") * s0 + F.col("p1") * s1, n), safe_ratio(F.col("r0") * s0 + F.col("r1") * s1, n),
            safe_ratio(F.col("f1_0") * s0 + F.col("f1_1") * s1, n), n, nul, nul, nul,
        ),
    )
    return c.select(*group_cols, F.explode(rows).alias("r"), "accuracy").select(*group_cols, "r.*", "accuracy")


def reliability_table(df: DataFrame, group_cols: Sequence[str], bins: int = 10, min_n: int = 1) -> DataFrame:
    """Mean score, observed rate and Wilson bounds per non-empty right-closed bin."""
    b = df.withColumn("bin", edge_bin(F.col("score"), bins, right_closed=True))
    g = b.groupBy(*group_cols, "bin").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("score").alias("mean_score"), F.sum("label").alias("pos")
    ).where(F.col("n") >= min_n)
    low, high = wilson_bounds("pos", "n")
    return g.select(*group_cols, "bin", "n", "mean_score", (F.col("pos") / F.col("n")).alias("observed"), low.alias("wilson_low"), high.alias("wilson_high"))


def score_histogram(df: DataFrame, group_cols: Sequence[str], bins: int = 40) -> DataFrame:
    """Counts per (group, label, bin) over left-closed bins, every bin present."""
    b = df.withColumn("bin", edge_bin(F.col("score"), bins))
    counts = b.groupBy(*group_cols, "label", "bin").agg(F.count(F.lit(1)).cast("long").alias("n"))
    cells = F.array(*[F.struct(F.lit(lab).alias("label"), F.lit(i).alias("bin")) for lab in (0, 1) for i in range(bins)])
    groups = df.select(*group_cols).distinct()
    dense = groups.select(*group_cols, F.explode(cells).alias("c")).select(*group_cols, "c.label", "c.bin")
    out = dense.join(counts, [*group_cols, "label", "bin"], "left")
    return out.select(*group_cols, "label", "bin", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def ranked_rows(df: DataFrame, group_cols: Sequence[str], key: str, descending: bool) -> DataFrame:
    """Rows with their 1-based position r in (score, key) order and positives up to r."""
    d = df.withColumn("one", F.lit(1)).withColumn("lab", F.col("label").cast("long"))
    return prefix_totals(d, group_cols, "score", ["one", "lab"], descending=descending, tie_cols=[key]).withColumnRenamed(
        "cum_one", "r"
    ).withColumnRenamed("cum_lab", "cum_pos")


def cumulative_gain(df: DataFrame, group_cols: Sequence[str], key: str, shares: Sequence[float] = (0.1, 0.2, 0.3)) -> DataFrame:
    """Share of positives captured at each reviewed share, interpolated linearly."""
    ranked = ranked_rows(df, group_cols, key, descending=True)
    totals = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("P"))
    qs = F.array(*[F.lit(float(q)) for q in shares])
    targets = totals.select(*group_cols, "n", "P", F.explode(qs).alias("reviewed")).withColumn("x", F.col("reviewed") * F.col("n"))
    targets = targets.withColumn("i0", F.floor("x")).withColumn("i1", F.floor("x") + 1)
    pts = ranked.select(*group_cols, "r", "cum_pos")
    j0 = targets.join(pts.withColumnRenamed("r", "i0").withColumnRenamed("cum_pos", "c0"), [*group_cols, "i0"], "left")
    j1 = j0.join(pts.withColumnRenamed("r", "i1").withColumnRenamed("cum_pos", "c1"), [*group_cols, "i1"], "left")
    c0 = F.coalesce(F.col("c0"), F.lit(0)).cast("double")
    c1 = F.coalesce(F.col("c1"), c0).cast("double")
    captured = (c0 + (F.col("x") - F.col("i0")) * (c1 - c0)) / F.col("P")
    return j1.select(*group_cols, "reviewed", F.when(F.col("P") > 0, captured).alias("captured"))


def pr_roc_points(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    pts = curve_points(df, group_cols)
    return pts.select(
        *group_cols, "score",
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("recall"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
    )


def score_quantile_groups(df: DataFrame, group_cols: Sequence[str], key: str, groups: int = 5) -> DataFrame:
    """Equal-count groups by rank: max(1, ceil(g (r - 1) / (n - 1))), 1 when n = 1."""
    ranked = ranked_rows(df, group_cols, key, descending=False)
    totals = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n"))
    j = ranked.join(totals, list(group_cols))
    g = F.when(F.col("__n") <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(F.lit(groups) * (F.col("r") - 1) / (F.col("__n") - 1)))
    )
    j = j.withColumn("group", g.cast("int"))
    agg = j.groupBy(*group_cols, "group").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("score").alias("mean_score"), F.sum("label").alias("pos")
    )
    low, high = wilson_bounds("pos", "n")
    return agg.select(*group_cols, "group", "n", "mean_score", (F.col("pos") / F.col("n")).alias("observed"), low.alias("wilson_low"), high.alias("wilson_high"))


def nearest_k(df: DataFrame, group_cols: Sequence[str], distance: Column, key: str, k: int, salt_buckets: int = 64) -> DataFrame:
    """The k rows of smallest distance per group (ties by key), with position 1..k.

    Two rounds: the top k inside each (group, hash bucket of the key), then the
    top k of those survivors; exact, and no task ever holds a whole group.
    """
    d = df.withColumn("distance", distance).withColumn("__s", F.pmod(F.xxhash64(F.col(key)), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "__s").orderBy("distance", key)
    first = d.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r", "__s")
    w2 = Window.partitionBy(*group_cols).orderBy("distance", key)
    return first.withColumn("position", F.row_number().over(w2).cast("int")).where(F.col("position") <= k)
