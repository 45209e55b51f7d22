"""Evaluation jobs over frozen model scores joined to the clean crash base.

Scores arrive one row per (crash_code, model, seed). ``scores_with_context``
joins them to labels, time roles and segment attributes; every other job here
is one metrics operator grouped by (model, seed) and whatever else it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import text as T
from riskloom.functions.recode import CRASH_RECODE_RULES, recode
from riskloom.functions.stats import wilson_bounds
from riskloom.operators import metrics as M
from riskloom.operators.joins import bounded_broadcast, join_groups
from riskloom.operators.splits import chronological_split
from riskloom.plans import sql_text as S
from riskloom.plans.ingest import base_of
from riskloom.session import materialize, work_dir
from riskloom.sources.tables import Tables, write_parquet

MS = ["model", "seed"]


def _scores(spark: SparkSession, root: str) -> DataFrame:
    s = Tables(spark, root)("model_scores", ["crash_code", "model", "seed", "score"])
    return s.select(T.clean_key("crash_code").alias("crash_code"), "model", "seed", F.col("score").cast("double").alias("score"))


def context_of(spark: SparkSession, root: str) -> DataFrame:
    """Base attributes each score row is joined with (one row per crash)."""
    base = chronological_split(base_of(spark, root))
    return base.select(
        "crash_code", "event_date", "label", "role", "year", "department", "hour",
        recode("zone", CRASH_RECODE_RULES["zone"]).alias("zone"),
        recode("crash_class", CRASH_RECODE_RULES["class"]).alias("crash_class"),
    )


def scored_context(spark: SparkSession, root: str) -> DataFrame:
    """Scores joined to their crash context, written once to the shared work folder.

    Metric jobs run several aggregates (confusion, ranking, Brier, calibration)
    over the same rows; reading the stored join keeps each from re-deriving
    the clean base and cuts the lineage.
    """
    ctx = context_of(spark, root)
    return materialize(_scores(spark, root).join(ctx, "crash_code"), "scored_context")


def scores_with_context(spark: SparkSession, root: str, orphan_dir: str | None = None) -> DataFrame:
    """Frozen scores with label, role, year and recoded segments; orphans written apart."""
    scores = _scores(spark, root)
    ctx = context_of(spark, root)
    orphans = scores.join(ctx.select("crash_code"), "crash_code", "left_anti")
    write_parquet(orphans, orphan_dir or work_dir(spark, "score_orphans"))
    out = scores.join(ctx, "crash_code")
    return out.select("crash_code", "model", "seed", "score", "label", "role", "year", "department", "zone", "crash_class")


_ROLE_SQL = (
    "CASE WHEN event_date >= DATE '2021-01-01' AND event_date < DATE '2022-01-01' THEN 'fit' "
    "WHEN event_date >= DATE '2022-01-01' AND event_date < DATE '2023-01-01' THEN 'select' "
    "WHEN event_date >= DATE '2023-01-01' AND event_date < DATE '2024-01-01' THEN 'calibrate' "
    "WHEN event_date >= DATE '2024-01-01' AND event_date < DATE '2026-01-01' THEN 'holdout' END"
)

SWC_CTE = (
    "swc AS (SELECT b.crash_code, s.model, s.seed, s.score::DOUBLE AS score, b.label, "
    f"{_ROLE_SQL.replace('event_date', 'b.event_date')} AS role, b.year, b.department, "
    f"{S.recode_field('b.zone', 'zone')} AS zone, {S.recode_field('b.crash_class', 'class')} AS crash_class, "
    "b.event_date, b.hour "
    f"FROM model_scores s JOIN clean_crash_base b ON {S.key('s.crash_code')} = b.crash_code)"
)

SCORES_WITH_CONTEXT_SQL = S.with_base(
    "SELECT crash_code, model, seed, score, label, role, year, department, zone, crash_class FROM swc", SWC_CTE
)


def holdout_scores(spark: SparkSession, root: str) -> DataFrame:
    return scored_context(spark, root).where(F.col("role") == "holdout")


def prior_scores(spark: SparkSession, root: str) -> DataFrame:
    """The no-skill model: every crash scored with the 2021-2022 prevalence."""
    ctx = context_of(spark, root)
    p = ctx.where(F.col("role").isin("fit", "select")).agg(F.avg("label").alias("p"))
    later = ctx.where(F.col("event_date") >= F.lit("2023-01-01").cast("date"))
    # The prevalence is one scalar of a fitted aggregate.
    prevalence = _scalar(p, "p")
    return (
        later.withColumn("model", F.lit("prior")).withColumn("seed", F.lit(0))
        .withColumn("score", F.lit(prevalence).cast("double"))
    )


def _scalar(df: DataFrame, col: str):
    row = df.first()
    return None if row is None else row[col]


def prior_baseline(spark: SparkSession, root: str) -> DataFrame:
    return prior_scores(spark, root).select("crash_code", "role", "label", F.col("score").cast("double").alias("score"))


PRIOR_BASELINE_SQL = S.with_base(
    f"SELECT crash_code, {_ROLE_SQL} AS role, label, (SELECT avg(label) FROM clean_crash_base "
    "WHERE event_date >= DATE '2021-01-01' AND event_date < DATE '2023-01-01') AS score "
    "FROM clean_crash_base WHERE event_date >= DATE '2023-01-01'"
)


def binary_metrics(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Holdout metrics per (model, seed), the prior model included; written as evidence."""
    cols = ["model", "seed", "score", "label"]
    rows = holdout_scores(spark, root).select(*cols).unionByName(
        prior_scores(spark, root).where(F.col("role") == "holdout").select(*cols)
    )
    out = M.binary_metrics(materialize(rows, "binary_metric_rows"), MS, threshold)
    path = work_dir(spark, "binary_metrics")
    write_parquet(out.coalesce(1), path)
    return spark.read.parquet(path)


def _ranking_sql(group: str, source: str) -> str:
    """AP and AUC per group from distinct-score counts with window running sums."""
    return f"""
counts AS (SELECT {group}, score, count_if(label = 1)::DOUBLE AS pos, count_if(label = 0)::DOUBLE AS neg FROM {source} GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY {group} ORDER BY score DESC) AS cp, sum(neg) OVER (PARTITION BY {group} ORDER BY score DESC) AS cn,
        sum(pos) OVER (PARTITION BY {group}) AS P, sum(neg) OVER (PARTITION BY {group}) AS N FROM counts),
rk AS (SELECT {group}, CASE WHEN any_value(P) > 0 AND any_value(N) > 0 THEN sum(pos * cp / (cp + cn)) / any_value(P) END AS average_precision,
       CASE WHEN any_value(P) > 0 AND any_value(N) > 0 THEN sum(pos * (N - cn + 0.5 * neg)) / (any_value(P) * any_value(N)) END AS roc_auc
       FROM cum GROUP BY ALL)"""


def _ece_sql(group: str, source: str, bins: int = 10) -> str:
    b = f"least(greatest(CASE WHEN score < floor(score * {bins}.0) / {bins}.0 THEN floor(score * {bins}.0) - 1 WHEN score >= (floor(score * {bins}.0) + 1) / {bins}.0 THEN floor(score * {bins}.0) + 1 ELSE floor(score * {bins}.0) END, 0), {bins - 1})"
    return f"""
eb AS (SELECT {group}, {b} AS bin, count(*) AS nb, avg(score) AS ms, avg(label) AS ml FROM {source} GROUP BY ALL),
ece AS (SELECT {group}, sum(nb * abs(ms - ml)) / sum(nb) AS ece FROM eb GROUP BY ALL)"""


PRIOR_CTE = (
    "prior AS (SELECT b.crash_code, 'prior' AS model, 0 AS seed, (SELECT avg(label) FROM clean_crash_base WHERE "
    "event_date >= DATE '2021-01-01' AND event_date < DATE '2023-01-01') AS score, b.label, "
    f"{_ROLE_SQL.replace('event_date', 'b.event_date')} AS role FROM clean_crash_base b WHERE b.event_date >= DATE '2023-01-01')"
)

BINARY_METRICS_SQL = S.with_base(
    """
SELECT c.model, c.seed, c.n, c.positives, c.positives / c.n AS prevalence,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN positives > 0 THEN tp / positives ELSE 0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
  rk.average_precision, rk.roc_auc, c.brier, ece.ece
FROM (SELECT model, seed, count(*)::BIGINT AS n, sum(label)::BIGINT AS positives, count_if(score >= 0.5 AND label = 1)::DOUBLE AS tp,
        count_if(score >= 0.5 AND label = 0)::DOUBLE AS fp, count_if(score < 0.5 AND label = 1)::DOUBLE AS fn,
        avg((score - label) ^ 2) AS brier FROM h GROUP BY ALL) c
JOIN rk USING (model, seed) JOIN ece USING (model, seed)
""",
    SWC_CTE + ",\n" + PRIOR_CTE + ",\nh AS (SELECT model, seed, score, label FROM swc WHERE role = 'holdout' UNION ALL "
    "SELECT model, seed, score, label FROM prior WHERE role = 'holdout'),"
    + _ranking_sql("model, seed", "h") + "," + _ece_sql("model, seed", "h"),
)


def ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.ranking_metrics(scored_context(spark, root), ["model", "seed", "year"])


RANKING_METRICS_SQL = S.with_base("SELECT model, seed, year, average_precision, roc_auc FROM rk", SWC_CTE + "," + _ranking_sql("model, seed, year", "swc"))


def classification_report(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    return M.classification_report(holdout_scores(spark, root), MS, threshold)


def calibration_error(spark: SparkSession, root: str) -> DataFrame:
    return M.calibration_error(scored_context(spark, root), ["model", "seed", "year"])


CALIBRATION_ERROR_SQL = S.with_base("SELECT model, seed, year, ece FROM ece", SWC_CTE + "," + _ece_sql("model, seed, year", "swc"))


def choose_threshold(spark: SparkSession, root: str) -> DataFrame:
    rows = scored_context(spark, root).where(F.col("year") == 2023)
    return M.choose_threshold(rows, MS)


def _sweep_sql(source: str, ks: list[int]) -> str:
    grid = ", ".join(f"({k}, {k}/100)" for k in ks)
    return f"""
grid AS (SELECT * FROM (VALUES {grid}) g(k, threshold)),
sw AS (SELECT s.model, s.seed, g.threshold, count_if(s.score >= g.threshold)::BIGINT AS alerts,
         count_if(s.score >= g.threshold AND s.label = 1)::DOUBLE AS tp, sum(s.label)::DOUBLE AS P
       FROM {source} s, grid g GROUP BY ALL),
swm AS (SELECT model, seed, threshold, alerts, CASE WHEN alerts > 0 THEN tp / alerts ELSE 0 END AS precision,
          CASE WHEN P > 0 THEN tp / P ELSE 0 END AS recall FROM sw),
swf AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM swm)"""


CHOOSE_THRESHOLD_SQL = S.with_base(
    "SELECT model, seed, arg_max(threshold, (f1, recall, precision, threshold)) AS threshold, max(f1) AS f1, "
    "arg_max(precision, (f1, recall, precision, threshold)) AS precision, arg_max(recall, (f1, recall, precision, threshold)) AS recall "
    "FROM swf GROUP BY ALL",
    SWC_CTE + ",\nc23 AS (SELECT * FROM swc WHERE year = 2023)," + _sweep_sql("c23", list(range(5, 100, 5))),
)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    out = M.threshold_sweep(holdout_scores(spark, root), MS, list(range(2, 96)))
    return out.select("model", "seed", "threshold", "alerts", "precision", "recall", "f1")


THRESHOLD_SWEEP_SQL = S.with_base(
    "SELECT model, seed, threshold, alerts, precision, recall, f1 FROM swf",
    SWC_CTE + ",\nhs AS (SELECT * FROM swc WHERE role = 'holdout')," + _sweep_sql("hs", list(range(2, 96))),
)


def reliability_table(spark: SparkSession, root: str) -> DataFrame:
    return M.reliability_table(holdout_scores(spark, root), MS)


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return M.score_histogram(holdout_scores(spark, root), MS)


def cumulative_gain(spark: SparkSession, root: str) -> DataFrame:
    return M.cumulative_gain(holdout_scores(spark, root), MS, "crash_code")


CUMULATIVE_GAIN_SQL = S.with_base(
    """
SELECT r.model, r.seed, q.reviewed,
  (coalesce(c0.cp, 0) + (q.reviewed * r.n - floor(q.reviewed * r.n)) * (coalesce(c1.cp, coalesce(c0.cp, 0)) - coalesce(c0.cp, 0))) / r.P AS captured
FROM (SELECT model, seed, count(*) AS n, sum(label) AS P FROM hs GROUP BY ALL) r
CROSS JOIN (VALUES (0.1), (0.2), (0.3)) q(reviewed)
LEFT JOIN rk2 c0 ON c0.model = r.model AND c0.seed = r.seed AND c0.i = floor(q.reviewed * r.n)
LEFT JOIN rk2 c1 ON c1.model = r.model AND c1.seed = r.seed AND c1.i = floor(q.reviewed * r.n) + 1
""",
    SWC_CTE + ",\nhs AS (SELECT * FROM swc WHERE role = 'holdout'),\n"
    "rk2 AS (SELECT model, seed, row_number() OVER (PARTITION BY model, seed ORDER BY score DESC, crash_code) AS i, "
    "sum(label) OVER (PARTITION BY model, seed ORDER BY score DESC, crash_code ROWS UNBOUNDED PRECEDING) AS cp FROM hs)",
)


def pr_roc_curves(spark: SparkSession, root: str) -> DataFrame:
    return M.pr_roc_points(holdout_scores(spark, root), MS)


def score_quintiles(spark: SparkSession, root: str) -> DataFrame:
    return M.score_quantile_groups(holdout_scores(spark, root), MS, "crash_code")


def metric_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Best (model, seed) per holdout metric; ties to model, then seed."""
    bm = binary_metrics(spark, root)
    higher = ["average_precision", "roc_auc", "f1", "precision", "recall"]
    lower = ["brier", "ece"]
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(m).alias("key")) for m in higher]
    entries += [F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.negative(F.col(m)).alias("key")) for m in lower]
    long = bm.select("model", "seed", F.explode(F.array(*entries)).alias("e")).select("model", "seed", "e.*").where(F.col("value").isNotNull())
    best = long.groupBy("metric").agg(
        F.min(F.struct(F.negative(F.col("key")).alias("nk"), F.col("model"), F.col("seed"), F.col("value"))).alias("b"),
    )
    return best.select("metric", F.col("b.model").alias("model"), F.col("b.seed").alias("seed"), F.col("b.value").alias("value"))


def seed_ensemble(spark: SparkSession, root: str) -> DataFrame:
    s = Tables(spark, root)("model_scores", ["crash_code", "model", "seed", "score"]).where(F.col("model") == "network")
    return s.groupBy("crash_code").agg(F.avg("score").alias("score"), F.count(F.lit(1)).cast("int").alias("seeds"))


SEED_ENSEMBLE_SQL = "SELECT crash_code, avg(score) AS score, count(*)::INTEGER AS seeds FROM model_scores WHERE model = 'network' GROUP BY 1"


def segment_lift(spark: SparkSession, root: str, min_n: int = 100) -> DataFrame:
    rows = holdout_scores(spark, root).where((F.col("model") == "network") & (F.col("seed") == 42))
    dims = ["department", "zone", "crash_class"]
    long = rows.select(
        "score", "label", F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in dims])).alias("d")
    ).select("d.dimension", "d.segment", "score", "label")
    g = ["dimension", "segment"]
    sizes = long.groupBy(*g).agg(F.count(F.lit(1)).cast("long").alias("n"), F.sum("label").cast("long").alias("positives"))
    ok = sizes.where((F.col("n") >= min_n) & (F.col("positives") > 0) & (F.col("positives") < F.col("n")))
    ap = M.ranking_metrics(join_groups(long, ok.select(*g), g), g)
    j = join_groups(ok, ap, g)
    prev = F.col("positives") / F.col("n")
    return j.select(*g, "n", "positives", prev.alias("prevalence"), "average_precision", (F.col("average_precision") / prev).alias("lift"))


def annual_stability(spark: SparkSession, root: str) -> DataFrame:
    rows = scored_context(spark, root)
    t = choose_threshold(spark, root).select(*MS, "threshold")
    j = rows.join(F.broadcast(t), MS)
    g = ["model", "seed", "year"]
    c = M.with_prf(M.confusion(j, g + ["threshold"], F.col("threshold")))
    out = c.join(M.ranking_metrics(j, g), g).join(M.brier(j, g), g)
    return out.select(*g, "threshold", "n", "positives", "precision", "recall", "f1", "average_precision", "roc_auc", "brier")


def observed_vs_predicted(spark: SparkSession, root: str, min_n: int = 30, min_months: int = 4) -> DataFrame:
    rows = scored_context(spark, root).where((F.col("model") == "network") & (F.col("seed") == 42))
    rows = rows.withColumn("month", F.trunc("event_date", "month"))

    def view(name, dep, month):
        g = rows.groupBy(dep.alias("department"), month.alias("month")).agg(
            F.count(F.lit(1)).cast("long").alias("n"), F.avg("score").alias("mean_score"), F.sum("label").alias("pos")
        )
        return g.where(F.col("n") >= min_n).withColumn("view", F.lit(name))

    nul_s, nul_d = F.lit(None).cast("string"), F.lit(None).cast("date")
    by_month = view("month", nul_s, F.col("month"))
    by_dep = view("department", F.col("department"), nul_d)
    dm = view("department_month", F.col("department"), F.col("month"))
    keep = dm.groupBy("department").agg(F.count(F.lit(1)).alias("months")).where(F.col("months") >= min_months)
    dm = dm.join(keep.select("department"), dm["department"].eqNullSafe(keep["department"]), "left_semi")
    allv = by_month.unionByName(by_dep).unionByName(dm)
    low, high = wilson_bounds("pos", "n")
    return allv.select("view", "department", "month", "n", "mean_score", (F.col("pos") / F.col("n")).alias("observed"), low.alias("wilson_low"), high.alias("wilson_high"))


def prediction_parity(spark: SparkSession, root: str, left_seed: int = 42, right_seed: int = 314, tol: float = 1e-7) -> DataFrame:
    s = _scores(spark, root).where(F.col("model") == "network")
    a = s.where(F.col("seed") == left_seed).select("crash_code", F.col("score").alias("a"))
    b = s.where(F.col("seed") == right_seed).select("crash_code", F.col("score").alias("b"))
    j = a.join(b, "crash_code", "full_outer")
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    diff = F.abs(F.col("a") - F.col("b"))

    def cnt(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    return j.agg(
        cnt(both).alias("matched"), cnt(F.col("b").isNull()).alias("only_left"), cnt(F.col("a").isNull()).alias("only_right"),
        F.max(F.when(both, diff)).alias("max_abs_diff"), cnt(both & (diff <= tol)).alias("within"),
    )


PREDICTION_PARITY_SQL = """
SELECT count_if(a IS NOT NULL AND b IS NOT NULL)::BIGINT AS matched, count_if(b IS NULL)::BIGINT AS only_left,
  count_if(a IS NULL)::BIGINT AS only_right, max(abs(a - b)) AS max_abs_diff, count_if(abs(a - b) <= 1e-7)::BIGINT AS within
FROM (SELECT crash_code, score AS a FROM model_scores WHERE model = 'network' AND seed = 42) l
FULL OUTER JOIN (SELECT crash_code, score AS b FROM model_scores WHERE model = 'network' AND seed = 314) r USING (crash_code)
"""


def error_examples(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    rows = holdout_scores(spark, root)
    t = choose_threshold(spark, root).select(*MS, "threshold")
    j = rows.join(F.broadcast(t), MS)
    kind = F.when((F.col("label") == 1) & (F.col("score") < F.col("threshold")), "false_negative").when(
        (F.col("label") == 0) & (F.col("score") >= F.col("threshold")), "false_positive"
    )
    e = j.withColumn("kind", kind).where(F.col("kind").isNotNull())
    top = M.nearest_k(e, ["model", "seed", "kind"], F.abs(F.col("score") - F.col("threshold")), "crash_code", k)
    return top.select("model", "seed", "kind", "position", "crash_code", "score", "distance")


def exemplar_cases(spark: SparkSession, root: str) -> DataFrame:
    rows = holdout_scores(spark, root).where((F.col("model") == "network") & (F.col("seed") == 42))
    t = choose_threshold(spark, root).where((F.col("model") == "network") & (F.col("seed") == 42)).select("threshold")
    j = rows.withColumn("threshold", F.lit(_scalar(t, "threshold")).cast("double"))
    pred = F.col("score") >= F.col("threshold")
    y = F.col("label") == 1
    dist = F.abs(F.col("score") - F.col("threshold"))

    def pick(cond, order):
        return F.min(F.when(cond, F.struct(order.alias("o"), F.col("crash_code"), F.col("score"), F.col("label"))))

    agg = j.agg(
        pick(~pred & ~y, F.col("score")).alias("TN"),
        pick(pred & y, F.negative(F.col("score"))).alias("TP"),
        pick(pred & ~y, dist).alias("FP"),
        pick(~pred & y, dist).alias("FN"),
    )
    long = agg.select(F.explode(F.array(*[F.struct(F.lit(c).alias("cell"), F.col(c).alias("v")) for c in ["TN", "FP", "FN", "TP"]])).alias("e"))
    out = long.select("e.cell", F.col("e.v.crash_code").alias("crash_code"), F.col("e.v.score").alias("score"), F.col("e.v.label").alias("label"))
    empty = [r["cell"] for r in out.where(F.col("crash_code").isNull()).collect()]
    if empty:
        raise ValueError(f"confusion cells without an exemplar: {empty}")
    return out


# Cohorts compared with each scored crash; "fine" drops the time band when the
# crash's hour is unknown.
COHORT_KEYS = {
    "all": (),
    "class": ("crash_class",),
    "zone": ("zone",),
    "weather": ("weather",),
    "fine": ("crash_class", "zone", "department", "band"),
    "fine_no_band": ("crash_class", "zone", "department"),
}
COHORT_FIELDS = ("crash_class", "zone", "weather", "department", "band")


def cohort_comparison(spark: SparkSession, root: str, cutoff: str = "2024-01-01", minimum_support: int = 30) -> DataFrame:
    """Each scored crash beside historical rates of five cohorts it belongs to.

    History is aggregated once with GROUPING SETS (one shuffle, output bounded
    by category cardinalities); every scored crash is expanded to its five
    cohort keys and joined to that small table with null-safe equality, so a
    null category matches the null group. Only the fine cohort masks its
    rate below ``minimum_support``.
    """
    base = base_of(spark, root).select(
        "crash_code", "event_date", "label", "zone", "weather", "department", "hour",
        recode("crash_class", CRASH_RECODE_RULES["class"]).alias("crash_class"),
        T.time_band("hour").alias("band"),
    )
    hist = base.where(F.col("event_date") < F.lit(cutoff).cast("date"))
    agg = hist.groupingSets([list(k) for k in COHORT_KEYS.values()], *COHORT_FIELDS).agg(
        *[F.grouping(c).alias(f"g_{c}") for c in COHORT_FIELDS],
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("positives"),
    )
    name = None
    for cohort, keys in COHORT_KEYS.items():
        cond = F.lit(True)
        for c in COHORT_FIELDS:
            cond = cond & (F.col(f"g_{c}") == (0 if c in keys else 1))
        name = F.when(cond, F.lit(cohort)) if name is None else name.when(cond, F.lit(cohort))
    agg = agg.select(name.alias("cohort_key"), *COHORT_FIELDS, "n", "positives")

    scores = _scores(spark, root).where((F.col("model") == "network") & (F.col("seed") == 42)).select("crash_code", "score")
    scored = base.where(F.col("event_date") >= F.lit(cutoff).cast("date")).join(scores, "crash_code")
    entries = []
    for cohort in ("all", "class", "zone", "weather", "fine"):
        key = cohort
        if cohort == "fine":
            key = F.when(F.col("hour").isNull(), F.lit("fine_no_band")).otherwise(F.lit("fine"))
        else:
            key = F.lit(key)
        fields = [
            (F.col(c) if c in COHORT_KEYS[cohort] else F.lit(None).cast("string")).alias(c)
            for c in COHORT_FIELDS
        ]
        if cohort == "fine":
            fields[-1] = F.when(F.col("hour").isNotNull(), F.col("band")).alias("band")
        entries.append(F.struct(F.lit(cohort).alias("cohort"), key.alias("cohort_key"), *fields))
    expanded = scored.select("crash_code", "score", F.explode(F.array(*entries)).alias("e")).select(
        "crash_code", "score", "e.*"
    )
    cond = expanded["cohort_key"] == agg["cohort_key"]
    for c in COHORT_FIELDS:
        cond = cond & expanded[c].eqNullSafe(agg[c])
    j = expanded.join(bounded_broadcast(agg), cond, "left")
    n = F.coalesce(agg["n"], F.lit(0)).cast("long")
    pos = F.coalesce(agg["positives"], F.lit(0)).cast("long")
    rate = F.when(n > 0, pos / n)
    rate = F.when((expanded["cohort"] == "fine") & (n < minimum_support), F.lit(None).cast("double")).otherwise(rate)
    return j.select(expanded["crash_code"], expanded["cohort"], expanded["score"], n.alias("n"), pos.alias("positives"), rate.alias("rate"))


_CLASS_SQL = S.recode_field("crash_class", "class")
_BAND_SQL = (
    "CASE WHEN hour IS NULL THEN 'DESCONOCIDA' WHEN hour <= 5 THEN 'MADRUGADA' WHEN hour <= 11 THEN 'MANANA' "
    "WHEN hour <= 17 THEN 'TARDE' ELSE 'NOCHE' END"
)
COHORT_COMPARISON_SQL = S.with_base(
    """
SELECT s.crash_code, c.cohort, s.score, count(h.crash_code)::BIGINT AS n, coalesce(sum(h.label), 0)::BIGINT AS positives,
  CASE WHEN c.cohort = 'fine' AND count(h.crash_code) < 30 THEN NULL
       WHEN count(h.crash_code) > 0 THEN sum(h.label) / count(h.crash_code) END AS rate
FROM scored s
CROSS JOIN (VALUES ('all'), ('class'), ('zone'), ('weather'), ('fine')) c(cohort)
LEFT JOIN hist h ON CASE c.cohort
    WHEN 'all' THEN TRUE
    WHEN 'class' THEN h.cls IS NOT DISTINCT FROM s.cls
    WHEN 'zone' THEN h.zone IS NOT DISTINCT FROM s.zone
    WHEN 'weather' THEN h.weather IS NOT DISTINCT FROM s.weather
    ELSE h.cls IS NOT DISTINCT FROM s.cls AND h.zone IS NOT DISTINCT FROM s.zone
         AND h.department IS NOT DISTINCT FROM s.department AND (s.hour IS NULL OR h.band = s.band) END
GROUP BY s.crash_code, c.cohort, s.score
""",
    f"""
  hist AS (SELECT crash_code, label, zone, weather, department, {_CLASS_SQL} AS cls, {_BAND_SQL} AS band
           FROM clean_crash_base WHERE event_date < DATE '2024-01-01'),
  scored AS (SELECT b.crash_code, b.zone, b.weather, b.department, b.hour, {_CLASS_SQL.replace('crash_class', 'b.crash_class')} AS cls,
               {_BAND_SQL.replace('hour', 'b.hour')} AS band, m.score::DOUBLE AS score
             FROM clean_crash_base b JOIN model_scores m ON {S.key('m.crash_code')} = b.crash_code
             WHERE m.model = 'network' AND m.seed = 42 AND b.event_date >= DATE '2024-01-01')""",
)
