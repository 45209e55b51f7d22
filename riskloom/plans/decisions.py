"""Decisions frozen on one year's crashes, judged on later years: raw scores against calibrated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.stats import portable_uniform_int
from riskloom.operators import calibration as CAL
from riskloom.operators import metrics as M
from riskloom.operators.joins import bounded_broadcast, join_groups
from riskloom.operators.ranking import prefix_totals
from riskloom.plans.evaluation import MS, scored_context
from riskloom.session import materialize

FOLD_SEED = 20260709


def stratified_folds(rows: DataFrame, folds: int = 5, seed: int = FOLD_SEED) -> DataFrame:
    """Adds ``fold``: each model's crashes of one label are dealt in turn, in the order of a portable hash."""
    hashed = rows.withColumns({"u": portable_uniform_int(seed, F.col("crash_code")), "one": F.lit(1)})
    placed = prefix_totals(hashed, [*MS, "label"], "u", ["one"], descending=False, tie_cols=["crash_code"])
    return placed.withColumn("fold", ((F.col("cum_one") - 1) % folds).cast("int")).drop("u", "one", "cum_one")


def out_of_fold(rows: DataFrame, folds: int = 5) -> DataFrame:
    """Replaces each score by its Platt-scaled value from a fit on the other folds."""
    groups = [*MS, "fold"]
    others = F.explode(F.filter(F.array(*[F.lit(k) for k in range(folds)]), lambda k: k != F.col("fold"))).alias("fold")
    params = CAL.platt_fit(rows.select(*MS, "score", "label", others), group_cols=groups)
    # Without other rows the fit is w = b = 0.
    return rows.withColumn("score", F.coalesce(CAL.platt_apply_grouped(F.col("score"), params, groups), F.lit(0.5)) if params else F.lit(0.5))


def evaluate_frozen_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Holdout metrics of every model at the threshold chosen on 2023 crashes, before and after calibration.

    Calibration and thresholds see 2023 crashes only. The threshold for
    calibrated scores is chosen on out-of-fold values. A model without 2023
    crashes keeps its raw row, with a null threshold and no alerts.
    """
    context = scored_context(spark, root).select(*MS, "crash_code", "score", "label", "role")
    past = materialize(stratified_folds(context.where("role = 'calibrate'").drop("role")), "calibration_folds")
    holdout = context.where("role = 'holdout'").select(*MS, "score", "label")
    columns = [*MS, "score", "label"]
    raw, calibrated = F.lit("raw").alias("scale"), F.lit("calibrated").alias("scale")
    chosen = M.choose_threshold(past.select(*columns, raw).unionByName(out_of_fold(past).select(*columns, calibrated)), [*MS, "scale"])
    params = CAL.platt_fit(past, group_cols=MS)
    later = holdout.select(*columns, raw)
    if params:
        scaled = holdout.withColumn("score", CAL.platt_apply_grouped(F.col("score"), params, MS)).where("score is not null")
        later = later.unionByName(scaled.select(*columns, calibrated))
    thresholds = bounded_broadcast(chosen.select(*MS, "scale", "threshold"))
    judged = materialize(join_groups(later, thresholds, [*MS, "scale"], "left"), "frozen_decisions")
    return M.binary_metrics(judged, [*MS, "scale", "threshold"], F.col("threshold")).drop("prevalence")
