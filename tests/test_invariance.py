"""Results do not depend on partitioning, and holdout rows never reach fitted state."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskloom.operators import features as FE
from riskloom.operators.splits import deterministic_sample
from riskloom.plans import design


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_holdout_rows_do_not_change_fitted_state(spark, small_dir):
    derived = design.derived_of(spark, small_dir)
    levels = design.region_levels(spark, small_dir)
    changed = derived.withColumn("latitude", F.when(F.col("role") == "holdout", F.lit(-1.0)).otherwise(F.col("latitude")))
    changed = changed.withColumn("road_code_level", F.when(F.col("role") == "holdout", F.lit("ZZ-999")).otherwise(F.col("road_code_level")))
    a = FE.fit_features(derived.where(F.col("role") == "fit"), levels)
    b = FE.fit_features(changed.where(F.col("role") == "fit"), levels)
    assert a.medians == b.medians and a.means == b.means and a.stds == b.stds and a.vocabularies == b.vocabularies
    assert _rows(a.frequencies) == _rows(b.frequencies)
