"""Interval and link-function arithmetic as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import _col

Z95 = 1.959963984540054


def wilson_bounds(positives, n, z: float = Z95) -> tuple[Column, Column]:
    """Wilson score interval for positives / n, clamped to [0, 1]; null when n <= 0."""
    k = _col(positives).cast("double")
    m = _col(n).cast("double")
    ok = m > 0
    p = k / m
    z2 = z * z
    denom = 1.0 + z2 / m
    centre = (p + z2 / (2.0 * m)) / denom
    half = F.lit(z) * F.sqrt(p * (1.0 - p) / m + z2 / (4.0 * m * m)) / denom
    low = F.when(ok, F.greatest(F.lit(0.0), centre - half))
    high = F.when(ok, F.least(F.lit(1.0), centre + half))
    return low, high


def safe_ratio(num, den) -> Column:
    """num / den, 0 when the denominator is 0 (precision, recall, F1 convention)."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d).otherwise(F.lit(0.0))


def f1_score(precision, recall) -> Column:
    p, r = _col(precision), _col(recall)
    return F.when((p + r) > 0, 2.0 * p * r / (p + r)).otherwise(F.lit(0.0))


def clipped_logit(p, eps: float = 1e-6) -> Column:
    q = F.least(F.greatest(_col(p).cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    return F.log(q / (1.0 - q))


def sigmoid(x) -> Column:
    return 1.0 / (1.0 + F.exp(-_col(x)))


def portable_uniform_int(seed, key) -> Column:
    """First 13 hex digits of md5(seed || ':' || key) as a non-negative integer.

    The same value is reproducible in any SQL engine with md5, so samples and
    folds do not depend on partitioning or engine.
    """
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")
