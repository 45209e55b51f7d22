"""Time roles, expanding folds and reproducible samples.

Roles are half-open date ranges applied as one CASE expression, so a split
is a projection, not a shuffle. Folds are a small literal table of inclusive
date bounds joined by range to the rows. Samples rank rows by a portable hash
of (seed, key), so the chosen rows do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.stats import portable_uniform_int


@dataclass(frozen=True)
class Role:
    name: str
    start: str  # inclusive
    end: str  # exclusive


# Chronological design of the crash preset: fit, select, calibrate, holdout.
CRASH_ROLES = (
    Role("fit", "2021-01-01", "2022-01-01"),
    Role("select", "2022-01-01", "2023-01-01"),
    Role("calibrate", "2023-01-01", "2024-01-01"),
    Role("holdout", "2024-01-01", "2026-01-01"),
)


def role_of(date_col: str | Column, roles: Sequence[Role] = CRASH_ROLES) -> Column:
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    expr = None
    for r in roles:
        cond = (d >= F.lit(r.start).cast("date")) & (d < F.lit(r.end).cast("date"))
        expr = F.when(cond, F.lit(r.name)) if expr is None else expr.when(cond, F.lit(r.name))
    return expr


def chronological_split(df: DataFrame, date_col: str = "event_date", roles: Sequence[Role] = CRASH_ROLES) -> DataFrame:
    return df.withColumn("role", role_of(date_col, roles))


def require_roles(split: DataFrame, roles: Sequence[Role] = CRASH_ROLES, date_col: str = "event_date") -> dict[str, int]:
    """Fail on a null date or an empty role; returns the role sizes (a small aggregate)."""
    counts = {r["role"]: r["n"] for r in split.groupBy("role").agg(F.count(F.lit(1)).alias("n")).collect()}
    nulls = split.where(F.col(date_col).isNull()).limit(1).count()
    if nulls:
        raise ValueError("rows without a date cannot be given a time role")
    empty = [r.name for r in roles if counts.get(r.name, 0) == 0]
    if empty:
        raise ValueError(f"empty time roles: {empty}")
    return counts


@dataclass(frozen=True)
class FoldRole:
    fold: int
    role: str
    start: str  # inclusive
    end: str  # inclusive


# Expanding-window backtest of the crash preset (inclusive bounds).
CRASH_FOLDS = (
    FoldRole(1, "fit", "2021-01-01", "2021-12-31"),
    FoldRole(1, "selection", "2022-01-01", "2022-12-31"),
    FoldRole(1, "calibration", "2023-01-01", "2023-12-31"),
    FoldRole(1, "outer", "2024-01-01", "2024-12-31"),
    FoldRole(2, "fit", "2021-01-01", "2022-12-31"),
    FoldRole(2, "selection", "2023-01-01", "2023-12-31"),
    FoldRole(2, "calibration", "2024-01-01", "2024-06-30"),
    FoldRole(2, "outer", "2024-07-01", "2025-12-31"),
)

FOLD_ROLE_ORDER = ["fit", "selection", "calibration", "outer"]


def check_folds(folds: Sequence[FoldRole]) -> None:
    """Roles inside a fold must come in time order and never overlap."""
    by_fold: dict[int, list[FoldRole]] = {}
    for f in folds:
        by_fold.setdefault(f.fold, []).append(f)
    for fold, items in by_fold.items():
        items = sorted(items, key=lambda f: FOLD_ROLE_ORDER.index(f.role))
        for a, b in zip(items, items[1:]):
            if dt.date.fromisoformat(a.end) >= dt.date.fromisoformat(b.start):
                raise ValueError(f"fold {fold}: {a.role} overlaps or follows {b.role}")


def fold_assignments(df: DataFrame, folds: Sequence[FoldRole] = CRASH_FOLDS, date_col: str = "event_date") -> DataFrame:
    """One row per (row, fold) it belongs to, with the role it plays there.

    The fold table is a literal array (bounded), exploded next to each row and
    filtered by date, so the range join never shuffles the rows.
    """
    check_folds(folds)
    table = F.array(*[
        F.struct(F.lit(f.fold).alias("fold"), F.lit(f.role).alias("role"),
                 F.lit(f.start).cast("date").alias("start"), F.lit(f.end).cast("date").alias("end"))
        for f in folds
    ])
    d = F.col(date_col)
    return df.select("*", F.explode(F.filter(table, lambda f: (d >= f["start"]) & (d <= f["end"]))).alias("__f")).select(
        *df.columns, F.col("__f.fold").alias("fold"), F.col("__f.role").alias("role")
    )


def deterministic_sample(df: DataFrame, key: str, k: int, seed: int = 42) -> DataFrame:
    """Exactly min(k, n) rows: smallest portable hash u of (seed, key), ties by key.

    Top-k in two rounds (per hash bucket, then overall) so no task holds all rows.
    """
    d = df.withColumn("u", portable_uniform_int(seed, F.col(key)))
    d = d.withColumn("__s", F.pmod(F.col("u"), F.lit(64)))
    w1 = Window.partitionBy("__s").orderBy("u", key)
    first = d.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r", "__s")
    w2 = Window.orderBy("u", key)
    return first.withColumn("__r", F.row_number().over(w2)).where(F.col("__r") <= k).drop("__r")


def sample_digest(sample: DataFrame, key: str) -> str:
    """sha256 of the chosen keys sorted and joined by newlines (k keys reach the driver)."""
    keys = sorted(r[key] for r in sample.select(key).collect())
    return hashlib.sha256("\n".join(keys).encode("utf-8")).hexdigest()
