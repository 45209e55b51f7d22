"""Join helpers: size-checked broadcast and lookup joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever shipped whole to every executor.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint only after counting the side; larger sides join by shuffle."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def join_groups(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal values of the columns, where null equals null; the right side's copies are dropped."""
    other = right.select(*[F.col(c).alias(f"__right_{c}") if c in on else F.col(c) for c in right.columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__right_{c}")) for c in on])
    return left.join(other, same, how).drop(*[f"__right_{c}" for c in on])
