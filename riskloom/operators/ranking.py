"""Rank-based statistics without a single-partition sort.

``average_ranks`` assigns tie-averaged ranks per group from value counts:
rows are first aggregated to (group, value, count), whose counts are then
summed up by ``prefix_totals``.

``prefix_totals`` is the two-level running sum used by the exact ranking
metrics: rows are bucketed by a monotone function of the order value
(approximate quantile cut points), a running sum is taken inside each
(group, bucket) partition, and the totals of earlier buckets, a small
aggregate, are added back. No window ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.joins import join_groups


def average_ranks(df: DataFrame, group_cols: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """(group..., value, rank) with ties given the average of their positions (1-based)."""
    w = F.col(weight) if weight else F.lit(1)
    counts = df.where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(F.sum(w).cast("double").alias("__c"))
    placed = prefix_totals(counts, group_cols, value, ["__c"], descending=False)
    return placed.select(*group_cols, value, (F.col("cum___c") - (F.col("__c") - 1.0) / 2.0).alias("rank"), "__c")


def pearson(x: Column, y: Column) -> list[Column]:
    """Aggregates whose combination by ``pearson_from`` gives Pearson's r (null when constant)."""
    return [
        F.count(F.lit(1)).cast("double").alias("__n"),
        F.sum(x).alias("__sx"), F.sum(y).alias("__sy"),
        F.sum(x * x).alias("__sxx"), F.sum(y * y).alias("__syy"), F.sum(x * y).alias("__sxy"),
    ]


def pearson_from() -> Column:
    n, sx, sy = F.col("__n"), F.col("__sx"), F.col("__sy")
    vx = F.col("__sxx") - sx * sx / n
    vy = F.col("__syy") - sy * sy / n
    cov = F.col("__sxy") - sx * sy / n
    eps = 1e-12
    ok = (vx > eps * F.greatest(F.lit(1.0), F.col("__sxx"))) & (vy > eps * F.greatest(F.lit(1.0), F.col("__syy")))
    return F.when(ok, cov / F.sqrt(vx * vy))


def spearman(df: DataFrame, group_cols: Sequence[str], x: str, y: str) -> DataFrame:
    """Spearman correlation of x and y per group, rows with a null side left out.

    Ranks are tie-averaged; null when either side is constant in the group.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*group_cols, x, y)
    rx = average_ranks(rows, group_cols, x).select(*group_cols, x, F.col("rank").alias("__rx"))
    ry = average_ranks(rows, group_cols, y).select(*group_cols, y, F.col("rank").alias("__ry"))
    # Aggregate by (x, y) pairs first so the rank joins run over distinct pairs.
    pairs = rows.groupBy(*group_cols, x, y).agg(F.count(F.lit(1)).cast("double").alias("__w"))
    j = join_groups(join_groups(pairs, rx, [*group_cols, x]), ry, [*group_cols, y])
    w = F.col("__w")
    a, b = F.col("__rx"), F.col("__ry")
    agg = j.groupBy(*group_cols).agg(
        F.sum(w).alias("__n"), F.sum(w * a).alias("__sx"), F.sum(w * b).alias("__sy"),
        F.sum(w * a * a).alias("__sxx"), F.sum(w * b * b).alias("__syy"), F.sum(w * a * b).alias("__sxy"),
    )
    return agg.select(*group_cols, pearson_from().alias("spearman"))


#: Rows of a bucket, about, and the number of buckets at least and at most.
BUCKET_ROWS, LEAST_BUCKETS, MOST_BUCKETS = 200_000, 64, 1024


def quantile_buckets(df: DataFrame, order: str) -> list[float]:
    """Cut points of ``order`` at equal-count quantiles, more of them for more rows (small list, safe to collect)."""
    shares = [i / MOST_BUCKETS for i in range(1, MOST_BUCKETS)]
    n, cuts = df.agg(F.count(order), F.percentile_approx(F.col(order).cast("double"), shares, 10 * MOST_BUCKETS)).first()
    wanted = LEAST_BUCKETS
    while wanted < MOST_BUCKETS and n > wanted * BUCKET_ROWS:
        wanted *= 2
    step = MOST_BUCKETS // wanted
    return sorted(set((cuts or [])[step - 1 :: step]))


def bucket_of(order: Column, cuts: Sequence[float]) -> Column:
    """Index of the bucket of a value: the number of cut points strictly below it.

    A monotone step function of the value, so equal values share a bucket.
    """
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    return F.size(F.filter(arr, lambda c: c < order))


def prefix_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: str,
    sums: Sequence[str],
    descending: bool = True,
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """Running totals of ``sums`` in ``order`` within each group.

    With ``tie_cols`` empty, rows with equal ``order`` are accumulated
    together (range semantics: a row sees every row whose value is at least
    as high, for descending order). With ``tie_cols``, rows are ordered by
    (order, tie_cols) and each sees the rows up to itself.
    Output keeps every input column and adds ``cum_<name>`` columns.
    """
    cuts = quantile_buckets(df, order)
    b = bucket_of(F.col(order), cuts)
    if descending:
        b = F.lit(len(cuts)) - b
    d = df.withColumn("__b", b)
    totals = d.groupBy(*group_cols, "__b").agg(*[F.sum(c).alias(f"__t_{c}") for c in sums])
    wb = Window.partitionBy(*group_cols).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "__b", *[F.coalesce(F.sum(f"__t_{c}").over(wb), F.lit(0)).alias(f"__o_{c}") for c in sums]
    )
    o = F.desc(order) if descending else F.asc(order)
    if tie_cols:
        w = Window.partitionBy(*group_cols, "__b").orderBy(o, *[F.asc(t) for t in tie_cols]).rowsBetween(
            Window.unboundedPreceding, 0
        )
    else:
        w = Window.partitionBy(*group_cols, "__b").orderBy(o).rangeBetween(Window.unboundedPreceding, 0)
    within = d.select(*d.columns, *[F.sum(c).over(w).alias(f"__w_{c}") for c in sums])
    j = join_groups(within, offsets, [*group_cols, "__b"])
    return j.select(
        *df.columns, *[(F.coalesce(F.col(f"__w_{c}"), F.lit(0)) + F.col(f"__o_{c}")).alias(f"cum_{c}") for c in sums]
    )
