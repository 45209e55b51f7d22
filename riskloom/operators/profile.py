"""Profiling operators: missing shares, summaries, value counts, rates.

All of them are aggregates over the whole table. Multi-column profiles stack
the columns into (column, value) pairs with one ``stack`` expression, so a
table is read once and aggregated in one shuffle with map-side combining.
Windows only run over the small aggregated result (one row per column or per
category value), never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as TT

from riskloom.functions.stats import wilson_bounds
from riskloom.operators.quantiles import exact_quantiles


def _stack(df: DataFrame, columns: Sequence[str], value_expr=lambda c: f"CAST(`{c}` AS STRING)", extra: Sequence[str] = ()) -> DataFrame:
    pairs = ", ".join(f"'{c}', {value_expr(c)}" for c in columns)
    return df.selectExpr(*[f"`{c}`" for c in extra], f"stack({len(columns)}, {pairs}) AS (column, value)")


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Percent null per column, ranked by share descending then name."""
    cols = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.sum(F.col(f"`{c}`").isNull().cast("long")).alias(f"m{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', m{i}" for i, c in enumerate(cols))
    long = agg.selectExpr("__rows", f"stack({len(cols)}, {pairs}) AS (column, nulls)")
    long = long.select("column", (F.lit(100.0) * F.col("nulls") / F.col("__rows")).alias("missing_pct"))
    w = Window.orderBy(F.desc("missing_pct"), F.asc("column"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def _numeric_value(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    if isinstance(dt, TT.DateType):
        return F.datediff(F.col(c), F.lit("1970-01-01").cast("date")).cast("double")
    if isinstance(dt, TT.NumericType):
        return F.col(c).cast("double")
    return F.lit(None).cast("double")


def _is_numeric(df: DataFrame, c: str) -> bool:
    dt = df.schema[c].dataType
    return isinstance(dt, (TT.NumericType, TT.DateType))


def describe_columns(df: DataFrame) -> DataFrame:
    """Count, distinct, mode (ties to the smallest value) and moments per column.

    Numeric and date columns (dates as days since 1970-01-01) also get mean,
    sample std, min, exact quartiles by linear interpolation, and max.
    """
    cols = df.columns
    num = [c for c in cols if _is_numeric(df, c)]
    # Value frequencies: one row per (column, value); the order key makes the
    # mode tie-break numeric for numbers and dates, lexical for text.
    def order_key(c: str) -> str:
        if c not in num:
            return "CAST(NULL AS DOUBLE)"
        if isinstance(df.schema[c].dataType, TT.DateType):
            return f"CAST(datediff(`{c}`, DATE'1970-01-01') AS DOUBLE)"
        return f"CAST(`{c}` AS DOUBLE)"

    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING), {order_key(c)}" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {pairs}) AS (column, value, num)").where(F.col("value").isNotNull())
    freq = long.groupBy("column", "value", "num").agg(F.count(F.lit(1)).alias("freq"))
    per_col = freq.groupBy("column").agg(
        F.sum("freq").cast("long").alias("count"),
        F.count(F.lit(1)).cast("long").alias("distinct"),
        F.min(F.struct(F.negative(F.col("freq")).alias("neg_freq"), F.col("num"), F.col("value"))).alias("m"),
    )
    per_col = per_col.select(
        "column", "count", "distinct", F.col("m.value").alias("mode"), F.negative(F.col("m.neg_freq")).cast("long").alias("mode_freq")
    )
    quartiles = exact_quantiles(df.select(*[_numeric_value(df, c).alias(c) for c in num]), num, [0.25, 0.5, 0.75]) if num else {}
    # Moments of the numeric columns in one aggregate.
    stats = []
    for i, c in enumerate(num):
        x = _numeric_value(df, c)
        stats += [
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.count(x).alias(f"cnt{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    schema = "column string, mean double, std double, min double, p25 double, p50 double, p75 double, max double"
    if num:
        row = df.agg(*stats)
        structs = [
            F.struct(
                F.lit(c).alias("column"), F.col(f"mean{i}").alias("mean"),
                F.when(F.col(f"cnt{i}") >= 2, F.col(f"std{i}")).alias("std"), F.col(f"min{i}").alias("min"),
                *[F.lit(v).cast("double").alias(name) for name, v in zip(("p25", "p50", "p75"), quartiles[c])],
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(num)
        ]
        moments = row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    else:
        moments = df.sparkSession.createDataFrame([], schema)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(per_col, "column", "left").join(F.broadcast(moments), "column", "left")
    return out.select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
        "mode", "mode_freq", "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def approx_describe_columns(df: DataFrame, rsd: float = 0.02, accuracy: int = 10000) -> DataFrame:
    """Exact counts with approximate distinct counts and quartiles, in one pass.

    ``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
    (Greenwald-Khanna) keep bounded sketches per column, so memory does not
    grow with the data.
    """
    cols = df.columns
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(f"`{c}`")).alias(f"c{i}"), F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(f"d{i}")]
        if _is_numeric(df, c):
            aggs.append(F.percentile_approx(_numeric_value(df, c), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
        else:
            aggs.append(F.lit(None).cast("array<double>").alias(f"q{i}"))
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"), F.col(f"c{i}").cast("long").alias("count"), F.col(f"d{i}").cast("long").alias("distinct"),
            F.col(f"q{i}")[0].cast("double").alias("p25"), F.col(f"q{i}")[1].cast("double").alias("p50"),
            F.col(f"q{i}")[2].cast("double").alias("p75"),
        )
        for i, c in enumerate(cols)
    ]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and share of every value (null included) of each column."""
    long = _stack(df, columns)
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).cast("long").alias("n"))
    # Every row counts once per column (null included), so a column's counts
    # sum to the row total; the window runs over the aggregate only.
    rows = F.sum("n").over(Window.partitionBy("column"))
    return counts.select("column", "value", "n", (F.col("n") / rows).alias("share"))


def rate_by(df: DataFrame, dimensions: Sequence[str], label: str = "label") -> DataFrame:
    """n, positives, rate and Wilson bounds per (dimension, value), null kept as a group."""
    long = _stack(df, dimensions, extra=[label])
    g = long.groupBy(F.col("column").alias("dimension"), "value").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.sum(F.col(label)).cast("long").alias("positives")
    )
    return with_rate(g)


def with_rate(g: DataFrame, n: str = "n", positives: str = "positives") -> DataFrame:
    low, high = wilson_bounds(positives, n)
    return g.withColumn("rate", F.when(F.col(n) > 0, F.col(positives) / F.col(n))).withColumn("wilson_low", low).withColumn("wilson_high", high)


def supported_rates(df: DataFrame, group: str, minimum_support: int = 30, label: str = "label") -> DataFrame:
    """Rates per group sorted by supported, rate, n, group; rates masked below support."""
    g = df.groupBy(group).agg(F.count(F.lit(1)).cast("long").alias("n"), F.sum(label).cast("long").alias("positives"))
    g = with_rate(g).withColumn("supported", F.col("n") >= minimum_support)
    w = Window.orderBy(F.desc("supported"), F.desc("rate"), F.desc("n"), F.asc_nulls_last(group))
    g = g.withColumn("position", F.row_number().over(w).cast("int"))
    masked = [F.when(F.col("supported"), F.col(c)).alias(c) for c in ("rate", "wilson_low", "wilson_high")]
    return g.select(group, "n", "positives", *masked, "supported", "position")


def densified_counts(df: DataFrame, spark: SparkSession, dimensions: dict[str, Column], slots: dict[str, Sequence[int]], label: str = "label") -> DataFrame:
    """Volume and rate per (dimension, slot) with every listed slot present."""
    pairs = []
    for name, expr in dimensions.items():
        pairs.append(F.struct(F.lit(name).alias("dimension"), expr.cast("int").alias("slot")))
    long = df.select(F.col(label).alias("label"), F.explode(F.array(*pairs)).alias("d")).select("d.dimension", "d.slot", "label")
    g = long.where(F.col("slot").isNotNull()).groupBy("dimension", "slot").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.sum("label").cast("long").alias("positives")
    )
    grid = spark.createDataFrame([(d, int(s)) for d, values in slots.items() for s in values], "dimension string, slot int")
    j = grid.join(g, ["dimension", "slot"], "left")
    return j.select(
        "dimension", "slot", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.when(F.col("n") > 0, F.col("positives") / F.col("n")).alias("rate"),
    )


def top_values(df: DataFrame, dimensions: Sequence[str], k: int = 15, min_support: int = 30, label: str = "label") -> DataFrame:
    """Per dimension: top k values by volume, and top k by rate among supported values."""
    long = _stack(df, dimensions, extra=[label]).where(F.col("value").isNotNull())
    g = long.groupBy(F.col("column").alias("dimension"), "value").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.sum(label).cast("long").alias("positives")
    ).withColumn("rate", F.col("positives") / F.col("n"))
    wv = Window.partitionBy("dimension").orderBy(F.desc("n"), F.asc("value"))
    vol = g.withColumn("position", F.row_number().over(wv)).where(F.col("position") <= k).withColumn("list", F.lit("volume"))
    wr = Window.partitionBy("dimension").orderBy(F.desc("rate"), F.desc("n"), F.asc("value"))
    rate = (
        g.where(F.col("n") >= min_support).withColumn("position", F.row_number().over(wr))
        .where(F.col("position") <= k).withColumn("list", F.lit("rate"))
    )
    cols = ["dimension", "list", F.col("position").cast("int").alias("position"), "value", "n", "rate"]
    return vol.select(*cols).unionByName(rate.select(*cols))
