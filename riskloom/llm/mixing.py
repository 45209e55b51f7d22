"""Mixing sources to target weights, by exact cuts through randomly ordered documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.words import word_count, words
from riskloom.operators.joins import bounded_broadcast
from riskloom.session import ensure_checkpoint_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2


def ranked(sources: DataFrame) -> DataFrame:
    """Adds ``place``: 0, 1, ... by source, null last. Sorted in parts, so any number of sources will do."""
    parts = sources.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    return parts.withColumn("within", within).join(ahead, "part").withColumn("place", F.col("ahead") + F.col("within") - 1).drop("part", "within", "ahead")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: float = REPEATS) -> DataFrame:
    """Columns (source, source_size, n_docs, target) from rows of (source, size).

    The sources share ``share`` times all words by weight. A target stops at
    ``repeats`` times its source's size; the excess goes to the others by
    weight, until no target is above that limit.
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod("place", F.lit(len(weights))) + 1).cast("int"))
    sources = ranked(sources).withColumn("weight", turn).withColumn("limit", F.col("source_size") * float(repeats)).checkpoint()
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        at_limit = F.col("limit") <= F.col("weight") * level
        n, held, free = sources.agg(F.count_if(at_limit), F.sum(F.when(at_limit, F.col("limit"))), F.sum(F.when(~at_limit, F.col("weight")))).first()
        if n == full or not free:
            break
        full, level = n, (total - (held or 0)) / free
    return sources.select("source", "source_size", "n_docs", F.least("limit", F.col("weight") * level if free else F.col("limit")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: float = REPEATS) -> DataFrame:
    """Adds (size, source_size, target, taken) to each row of ``docs``, in place of columns with these names.

    Each source's documents are put in the order of a hash. The mix takes them
    all as often as the target allows and then the first ones once more, up to
    the exact word, so one document of a source may be taken in part.
    A source is cut into about as many ranges of hashes as each range has
    documents, and words before a range are summed over ranges, so no task holds
    a whole source. Null texts have size 0; null is a source of its own; equal
    rows are taken apart from each other. The same rows give the same mix.
    """
    key = F.xxhash64("doc_id", "text")
    sized = docs.drop("source_size", "target", "taken").withColumns({"size": word_count(F.col("text")), "_key": key})
    targets = bounded_broadcast(source_targets(sized.select("source", "size"), weights, share, repeats).toDF("_source", "source_size", "_docs", "target"))
    ranges = F.ceil(F.sqrt("_docs"))
    dealt = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_range", F.floor(F.shiftrightunsigned("_key", 11) / F.lit(float(1 << 53)) * ranges)
    )
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = dealt.groupBy("_source", "_range").agg(F.sum("size").alias("words"))
    ahead = ahead.select(F.col("_source").alias("_of"), F.col("_range").alias("_at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("_ahead"))
    within = Window.partitionBy("_source", "_range").orderBy(F.shiftrightunsigned("_key", 11), "_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(bounded_broadcast(ahead), F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_at")))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - whole * F.col("source_size") - F.col("_ahead") - F.col("_within")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    added = ["size", "source_size", "target", "taken"]
    return placed.withColumn("taken", taken.cast("long")).select(*[c for c in docs.columns if c not in added], *added)


def mixed_rows(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time perhaps only its first words, joined by spaces."""
    own = ["doc_id", "source", "text"]
    rest = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in own]).alias("_rest")
    copies = mix(docs.select(*own, rest), **how).where("taken > 0").withColumn("_copy", F.explode(F.expr("sequence(1, cast(ceil(taken / size) as int))")))
    left = F.col("taken") - (F.col("_copy") - 1) * F.col("size")
    start = F.array_join(F.slice(words(F.col("text")), F.lit(1), left.cast("int")), " ")
    text = F.when(left >= F.col("size"), F.col("text")).otherwise(start)
    return copies.withColumn("text", text).select(*[F.col(c if c in own else f"_rest.{c}").alias(c) for c in docs.columns])
