"""Near copies by SimHash: 64-bit fingerprints, compared exactly tile by tile.

A tile holds the fingerprints with the same number of set bits in either half.
Two fingerprints within a radius of each other differ by no more than that in
these counts, so only neighbouring tiles are compared, each pair of tiles in a
task of its own. Large tiles are cut into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import unused
from riskloom.operators.graph import components
from riskloom.session import ensure_checkpoint_dir, ship_library

SHINGLE_WORDS = 3
RADIUS = 2
#: Most fingerprints of a block; a task compares two blocks.
BLOCK_ROWS = 8192

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; 0 without words."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    if len(found) < size:
        return _hash(b" ".join(found))
    n = len(found) - size + 1
    hashes = np.fromiter(map(_hash, map(b" ".join, zip(*(found[i:] for i in range(size))))), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Columns (doc_id, text_key, print) of every row; text_key is a hash of the id and the text."""
    ship_library(docs.sparkSession)

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, size) for t in texts.cast(pa.binary()).to_pylist()], np.uint64).view(np.int64))

    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), F.arrow_udf(run, "long")("text").alias("print"))


def forest(i: np.ndarray, j: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the links i-j that first connect parts of the graph; label: each node's part, updated in place."""
    kept = []
    while True:
        a, b = label[i], label[j]
        open_ = np.flatnonzero(a != b)
        if not len(open_):
            return (i[:0], j[:0]) if not kept else tuple(np.concatenate(x) for x in zip(*kept))
        i, j, a, b = i[open_], j[open_], a[open_], b[open_]
        high, low = np.maximum(a, b), np.minimum(a, b)
        high, pick = np.unique(high, return_index=True)
        kept.append((i[pick], j[pick]))
        parent = np.arange(len(label))
        parent[high] = low[pick]
        while not np.array_equal(parent, up := parent[parent]):
            parent = up
        label[:] = parent[label]


def compare(rows: pa.Table, radius: int) -> pa.Table:
    """Links between two blocks, or within one, that connect all fingerprints within the radius."""
    left, tile = rows["left"][0].as_py(), rows["tile"].to_numpy()
    prints = rows["print"].to_numpy().view(np.uint64)
    one = np.flatnonzero(tile == left)
    other = np.flatnonzero(tile != left) if rows["right"][0].as_py() != left else one
    label, links = np.arange(len(prints)), []
    for part in np.array_split(one, len(one) // 256 + 1):
        near = np.bitwise_count(prints[part][:, None] ^ prints[other][None, :]) <= radius
        i, j = np.nonzero(near)
        links.append(forest(part[i], other[j], label))
    i, j = (np.concatenate(x) for x in zip(*links))
    return pa.table({"a": prints[i].view(np.int64), "b": prints[j].view(np.int64)})


def near_links(prints: DataFrame, radius: int = RADIUS, block: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints of column ``print`` within ``radius`` bits."""
    low, high = F.bit_count(F.col("print").bitwiseAND(F.lit(0xFFFFFFFF))), F.bit_count(F.shiftrightunsigned("print", 32))
    placed = prints.withColumns({"p": low, "q": high})
    sizes = placed.groupBy("p", "q").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).checkpoint()  # 33 x 33 rows at most
    steps = [(i, j) for i in range(radius + 1) for j in range(-radius, radius + 1) if i + abs(j) <= radius and (i, j) >= (0, 0)]
    number = lambda p, q, b: (F.col(p) * 64 + F.col(q)).cast("long") * (1 << 40) + F.col(b)
    pairs = (
        sizes.select("p", "q", "blocks", F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps])).alias("step"))
        .select("p", "q", "blocks", (F.col("p") + F.col("step.i")).alias("p2"), (F.col("q") + F.col("step.j")).alias("q2"))
        .join(sizes.toDF("p2", "q2", "blocks2"), ["p2", "q2"])
        .withColumn("b", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("b2", F.explode(F.expr("sequence(if(p = p2 and q = q2, b, 0), blocks2 - 1)")))
        .select(number("p", "q", "b").alias("left"), number("p2", "q2", "b2").alias("right"))
        .select("left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("tile"))
    )
    spread = (
        placed.join(F.broadcast(sizes), ["p", "q"])
        .withColumn("b", F.pmod(F.xxhash64("print"), F.col("blocks")))
        .select("print", number("p", "q", "b").alias("tile"))
    )

    def run(rows: pa.Table) -> pa.Table:
        return compare(rows, radius)

    return spread.join(pairs, "tile").groupBy("left", "right").applyInArrow(run, "a long, b long")


def near_copy_groups(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Columns (doc_id, text_key, print, component_id, component_key), one row per row of ``docs``.

    Documents whose fingerprints are linked by steps of at most ``radius``
    bits form a component, named by its smallest doc_id; component_key is the
    smallest text_key of the rows with that id. Null and empty texts have
    fingerprint 0 and are linked like any others; rows with a null doc_id take
    part, and name a component only if it has no other rows. Repeated rows
    give repeated rows. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, size).checkpoint()
    # Null ids sort last.
    named = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    distinct = prints.groupBy("print").agg(named.alias("least")).checkpoint()
    roots = components(near_links(distinct.select("print"), radius))
    grouped = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = grouped.groupBy("root").agg(F.min("least").alias("name"))
    names = grouped.join(names, "root").select("print", F.col("name.doc_id").alias("component_id"), F.col("name.text_key").alias("component_key"))
    return prints.join(names, "print")


def keep_one(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each group of near copies: the one with the smallest doc_id.

    Null and empty texts are one group. Of rows that repeat id and text, one stays.
    """
    key = unused(docs, "text_key")
    kept = near_copy_groups(docs, size, radius).where("text_key = component_key").select(F.col("component_key").alias(key)).distinct()
    rows = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(kept, key, "left_semi")
    return rows.dropDuplicates([key]).select(docs.columns)
