"""Documents that share most of their word n-grams, by vertical partitioning.

All n-grams have one global order, that of their hashes. It is cut into fragments,
more of them than two similar sets can differ in, so that similar sets agree
wholly in some fragment. Equal fragments are found by a shuffle; their sizes are
partial overlaps, which are summed for each pair of a set and the first set with the
same fragment. That settles most links. Where it doesn't, all sets that are
connected by equal fragments are compared exactly, again fragment by fragment,
in blocks of bounded size and without a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.near_copies import forest
from riskloom.llm.words import hashed_words, mix_bits, portions, run_hashes
from riskloom.operators.graph import components
from riskloom.operators.joins import bounded_broadcast
from riskloom.session import ensure_checkpoint_dir, materialize, ship_library

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
#: Sets and n-grams of a block, about; a task compares two blocks.
BLOCK_SETS, BLOCK_SHINGLES = 2048, 1 << 20
#: Partial overlaps that are counted at once.
COUNTED = 1 << 22


def shingles(texts: list[bytes | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the distinct n-grams of each text, in order. A text with fewer words is one n-gram."""
    number, found = hashed_words(texts)
    n_words = np.bincount(number, minlength=len(texts))
    runs = run_hashes(found, size)
    whole = np.flatnonzero(number[: len(runs)] == number[size - 1 :][: len(runs)])
    owners, hashes = [number[whole]], [runs[whole]]
    begins = np.cumsum(n_words) - n_words
    for n in range(1, size):
        short = np.flatnonzero(n_words == n)
        if len(short):
            owners.append(short)
            hashes.append(mix_bits(run_hashes(found, n)[begins[short]] + np.uint64(n)))
    owner, each = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((each, owner))
    owner, each = owner[order], each[order]
    first = np.append(True, (owner[1:] != owner[:-1]) | (each[1:] != each[:-1]))[: len(owner)]
    return owner[first], each[first]


def most_differing(sizes: np.ndarray, percent: int) -> np.ndarray:
    """N-grams in which sets with this total size can differ and still be similar enough."""
    return sizes * (100 - percent) // (100 + percent)


def fragment_marks(owner: np.ndarray, each: np.ndarray, n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Set number and mark of each fragment of the sets that can have similar ones; ``n`` holds the sets' sizes.

    A mark is a hash of the fragment's place and n-grams, with their number, at most
    255, in its last 8 bits. The number of fragments follows from the size's power of
    the root of two; sets that may have partners in the next power are cut for that as well.
    """
    largest = n * 100 // percent
    differing = most_differing(n + largest, percent)
    power = np.floor(2 * np.log2(np.maximum(n, 1))).astype(np.int64)
    numbers, marks = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for up in (0, 1):
        level = power + up
        cut = (differing > 0) & ((up == 0) | (largest >= 2 ** (level / 2)))
        fragments = most_differing(2 * np.ceil(2 ** ((level + 1) / 2)).astype(np.int64) - 2, percent) + 2
        mine = cut[owner]
        who, what = owner[mine], each[mine]
        if not len(who):
            continue
        place = ((what >> np.uint64(11)).astype(np.float64) / 2.0**53 * fragments[who]).astype(np.int64)
        begins = np.flatnonzero(np.append(True, (who[1:] != who[:-1]) | (place[1:] != place[:-1])))
        size = np.diff(np.append(begins, len(who)))
        mark = lambda inside, at, power: mix_bits(inside + mix_bits((at + (power << 40)).astype(np.uint64)))
        numbers.append(who[begins])
        marks.append(mark(np.add.reduceat(mix_bits(what), begins), place[begins], level[who[begins]]) & ~np.uint64(255) | np.minimum(size, 255).astype(np.uint64))
        # Similar sets agree in some fragment that isn't empty, but for those with many empty ones.
        empty = fragments - np.bincount(who[begins], minlength=len(n))
        for i in np.flatnonzero(cut & (empty > fragments - differing - 1)):
            missing = np.setdiff1d(np.arange(fragments[i]), place[begins][who[begins] == i])
            numbers.append(np.full(len(missing), i))
            marks.append(mark(np.zeros(len(missing), np.uint64), missing, level[i]) & ~np.uint64(255))
    return np.concatenate(numbers), np.concatenate(marks)


def list_column(number: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    order = np.argsort(number, kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(number, minlength=rows))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[order].view(np.int64)))


def set_table(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Columns (doc_id, text_hash, n, key, marks) of every row; ``key`` is a hash of the set of n-grams."""
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for a, b in portions([len(t or b"") for t in texts]):
                owner, each = shingles(texts[a:b], size)
                n = np.bincount(owner, minlength=b - a)
                key = np.zeros(b - a, np.uint64)
                if len(owner):
                    begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                    key[owner[begins]] = mix_bits(np.add.reduceat(mix_bits(each ^ np.uint64(0x5851F42D4C957F2D)), begins))
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], pa.array(n, pa.int64()), pa.array(key.view(np.int64)), list_column(*fragment_marks(owner, each, n, percent), b - a)],
                    names=["doc_id", "text_hash", "n", "key", "marks"],
                )

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, f"doc_id {kind}, text_hash long, n long, key long, marks array<long>")


def first_pairs(sets: DataFrame) -> DataFrame:
    """Columns (a, b, n_a, n_b, overlap): sets with the first set that has an equal fragment, and the n-grams in all their equal fragments."""
    marks = sets.select("key", F.explode("marks").alias("mark"))
    firsts = marks.groupBy("mark").agg(F.min("key").alias("b"), F.max("key").alias("last")).where("b < last").drop("last")
    size = F.sum(F.col("mark").bitwiseAND(F.lit(255))).alias("size")
    pairs = marks.join(firsts, "mark").where("key != b").groupBy(F.col("key").alias("a"), "b").agg(size)
    held = sets.groupBy("key").agg(F.first("n").alias("n"), F.count("*").alias("copies")).checkpoint()
    pairs = pairs.join(held.toDF("a", "n_a", "copies"), "a").join(held.select(F.col("key").alias("b"), F.col("n").alias("n_b")), "b")
    # Documents with the same set each bring all of its marks.
    return pairs.select("a", "b", "n_a", "n_b", F.expr("size div copies").alias("overlap"))


def overlaps(a: np.ndarray, x: np.ndarray, rows: int, b: np.ndarray, y: np.ndarray, columns: int) -> np.ndarray:
    """Common n-grams of each pair of sets: set numbers ``a`` hold the n-grams ``x``, and ``b`` hold ``y``.

    N-grams are put in order by the number of pairs that share them. The frequent
    ones are counted by a product of matrices, the others pair by pair, both in
    fragments of bounded size whose partial counts are summed.
    """
    total = np.zeros((rows, columns), np.float32)
    common = np.intersect1d(x, y)
    if not len(common):
        return total
    at, bt = np.searchsorted(common, x), np.searchsorted(common, y)
    keep_a, keep_b = common[np.minimum(at, len(common) - 1)] == x, common[np.minimum(bt, len(common) - 1)] == y
    a, at, b, bt = a[keep_a], at[keep_a], b[keep_b], bt[keep_b]
    n_a, n_b = np.bincount(at, minlength=len(common)), np.bincount(bt, minlength=len(common))
    frequent = np.flatnonzero(n_a * n_b > max(64, rows * columns // 64))
    place = np.full(len(common), -1)
    place[frequent] = np.arange(len(frequent))
    for begin in range(0, len(frequent), 1024):
        sides = []
        for who, what, n in ((a, at, rows), (b, bt, columns)):
            spot = place[what] - begin
            inside = (spot >= 0) & (spot < 1024)
            side = np.zeros((n, 1024), np.float32)
            side[who[inside], spot[inside]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    rare = place[at] < 0
    a, at = a[rare], at[rare]
    order = np.argsort(bt, kind="stable")
    b, start = b[order], np.cumsum(n_b) - n_b
    times = n_b[at]
    part = np.cumsum(times) // COUNTED
    for p in np.unique(part):
        mine = np.flatnonzero(part == p)
        n = times[mine]
        other = b[np.repeat(start[at[mine]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
        total += np.bincount(np.repeat(a[mine], n) * columns + other, minlength=rows * columns).reshape(rows, columns)
    return total


def compare(rows: pa.Table, percent: int) -> pa.Table:
    """Links between two blocks of sets, or within one, that connect all similar sets."""
    left, right = rows["left"][0].as_py(), rows["right"][0].as_py()
    keys, pick = np.unique(rows["key"].to_numpy(), return_index=True)
    rows = rows.take(pa.array(pick)).combine_chunks()
    block, lists = rows["block"].to_numpy(), rows["shingles"].combine_chunks()
    n = np.diff(lists.offsets.to_numpy())
    each, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(n)), n)
    one, other = np.flatnonzero(block == left), np.flatnonzero(block == right)
    roots, label = np.unique(rows["root"].to_numpy(), return_inverse=True)
    # Sets that are linked already start out in one part.
    label = np.unique(label, return_index=True)[1][label]
    spot = np.zeros(len(n), np.int64)
    spot[other] = np.arange(len(other))
    theirs = block[owner] == right
    links = [(one[:0], one[:0])]
    for begin in range(0, len(one), 512):
        part = one[begin : begin + 512]
        mine = (owner >= part[0]) & (owner <= part[-1]) & (block[owner] == left)
        shared = overlaps(np.searchsorted(part, owner[mine]), each[mine], len(part), spot[owner[theirs]], each[theirs], len(other))
        i, j = np.nonzero((100 + percent) * shared.astype(np.int64) >= percent * (n[part][:, None] + n[other][None, :]))
        links.append(forest(part[i], other[j], label))
    i, j = (np.concatenate(x) for x in zip(*links))
    return pa.table({"a": keys[i], "b": keys[j]})


def open_links(docs: DataFrame, sets: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between sets of one cluster that aren't linked yet; ``members`` has (key, n, cluster, root).

    Blocks hold either sets of one root or whole roots, so blocks that are linked
    throughout aren't compared.
    """
    share = F.greatest(F.col("sets") / BLOCK_SETS, F.col("total") / BLOCK_SHINGLES)
    roots = members.groupBy("cluster", "root").agg(F.count("*").alias("sets"), F.sum("n").alias("total")).withColumn("share", share)
    rest = roots.where("share < 1").groupBy("cluster").agg(F.ceil(F.sum("share")).alias("blocks"))
    roots = roots.join(rest, "cluster", "left").select("cluster", "root", F.when(F.col("share") >= 1, F.ceil("share")).alias("own"), "blocks")
    block = F.when(F.col("own").isNotNull(), F.xxhash64("cluster", "root", F.pmod(F.xxhash64("key"), F.col("own")))).otherwise(
        F.xxhash64("cluster", F.lit("rest"), F.pmod(F.xxhash64("root"), F.col("blocks")))
    )
    placed = members.join(roots, ["cluster", "root"]).select("cluster", "key", "root", block.alias("block"), F.when(F.col("own").isNotNull(), F.col("root")).alias("only"))
    placed = materialize(placed, "shingle-blocks")
    blocks = placed.select("cluster", "block", "only").distinct()
    pairs = blocks.alias("l").join(blocks.alias("r"), "cluster").where("l.block <= r.block and (l.only = r.only) is not true")
    pairs = pairs.select(F.col("l.block").alias("left"), F.col("r.block").alias("right")).withColumn("block", F.explode(F.array_distinct(F.array("left", "right"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for a, b in portions([len(t or b"") for t in texts]):
                yield pa.RecordBatch.from_arrays([batch["key"].slice(a, b - a), list_column(*shingles(texts[a:b], size), b - a)], names=["key", "shingles"])

    # One text stands for all that have the same set.
    texts = sets.join(members.select("key"), "key", "left_semi").groupBy("key").agg(F.min("text_hash").alias("text_hash"))
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").join(bounded_broadcast(texts.checkpoint()), "text_hash").groupBy("key").agg(F.first("text").alias("text"))
    rows = texts.mapInArrow(run, "key long, shingles array<long>").join(placed.select("key", "root", "block"), "key").join(pairs, "block")
    return rows.groupBy("left", "right").applyInArrow(lambda t: compare(t, percent), "a long, b long")


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """Columns (doc_id, n_shingles, component_id), one row per row of ``docs``.

    Two documents are linked if their sets of n-grams have at least ``percent``
    (71 or more) percent of their union in common. Linked documents form a
    component, named by its smallest doc_id. Null and empty texts have no
    n-grams and are linked with nothing. Rows with a null doc_id take part and name
    no component that has other rows. Repeated rows give repeated rows. Sets and
    n-grams are known by 64-bit hashes.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_library(spark)
    docs = docs.select("doc_id", "text")
    sets = materialize(set_table(docs, size, percent), "shingle-sets")
    pairs = materialize(first_pairs(sets.where("n > 0")), "shingle-pairs")
    linked = pairs.where((100 + percent) * F.col("overlap") >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")
    clusters, roots = components(pairs.select("a", "b")), components(linked)
    nodes = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("key"), F.col("n_a").alias("n")), F.struct(F.col("b").alias("key"), F.col("n_b").alias("n")))).alias("x")).select("x.*").distinct()
    members = nodes.join(clusters.toDF("key", "cluster"), "key", "left").join(roots.toDF("key", "root"), "key", "left")
    members = members.select("key", "n", F.coalesce("cluster", "key").alias("cluster"), F.coalesce("root", "key").alias("root"))
    unsettled = members.groupBy("cluster").agg(F.min("root").alias("least"), F.max("root").alias("last")).where("least < last").select("cluster")
    members = materialize(members.join(unsettled, "cluster", "left_semi"), "shingle-members")
    if not members.isEmpty():
        linked = linked.union(open_links(docs, sets, members, size, percent).select("a", "b"))
        roots = components(linked)
    grouped = sets.select("doc_id", "n", "key").join(roots.toDF("key", "root"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    names = grouped.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(names, "root", "left")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return named.select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))
