"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Columns (node, root): the smallest node that each linked node reaches.

    ``links`` has two long columns, ``a`` and ``b``. Each round links the
    neighbours of every node to the smallest of them, first the larger
    neighbours and then the smaller ones, until only stars are left; the number
    of rounds grows with the logarithm of the longest path. Rounds are
    written to the checkpoint folder. Nodes without links don't appear.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = (
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .where("node > root").distinct().checkpoint()
    )
    before = None
    while True:
        now = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
        if now == before or not now[0]:
            return stars
        before = now
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = smaller.union(least.select("node", "least")).distinct().checkpoint()
