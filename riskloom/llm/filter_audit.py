"""What each document filter removes, alone and after others, in every order of application.

Five filters are judged for every document once: A has few words, B repeats its
words, C has many capitals, D holds symbols, E copies an earlier document. The
documents of a part are then counted by which of the filters they fail, at most 32
combinations, and all orders are worked out from these counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import words
from riskloom.operators.joins import bounded_broadcast
from riskloom.session import ensure_checkpoint_dir

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"

#: The same audit for DuckDB, from the tables documents and labels.
FILTER_AUDIT_SQL = r"""
with texts as (
    select coalesce(source, '') as part, doc_id, coalesce(text, '') as text from documents
), split as (
    select *, list_filter(string_split_regex(text, '[\x20\x09-\x0D]+'), lambda x: x != '') as w, min(doc_id) over (partition by text) as least from texts
), failed as (
    select part, doc_id,
        (len(w) < 50)::int + 2 * (100 * len(list_distinct(w)) < 65 * len(w))::int
        + 4 * (100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text))::int
        + 8 * regexp_matches(text, '[#$%&*|]')::int + 16 * coalesce(least < doc_id, false)::int as mask
    from split
), counted as (
    select part, mask, count(*) as n, count(*) filter (quality = 1) as good, count(*) filter (toxic = 1) as toxic
    from failed left join labels using (doc_id) group by all
), letters as (
    select unnest([1, 2, 3, 4, 5]) as i
), orders as (
    select [a.i, b.i, c.i, d.i, e.i] as o from letters a, letters b, letters c, letters d, letters e
    where len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5
), steps as (
    select array_to_string(list_transform(o, lambda x: 'ABCDE'[x]), '') as filter_order, s.i as step, (1 << (o[s.i] - 1)) as bit,
        coalesce(list_sum(list_transform(o[1:s.i - 1], lambda x: 1 << (x - 1))), 0)::int as earlier
    from orders, letters s
)
select part, filter_order, step,
    coalesce(sum(n) filter (mask & (earlier | bit) = 0), 0)::bigint as kept,
    coalesce(sum(n) filter (mask & bit > 0 and mask & earlier = 0), 0)::bigint as removed,
    coalesce(sum(n) filter (mask & bit > 0 and mask & earlier > 0), 0)::bigint as redundant,
    coalesce(sum(n) filter (mask = bit), 0)::bigint as unique_fails,
    coalesce(sum(good) filter (mask & bit > 0 and mask & earlier = 0), 0)::bigint as good_lost,
    coalesce(sum(toxic) filter (mask & bit > 0 and mask & earlier = 0), 0)::bigint as toxic_lost,
    coalesce(sum(n * 120 // greatest(bit_count(mask), 1)) filter (mask & bit > 0), 0)::bigint as shapley
from counted, steps group by all
"""


def own_failures(rows: DataFrame) -> DataFrame:
    """Columns (part, doc_id, hash, mask): filters A to D that each row's text fails, as bits 1, 2, 4 and 8."""
    split = rows.select("part", "doc_id", "hash", "text", words(F.col("text")).alias("words"))
    n = F.size("words")
    tests = (
        n < LEAST_WORDS,
        100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT_PERCENT * n,
        100 * F.regexp_count("text", F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length("text"),
        F.col("text").rlike(SYMBOLS),
    )
    return split.select("part", "doc_id", "hash", sum((t.cast("int") * (1 << i) for i, t in enumerate(tests)), F.lit(0)).alias("mask"))


def copies(rows: DataFrame) -> DataFrame:
    """The rows whose text some row with a smaller doc_id has too.

    Only texts whose hash occurs again are compared. Each is compared with the
    first holder of the same text, so that a text with any number of copies
    costs one comparison for each.
    """
    repeated = rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash").checkpoint()
    shared = rows.join(bounded_broadcast(repeated), "hash", "left_semi")
    firsts = shared.groupBy("hash", "text").agg(F.min("doc_id").alias("least")).checkpoint()
    same = (F.col("a.hash") == F.col("b.hash")) & (F.col("a.text") == F.col("b.text")) & (F.col("b.least") < F.col("a.doc_id"))
    return shared.alias("a").join(firsts.alias("b"), same, "left_semi")


def failures(docs: DataFrame) -> DataFrame:
    """Columns (part, doc_id, mask, n): the filters that documents fail, as bits, and the number of such rows.

    ``part`` is the source, or an empty string for null. Null texts count as
    empty. Equal rows are counted together; none of them is the others' copy. A
    row without doc_id is nobody's copy.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.coalesce("source", F.lit("")).alias("part"), "doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    own = own_failures(rows).withColumn("n", F.lit(1))
    again = copies(rows).select("part", "doc_id", "hash", F.lit(1 << FILTERS.index("E")).alias("mask"), F.lit(0).alias("n"))
    # Rows of one key that are copies are marked together: each has the same id and text.
    return own.unionByName(again).groupBy("part", "doc_id", "hash").agg(F.bit_or("mask").alias("mask"), F.sum("n").alias("n")).drop("hash")


def steps() -> list[tuple[str, int, int, int]]:
    """Every order of the filters and every step of it, with the bits of this filter and of the earlier ones."""
    out = []
    for order in permutations(FILTERS):
        bits = [1 << FILTERS.index(x) for x in order]
        out += [("".join(order), i + 1, bits[i], sum(bits[:i])) for i in range(len(bits))]
    return out


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A row for each part, order of the filters and step, with the counts of its documents.

    Columns: part, filter_order, step, kept (after this step), removed (by it),
    redundant (fail it, but were removed before), unique_fails (fail no other
    filter), good_lost and toxic_lost (removed ones with these labels), and
    shapley (removed by this filter, summed over all orders). Documents without
    labels count as neither good nor toxic; of several labels for one id, any
    that is set counts. An empty table gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    number = lambda flag: F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).alias(flag)
    counted = failures(docs).join(marks, "doc_id", "left").groupBy("part", "mask").agg(F.sum("n").alias("n"), number("good"), number("toxic"))
    table = steps()
    pairs = sorted({(bit, earlier) for _, _, bit, earlier in table})
    cells = F.explode(F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(e).alias("earlier")) for b, e in pairs]))
    each = counted.select("*", cells.alias("cell")).select("part", "mask", "n", "good", "toxic", "cell.*")
    fails, before = F.col("mask").bitwiseAND(F.col("bit")) > 0, F.col("mask").bitwiseAND(F.col("earlier")) > 0
    total = lambda when, what, name: F.sum(F.when(when, what).otherwise(0)).cast("long").alias(name)
    n = F.col("n")
    summed = each.groupBy("part", "bit", "earlier").agg(
        total(~fails & ~before, n, "kept"), total(fails & ~before, n, "removed"), total(fails & before, n, "redundant"),
        total(F.col("mask") == F.col("bit"), n, "unique_fails"), total(fails & ~before, F.col("good"), "good_lost"), total(fails & ~before, F.col("toxic"), "toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        total(fails, n * F.expr("120 div greatest(bit_count(mask), 1)"), "shapley"),
    )
    orders = docs.sparkSession.createDataFrame(table, "filter_order string, step int, bit int, earlier int")
    return summed.join(F.broadcast(orders), ["bit", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
