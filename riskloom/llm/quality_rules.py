"""Quality rules: counts of a text's defects, and how much it resembles trusted text.

Resemblance is the log-likelihood ratio of a text's hashed words and word pairs
between two multinomials, one counted over trusted documents and one over all
documents, divided by the number of these words and pairs.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import words
from riskloom.operators.joins import bounded_broadcast

BUCKETS = 1 << 14
#: Documents whose ratio is below this are dropped.
LEAST_RATIO = -0.1
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Three-word windows are compared by the upper bits of their hashes. The lower bits
# hold the window's position, so that sorting brings equal windows together; a
# million words leave 44 bits to compare.
PACKED = """
    transform(if(size(array_distinct(threes)) = size(threes), array(), threes), (x, i) -> shiftleft(shiftright(x, bits), bits) + i)
"""
REPEATED = """
    filter(packed, (x, i) -> shiftright(x, bits) = shiftright(get(packed, i + 1), bits)
                          or shiftright(x, bits) = shiftright(get(packed, i - 1), bits))
"""
# Words covered by windows at these sorted positions, each word once.
COVERED = """
    aggregate(repeated, struct(-3L as last, 0L as n), (a, x) -> struct(x as last, a.n + least(3L, x - a.last) as n), a -> a.n)
"""


def without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def measured(docs: DataFrame) -> DataFrame:
    """Columns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, grams) of every row.

    Lines count as repeated if they hold a word and equal an earlier line. A
    null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    later = "zip_with(slice({0}, 1, greatest(size({0}) - 1, 0)), slice(ones, {1}, size(ones)), (a, b) -> xxhash64(a, b))"
    hashed = docs.select(
        "doc_id",
        F.transform(words(text), lambda w: F.xxhash64(w)).alias("ones"),
        F.length(without(text, " \t\n\x0b\x0c\r")).cast("long").alias("word_chars"),
        (F.octet_length(text) - F.octet_length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    ).withColumn("twos", F.expr(later.format("ones", 2)))
    out = hashed.select(
        "doc_id", F.size("ones").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.concat("ones", "twos").alias("grams"), F.expr(later.format("twos", 3)).alias("threes"),
        F.ceil(F.log2(F.size("ones") + F.lit(1))).cast("int").alias("bits"),
    )
    out = out.withColumn("packed", F.expr(PACKED)).withColumn("packed", F.sort_array("packed")).withColumn("repeated", F.expr(REPEATED))
    out = out.withColumn("repeated", F.sort_array(F.expr("transform(repeated, x -> x & (shiftleft(1L, bits) - 1))")))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.expr(COVERED).alias("n_repeat_words"), "grams")


def judge(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Every row's counts, ``base_failed``, ``ratio`` and ``kept``.

    ``trusted`` has the doc_ids of documents that show what is wanted. A text
    fails the base rules with under 50 words or with over half of its words in
    repeated three-word windows. Others are kept if their ratio reaches
    ``least_ratio``. Without trusted documents all ratios are 0. Null and
    empty texts fail. Texts are read twice, first for the multinomials.
    """
    hashed = HashingTF(numFeatures=BUCKETS, inputCol="grams", outputCol="features").transform(measured(docs))
    ids = bounded_broadcast(trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(True)))
    marked = hashed.select("doc_id", "features").join(ids, "doc_id", "left")
    # All documents make up class 0; the trusted ones are counted once more as class 1.
    labels = F.when(F.col("trusted"), F.array(F.lit(0.0), F.lit(1.0))).otherwise(F.array(F.lit(0.0)))
    if docs.select("doc_id").join(ids, "doc_id", "left_semi").isEmpty():
        scored = hashed.withColumn("ratio", F.lit(0.0))
    else:
        model = NaiveBayes(smoothing=1.0).fit(marked.select("features", F.explode(labels).alias("label")))
        prior = float(model.pi[1] - model.pi[0])
        likelihood = vector_to_array("rawPrediction")
        grams = F.greatest(2 * F.col("n_words") - 1, F.lit(1))
        scored = model.transform(hashed).withColumn("ratio", F.round((likelihood[1] - likelihood[0] - prior) / grams, 6))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("ratio") >= least_ratio)).alias("kept"), "ratio",
    )
