"""Verdicts on web addresses: by rules for hosts and paths, else by a trained classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16

#: Host and path of a rule, and its verdict.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

#: Kinds of sites to label addresses by; ``labelled_urls`` builds the addresses.
BLOCKED_WORDS = (
    "spam casino poker bets betting slots jackpot pills viagra pharmacy-deal cheap-meds adult porn xxx sexcam escort "
    "ads adserver ad-track tracker clickbait popup banner-farm link-farm free-win lottery payday-loan warez crack torrent malware phishing"
).split()
ALLOWED_WORDS = (
    "news library museum school university science history garden cooking travel weather music sport health recipes "
    "forum wiki docs archive journal city council theatre books language maps nature energy railway chess astronomy "
    "thread another station reading winter mother garten schule zeitung musee livre ecole maison noticias escuela ciudad"
).split()


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule for columns ``host`` and ``path``, or null."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(slash + path))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small table (url, blocked): each kind of site under a few forms of address."""
    kinds = lambda listed, blocked: F.transform(F.split(F.lit(" ".join(listed)), " "), lambda w: F.struct(w.alias("word"), F.lit(blocked).alias("blocked")))
    words = F.explode(F.concat(kinds(BLOCKED_WORDS, 1.0), kinds(ALLOWED_WORDS, 0.0)))
    forms = F.array(*[F.lit(x) for x in ("http://www.{}.example.com/en/100.html", "https://{}.example.org/fr/", "https://blog.{}.example.com/es/7?page=2", "http://m.my-{}.example.org/de/31")])
    return (
        spark.range(1).select(words.alias("site")).select("site.*", F.explode(forms).alias("form"))
        .select(F.replace(F.col("form"), F.lit("{}"), F.col("word")).alias("url"), "blocked")
    )


def grams(column: str, sizes: Sequence[int] = (3, 4, 5)) -> list[Column]:
    """Character n-grams, with marks for the ends and the part of the address."""
    text = f"array(concat('{column[0]}^', {column}, '$'))"  # an array of one, so that the lambda doesn't parse the address again
    return [
        F.expr(f"transform({text}, t -> transform(sequence(1, greatest(length(t) - {n - 1}, 1)), i -> concat('{column[0]}', substr(t, i, {n}))))[0]")
        for n in sizes
    ]


def parsed(urls: DataFrame) -> DataFrame:
    out = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    return out.withColumn("_grams", F.concat(*grams("host"), *grams("path", (3,))))


def train(labelled: DataFrame) -> PipelineModel:
    """``labelled`` has columns url and blocked (0 or 1)."""
    stages = [HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_grams", outputCol="_features"), LogisticRegression(labelCol="blocked", featuresCol="_features", regParam=0.01, maxIter=50, standardization=False, probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_class")]
    return Pipeline(stages=stages).fit(parsed(labelled).cache())


def judge(pages: DataFrame, labelled: DataFrame | None = None, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Columns (page_id, host, path, rule, verdict, blocked_probability), one row per row of ``pages``.

    A rule holds for its host and all subdomains if the address's path starts with
    the rule's; the longest one decides. The classifier judges the rest. Null
    addresses and those without ``://`` have an empty host and path, and the
    classifier judges them like others.
    """
    model = train(labelled if labelled is not None else labelled_urls(pages.sparkSession))
    scored = model.transform(parsed(pages.select("page_id", "url"))).withColumn("found", matching_rule(rules))
    blocked = F.round(vector_to_array("_probability")[1], 6)
    return scored.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(blocked >= 0.5, "block").otherwise("allow")).alias("verdict"), blocked.alias("blocked_probability"),
    )
