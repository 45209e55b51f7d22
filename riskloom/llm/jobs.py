"""Jobs over a dataset folder: each runs one operator on a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    benchmark_leaks, chat, filter_audit, hidden_markov, languages, mixing, near_copies, passages, quality_rules, shingle_join, urls, weak_labels,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def remainder(of: int) -> Column:
    """Deals documents out by a hash of their id, to hold some of them out."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to crawl or drop, by their addresses."""
    return urls.judge(table(spark, root, "pages"))


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    groups = near_copies.near_copy_groups(table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with set source weights takes from each document."""
    return mixing.mix(table(spark, root, "documents").select("doc_id", "source", "text")).select("doc_id", "size", "source_size", "target", "taken")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents repeat, also with other numbers or names."""
    return benchmark_leaks.leaks(table(spark, root, "documents"), table(spark, root, "benchmark")).drop("text_key")


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Training texts of all conversations that no other one continues."""
    return chat.render(table(spark, root, "conversations"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    return languages.identify(table(spark, root, "documents"), remainder(4) != 2)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality, learned from rules of thumb."""
    return weak_labels.judge(table(spark, root, "documents"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's defects and its likeness to documents labelled as good and harmless."""
    trusted = table(spark, root, "labels").where("quality = 1 and toxic = 0")
    return quality_rules.judge(table(spark, root, "documents"), trusted)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Long passages that documents share with earlier ones."""
    return passages.shared_passages(table(spark, root, "documents")).drop("text_key")


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability under two language models trained on nine tenths of the documents."""
    return hidden_markov.score(table(spark, root, "documents"), remainder(10) == 0)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.similar_groups(table(spark, root, "documents"), size=3, percent=90)


def filter_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove from each source, in every order."""
    return filter_audit.audit(table(spark, root, "documents"), table(spark, root, "labels"))
