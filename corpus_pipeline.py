"""From raw documents to a training mix: good texts, once each, without benchmark items, in set proportions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import benchmark_leaks, mixing, near_copies, passages, weak_labels
from riskloom.llm.jobs import table
from riskloom.session import materialize


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return weak_labels.good_only(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without long passages that another one has first."""
    return passages.without_repeats(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return benchmark_leaks.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the sources' proportions, repeated or cut where the budget says so."""
    return mixing.mixed_rows(docs)


STAGES = [
    ("quality classifier", good_texts),
    ("near copies", distinct_texts),
    ("repeated passages", distinct_passages),
    ("benchmark items", clean_of_benchmarks),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of the folder's documents. Each stage's result is stored before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
