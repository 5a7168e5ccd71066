"""Prepare the documents of a data folder for training: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, data_dir) and works on what the one before it
kept.  All but the last return the columns of ``documents``; the last returns
them with each document as often as the mix takes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import read_table
from quayside.llm import contamination, line_dedup, mixing, quality_classifier, shingle_join
from quayside.llm.common import settle


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_classifier.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier line repeats, and documents left without words."""
    return line_dedup.remove_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return shingle_join.keep_first(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return contamination.remove(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that the sources' words come close to their target shares."""
    return mixing.mix(docs)


STAGES = [
    ("quality_classifier", keep_good_texts),
    ("line_dedup", drop_repeated_lines),
    ("shingle_join", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn, each written out before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
