"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import read_table
from quayside.llm import (
    contamination,
    hard_negatives,
    language_model,
    lexical_search,
    line_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    repeats,
    secret_scan,
    shingle_join,
    surrogates,
    toxicity,
)


def _spans(found: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.expr(f"array_join(transform({found}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its secrets: counts of the known kinds, a digest of their spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_scan.find_secrets("text").alias("found"))
    known = "filter(found, s -> s.kind in ('assign', 'access', 'hex'))"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(_spans(known), 256).alias("base_sha256"),
        _spans("found").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its size, its source's size and target, and the words that the mix takes of it."""
    planned = mixing.plan_copies(read_table(spark, data_dir, "documents"))
    return planned.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the probability of good quality and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return quality_classifier.score(docs).select("doc_id", "p_good", (F.col("p_good") >= 0.5).alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its countable signs of quality, the fixed rules' verdict and the weighed one."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "signs.n_words", "signs.word_chars", "signs.n_symbols", "signs.n_dup_lines",
        "signs.n_repeat_words", "base_failed", "kept", "p_good",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages, and a digest of the items they come from."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    marked = contamination.mark(docs, items)
    return marked.select(
        "doc_id", "leak.n_words", "leak.n_hit", F.size("leak.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"), (F.col("leak.n_hit") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the size of its shingle set and the first document of its group of near copies."""
    grouped = shingle_join.group_similar(read_table(spark, data_dir, "documents"))
    return grouped.withColumnRenamed("component", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its words, those removed as repeats of an earlier document, and a digest of the rest."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "unique.n_words", "unique.n_removed", F.sha2("unique.text", 256).alias("kept_sha256"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its probability under word frequencies and under a model learnt from six sevenths of the texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score(docs, held_out).select("doc_id", "lm.*")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, those removed as repeats of earlier lines, and a digest of the text left."""
    marked = line_dedup.mark_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "lines.n_lines", "lines.n_removed", F.sha2("lines.text", 256).alias("kept_sha256"))


def private_texts(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """Per document, its text with personal data replaced, and how many values were.

    Whoever knows ``key`` can compute the surrogates, so give a secret one for data that matters.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by the words they share."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def confusing_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Every seventh row gets the next label first: wrong labels put some very
    similar rows on the other side, as they do in real training data.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its probability of being toxic, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return toxicity.score(docs, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), F.col("p_toxic").alias("score"), (F.col("p_toxic") >= 0.5).cast("int").alias("predicted")
    )
