"""Score texts for toxicity with a sparse linear model over hashed words, word pairs and skip pairs.

The model is a logistic regression trained by FTRL-proximal: every feature has
a learning rate of its own, and features whose evidence stays small keep a
weight of exactly zero.  What is left is a short list of weights, small enough
to go to every task.  Training takes a bounded sample of the labelled texts and
runs in one task; all texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import row_function
from quayside.llm.contamination import normal_words

SAMPLE_ROWS = 20_000
SAMPLE_CHARS = 60_000_000  # together with the rows, this bounds the memory of the training task
BITS = 22
RATE, CALM, LASSO, EPOCHS = 1.0, 1.0, 10.0, 6
_FACTORS = np.random.default_rng(11).integers(1, 2**63, 6, dtype=np.uint64) | np.uint64(1)


def features(text: str | None) -> np.ndarray:
    """The distinct hash buckets of a text's words, neighbouring words and words next but one."""
    found = normal_words(text)
    one, left, right, before, after, spread = _FACTORS
    words = np.fromiter(map(crc32, found), np.uint64, len(found))
    mixed = np.concatenate([words * one, words[:-1] * left + words[1:] * right, words[:-2] * before + words[2:] * after])
    mixed = (mixed ^ (mixed >> np.uint64(29))) * spread
    return np.unique(mixed >> np.uint64(64 - BITS)).astype(np.int32)


_packed = row_function(lambda text: features(text).tobytes(), "binary")


def train(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets with a weight, and their weights; the last one is the bias.

    The bias is a feature of every text.  The order of the texts is shuffled
    alike in every run.
    """
    bias = 1 << BITS
    slope, squares = np.zeros((2, bias + 1))
    lasso = np.full(bias + 1, LASSO)
    lasso[bias] = 0

    def weights(at) -> np.ndarray:
        z = slope[at]
        excess = np.maximum(np.abs(z) - lasso[at], 0)
        return -np.sign(z) * excess * RATE / (CALM + np.sqrt(squares[at]))

    dice = np.random.default_rng(3)
    for _ in range(epochs):
        for i in dice.permutation(len(texts)):
            at = np.append(texts[i], bias)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -50, 50))) - toxic[i]
            grown = squares[at] + error**2
            slope[at] += error - (np.sqrt(grown) - np.sqrt(squares[at])) / RATE * w
            squares[at] = grown
    found = weights(slice(None))
    kept = np.append(np.flatnonzero(found[:bias]), bias)
    return kept, found[kept]


def _trainer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, toxic = [], []
    for batch in batches:
        texts += [np.frombuffer(x, np.int32) for x in batch.column("x").to_pylist()]
        toxic += batch.column("toxic").to_pylist()
    at, weight = train(texts, np.array(toxic, float))
    yield pa.RecordBatch.from_pydict({"at": at.astype(np.int64), "weight": weight})


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic",
        sample_rows: int = SAMPLE_ROWS, sample_chars: int = SAMPLE_CHARS) -> tuple[np.ndarray, np.ndarray]:
    """Train on the documents whose label is 0 or 1, or on a sample of about ``sample_rows`` of them.

    Fewer are taken if their texts would hold more than ``sample_chars``
    characters.  The sample is drawn by a hash of the id, so a rerun draws the
    same one.  A document with both labels counts as toxic.  Without labelled
    documents every text gets probability 0.5.
    """
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    known = labels.select(F.col(id).alias("id"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    known = known.groupBy("id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_rows / max(known.count(), 1))
    # Only the drawn labels, about sample_rows of them, go to the documents; texts stay where they are.
    texts = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(known.where(draw < share)), "id")
    chars = sample.agg(F.sum(F.length("text"))).first()[0] or 0
    sample = sample.where(draw < share * min(1.0, sample_chars / max(chars, 1)))
    # The steps of training follow one another, so one task takes the whole sample; the limit brings it
    # there, and cuts it only where very many documents have one id.
    packed = sample.select(draw.alias("draw"), _packed("text").alias("x"), "toxic").limit(2 * sample_rows)
    model = packed.sortWithinPartitions("draw", "x", "toxic").mapInArrow(_trainer, "at long, weight double").collect()
    if not model:  # no rows, no task
        return train([], np.zeros(0))
    return np.array([r["at"] for r in model], np.int64), np.array([r["weight"] for r in model])


def scorer(model: tuple[np.ndarray, np.ndarray]) -> Column:
    """A column function giving the probability that a text is toxic."""
    (at, weight), bias = (part[:-1] for part in model), model[1][-1]

    def score(text):
        has = np.isin(at, features(text), assume_unique=True)
        return float(1 / (1 + np.exp(-np.clip(weight[has].sum() + bias, -50, 50))))

    return row_function(score, "double")


def score(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> DataFrame:
    """Add column ``p_toxic``, learnt from the documents that ``labels`` (id, toxic) marks.

    Null and empty texts have no features and get the share that the bias
    stands for; a column ``p_toxic`` is replaced.  All rows and other columns
    stay; repeated rows get equal scores.
    """
    return docs.withColumn("p_toxic", scorer(fit(docs, labels, id, text, toxic))(F.col(text)))
