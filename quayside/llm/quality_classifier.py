"""A text-quality classifier that learns from rules instead of labels.

Overlapping rules label every document; ``weak_labels`` estimates their
accuracies over all documents.  The resulting probabilities train a linear
scorer on hashed words, word endings and repetition, which also judges texts on which most
rules abstain.  The scorer is fitted on a bounded sample of about
``SAMPLE_ROWS`` documents; every document is scored.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import weak_labels
from quayside.llm.common import row_function, settle, words
from quayside.llm.quality_rules import repeated_words, signs, votes

SAMPLE_ROWS = 4000
BUCKETS = 2048  # for words, and as many for word endings
VALUES, LITTLE = 10, 20
SIZE = 2 * BUCKETS + 1  # the last one is for words in repeated windows


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of a text's words and word endings, and a value for each.

    Values are shares of the words, smaller in short texts, so that a few words
    weigh little against the scorer's prior.
    """
    found = words(text)
    hashed = np.fromiter((crc32(w) for w in found), np.int64, len(found)) % BUCKETS
    ends = np.fromiter((crc32(w[-3:]) for w in found), np.int64, len(found)) % BUCKETS + BUCKETS
    counts = np.bincount(np.concatenate([hashed, ends]), minlength=SIZE)
    counts[-1] = repeated_words(found)
    at = np.flatnonzero(counts)
    return at, counts[at] * (VALUES / (len(found) + LITTLE))


def _packed(text):
    at, share = features(text)
    return at.astype(np.int32).tobytes(), share.astype(np.float32).tobytes()


_sparse = row_function(_packed, "struct<at: binary, share: binary>")


def train(x: np.ndarray, p: np.ndarray, rounds: int = 200, decay: float = 1e-4) -> np.ndarray:
    """Logistic weights for rows ``x`` with probabilities ``p``."""
    w, mean, square = np.zeros((3, x.shape[1]), x.dtype)
    for t in range(1, rounds + 1):  # Adam
        slope = x.T @ (1 / (1 + np.exp(-x @ w)) - p) / max(len(x), 1) + decay * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return w


def fit(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Estimate the rules' accuracies on all documents, then train the scorer on a sample of them."""
    # The sample is drawn by a hash of the row, so that a rerun draws the same one.
    # The limit only bounds it where very many rows are equal.
    share = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]), F.lit(1 << 30)) / float(1 << 30)
    judged = settle(docs.select(signs(F.col(text)).alias("signs")))
    ballots = votes(judged.signs)
    odds = weak_labels.estimate(judged, ballots)
    rows = max(judged.count(), 1)
    sample = (
        docs.where(share < min(1.0, sample_rows / rows))
        .limit(2 * sample_rows)
        .select(signs(F.col(text)).alias("signs"), _sparse(F.col(text)).alias("x"))
        .select(weak_labels.probability(votes(F.col("signs")), odds), "x.at", "x.share")
        .collect()
    )
    x = np.zeros((len(sample), SIZE + 1), np.float32)
    x[:, -1] = 1  # for the bias
    for row, (_, at, values) in zip(x, sample):
        row[np.frombuffer(at, np.int32)] = np.frombuffer(values, np.float32)
    return train(x, np.array([p for p, _, _ in sample], np.float32))


def scorer(weights: np.ndarray) -> Column:
    """A column function giving the probability that a text is good."""
    shared = weights.astype(np.float32)

    def score(text):
        at, share = features(text)
        return float(1 / (1 + np.exp(-np.clip(shared[at] @ share + shared[-1], -50, 50))))

    return row_function(score, "double")


def score(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add column ``p_good``, the probability that the text is of good quality.

    Null and empty texts get the scorer's bias, as they have no features; a
    column ``p_good`` is replaced; all rows stay, repeated ones with equal
    scores.  An empty table stays empty.
    """
    return docs.withColumn("p_good", scorer(fit(docs, text))(F.col(text)))


def keep_good(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents with at least this probability of good quality; null and blank texts go."""
    judge = scorer(fit(docs, text))
    return docs.where(F.col(text).rlike(r"[^ \t-\r]") & (judge(F.col(text)) >= least))
