"""Judge texts by countable signs of quality, each weighed by its estimated accuracy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import weak_labels
from quayside.llm.common import count_spaces, row_function, settle, words

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words
_SYMBOLS = "#*$%&|<>"
_MARKS = b"#*$%&|<>!~^=_"

_COUNTS = (
    "n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
    "n_lines: bigint, n_upper_words: bigint, n_marked_words: bigint, n_distinct_words: bigint"
)


def repeated_words(found: list[bytes], window: int = 3) -> int:
    """How many words lie in windows that occur at least twice in the text."""
    if len(found) <= window:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in found), np.int64, len(found))
    code = ids[: len(ids) - window + 1]
    for j in range(1, window):
        if len(known) ** (j + 1) >= 2**63:
            code = np.unique(code, return_inverse=True)[1]
        code = code * len(known) + ids[j : len(ids) - window + 1 + j]
    _, at, times = np.unique(code, return_inverse=True, return_counts=True)
    starts = np.concatenate([times[at] > 1, np.zeros(window - 1, bool)])
    return int(np.any([np.roll(starts, j) for j in range(window)], axis=0).sum())


def count_signs(text: str | None) -> tuple[int, ...]:
    """The counts of one text, all zero for null and empty texts."""
    if not text:
        return (0,) * 9
    found, seen, lines, repeats = words(text), set(), 0, 0
    for line in text.split("\n"):
        if len(line) > count_spaces(line):
            lines += 1
            repeats += line in seen
            seen.add(line)
    return (
        len(found),
        len(text) - count_spaces(text),
        sum(map(text.count, _SYMBOLS)),
        repeats,
        repeated_words(found),
        lines,
        sum(w.isupper() and len(w) > 1 for w in found),
        sum(w[-1] in _MARKS for w in found),
        len(set(found)),
    )


signs = row_function(count_signs, f"struct<{_COUNTS}>")


def votes(s: Column) -> list[Column]:
    """Each rule's vote on the counts: 1 good, 0 bad, null when it can't tell."""
    n = F.greatest(s.n_words, F.lit(1))

    def rule(share: Column, good: float, bad: float) -> Column:
        return F.when(s.n_words == 0, None).when(share <= good, 1).when(share >= bad, 0)

    return [
        rule(s.n_symbols / n, 0.05, 0.3),
        rule(s.n_upper_words / n, 0.1, 0.4),
        rule(s.n_marked_words / n, 0.02, 0.2),
        F.when(s.n_lines >= 8, rule(s.n_dup_lines / F.greatest(s.n_lines, F.lit(1)), 0.2, 0.6)),
        F.when(s.n_words >= 20, rule(s.n_repeat_words / n, 0.15, 0.5)),
        F.when(s.n_words >= 20, rule(1 - s.n_distinct_words / n, 0.7, 0.8)),
        F.when(s.n_words > 0, F.when((s.word_chars / n).between(2, 12), 1).when(s.word_chars / n > 20, 0)),
    ]


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add columns ``signs`` (counts), ``base_failed``, ``p_good`` and ``kept``.

    ``base_failed`` holds for texts of under 50 words and texts more than half
    repeated.  Others are kept when the rules' weighed votes make them more
    likely good than bad.  Null and empty texts fail; columns of these names
    are replaced; repeated rows are judged one by one.
    """
    counted = settle(docs.withColumn("signs", signs(F.col(text))).drop(text))
    s = counted.signs
    odds = weak_labels.estimate(counted, votes(s))
    return (
        counted.withColumn(
            "base_failed", (s.n_words < LEAST_WORDS) | (100 * s.n_repeat_words > MOST_REPEATED * s.n_words)
        )
        .withColumn("p_good", weak_labels.probability(votes(s), odds))
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
    )
