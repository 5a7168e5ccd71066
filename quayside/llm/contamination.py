"""Find and remove benchmark passages in training documents.

The benchmark's word windows form a hash set that is broadcast to the tasks.
Its size is bounded: a benchmark of more than ``BLOCK_WORDS`` words is taken in
several blocks, and each block is one more pass over the documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import ASCII_LOWER, row_function, settle

WINDOW = 10
BLOCK_WORDS = 2_000_000
# Letters and digits of ASCII and everything beyond ASCII make up words.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(
    ASCII_LOWER[c] if c > 127 or chr(c).isalnum() else 32 for c in range(256)
)
_FACTORS = np.random.default_rng(7).integers(1, 2**62, WINDOW, dtype=np.int64) * 2 + 1


def normal_words(text: str | None) -> list[bytes]:
    """Words without punctuation, A-Z in lower case."""
    return text.encode().translate(_NORMAL).split() if text else []


class PassageIndex:
    """The windows of some benchmark items, by length; items shorter than a window count whole."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.items = [name for name, _ in items]
        self.ids: dict[bytes, int] = {}
        self.windows: dict[int, dict[tuple, set[int]]] = defaultdict(lambda: defaultdict(set))
        for k, (_, found) in enumerate(items):
            ids = [self.ids.setdefault(w, len(self.ids) + 1) for w in found]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                self.windows[size][tuple(ids[i : i + size])].add(k)
        self.windows = {size: dict(by) for size, by in self.windows.items()}
        self.hashes = {
            size: np.unique(_hash(np.array(list(by), dtype=np.int64).T)) for size, by in self.windows.items()
        }

    def scan(self, found: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which of the words lie in a benchmark window, and the items they come from."""
        ids = np.fromiter(map(self.ids.get, found, repeat(0)), np.int64, len(found))
        hit, items = np.zeros(len(ids), bool), set()
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for size, by in self.windows.items():
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(starts):
                continue
            maybe = np.isin(_hash([ids[starts + j] for j in range(size)]), self.hashes[size])
            for i in starts[maybe]:
                if whole := by.get(tuple(ids[i : i + size].tolist())):
                    hit[i : i + size] = True
                    items |= whole
        return hit, items


def _hash(columns) -> np.ndarray:
    return sum(ids * f for ids, f in zip(columns, np.resize(_FACTORS, len(columns))))


def _runs(hit: np.ndarray) -> list[int]:
    """Start and end of every run of hit words, one after the other."""
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).tolist()


def cut_runs(text: str | None, runs: list[int] | None) -> str | None:
    """The text without the words of the runs and what stands between them."""
    if not runs:
        return text
    raw = text.encode()
    spans = [m.span() for m in _WORD.finditer(raw)]
    kept, at = [], 0
    for first, after in zip(runs[::2], runs[1::2]):
        kept.append(raw[at : spans[first][0]])
        at = spans[after - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


without_runs = row_function(cut_runs, "string")


def _scanner(index):
    """A column function (text, runs so far, items so far) for one broadcast index."""

    def scan(text, runs, items):
        found = normal_words(text)
        hit, new = index.value.scan(found)
        for first, after in zip(runs[::2], runs[1::2]):
            hit[first:after] = True
        names = {index.value.items[i] for i in new}
        return len(found), int(hit.sum()), _runs(hit), sorted(names.union(items))

    return row_function(scan, "struct<n_words: bigint, n_hit: bigint, runs: array<int>, items: array<string>>")


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items with their words, in blocks of about ``BLOCK_WORDS`` words; one empty block if there are none."""
    block, size, first = [], 0, True
    for name, text in items.toLocalIterator():
        found = normal_words(text)
        block.append((name, found))
        size += len(found)
        if size >= BLOCK_WORDS:
            yield block
            block, size, first = [], 0, False
    if block or first:
        yield block


def mark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
         item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add column ``leak``: n_words, n_hit, runs of hit words and the sorted ids of the items found.

    A document word is hit when it lies in an occurrence of a benchmark window
    of ``window`` words.  Null and empty texts have no words; items without an
    id or without words match nothing; an existing column ``leak`` is replaced.
    All other columns and all rows stay.
    """
    named = benchmark.select(F.col(item).cast("string"), F.col(item_text)).dropna()
    runs, items = F.array().cast("array<int>"), F.array().cast("array<string>")
    out = docs
    for k, block in enumerate(_blocks(named)):
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex(block, window))
        if k:  # one block at a time in the executors' memory
            out, runs, items = settle(out), F.col("leak.runs"), F.col("leak.items")
        out = out.withColumn("leak", _scanner(index)(F.col(text), runs, items))
    return out


def remove(docs: DataFrame, benchmark: DataFrame, whole: bool = True, text: str = "text") -> DataFrame:
    """Documents without benchmark passages: hit documents go, or with ``whole=False`` only their hit words."""
    marked = mark(docs, benchmark, text)
    if whole:
        return marked.where("leak.n_hit = 0").select(docs.columns)
    return marked.withColumn(text, without_runs(F.col(text), F.col("leak.runs"))).select(docs.columns)
