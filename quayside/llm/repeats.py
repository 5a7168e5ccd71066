"""Remove passages of 50 or more words that an earlier document has as well.

Texts are recompressed in rounds: neighbouring symbols are joined to one, named
by the hash of the pair.  Which neighbours are joined depends on their names
alone.  So equal passages get the same symbols inside, and only some words at
their ends can differ.  With ``ROUNDS`` rounds every equal window of 50 words
holds a common symbol.

1. Symbols go to the task of their name, which tells documents the ones that
   others have too.
2. Only windows made of such symbols are hashed whole, and sent out the same way
   to find the first document that has them.
3. Words in windows that an earlier document has are removed.

The texts are shuffled once, by id, and both joins use that partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import row_function, task_count, words
from quayside.llm.packed import answer, batches_of_keys, deal, from_bytes, mix, run_starts
from quayside.llm.shingle_join import hash_words

WINDOW = 50
# Round k can spoil 2 ** (k - 1) words at either end of a passage: 15 after four
# rounds, which leaves 20 of 50 words.  A fifth round would leave none.
ROUNDS = 4
SPOILT = 2**ROUNDS - 1
SYMBOL_BYTES = 5
NO_ID = -(2**63)  # stands for null when texts are dealt out by id
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _LEFT + right * _RIGHT)


def recompress(names: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of a text after some rounds: names, first words, and the words after."""
    starts = np.arange(len(names))
    ends = starts + 1
    for k in range(rounds):
        opens = mix(names + np.uint64(k)) & np.uint64(1) == 0
        at = np.flatnonzero(opens[:-1] & ~opens[1:])
        names, ends = names.copy(), ends.copy()
        names[at], ends[at] = _pair(names[at], names[at + 1]), ends[at + 1]
        keep = np.ones(len(names), bool)
        keep[at + 1] = False
        names, starts, ends = names[keep], starts[keep], ends[keep]
    return names, starts, ends


def hash_windows(names: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """One hash for each window of ``size`` words, built from windows of doubling length."""
    n = len(names) - size + 1
    if n < 1:
        return names[:0]
    out, at = np.full(n, size, np.uint64), 0
    width = 1
    while True:
        if size & width:
            out, at = _pair(out, names[at : at + n]), at + width
        if 2 * width > size:
            return out
        names, width = _pair(names[:-width], names[width:]), 2 * width


def _cover(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the spans."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def _symbols(text: str | None) -> np.ndarray:
    found = words(text)
    return np.unique(recompress(hash_words(found))[0]) if len(found) >= WINDOW else np.zeros(0, np.uint64)


def _near_shared(text: str, shared: bytes) -> np.ndarray:
    """Hashes of the windows that others may have: all symbols well inside them are in ``shared``."""
    hashed = hash_words(words(text))
    names, starts, ends = recompress(hashed)
    known = np.isin(names & np.uint64(2 ** (8 * SYMBOL_BYTES) - 1), from_bytes(shared, SYMBOL_BYTES, np.uint64))
    windows = hash_windows(hashed)
    # A window is out if a symbol that no one else has lies within its words SPOILT to WINDOW - SPOILT.
    first = np.clip(ends[~known] - WINDOW + SPOILT, 0, len(windows))
    after = np.clip(starts[~known] - SPOILT + 1, 0, len(windows))
    some = after > first
    return np.unique(windows[~_cover(first[some], after[some], len(windows))])


def drop_windows(text: str | None, seen: bytes | None) -> tuple[int, int, str]:
    """Number of words, number removed, and the words left, for the hashes of windows seen before."""
    found = words(text)
    if not seen:
        return len(found), 0, b" ".join(found).decode()
    windows = hash_windows(hash_words(found))
    at = np.flatnonzero(np.isin(windows, from_bytes(seen, kind=np.uint64)))
    gone = _cover(at, at + WINDOW, len(found))
    return len(found), int(gone.sum()), b" ".join([w for w, drop in zip(found, gone) if not drop]).decode()


def _pack_symbols(parts: int):
    def pack(batches):
        for ids, sizes, keys in batches_of_keys(batches, _symbols):
            every = np.concatenate(keys)
            yield deal(0, every, parts, [(every, SYMBOL_BYTES), (np.repeat(ids, sizes), 8)])

    return pack


def _pack_windows(parts: int):
    def pack(batches):
        for batch in batches:
            for id, text, shared in zip(*batch.columns[:3]):
                windows = _near_shared(text.as_py(), shared.as_py())
                yield windows, id.as_py()

    def grouped(batches):
        keys, ids, size = [], [], 0
        for windows, id in pack(batches):
            keys.append(windows)
            ids.append(np.full(len(windows), id, np.int64))
            size += len(windows)
            if size >= 2_000_000:
                yield deal(0, every := np.concatenate(keys), parts, [(every, 8), (np.concatenate(ids), 8)])
                keys, ids, size = [], [], 0
        if keys:
            yield deal(0, every := np.concatenate(keys), parts, [(every, 8), (np.concatenate(ids), 8)])

    return grouped


def _in_several(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    starts = run_starts(keys)
    times = np.diff(np.append(starts, len(keys)))
    return np.repeat(times, times) > 1


def _not_first(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    starts = run_starts(keys)
    if not len(keys):
        return np.zeros(0, bool)
    return ids > np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.append(starts, len(keys))))


def remove_repeats(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Add column ``unique``: n_words, n_removed, and the kept words joined by spaces.

    A word is removed when it lies in a window of 50 words that also starts in
    a document with a smaller id.  Windows are judged on the texts as given.
    Null and empty texts have no words.  Rows without an id, and repeated rows
    among each other, lose nothing.  An existing column ``unique`` is replaced.
    """
    parts = task_count(docs.sparkSession)
    number = F.col(id).cast("long")
    # Both joins read the same columns and never filter null ids, so Spark shuffles the texts once.
    dealt = docs.withColumn("unique", F.coalesce(number, F.lit(NO_ID))).repartition(parts, "unique")
    shared = answer(docs.select(number, text), _pack_symbols(parts), _in_several, parts, SYMBOL_BYTES)
    around = dealt.join(shared.hint("shuffle_hash"), F.col("unique") == shared.id).select(
        "unique", text, "keys", *[c for c in docs.columns if c not in (text, "unique")]
    )
    seen = answer(around, _pack_windows(parts), _not_first, parts)
    drop = row_function(drop_windows, "struct<n_words: bigint, n_removed: bigint, text: string>")
    return dealt.join(seen.hint("shuffle_hash"), F.col("unique") == seen.id, "left").select(
        *[c for c in docs.columns if c != "unique"], drop(F.col(text), F.when(number.isNotNull(), F.col("keys"))).alias("unique")
    )
