"""Score texts with a log-bilinear language model learnt from the same corpus.

The model predicts a word from the two before it, in two steps: first the
word's class, then the word in its class.  Words with the same ending form a
class.  The most frequent words have vectors of their own, and their number
grows with the corpus.  The other words of a class share a vector, and among
them a word is as likely as it is frequent.  So each step is normalised, and
the context bears on every word.

1. Word counts of the training texts, over the whole corpus.
2. Each task trains on its texts by noise-contrastive estimation; the models
   are averaged by Spark.
3. Words without their own vector go to the tasks that hold their counts, which
   send back sums for each text.
4. Texts are scored with matrix products over their distinct contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import lower_words, settle, task_count
from quayside.llm.packed import deal, exchange, gather, mix, run_starts
from quayside.llm.shingle_join import hash_words

CLASSES = 256
ENDING = 3  # bytes at the end of a word that decide its class
# Words with their own vector, for each unit of the cube root of the number of distinct words.
# The model thus stays small beside what a task reads: 8,000 words for 20 million distinct ones.
VOCABULARY = 30
DIMENSIONS = 24
NOISE = 64  # words that each batch is told apart from
BATCH = 4096
STEPS = 32  # at least so many batches for each portion, so that few texts teach something too
RATE = 0.1
PORTION = 1_000_000  # tokens worked on at a time
KEY_BYTES = 5
_CLASS_BITS = np.uint64(56)  # a word's key: its class above, its hash below
_FIXED = 2.0**24  # logarithms travel as whole numbers of this part


class Counts(NamedTuple):
    """What the training texts hold.

    ``keys`` and ``counts`` are those of the most frequent words, by key.
    ``class_tokens`` and ``class_words`` count all tokens and distinct words of
    each class.  The model's symbols run by class: all words without their own
    vector, then each frequent word; the end of a text comes last.
    """

    texts: int
    keys: np.ndarray
    counts: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.class_tokens.sum()) + self.texts

    @property
    def distinct(self) -> int:
        return int(self.class_words.sum()) + (self.texts > 0)

    def starts(self) -> np.ndarray:
        """First symbol of each class; the last class is the end of a text."""
        classes = np.arange(CLASSES + 1)
        return np.append(np.searchsorted(self.keys, classes[:-1].astype(np.uint64) << _CLASS_BITS), len(self.keys)) + classes

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Symbols of words given by their keys."""
        classes = (keys >> _CLASS_BITS).astype(np.int64)
        shared = self.starts()[classes]
        if not len(self.keys):
            return shared
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at + classes + 1, shared)

    def shared(self) -> np.ndarray:
        """For each symbol, whether it stands for all words of a class without their own vector."""
        return np.isin(np.arange(len(self.keys) + CLASSES + 1), self.starts()[:-1])

    def others(self) -> tuple[np.ndarray, np.ndarray]:
        """Per class, tokens and distinct words of those without their own vector."""
        classes = (self.keys >> _CLASS_BITS).astype(np.int64)
        return (self.class_tokens - np.bincount(classes, self.counts, CLASSES),
                self.class_words - np.bincount(classes, minlength=CLASSES))

    def of_symbols(self) -> np.ndarray:
        """Tokens of each symbol."""
        out = np.zeros(len(self.keys) + CLASSES + 1)
        out[self.starts()[:-1]] = self.others()[0]
        out[self.lookup(self.keys)] = self.counts
        out[-1] = self.texts
        return out


def word_keys(found: list[bytes]) -> np.ndarray:
    """Keys of words: the class that their last bytes give them, and a hash."""
    if not found:
        return np.zeros(0, np.uint64)
    endings = np.frombuffer(b"".join([w[-ENDING:].rjust(ENDING) for w in found]), np.uint8).reshape(-1, ENDING)
    classes = mix(endings @ (256 ** np.arange(ENDING))) % np.uint64(CLASSES)
    return classes << _CLASS_BITS | hash_words(found) >> np.uint64(64 - _CLASS_BITS)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Rows with the word keys of their texts (the last column) and the numbers of words, a portion at a time."""
    rows, hashed, size = [], [], 0
    for batch in batches:
        start = 0
        for i, text in enumerate(batch.column(batch.num_columns - 1)):
            hashed.append(word_keys(lower_words(text.as_py())))
            size += len(hashed[-1])
            if size >= PORTION or i + 1 == batch.num_rows:
                rows.append(batch.slice(start, i + 1 - start).select(range(batch.num_columns - 1)))
                start = i + 1
            if size >= PORTION:
                yield pa.Table.from_batches(rows), np.concatenate(hashed), np.array([len(h) for h in hashed])
                rows, hashed, size = [], [], 0
    if hashed:
        yield pa.Table.from_batches(rows), np.concatenate(hashed), np.array([len(h) for h in hashed])


def _vocabulary(distinct: int) -> int:
    return int(VOCABULARY * np.cbrt(distinct))


def count_words(texts: DataFrame) -> Counts:
    """Count the words of all texts (one column)."""
    parts = task_count(texts.sparkSession)

    def pack(batches):
        for _, hashed, sizes in _portions(batches):
            keys, times = np.unique(hashed, return_counts=True)
            yield deal(0, keys, parts, [(keys, 8), (times, 4)])

    def total(batches):
        keys, times = gather(batches, {0: (8, 4)})[0]
        keys = keys.view(np.uint64)
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        times = np.add.reduceat(times[order], starts) if len(starts) else times
        keys = keys[order][starts]
        # Words are dealt out evenly, so twice the expected size holds all that can be among the most frequent.
        top = np.argsort(-times, kind="stable")[: 2 * _vocabulary(parts * len(keys))]
        classes = (keys >> _CLASS_BITS).astype(np.int64)
        held = np.bincount(classes, minlength=CLASSES)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x)) for x in ((keys[top].view(np.int64), some),
                                                   (times[top], np.bincount(classes, times, CLASSES)[some].astype(np.int64)),
                                                   (np.zeros(len(top), np.int64), held[some]))],
            names=["key", "times", "words"],
        )

    # A row with words > 0 sums up a class in a task; the others are its most frequent words.
    counted = settle(exchange(texts, pack, parts).mapInArrow(total, "key long, times long, words long"))
    class_tokens, class_words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for name, times, held in counted.where("words > 0").groupBy("key").agg(F.sum("times"), F.sum("words")).collect():
        class_tokens[name], class_words[name] = times, held
    top = counted.where("words = 0").orderBy(F.desc("times"), "key").limit(_vocabulary(class_words.sum())).collect()
    keys = np.array([r.key for r in top], np.int64).view(np.uint64)
    order = np.argsort(keys)
    return Counts(texts.count(), keys[order], np.array([r.times for r in top], np.int64)[order], class_tokens, class_words)


def _contexts(symbols: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens with an end after each text, and the two tokens before each (an end before the first)."""
    ends = np.cumsum(sizes)
    tokens = np.insert(symbols, ends, end)
    last = np.concatenate([[end], tokens[:-1]])
    before = np.where(last == end, end, np.concatenate([[end], last[:-1]]))
    return tokens, last, before


def start_model(counts: Counts) -> np.ndarray:
    """A row per symbol and then per class: two context vectors (of symbols), own vector, and bias.

    At first it predicts frequencies: of classes, and of symbols in their class.
    """
    times, starts = counts.of_symbols() + 1, counts.starts()
    classes = np.add.reduceat(times, starts)
    share = np.concatenate([times / np.repeat(classes, np.diff(np.append(starts, len(times)))), classes / classes.sum()])
    model = np.random.default_rng(5).normal(0, 0.05, (len(share), 3 * DIMENSIONS + 1))
    model[:, -1] = np.log(share)
    return model.astype(np.float32)


def _descend(model: np.ndarray, squares: np.ndarray, slope: np.ndarray, at=slice(None)) -> None:
    """Move rows against their slope, by less where slopes have been large."""
    squares[at] += slope**2
    model[at] -= RATE * slope / np.sqrt(squares[at])


def _tell_apart(own: np.ndarray, noise: np.ndarray, word: np.ndarray, context: np.ndarray, weight: np.ndarray, rng):
    """Slopes of noise-contrastive estimation for the rows ``own`` (vector and bias), and what shapes the contexts.

    ``word`` gives the true row of each context, in order, ``noise`` the rows' frequencies.
    """
    if len(noise) <= NOISE:  # each row stands for the draws to be expected of it
        drawn, times = np.arange(len(noise)), NOISE * noise
    else:
        drawn, times = np.unique(rng.choice(len(noise), NOISE, p=noise), return_counts=True)
    shift = np.log(NOISE * noise).astype(np.float32) - own[:, -1]
    right, wrong = own[word, :-1], own[drawn, :-1]
    true = weight * (1 / (1 + np.exp(shift[word] - np.einsum("ij,ij->i", context, right))) - 1)
    false = np.exp(shift[drawn] - context @ wrong.T)
    false += 1
    np.divide(weight[:, None] * times.astype(np.float32), false, out=false)
    slope, starts = np.zeros_like(own), run_starts(word)
    slope[word[starts], :-1] = np.add.reduceat(true[:, None] * context, starts)
    slope[word[starts], -1] = np.add.reduceat(true, starts)
    slope[drawn, :-1] += false.T @ context
    slope[drawn, -1] += false.sum(0)
    return slope, (true, right, false, wrong)


def _add_up(at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct places and the sums of their values."""
    order = np.argsort(at, kind="stable")
    starts = run_starts(at[order])
    return at[order][starts], np.add.reduceat(values[order], starts)


def train(model: np.ndarray, squares: np.ndarray, counts: Counts, cases: np.ndarray, weight: np.ndarray, rng) -> None:
    """Learn from distinct cases (word, last, before), in order of words, with their numbers; in place."""
    d, starts, times = DIMENSIONS, counts.starts(), counts.of_symbols() + 1
    size = len(times)
    shares = np.add.reduceat(times, starts)
    word, last, before = cases
    classes = np.searchsorted(starts, word, "right") - 1
    mixed = rng.permutation(len(word))
    batch = min(BATCH, len(word) // STEPS + 1)
    for i in range(0, len(word), batch):
        at = np.sort(mixed[i : i + batch])
        context = model[last[at], :d] + model[before[at], d : 2 * d]
        slope, (true, right, false, wrong) = _tell_apart(model[size:, 2 * d :], shares / shares.sum(), classes[at], context, weight[at], rng)
        back, total = true[:, None] * right + false @ wrong, weight[at].sum()
        _descend(model[size:, 2 * d :], squares[size:, 2 * d :], slope / total)
        for part, symbols in ((slice(d), last), (slice(d, 2 * d), before)):
            rows, sums = _add_up(symbols[at], back)
            _descend(model[:, part], squares[:, part], sums / total, rows)
    # Words are told from others of their class, by the contexts that the classes have shaped.
    bounds = np.searchsorted(classes, np.arange(CLASSES + 2))
    for c in np.flatnonzero((np.diff(np.append(starts, size)) > 1) & (np.diff(bounds) > 0)):
        own, mixed = slice(starts[c], starts[c + 1]), bounds[c] + rng.permutation(bounds[c + 1] - bounds[c])
        for i in range(0, len(mixed), BATCH):
            at = np.sort(mixed[i : i + BATCH])
            context = model[last[at], :d] + model[before[at], d : 2 * d]
            slope, _ = _tell_apart(model[own, 2 * d :], times[own] / times[own].sum(), word[at] - starts[c], context, weight[at], rng)
            _descend(model[own, 2 * d :], squares[own, 2 * d :], slope / weight[at].sum())


def _distinct_cases(size: int, tokens: np.ndarray, last: np.ndarray, before: np.ndarray, **options):
    """Distinct cases in order of tokens, and what ``np.unique`` adds."""
    codes, more = np.unique((tokens * size + last) * size + before, **options)
    return np.array([codes // size**2, codes // size % size, codes % size]), more


def fit(texts: DataFrame, counts: Counts) -> np.ndarray:
    """Train on all texts (one column): one model per task, averaged by their numbers of tokens."""
    shared = texts.sparkSession.sparkContext.broadcast(counts)
    width = 3 * DIMENSIONS + 1

    def learn(batches):
        counts, rng = shared.value, np.random.default_rng(11)
        model, end, tokens = start_model(counts), len(counts.keys) + CLASSES, 0
        squares = np.full_like(model, 1e-6)
        for _, hashed, sizes in _portions(batches):
            found = _contexts(counts.lookup(hashed), sizes, end)
            cases, weight = _distinct_cases(end + 1, *found, return_counts=True)
            tokens += len(found[0])
            train(model, squares, counts, cases, weight.astype(np.float32), rng)
        if tokens:
            weighed = [pa.array(column) for column in (model.T.astype(float) * tokens)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(model))), pa.array(np.full(len(model), float(tokens))), *weighed],
                names=["symbol", "tokens", *[f"w{i}" for i in range(width)]],
            )

    rows = texts.mapInArrow(learn, "symbol long, tokens double, " + ", ".join(f"w{i} double" for i in range(width)))
    mean = rows.groupBy("symbol").agg(*[(F.sum(f"w{i}") / F.sum("tokens")).alias(f"w{i}") for i in range(width)])
    model = start_model(counts)
    for symbol, *weights in mean.collect():  # one row for each symbol and class
        model[symbol] = weights
    return model


def _log_totals(vectors: np.ndarray, own: np.ndarray) -> np.ndarray:
    """For each context, the log of the sum over all rows (vector and bias) that normalises them."""
    return np.concatenate([
        np.log(np.exp(vectors[i : i + BATCH] @ own[:, :-1].T + own[:, -1]).sum(1)) for i in range(0, len(vectors), BATCH)
    ])


def log_probabilities(model: np.ndarray, starts: np.ndarray, tokens: np.ndarray, last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """log10 of each token's probability after its context: that of its class times that in its class."""
    d, size = DIMENSIONS, len(model) - len(starts)
    (word, last, before), back = _distinct_cases(size, tokens, last, before, return_inverse=True)
    classes = np.searchsorted(starts, word, "right") - 1
    contexts, at = np.unique(last * size + before, return_inverse=True)
    vectors = model[contexts // size, :d] + model[contexts % size, d : 2 * d]
    own = model[size:, 2 * d :]
    logs = (vectors[at] * own[classes, :-1]).sum(1) + own[classes, -1] - _log_totals(vectors, own)[at]
    bounds = np.searchsorted(classes, np.arange(len(starts) + 1))
    for c in np.flatnonzero((np.diff(np.append(starts, size)) > 1) & (np.diff(bounds) > 0)):
        mine, own = slice(bounds[c], bounds[c + 1]), model[starts[c] : starts[c + 1], 2 * d :]
        chosen, around = own[word[mine] - starts[c]], vectors[at[mine]]
        logs[mine] += (around * chosen[:, :-1]).sum(1) + chosen[:, -1] - _log_totals(around, own)
    return logs.astype(float)[back] / np.log(10)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    running = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return running[ends] - running[ends - sizes]


def _other_words(rows: DataFrame, counts) -> DataFrame:
    """(key, other, known, logs) per text: its words without their own vector, those known, and their log10(count + 1)."""
    parts = task_count(rows.sparkSession)

    def pack(batches):
        for table, hashed, sizes in _portions(batches):
            other = counts.value.shared()[counts.value.lookup(hashed)]
            text = np.repeat(np.arange(len(sizes)), sizes)[other]
            hashed = hashed[other]
            order = np.lexsort([hashed, text])
            text, hashed = text[order], hashed[order]
            new = np.flatnonzero(np.concatenate([[True], (hashed[1:] != hashed[:-1]) | (text[1:] != text[:-1])])) if len(text) else order
            times = np.diff(np.append(new, len(text)))
            keys, learnt = table["key"].to_numpy(), 1 - table["held_out"].to_numpy().astype(np.int64)
            yield deal(0, hashed[new], parts, [(hashed[new], KEY_BYTES), (keys[text[new]], 8), (2 * times + learnt[text[new]], 4)])

    def look_up(batches):
        words, keys, times = gather(batches, {0: (KEY_BYTES, 8, 4)})[0]
        order = np.argsort(words)
        words, keys, times = words[order], keys[order], times[order]
        starts = run_starts(words)
        if len(words):
            total = np.add.reduceat(times // 2 * (times % 2), starts)
            total = np.repeat(total, np.diff(np.append(starts, len(words))))
            order = np.argsort(keys)
            keys, times, total = keys[order], times[order] // 2, total[order]
            starts = run_starts(keys)
            logs = np.rint(np.add.reduceat(times * np.log10(total + 1), starts) * _FIXED).astype(np.int64)
            sums = [np.add.reduceat(x, starts) for x in (times, times * (total > 0))]
            keys = keys[starts]
            yield deal(0, mix(keys), parts, [(keys, 8), (sums[0], 4), (sums[1], 4), (logs, 7)])

    def add_up(batches):
        keys, *values = gather(batches, {0: (8, 4, 4, 7)})[0]
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        values = [np.add.reduceat(x[order], starts) if len(starts) else x for x in values]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (keys[order][starts], values[0], values[1], values[2] / _FIXED)], names=["key", "other", "known", "logs"]
        )

    replies = exchange(exchange(rows, pack, parts), look_up, parts)
    return replies.mapInArrow(add_up, "key long, other long, known long, logs double")


def score(docs: DataFrame, held_out: Column, text: str = "text") -> DataFrame:
    """The documents without their text, and with column ``lm``.

    It holds held_out, n_tokens, n_known, train_tokens, base_score and score.
    Texts that are not ``held_out`` (null counts as false) train the model.
    ``score`` is the log10 probability of a text, its end included, under the
    model, and ``base_score`` under smoothed word frequencies alone.  Null and
    empty texts consist of their end.  Repeated rows get equal scores, and an
    existing column ``lm`` is replaced.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "lm")]
    rows = docs.select(
        F.struct(*rest).alias("row"), F.xxhash64(*rest, F.col(text)).alias("key"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"),
    )
    learnt = rows.where("not held_out").select("text")
    counts = count_words(learnt)
    context = docs.sparkSession.sparkContext
    model, shared = context.broadcast(fit(learnt, counts)), context.broadcast(counts)

    def judge(batches):
        counts = shared.value
        starts, rest = counts.starts(), counts.shared()
        symbol_logs = np.log10(counts.of_symbols() + 1)
        symbol_logs[rest] = 0  # added by the tasks that hold the counts
        among_rest = np.zeros(len(rest))
        among_rest[rest] = np.log10(sum(counts.others()) + 1)
        for table, hashed, sizes in _portions(batches):
            tokens, last, before = _contexts(counts.lookup(hashed), sizes, len(rest) - 1)
            scores = log_probabilities(model.value, starts, tokens, last, before) - among_rest[tokens]
            logs, other, scores = [_sums(x, sizes + 1) for x in (symbol_logs[tokens], rest[tokens], scores)]
            judged = [sizes + 1, other.astype(np.int64), logs, scores]
            for name, values in zip(("n", "n_other", "own_logs", "own_score"), judged):
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches()

    kinds = rows.drop("text").schema.add("n", "long").add("n_other", "long").add("own_logs", "double").add("own_score", "double")
    judged = rows.mapInArrow(judge, kinds)
    others = _other_words(rows.select("key", "held_out", "text"), shared)
    # Equal rows have the same key, and each gets its part of their common sums.
    part = F.when(F.col("other") > 0, F.col("n_other") / F.col("other")).otherwise(0.0)
    logs = F.coalesce(F.col("logs") * part, F.lit(0.0))
    known = F.coalesce(F.round(F.col("known") * part).cast("long"), F.lit(0))
    lm = F.struct(
        "held_out", F.col("n").alias("n_tokens"),
        (F.col("n") - F.col("n_other") - int(counts.texts == 0) + known).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("own_logs") + logs - F.col("n") * float(np.log10(counts.tokens + counts.distinct + 1))).alias("base_score"),
        (F.col("own_score") + logs).alias("score"),
    )
    return judged.join(others, "key", "left").select("row.*", lm.alias("lm"))
