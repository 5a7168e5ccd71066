"""Mine hard negatives: vectors of another label that are almost as similar to an anchor as its positives.

Scores are exact inner products of whole numbers by the method of the Four
Russians.  A tile of anchors has, for each group of eight dimensions, a table
with the sums of all 256 subsets of the anchors' components.  A candidate
stores each bit of its components as bytes over the same groups.  Looking a
byte up gives the part of that bit and group for all anchors of the tile at
once; parts are shifted by the place of their bit and added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import settle
from quayside.llm.ranking import Leaders, rank_within

GROUP = 8
ANCHOR_TILE, CANDIDATE_TILE = 256, 1024
BLOCK_ANCHORS = 8192  # anchors scored in one pass over all vectors, which bounds what is broadcast
_FAR = np.iinfo(np.int64).max


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Whole-number vectors as bytes: (bit, group of dimensions, vector), in two's complement."""
    bits = max(int(v).bit_length() for v in (vectors.max(initial=0), ~vectors.min(initial=0))) + 1
    return np.stack([np.packbits((vectors >> b) & 1 == 1, axis=1, bitorder="little").T for b in range(bits)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each subset of it, the anchors' summed components."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % GROUP)))
    groups = padded.T.reshape(-1, GROUP, len(anchors))
    tables = np.zeros((len(groups), 1 << GROUP, len(anchors)), anchors.dtype)
    for j in range(GROUP):
        tables[:, 1 << j : 2 << j] = tables[:, : 1 << j] + groups[:, j : j + 1]
    return tables


def inner_products(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Scores (candidate, anchor); the highest bit is the sign and counts negative."""
    scores = np.zeros((planes.shape[2], tables.shape[2]), tables.dtype)
    for bit, plane in enumerate(planes):
        part = sum(table[index] for table, index in zip(tables, plane))
        scores += (-part if bit == len(planes) - 1 else part) << bit
    return scores


def _narrow(anchors: np.ndarray, bits: int) -> np.ndarray:
    """The anchors in 32 bits where no sum with candidates of so many bits can pass them."""
    fits = int(np.abs(anchors).sum(1).max(initial=0)) << bits < 2**31
    return anchors.astype(np.int32 if fits else np.int64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, label, vector) rows as tiles of ids, labels and bit planes; shorter vectors end in zeros."""
    for batch in batches:
        for at in range(0, batch.num_rows, CANDIDATE_TILE):
            part = batch.slice(at, CANDIDATE_TILE)
            planes = bit_planes(_matrix(part.column(2).to_pylist()))
            ids, labels = (part.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([ids.tobytes()], pa.binary()),
                "labels": pa.array([labels.tobytes()], pa.binary()),
                "bits": pa.array([len(planes)], pa.int32()),
                "planes": pa.array([planes.tobytes()], pa.binary()),
            })


def _matrix(vectors: list) -> np.ndarray:
    out = np.zeros((len(vectors), max(map(len, vectors), default=0) or 1), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


Choose = Callable[[slice, np.ndarray, np.ndarray, np.ndarray, Leaders], None]


def _search(tiles: DataFrame, anchors, choose: Choose, least: np.ndarray, k: int) -> DataFrame:
    """Score all tiles against the broadcast anchors; ``choose`` offers candidates to the leaders of its groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, vectors = anchors.value
        leaders, tables = Leaders(least, k), {}
        for batch in batches:
            for tile in batch.to_pylist():
                ids, labels = np.frombuffer(tile["ids"], np.int64), np.frombuffer(tile["labels"], np.int64)
                planes = np.frombuffer(tile["planes"], np.uint8).reshape(tile["bits"], -1, len(ids))
                for at in range(0, len(vectors), ANCHOR_TILE):
                    some = slice(at, at + ANCHOR_TILE)
                    narrow = _narrow(vectors[some], tile["bits"])
                    if (at, narrow.dtype) not in tables:
                        tables[at, narrow.dtype] = subset_sums(narrow)
                    choose(some, inner_products(planes, tables[at, narrow.dtype]), ids, labels, leaders)
        yield pa.RecordBatch.from_pydict({"slot": leaders.groups, "id": leaders.rows, "score": leaders.scores})

    found = tiles.mapInArrow(run, "slot long, id long, score long")
    return rank_within(found, "slot", F.col("score"), F.col("id"), k)


def _positives(anchors) -> Choose:
    """Other rows with the anchor's label; one group for each anchor."""

    def choose(some, scores, ids, labels, leaders):
        names, kinds, _ = anchors.value
        good = (labels[:, None] == kinds[some]) & (ids[:, None] != names[some]) & (scores >= leaders.least[some])
        row, column = np.nonzero(good)
        leaders.offer(column + some.start, scores[row, column], ids[row])

    return choose


def _negatives(anchors, most: np.ndarray, k: int) -> Choose:
    """Rows of another label no closer than the positive; one group for each anchor and place of a positive."""

    def choose(some, scores, ids, labels, leaders):
        _, kinds, _ = anchors.value
        other = labels[:, None] != kinds[some]
        for place in range(k):
            slots = np.arange(len(kinds))[some] * k + place
            row, column = np.nonzero(other & (scores <= most[slots]) & (scores >= leaders.least[slots]))
            leaders.offer(slots[column], scores[row, column], ids[row])

    return choose


def _blocks(anchors: DataFrame, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of ``most`` anchors at a time."""
    block = []
    for row in anchors.toLocalIterator():
        block.append(row)
        if len(block) == most:
            yield _columns(block)
            block = []
    if block:
        yield _columns(block)


def _columns(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels, vectors = zip(*rows)
    return np.array(ids, np.int64), np.array(labels, np.int64), _matrix(vectors)


def mine(vectors: DataFrame, is_anchor: Column, scale: int = 256, k: int = 5, least_percent: int = 80, id: str = "vec_id",
         label: str = "label", vector: str = "embedding", block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """Hard negatives of every anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Components are multiplied by ``scale`` and rounded down; the score of two
    rows is their inner product, which must fit in 64 bits.  An anchor's
    positives are its ``k`` closest rows of the same label, and the negatives of
    a positive the ``k`` closest rows of other labels with at least
    ``least_percent`` of its score and at most all of it; fewer where there are
    not so many.  Equal scores go by id.  Ids and labels are whole numbers.
    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part; rows that repeat count each time, but never as
    partners of an anchor with their own id.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = vectors.select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where(
        "id is not null and label is not null and vector is not null"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    ).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    tiles = settle(whole.select("id", "label", "vector").mapInArrow(_pack, "ids binary, labels binary, bits int, planes binary"))
    results = []
    for block in _blocks(whole.where("is_anchor").select("id", "label", "vector"), block_anchors):
        names = block[0]
        anchors = spark.sparkContext.broadcast(block)
        closest = _search(tiles, anchors, _positives(anchors), np.full(len(names), -_FAR), k)
        # At most k rows for each anchor of the block.
        positives = closest.select((F.col("slot") * k + F.col("rank") - 1).alias("slot"), "id", "score").toPandas()
        most, least = np.full(len(names) * k, -_FAR), np.full(len(names) * k, _FAR)
        most[positives["slot"]] = positives["score"]
        least[positives["slot"]] = -(-positives["score"] * least_percent // 100)  # rounded up
        positives["anchor"] = names[positives["slot"] // k]
        known = spark.createDataFrame(
            positives.astype("int64") if len(positives) else pd.DataFrame({c: pd.Series(dtype="int64") for c in positives}),
            "slot long, positive_id long, positive_score long, anchor_id long",
        )
        hard = _search(tiles, anchors, _negatives(anchors, most, k), least, k).join(known, "slot")
        results.append(settle(hard.select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        )))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, results)
