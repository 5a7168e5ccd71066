"""Rank all documents for each query text by the words they share, with whole-number scores.

A first pass counts, per document, the words that occur in any query; these
small counts are stored.  The second pass scores them by matrix products: the
word weights of a tile of queries times the word impacts of a tile of
documents, over the words that occur in both tiles.  Products of doubles are
exact below 2^53, so sums that could pass that bound are taken in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import row_function, settle
from quayside.llm.contamination import normal_words
from quayside.llm.ranking import Leaders, rank_within

BLOCK_WORDS = 500_000  # words of the queries that are searched for in one pass, which bounds what is broadcast
QUERY_TILE, DOCUMENT_TILE, WORD_TILE = 512, 1024, 4096
MOST_IMPACT = 1_000_000  # no impact reaches this
EXACT = 2**53


class QueryBlock:
    """The words of some queries, each query's words as (word number, repeats)."""

    def __init__(self, queries: list[tuple[str | None, list[bytes]]]):
        self.names = [name for name, _ in queries]
        self.numbers: dict[bytes, int] = {}
        counts = [Counter(self.numbers.setdefault(w, len(self.numbers)) for w in found) for _, found in queries]
        self.query = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
        self.word = np.array([w for c in counts for w in c], np.int64)
        self.repeats = np.array([n for c in counts for n in c.values()], np.int64)


def blocks(queries: DataFrame, most: int = BLOCK_WORDS) -> Iterator[QueryBlock]:
    """The queries (name, text) in blocks that end beyond ``most`` words; those without words are left out."""
    block, size = [], 0
    for name, text in queries.toLocalIterator():
        if found := normal_words(text):
            block.append((name, found))
            size += len(found)
        if size >= most:
            yield QueryBlock(block)
            block, size = [], 0
    if block:
        yield QueryBlock(block)


def _counter(shared):
    """A column function: number of words of a text, and its words that the queries have, with repeats."""

    def count(text):
        found = normal_words(text)
        known = Counter(map(shared.value.get, found))
        known.pop(None, None)
        return len(found), list(known), list(known.values())

    return row_function(count, "struct<n: bigint, words: array<int>, repeats: array<int>>")


def _matrix(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    out = np.zeros(shape, np.int64)
    out[rows, columns] = values
    return out


def tile_scores(query: tuple, n_queries: int, document: tuple, n_documents: int) -> np.ndarray:
    """Scores (query, document) from the (row, word, value) columns of both sides, a tile of shared words at a time."""
    scores = np.zeros((n_queries, n_documents), np.int64)
    shared = np.intersect1d(query[1], document[1])
    for at in range(0, len(shared), WORD_TILE):
        words = shared[at : at + WORD_TILE]
        sides = []
        for (row, word, value), n in ((query, n_queries), (document, n_documents)):
            column = np.searchsorted(words, word)
            column[column == len(words)] = 0
            here = words[column] == word
            sides.append(_matrix(row[here], column[here], value[here], (n, len(words))))
        weights, impacts = sides[0], sides[1].T
        if int(weights.sum(1).max()) * MOST_IMPACT < EXACT:
            scores += (weights.astype(np.float64) @ impacts.astype(np.float64)).astype(np.int64)
        else:
            scores += weights @ impacts
    return scores


def _scorer(shared, holders: dict[int, int], n_docs: int, n_words: int, k: int):
    """Per task: the ``k`` best documents of every query of the block."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = shared.value
        rarity = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * holders.get(w, 0) + 1))) for w in range(len(block.numbers))])
        weight = block.repeats * rarity[block.word]
        leaders = Leaders(np.ones(len(block.names)), k)
        for part in parts:
            for at in range(0, len(part), DOCUMENT_TILE):
                tile = part.iloc[at : at + DOCUMENT_TILE]
                ids = tile["id"].to_numpy(np.int64)
                length = np.array([25 + 75 * n * n_docs // n_words for n in tile["n"].tolist()], np.int64)
                doc = np.repeat(np.arange(len(tile)), tile["words"].str.len().to_numpy(np.int64))
                word = np.concatenate(tile["words"].to_numpy()).astype(np.int64)
                repeats = np.concatenate(tile["repeats"].to_numpy()).astype(np.int64)
                impact = 1_000_000_000 * repeats // (1000 * repeats + 8 * length[doc])
                for first in range(0, len(block.names), QUERY_TILE):
                    after = min(first + QUERY_TILE, len(block.names))
                    asked = slice(*np.searchsorted(block.query, [first, after]))
                    scores = tile_scores(
                        (block.query[asked] - first, block.word[asked], weight[asked]), after - first,
                        (doc, word, impact), len(tile),
                    )
                    query, column = np.nonzero(scores >= leaders.least[first:after, None])
                    leaders.offer(query + first, scores[query, column], ids[column])
        yield pd.DataFrame({"query": leaders.groups, "doc": leaders.rows, "score": leaders.scores})

    return run


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: query_id, rank, id and score.

    Words are runs of letters and digits, A-Z in lower case.  A word weighs
    more the fewer documents have it, and adds more the oftener a document has
    it, less so in long ones.  Only scores above 0 count, so a query without
    words in common with any document gets no row; equal scores rank by id.
    Every row of ``queries`` is a query of its own, also when its id repeats or
    is null.  Document ids are whole numbers; rows without one take no part,
    and null or empty texts have no words.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    asked = queries.select(F.col(query_id), F.col(query_text).alias("text"))
    named = asked.schema[0].dataType.simpleString()
    ranked = []
    for block in blocks(asked):
        words = spark.sparkContext.broadcast(block.numbers)
        counted = settle(texts.select("id", _counter(words)(F.col("text")).alias("c")).select("id", "c.*"))
        n_docs, n_words = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        # At most one row for each word of the block.
        holders = dict(counted.select(F.explode("words").alias("word")).groupBy("word").count().collect())
        if not holders:
            continue
        shared = spark.sparkContext.broadcast(block)
        found = counted.where(F.size("words") > 0).mapInPandas(
            _scorer(shared, holders, n_docs, n_words, k), "query long, doc long, score long"
        )
        names = spark.createDataFrame(list(enumerate(block.names)), f"query long, name {named}")
        ranked.append(settle(rank_within(found, "query", F.col("score"), F.col("doc"), k).join(names, "query")))
    if not ranked:
        return spark.createDataFrame([], f"`{query_id}` {named}, rank int, `{id}` long, score long")
    return reduce(DataFrame.union, ranked).select(
        F.col("name").alias(query_id), "rank", F.col("doc").alias(id), "score"
    )
