"""Lexical search, hard negatives and toxicity, against brute force and held-out labels."""

import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from quayside.llm import hard_negatives, lexical_search, queries, ranking, toxicity


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def ranked(docs, items, k=10):
    """The ranking by definition: every document is scored for every item."""
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)) for i, text in docs}
    counts = {i: Counter(w) for i, w in words.items() if w}
    n, total = len(counts), sum(map(len, words.values()))
    holders = Counter(w for c in counts.values() for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 25 + 75 * len(words[i]) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)) if w in c
            )
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_ranking_of_sample_documents(spark, folder):
    docs, items = (
        spark.read.parquet(f"{folder}/{t}.parquet").select(*c).collect()
        for t, c in (("documents", ("doc_id", "text")), ("benchmark", ("item_id", "text")))
    )
    assert Counter(map(tuple, queries.ranked_documents(spark, folder).collect())) == ranked(docs, items)


@pytest.mark.parametrize("words", [3, lexical_search.BLOCK_WORDS])
def test_ranking_of_odd_texts(spark, monkeypatch, words):
    monkeypatch.setattr(lexical_search, "WORD_TILE", 2)
    monkeypatch.setattr(lexical_search, "QUERY_TILE", 2)
    monkeypatch.setattr(lexical_search.blocks, "__defaults__", (words,))
    docs = [(1, "a b c"), (2, "A, b! É"), (3, None), (4, ""), (5, "a b c"), (6, "é é x " * 3000), (7, "a"), (8, "-- ..")]
    items = [("q", "a b"), ("q", "a b"), (None, "É x x"), ("r", None), ("s", ""), ("t", "nothing here"), ("u", "c é a x " * 40)]
    table = spark.createDataFrame([(i, t, 1, "w") for i, t in docs], "doc_id bigint, text string, n int, words string")
    asked = spark.createDataFrame(items, "item_id string, text string")
    got = lexical_search.search(table, asked, k=3)
    assert Counter(map(tuple, got.collect())) == ranked(docs, items, 3)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert lexical_search.search(table.limit(0), asked).count() == 0
    assert lexical_search.search(table, asked.limit(0)).count() == 0


def test_scores_beyond_exact_doubles():
    """One word repeated so often that its product no longer fits in a double."""
    one = (np.zeros(1, np.int64), np.zeros(1, np.int64))
    assert lexical_search.tile_scores((*one, np.array([2**41 + 1])), 1, (*one, np.array([999_999])), 1) == (2**41 + 1) * 999_999


def negatives(rows, anchors, k=5):
    """Hard negatives by definition."""
    good = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows
            if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, vector in good:
        if a not in anchors:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v in good)
        for p, positive, _ in [s for s in scores if s[2] == label and s[1] != a][:k]:
            fits = [(n, i) for n, i, l in scores if l != label and 80 * -p <= 100 * -n <= 100 * -p]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:k], 1)]
    return Counter(out)


def test_hard_negatives_of_sample_vectors(spark, folder):
    rows = [
        (r.vec_id, r.label if r.vec_id % 7 or r.label is None else (r.label + 1) % 10, r.embedding)
        for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    ]
    got = queries.confusing_vectors(spark, folder)
    assert Counter(map(tuple, got.collect())) == negatives(rows, {i for i, _, _ in rows if i % 100 == 0})


@pytest.mark.parametrize("size", [1.0, 30000.0])
def test_hard_negatives_of_odd_vectors(spark, monkeypatch, size):
    """Ties, repeats, unusable rows and vectors of other lengths; large components need sums of 64 bits."""
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", 3)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_TILE", 7)
    dice = np.random.default_rng(1)
    rows = [(i, int(dice.integers(3)), [float(x) for x in dice.integers(-2, 4, 11) * size / 4]) for i in range(90)]
    rows += rows[:5] + [(200, None, [1.0]), (201, 1, None), (202, 1, [1.0, None]), (203, 1, [float("nan")]),
                        (204, 2, [float("-inf")]), (None, 1, [1.0]), (205, 1, []), (206, 0, [size, size])]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "vec_id long, label int, embedding array<double>, id int, slot string")
    anchors = {i for i, _, _ in rows if i is not None and i % 10 == 0}
    got = hard_negatives.mine(table, table.vec_id % 10 == 0, block_anchors=4)
    assert Counter(map(tuple, got.collect())) == negatives(rows, anchors)
    assert hard_negatives.mine(table.limit(0), table.vec_id % 10 == 0).count() == 0
    assert hard_negatives.mine(table.where("label = 1"), table.vec_id % 10 == 0).count() == 0


def test_best_rows_with_ties():
    groups, scores, rows = np.array([1, 0, 1, 1, 0, 1]), np.array([5, 1, 5, 7, 2, 5]), np.array([9, 1, 3, 4, 2, 6])
    assert rows[ranking.best_rows(groups, scores, rows, 2)].tolist() == [2, 1, 4, 3]


def test_toxicity_of_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    assert len(got) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (crc32(str(i).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for i, r in got.items())
    by_label = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").collect():
        if got[r.doc_id].held_out:
            by_label[r.toxic].append(got[r.doc_id].score)
    wrong = sum(t <= c for t in by_label[1] for c in by_label[0]) / (len(by_label[1]) * len(by_label[0]))
    assert wrong < 0.04
    assert sum(c >= 0.5 for c in by_label[0]) < 0.01 * len(by_label[0])


def test_toxicity_of_odd_texts(spark):
    """Made-up texts: nulls, empty and very long ones, repeats, labels that are null, extra columns."""
    rows = [(i, ("you silly fool " if i % 2 else "you kind friend ") + f"w{i}", i % 2) for i in range(60)]
    rows += [(100, None, 0), (101, "", 0), (102, "fool " * 50_000, 1), (103, "fool", None)] + rows[:3]
    table = spark.createDataFrame([(*r, 7, {"a": 1}) for r in rows], "doc_id int, text string, toxic int, draw int, x map<string,int>")
    scored = toxicity.score(table, table)
    assert scored.columns == [*table.columns, "p_toxic"] and scored.count() == len(rows)
    got = {r.doc_id: r.p_toxic for r in scored.collect()}
    assert got[100] == got[101] and got[103] > 0.5 and got[1] > 0.5 > got[0] and all(0 <= p <= 1 for p in got.values())
    assert {r.p_toxic for r in toxicity.score(table, table.limit(0)).collect()} == {0.5}
    assert toxicity.score(table.limit(0), table).count() == 0
