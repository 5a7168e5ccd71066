"""Operators that compare documents, against brute force on sample tables and small made-up texts."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import language_model, line_dedup, mixing, repeats, shingle_join
from quayside.llm.components import connected_components


@pytest.fixture(scope="module")
def docs(spark):
    """Sample documents, and odd ones: copies, changed copies, repeated rows, nulls and very short texts."""
    rows = [
        (r.doc_id, r.text)
        for r in spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).collect()
    ]
    rng, more = np.random.default_rng(0), []
    for i in range(60):
        words = rows[i][1].split(" ")
        for at in rng.integers(0, len(words), len(words) // 60):
            words[at] = f"new{at}"
        more.append((1000 + i, " ".join(words)))
    long = " ".join(f"w{i * i % 91}" for i in range(300))
    odd = [(2000, None), (2001, ""), (2002, " \n"), (2003, "One two"), (2004, "one  TWO"), (2005, "x " * 200), (2006, "x " * 260),
           (2007, long), (2008, "before " + long + " after"), (2008, "before " + long + " after")]
    return rows + more + odd


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string")


@pytest.mark.parametrize("tile", [shingle_join.TILE_SHINGLES, 2000])
def test_similar_groups(spark, docs, monkeypatch, tile):
    monkeypatch.setattr(shingle_join, "TILE_SHINGLES", tile)
    sets = {}
    for i, text in docs:
        words = (text or "").encode().lower().split()
        k = min(5, len(words))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if b < a and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = shingle_join.group_similar(table(spark, docs)).collect()
    assert Counter(tuple(r) for r in got) == Counter((i, len(sets[i]), group[i]) for i, _ in docs)
    assert shingle_join.group_similar(table(spark, [])).count() == 0


def test_tiles_of_a_large_group_stay_small(spark, monkeypatch):
    # Made-up pages of one template: too unlike to be copies, but with the same common shingles.
    template = " ".join(f"t{i}" for i in range(84))
    pages = [(i, f"{template} " + " ".join(f"own{i}x{j}" for j in range(17 + i % 5))) for i in range(200)]
    pages += [(1000 + i, pages[i][1] + " end") for i in range(0, 200, 10)]
    link = shingle_join._link

    def link_small(tile):
        held = tile["shared"].str.len().sum() / shingle_join.KEY_BYTES
        assert held <= 6000, f"{held} shingles in one tile"
        return link(tile)

    monkeypatch.setattr(shingle_join, "TILE_SHINGLES", 4000)
    monkeypatch.setattr(shingle_join, "_link", link_small)
    got = {r.doc_id: r.component for r in shingle_join.group_similar(table(spark, pages)).collect()}
    assert got == {i: i % 1000 for i, _ in pages}


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id a", "id + 1 b").union(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long"))
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 301)} | {901: 900}


def test_repeated_passages(spark, docs):
    words = {i: (text or "").encode().split() for i, text in docs}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][j : j + 50]), i)
    want = []
    for i, _ in docs:
        gone = {k for j in range(len(words[i]) - 49) if first[tuple(words[i][j : j + 50])] < i for k in range(j, j + 50)}
        want.append((i, len(words[i]), len(gone), b" ".join(w for k, w in enumerate(words[i]) if k not in gone).decode()))
    with_null = table(spark, [*docs, (None, docs[0][1])]).withColumn("unique", F.lit(1))
    got = [(r.doc_id, *r.unique) for r in repeats.remove_repeats(with_null).collect()]
    assert Counter(r for r in got if r[0] is not None) == Counter(want)
    assert [r[2] for r in got if r[0] is None] == [0]
    assert repeats.remove_repeats(table(spark, [])).count() == 0


def test_lines(spark):
    line = "one two three four five six seven eight nine ten"
    rows = [
        (1, f"{line}\nshort line\nall rights reserved"), (2, line.replace("four", "4") + "\nshort line\nall rights reserved\nmy own words here"),
        (3, line.replace(" nine", "")), (4, line.replace("one", "1").replace("ten", "10")), (5, None), (6, ""), (None, line), (7, line), (7, line),
    ]
    got = Counter((r.doc_id, r.lines.n_lines, r.lines.n_removed, r.lines.text) for r in line_dedup.mark_lines(table(spark, rows)).collect())
    assert got == Counter([
        (1, 3, 0, rows[0][1]), (2, 4, 3, "my own words here"), (3, 1, 1, ""), (4, 1, 0, rows[3][1]), (5, 0, 0, None),
        (6, 1, 0, ""), (None, 1, 0, line), (7, 1, 1, ""), (7, 1, 1, ""),
    ])
    assert line_dedup.remove_lines(table(spark, [])).count() == 0


def test_lines_unlike_the_earliest_meet_each_other(spark):
    words = ["h" * 60, "4", "5", "k" * 30, "m" * 30]
    rows = [(i, f"one two three {x} five six seven eight nine ten") for i, x in enumerate(words)]
    got = {r.doc_id: r.lines.n_removed for r in line_dedup.mark_lines(table(spark, rows)).collect()}
    assert got == {0: 0, 1: 0, 2: 1, 3: 1, 4: 1}


@pytest.mark.parametrize("large", [line_dedup.LARGE_GROUP, 2])
def test_lines_are_compared_with_all_earlier_ones(spark, monkeypatch, large):
    monkeypatch.setattr(line_dedup, "LARGE_GROUP", large)
    words = ["watermelon", "it", "xylophonists", "a", "colourfulness", "breakwater", "colorfulness", "melodramatic", "melodromatics"]
    rows = [(i, f"the very old {x} garden gate") for i, x in enumerate(words)]
    addresses = [c * 50 + d * 30 for c, d in ("ab", "cd", "ef", "gh", "eh", "xy")]  # made-up long words
    rows += [(100 + i, f"one two three {x} five six seven eight nine ten") for i, x in enumerate(addresses)]
    got = {r.doc_id for r in line_dedup.mark_lines(table(spark, rows)).where("lines.n_removed > 0").collect()}
    assert got == {3, 6, 8, 104}


def _distance(a, b):
    """Levenshtein distance of two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _alike(line, other):
    """True when ``line`` goes because ``other`` comes before it."""
    if line == other:
        return True
    a, b = line.split(" "), other.split(" ")
    if min(len(a), len(b)) < line_dedup.LEAST_VARIED:
        return False
    edits = line_dedup.MOST_EDITS if len(a) >= line_dedup.LONG_WORDS else min(line_dedup.MOST_EDITS, len(line) // 8)
    for k in {len(a) // 2, (len(a) - 1) // 2} & {len(b) // 2, (len(b) - 1) // 2}:
        for rest, rest_b in [(a[k:], b[k:])] * (a[:k] == b[:k]) + [(a[:-k], b[:-k])] * (a[-k:] == b[-k:]):
            more, less = Counter(rest) - Counter(rest_b), Counter(rest_b) - Counter(rest)
            if more.total() <= 1 and less.total() <= 1 and _distance(line, other) <= edits:
                return True
    return False


@pytest.mark.parametrize("large", [line_dedup.LARGE_GROUP, 2])
def test_lines_agree_with_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(line_dedup, "LARGE_GROUP", large)
    rng = np.random.default_rng(3)
    stems = ["".join(rng.choice(list("abcdefgh"), n)) for n in (2, 3, 5, 9, 12, 14, 30, 45, 60)]
    lines = []
    for i in range(500):  # made-up lines of a few templates, with one word changed, added or left out
        n = (3, 5, 6, 9)[i % 4]
        words, word = [f"word{j}" for j in range(n)], list(stems[rng.integers(len(stems))])
        for _ in range(rng.integers(0, 1 + len(word) // 2)):
            word[rng.integers(len(word))] = "xyz"[rng.integers(3)]
        at = rng.integers(n)
        words[at : at + rng.integers(2)] = ["".join(word)] * (rng.random() < 0.9)
        lines.append(" ".join(words))
    want = {i for i, line in enumerate(lines) if any(_alike(line, other) for other in lines[:i])}
    got = {r.doc_id for r in line_dedup.mark_lines(table(spark, list(enumerate(lines)))).where("lines.n_removed > 0").collect()}
    assert 50 < len(want) < 450
    assert got == want


def test_short_lines(spark):
    right = "Copyright {} Example Inc. All rights reserved."
    rows = [(1, right.format(2023) + "\nHome\n版权所有\n \nHe said yes to me"), (2, right.format(1998) + "\n版权所有\n \nHe said no to me\nHome")]
    got = {r.doc_id: r.lines.text for r in line_dedup.mark_lines(table(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: " \nHe said no to me"}


def test_mixing_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 90), s) for s, n in (("a", 50), ("b", 2000), (None, 900), ("c", 3000)) for i in range(n)] + [(9, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    planned = mixing.plan_copies(docs).select("source", "mix.*").collect()
    size = Counter()
    for r in planned:
        size[r.source] += r["size"]
    weight = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    want, free = {}, set(size)
    while True:  # share by weight, cap what is above, share the rest again
        left = sum(size.values()) - sum(want.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 3 * size[s]}
        if not above:
            want |= share
            break
        want |= {s: 3 * size[s] for s in above}
        free -= above
    taken = Counter()
    for r in planned:
        assert r.source_size == size[r.source] and math.isclose(r.target, want[r.source], abs_tol=1e-6) and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
    assert all(abs(taken[s] - want[s]) <= 0.03 * want[s] + 90 for s in want)
    assert mixing.mix(docs).count() == sum(r.copies for r in planned)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_language_model(spark, docs):
    def out(i):
        return zlib.crc32(str(i).encode()) % 7 == 2

    tokens = [(i, (text or "").encode().lower().split() + [None]) for i, text in docs]
    counts = Counter(t for i, found in tokens if not out(i) for t in found)
    smooth = math.log10(counts.total() + len(counts) + 1)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    got = sorted((r.doc_id, *r.lm) for r in language_model.score(table(spark, docs), held_out).collect())
    assert len(got) == len(docs)
    for (i, found), (j, held, n, known, trained, base, _) in zip(sorted(tokens, key=lambda x: x[0]), got):
        assert (j, held, n, known, trained) == (i, out(i), len(found), sum(counts[t] > 0 for t in found), counts.total())
        assert math.isclose(base, sum(math.log10(counts[t] + 1) - smooth for t in found), abs_tol=1e-4)
    assert sum(r[-1] for r in got if r[1]) > sum(r[-2] for r in got if r[1])  # better than frequencies on unseen texts
    assert language_model.score(table(spark, []), held_out).count() == 0


def test_model_predicts_new_texts(spark):
    """Made-up languages whose words end alike: no text is copied, and most words are too rare for a vector."""
    rng, rows = np.random.default_rng(4), []
    for i in range(400):
        ending = ("ung", "ción", "ness")[i % 3]
        stems = rng.integers(0, 3000, 150)
        rows.append((i, " ".join(f"w{n}{ending}" if n % 4 else f"the{ending}" for n in stems)))
    held_out = F.col("doc_id") % 5 == 0
    got = language_model.score(table(spark, rows), held_out).where("lm.held_out").agg(F.sum("lm.score"), F.sum("lm.base_score")).first()
    # Knowing the language alone is worth log10(3) = 0.48 for each of 12,000 words.
    assert got[0] > got[1] + 3000


def test_model_probabilities_sum_to_one():
    keys = np.sort(language_model.word_keys([b"the", b"bathe", b"of", b"dark"]))
    tokens, words = np.full(language_model.CLASSES, 9), np.full(language_model.CLASSES, 3)
    counts = language_model.Counts(10, keys, np.array([5, 4, 3, 2]), tokens, words)
    model, starts = language_model.start_model(counts), counts.starts()
    symbols = np.arange(len(keys) + language_model.CLASSES + 1)
    logs = language_model.log_probabilities(model, starts, symbols, np.full(len(symbols), 2), np.full(len(symbols), 3))
    assert math.isclose((10**logs).sum(), 1, rel_tol=1e-5)
    assert counts.of_symbols().sum() == counts.tokens
    assert list(counts.shared()[counts.lookup(np.append(keys, language_model.word_keys([b"lathe"])))]) == [False] * 4 + [True]
