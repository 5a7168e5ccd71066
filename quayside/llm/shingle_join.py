"""Group texts whose sets of five-word shingles are at least 75 % alike.

Two sets that similar share most of their members.  So only shingles that
occur in several texts matter, and only texts made of them by three quarters.

1. Every shingle goes to the task of its hash, which tells its texts how common
   it is.  All other texts drop out here.
2. Of the rest, two similar texts share one of the rarest quarter of their
   shingles.  Texts that do are put in one tile.
3. In a tile, texts in order of size meet those within the size band.  Bitmaps
   of hashed shingles bound the overlap from above; what passes is decided by
   the exact intersection.  Texts already connected are not compared again.
4. A group too large for one tile is split at random, with one text in all of
   its tiles.  What that leaves apart is cut into blocks in order of size, and
   each pair of blocks that can hold similar texts is one more tile.

Equal sets count as one text throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.llm.common import lower_words, settle, task_count
from quayside.llm.components import connected_components
from quayside.llm.packed import batches_of_keys, deal, exchange, from_bytes, gather, mix, run_starts, to_bytes

SHINGLE = 5
KEY_BYTES = 5  # beyond the target task, which is part of the hash as well
BITMAP_WORDS = 16
TILE_SHINGLES = 2_000_000  # larger groups are split into several tiles
_HELD = f"length(shared) div {KEY_BYTES}"
_WEIGHT = f"({_HELD} + {BITMAP_WORDS})"  # a text's share of a tile: its shingles and its bitmap
_FACTORS = (np.random.default_rng(3).integers(1, 2**62, 16, dtype=np.int64) * 2 + 1).astype(np.uint64)
_ENTRY, _TEXT = 0, 1


def hash_words(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Distinct hashes of a text's shingles; a shorter text is one shingle, none without words."""
    hashed = hash_words(lower_words(text))
    size = min(size, len(hashed))
    if not size:
        return hashed
    n = len(hashed) - size + 1
    return np.unique(mix(sum(hashed[j : j + n] * _FACTORS[j] for j in range(size)) + np.uint64(size)))


def enough(overlap, a, b):
    """Whether sets of sizes a and b with this overlap are 75 % alike: 100 * overlap >= 75 * union."""
    return 7 * overlap >= 3 * (a + b)


def _least_overlap(n):
    """The least overlap of a set of n with any set that is similar enough."""
    return -(-3 * n // 4)


def _pack(parts: int):
    def pack(batches):
        for ids, sizes, keys in batches_of_keys(batches, shingles):
            digests = np.array([mix(k).sum(dtype=np.uint64) for k in keys], np.uint64).view(np.int64)
            yield deal(_TEXT, mix(ids), parts, [(ids, 8), (sizes, 8), (digests, 8)])
            first = np.unique(digests, return_index=True)[1]  # equal sets send their shingles once
            every = np.concatenate([keys[i] for i in first])
            yield deal(_ENTRY, every, parts, [(every, KEY_BYTES), (np.repeat(ids[first], sizes[first]), 8)])

    return pack


def _count(parts: int):
    """Tell texts which of their shingles occur elsewhere, and the logarithm of how often."""

    def count(batches):
        got = gather(batches, {_ENTRY: (KEY_BYTES, 8), _TEXT: (8, 8, 8)})
        keys, ids = got[_ENTRY]
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        starts = run_starts(keys)
        times = np.diff(np.append(starts, len(keys)))
        times = np.repeat(times, times)
        shared = times > 1
        keys, ids, common = keys[shared], ids[shared], (4 * np.log2(times[shared])).astype(np.int64)
        yield deal(_ENTRY, mix(ids), parts, [(keys, KEY_BYTES), (ids, 8), (common, 1)])
        texts = got[_TEXT]
        yield deal(_TEXT, mix(texts[0]), parts, [(x, 8) for x in texts])

    return count


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text: its size, its set's digest, and its shared shingles, rarest first, if they are enough."""
    got = gather(batches, {_ENTRY: (KEY_BYTES, 8, 1), _TEXT: (8, 8, 8)})
    keys, ids, common = got[_ENTRY]
    order = np.lexsort([keys, common, ids])
    keys, ids = keys[order], ids[order]
    names, sizes, digests = got[_TEXT]
    first, after = np.searchsorted(ids, names), np.searchsorted(ids, names, "right")
    near = (after > first) & (after - first >= _least_overlap(sizes))
    for i in range(0, len(names), 10_000):
        part = slice(i, i + 10_000)
        shared = [
            to_bytes(keys[a:b], KEY_BYTES) if ok else None for a, b, ok in zip(first[part], after[part], near[part])
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[part]), pa.array(sizes[part]), pa.array(digests[part]), pa.array(shared, pa.binary())],
            names=["id", "n", "digest", "shared"],
        )


def _rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shingle, text) for the rarest shingles of each text, one of which any similar text has."""
    for batch in batches:
        keys, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for node, n, shared in zip(*[c.to_pylist() for c in batch.columns]):
            found = from_bytes(shared, KEY_BYTES)
            keys.append(found[: len(found) - _least_overlap(n) + 1])
            nodes.append(np.full(len(keys[-1]), node))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(nodes))], names=["key", "node"])


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Per set a bitmap of hashed members; a bit tells whether an odd number of them hit it."""
    bits = np.zeros((len(sets), BITMAP_WORDS * 64), np.uint8)
    for row, members in zip(bits, sets):
        row[:] = np.bincount((mix(members) % np.uint64(bits.shape[1])).astype(np.int64), minlength=bits.shape[1]) & 1
    return np.packbits(bits, axis=1).view(np.uint64)


def link_tile(tile: pd.DataFrame) -> list[tuple[int, int]]:
    """Connect the similar texts of a tile (columns node, n, shared, part, side).

    Texts of one ``part`` are connected already.  Texts of side 0 meet all
    others, those of sides 1 and 2 only the other side.  Returns a link from
    the least text of each part to the least of those it is connected to.
    """
    tile = tile.sort_values(["n", "node"])
    nodes, n, side = tile["node"].to_numpy(), tile["n"].to_numpy(), tile["side"].to_numpy()
    sets = [np.sort(from_bytes(x, KEY_BYTES)) for x in tile["shared"]]
    held, maps = np.array([len(s) for s in sets]), _bitmaps(sets)
    parts = pd.factorize(tile["part"])[0]
    group = parts.copy()
    for i in range(1, len(nodes)):
        at = np.arange(np.searchsorted(n, _least_overlap(n[i])), i)
        at = at[(group[at] != group[i]) & ((side[i] == 0) | (side[at] != side[i]))]
        # Each differing bit is a member that only one of the two sets has.
        differ = np.bitwise_count(maps[at] ^ maps[i]).sum(axis=1, dtype=np.int64)
        hopeful = enough((held[at] + held[i] - differ) // 2, n[at], n[i])
        at = at[hopeful][np.argsort(differ[hopeful], kind="stable")]
        while len(at):
            j, at = at[0], at[1:]
            if enough(len(np.intersect1d(sets[i], sets[j], assume_unique=True)), n[i], n[j]):
                group[group == group[j]] = group[i]
                at = at[group[at] != group[i]]
    first, least = (pd.Series(nodes).groupby(x).transform("min").to_numpy() for x in (parts, group))
    return sorted({(int(a), int(b)) for a, b in zip(first, least) if a != b})


def _link(tile: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(link_tile(tile), columns=["a", "b"], dtype="int64")


def _link_tiles(texts: DataFrame, *tile: str) -> DataFrame:
    columns = texts.select(*tile, "node", "n", "shared", "part", "side")
    return columns.groupBy(*tile).applyInPandas(_link, "a long, b long")


def _pair_blocks(split: DataFrame, found: DataFrame) -> DataFrame:
    """Tiles (root, a, b) that bring together what ``found`` left apart in split groups.

    A group's texts that are connected to its root, and the others, are cut into
    blocks of half a tile by size.  The others' blocks meet each block with
    sizes in reach, so a tile never holds more than two blocks.
    """
    # A set of n with this many shared members is like no set above ``reach``.
    texts = split.selectExpr("root", "node", "n", f"7 * ({_HELD}) div 3 - n reach", f"{_WEIGHT} weight")
    texts = texts.join(found.withColumnRenamed("root", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
    texts = settle(texts.withColumn("apart", F.col("part") != F.col("root")))
    sizes = texts.groupBy("root", "apart", "n").agg(F.sum("weight").alias("total"))
    upto = F.sum("total").over(Window.partitionBy("root", "apart").orderBy("n"))
    sizes = sizes.withColumn("before", upto - F.col("total"))
    # Texts of one size are spread evenly over the blocks that their size takes up.
    spread = F.expr("pmod(xxhash64(node, 1), 1000003) / 1000003")
    block = F.floor((F.col("before") + F.col("total") * spread) / (TILE_SHINGLES / 2))
    texts = texts.join(sizes, ["root", "apart", "n"]).select(
        "root", "node", "n", "part", "reach", F.when(F.col("apart"), block).otherwise(-1 - block).alias("block")
    )
    texts = settle(texts)
    blocks = texts.groupBy("root", "block").agg(F.min("n").alias("least"), F.max("reach").alias("most"))
    a, b = (blocks.select("root", *[F.col(c).alias(f"{c}_{x}") for c in ("block", "least", "most")]) for x in "ab")
    pairs = a.join(b, "root").where("block_a >= 0 and block_b <= block_a and least_a <= most_b and least_b <= most_a")
    sides = """explode(if(block_a = block_b,
        array(named_struct('side', 0, 'block', block_a, 'least', least_a, 'most', most_a)),
        array(named_struct('side', 1, 'block', block_a, 'least', least_b, 'most', most_b),
              named_struct('side', 2, 'block', block_b, 'least', least_a, 'most', most_a)))) s"""
    sides = pairs.selectExpr("root", "block_a a", "block_b b", sides).select("root", "a", "b", "s.*")
    met = texts.join(sides, ["root", "block"]).where("n <= most and least <= reach")
    return met.select("root", "a", "b", "node", "n", "part", "side").join(split.select("node", "shared"), "node")


def _links(texts: DataFrame) -> DataFrame:
    """Links (a, b) between distinct sets (node, n, shared), enough to connect all similar ones."""
    entries = texts.mapInArrow(_rare, "key long, node long")
    stars = entries.join(entries.groupBy("key").agg(F.min("node").alias("b")), "key").where("node != b")
    groups = connected_components(stars.selectExpr("node a", "b").distinct())
    grouped = texts.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sized = grouped.groupBy("root").agg(
        F.count("*").alias("texts"), F.ceil(F.sum(F.expr(_WEIGHT)) / TILE_SHINGLES).alias("tiles")
    ).where("texts > 1")
    grouped = settle(grouped.join(sized, "root").select("root", "tiles", "node", "n", "shared"))
    own = F.pmod(F.xxhash64("node"), F.col("tiles"))
    members = grouped.withColumn("tile", own).withColumn("part", F.col("node")).withColumn("side", F.lit(0))
    split = grouped.where("tiles > 1")
    if split.isEmpty():
        return _link_tiles(members, "root", "tile")
    # The root of a split group is in all of its tiles, which connects what is like it.
    everywhere = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    roots = members.where("tiles > 1 and node = root").withColumn("tile", everywhere).where(F.col("tile") != own)
    links = settle(_link_tiles(members.unionByName(roots), "root", "tile"))
    return links.union(_link_tiles(_pair_blocks(split, connected_components(links)), "root", "a", "b"))


def group_similar(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """(id, n_shingles, component): the least id that links lead to, for each document.

    ``id`` must be a whole number.  Null, empty and blank texts have no
    shingles and a component of their own.  Repeated rows give repeated rows.
    Rows that share an id but not their text count as copies of each other.
    Rows without an id are left out.
    """
    parts = task_count(docs.sparkSession)
    packed = exchange(docs.select(F.col(id).cast("long"), F.col(text)), _pack(parts), parts)
    known = exchange(packed, _count(parts), parts)
    texts = settle(known.mapInArrow(_assemble, "id long, n long, digest long, shared binary"))
    sets = texts.where("shared is not null").groupBy(F.col("digest").alias("node")).agg(F.first("n").alias("n"), F.first("shared").alias("shared"))
    classes = connected_components(_links(settle(sets)))
    named = texts.join(classes.withColumnRenamed("node", "digest"), "digest", "left").select(
        "id", "n", F.when(F.col("n") > 0, F.coalesce("root", "digest")).alias("class")
    )
    least = named.where("class is not null").groupBy("class").agg(F.min("id").alias("least"))
    return named.join(least, "class", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component")
    )


def keep_first(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """One document of each group of similar ones: the one with the least id.

    Documents without an id stay.
    """
    copies = group_similar(docs, text, id).where(F.col(id) != F.col("component")).select(id)
    return docs.join(copies, id, "left_anti").select(docs.columns)
