"""Shuffle many small (key, document) entries as packed arrays instead of rows.

A corpus has one entry for nearly every word.  As rows they would take several
times their size in a shuffle.  Here a task turns its documents into numpy
columns, splits them by target task and writes one row of binary columns per
target.  Numbers are stored by byte plane: the high bytes of ids are equal and
compress to nothing, and columns can be cut to fewer bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

COLUMNS = 4
SCHEMA = "part int, kind int, " + ", ".join(f"c{i} binary" for i in range(COLUMNS))
_ARROW = pa.schema([("part", pa.int32()), ("kind", pa.int32()), *[(f"c{i}", pa.binary()) for i in range(COLUMNS)]])


def to_bytes(values: np.ndarray, width: int = 8) -> bytes:
    """The lowest ``width`` bytes of 64-bit numbers, plane by plane."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def from_bytes(raw: bytes, width: int = 8, kind=np.int64) -> np.ndarray:
    """The numbers that ``to_bytes`` stored; cut bytes read as zero."""
    out = np.zeros((len(raw) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(raw, np.uint8).reshape(width, -1).T
    return out.view(kind).ravel()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the splitmix64 finaliser)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def deal(kind: int, by: np.ndarray, parts: int, columns: Iterable[tuple[np.ndarray, int]]) -> pa.RecordBatch:
    """One packed row for each target task; ``by`` decides the target, columns come with their widths."""
    part = ((by >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    targets, starts = np.unique(part[order], return_index=True)
    rows = [np.split(values[order], starts[1:]) for values, _ in columns]
    packed = [[to_bytes(x, width) for x in row] for row, (_, width) in zip(rows, columns)]
    packed += [[None] * len(targets)] * (COLUMNS - len(packed))
    return pa.RecordBatch.from_arrays(
        [pa.array(targets, pa.int32()), pa.array([kind] * len(targets), pa.int32())]
        + [pa.array(column if len(targets) else [], pa.binary()) for column in packed],
        schema=_ARROW,
    )


def gather(batches: Iterable[pa.RecordBatch], widths: dict[int, tuple]) -> dict[int, list[np.ndarray]]:
    """All packed rows of a task as whole columns, by kind; ``widths`` gives each kind's column widths."""
    raw: dict[int, list[list[np.ndarray]]] = {k: [[] for _ in w] for k, w in widths.items()}
    for batch in batches:
        kinds = batch.column("kind").to_pylist()
        for i, width in enumerate(max(widths.values(), key=len)):
            column = batch.column(f"c{i}")
            for row, kind in enumerate(kinds):
                if i < len(widths[kind]):
                    raw[kind][i].append(from_bytes(column[row].as_buffer(), widths[kind][i]))
    empty = np.zeros(0, np.int64)
    return {k: [np.concatenate(x) if x else empty for x in columns] for k, columns in raw.items()}


def exchange(rows: DataFrame, pack: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], parts: int) -> DataFrame:
    """Run ``pack`` on the rows and bring each packed row to its target task."""
    return rows.mapInArrow(pack, SCHEMA).repartitionById(parts, "part")


def batches_of_keys(
    batches: Iterable[pa.RecordBatch], keys_of: Callable[[str], np.ndarray], most: int = 2_000_000
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Ids, numbers of keys and keys of many documents at a time, from batches of (id, text).

    Rows without an id are left out.  A portion ends beyond ``most`` keys, so
    that it fits in memory whatever the length of the texts.
    """
    ids, keys, size = [], [], 0
    for batch in batches:
        names = batch.column(0).to_pylist()
        for name, text in zip(names, batch.column(1)):
            if name is None:
                continue
            found = keys_of(text.as_py())
            ids.append(name)
            keys.append(found)
            size += len(found)
            if size >= most:
                yield np.array(ids, np.int64), np.array([len(k) for k in keys]), keys
                ids, keys, size = [], [], 0
    if ids:
        yield np.array(ids, np.int64), np.array([len(k) for k in keys]), keys


def answer(
    rows: DataFrame, pack: Callable, choose: Callable[[np.ndarray, np.ndarray], np.ndarray], parts: int, width: int = 8
) -> DataFrame:
    """(id, keys): for each id, the keys chosen among all entries with the same key.

    ``pack`` deals entries of kind 0 with a key of ``width`` bytes and an id.
    ``choose`` gets all keys of a task in order, with their ids, and tells
    which entries go back to their ids.  Ids without any get no row.
    """

    def reply(batches):
        keys, ids = gather(batches, {0: (width, 8)})[0]
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        chosen = choose(keys, ids)
        yield deal(0, mix(ids[chosen]), parts, [(keys[chosen], width), (ids[chosen], 8)])

    def collect(batches):
        keys, ids = gather(batches, {0: (width, 8)})[0]
        order = np.argsort(ids, kind="stable")
        names, starts = np.unique(ids[order], return_index=True)
        found = [to_bytes(x, width) for x in np.split(keys[order], starts[1:])] if len(names) else []
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(found, pa.binary())], names=["id", "keys"])

    replies = exchange(exchange(rows, pack, parts), reply, parts)
    return replies.mapInArrow(collect, "id long, keys binary")


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
