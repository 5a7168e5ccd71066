"""Read delivered measurement files: CSV text in a legacy charset.

Suppliers upload CSV files with a header line, usually GBK-encoded Chinese text,
some gzip-compressed.  Every field is kept as text until the checks have run,
and a line with the wrong number of fields is kept whole in a corrupt-record
column instead of being dropped or silently shifted.

A landing area in a folder that all nodes mount may hold any number of files:
tasks open them, and Spark parses their lines.  Elsewhere Spark's CSV source
does the work.  The one gap there is a file whose name (or a
folder of whose path) starts with '_' or '.': Hadoop treats those as hidden and
no file source lists them, even when they are named explicitly.  Such files
are read line by line inside tasks and parsed with ``from_csv`` using exactly
the options of the main scan, so both paths give the same rows.

Columns are bound by the names in each file's header.  Spark's text source
finds the files whose first line is not the usual header, and only those
headers reach the caller's process.  Files with the same header are scanned
together.  A header that does not name every column spoils only its own file:
each of its lines is given as a corrupt record.
"""

from __future__ import annotations

import csv
import gzip
import io
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.config import allow_legacy_charsets, bounded_listing

# Column names of a measurement file header, in file order.
DELIVERY_COLUMNS = (
    "supplier_name",
    "part_name",
    "group_no",
    "sample_numble",
    "measure_data",
    "update_time",
)
CORRUPT_COLUMN = "corrupt_record"
# Unquoted empty fields are null and quoted empty fields ("") are empty text.
# Spark only keeps the two apart when the null marker is some other text, so
# the marker is a NUL character, which does not occur in delivered text.
NULL_MARKER = "\u0000"
BLANK = bytes(range(33))
PART_BYTES = 64 << 20  # a larger file is read by several tasks
BLOCK_BYTES = 1 << 20  # text that a task hands over at once
_URI_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _csv_options(corrupt_column: str) -> dict[str, str]:
    return {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": corrupt_column,
        "escape": '"',
        "nullValue": NULL_MARKER,
    }


def _schema(columns: Iterable[str], corrupt_column: str) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in columns]
        + [T.StructField(corrupt_column, T.StringType())]
    )


def is_hidden_path(path: str) -> bool:
    """True when Hadoop file listing would skip ``path`` as a hidden file."""
    parts = [p for p in re.sub(_URI_SCHEME, "", path).split("/") if p]
    if parts and parts[-1].endswith("._COPYING_"):
        return True
    return any((p.startswith("_") and "=" not in p) or p.startswith(".") for p in parts)


def _strip_scheme(path: Column) -> Column:
    return F.regexp_replace(path, _URI_SCHEME, "")


def _below_root(bare: Column, root: str) -> Column:
    """A scheme-less path with the root folder removed from its front."""
    root_path = _strip_root(root)
    if not root_path:
        return bare
    return F.when(bare.startswith(root_path), F.substring(bare, len(root_path) + 1, 1 << 30)).otherwise(bare)


def _logical_path(physical: Column, root: str) -> Column:
    """Undo the URI encoding of ``_metadata.file_path`` and drop the root folder."""
    # url_decode reads '+' as a space; a literal '+' in a path URI is a plus.
    decoded = F.url_decode(F.replace(physical, F.lit("+"), F.lit("%2B")))
    return _below_root(_strip_scheme(decoded), root)


def _bare(path: str) -> str:
    """An absolute path as file metadata gives it, without scheme and doubled slashes."""
    return re.sub("/+", "/", re.sub(_URI_SCHEME, "", path))


def _strip_root(root: str) -> str:
    return re.sub(_URI_SCHEME, "", root or "").rstrip("/")


def _null_corrupt_fields(df: DataFrame, columns: Iterable[str], corrupt_column: str) -> DataFrame:
    """A line with the wrong field count keeps only its raw text."""
    corrupt = F.col(corrupt_column)
    return df.select(
        "file_path",
        *[F.when(corrupt.isNull(), F.col(f"`{c}`")).alias(c) for c in columns],
        corrupt,
    )


def _text_lines(path: str, encoding: str) -> Iterator[str]:
    """Lines of a plain or gzip-compressed file; blank ones are skipped, as Spark's line reader does."""
    import pyarrow.fs as pafs

    blank = "".join(chr(c) for c in range(33))
    if "://" in path:
        fs, inner = pafs.FileSystem.from_uri(path)
    else:
        fs, inner = pafs.LocalFileSystem(), path.removeprefix("file:")
    with fs.open_input_stream(inner, compression="gzip" if path.endswith(".gz") else None) as raw:
        # Undecodable bytes become U+FFFD, as in Spark's own decoding.
        for line in io.TextIOWrapper(raw, encoding=encoding, errors="replace", newline=""):
            line = line[:-2] if line.endswith("\r\n") else line.removesuffix("\n").removesuffix("\r")
            if line.strip(blank):
                yield line


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*[column.to_pylist() for column in batch.columns]) for batch in batches)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _path_table(spark: SparkSession, paths: list[str]) -> DataFrame:
    tasks = max(1, min(len(paths), 2 * spark.sparkContext.defaultParallelism))
    return spark.createDataFrame([(p,) for p in paths], "path string").repartition(tasks)


def _hidden_lines(spark: SparkSession, paths: list[str], encoding: str, start: int = 0, stop: int | None = None) -> DataFrame:
    """Lines of files that no file source lists, read by tasks: ``path``, ``line``."""

    found = pa.schema({"path": pa.string(), "line": pa.string()})

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path,) in _rows(batches):
            data = islice(_text_lines(path, encoding), start, stop)
            while some := [(path, line) for line in islice(data, 10_000)]:
                yield _batch(some, found)

    return _path_table(spark, paths).mapInArrow(lines, "path string, line string")


def read_lines(spark: SparkSession, paths: list[str], encoding: str) -> DataFrame:
    """Lines of files as text: ``path`` without scheme, ``at`` and ``line``; blank lines are left out.

    A file's first line has its smallest ``at``; ``at`` is null beyond the
    first block of a large file.  The charset must write line ends as ASCII does.
    """
    allow_legacy_charsets(spark)
    visible, hidden = [p for p in paths if not is_hidden_path(p)], [p for p in paths if is_hidden_path(p)]
    parts = []
    if visible:
        with bounded_listing(spark):
            text = spark.read.text(visible)
        # Most lines start with a visible character, which is cheaper to test.
        filled = text.where((F.col("value") >= "!") | F.col("value").rlike(r"[^\x00-\x20]"))
        parts.append(filled.select(
            _logical_path(F.col("_metadata.file_path"), "").alias("path"),
            F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("at"),
            F.decode(F.col("value").cast("binary"), encoding).alias("line"),
        ))
    if hidden:
        lines = _hidden_lines(spark, hidden, encoding)
        parts.append(lines.select(_strip_scheme(F.col("path")).alias("path"), F.monotonically_increasing_id().alias("at"), "line"))
    return reduce(DataFrame.unionByName, parts)


def _unusual_headers(spark: SparkSession, paths: list[str], encoding: str, usual: str) -> dict[str, str]:
    """The first line of each file where it is not ``usual``; files without lines are left out."""
    given = {_bare(p): p for p in paths}
    first = F.min("at")
    named = F.min(F.when(F.col("line") == usual, F.col("at")))
    per_file = read_lines(spark, paths, encoding).groupBy("path").agg(first.alias("first"), named.alias("named"))
    unusual = [given[r.path] for r in per_file.where(~F.col("first").eqNullSafe(F.col("named"))).toLocalIterator()]
    if not unusual:
        return {}
    headers = read_lines(spark, unusual, encoding).where("at is not null").groupBy("path").agg(F.min_by("line", "at").alias("header"))
    return {given[r.path]: r.header for r in headers.toLocalIterator()}


def _header_names(header: str, columns: tuple[str, ...]) -> tuple[str, ...] | None:
    """The names in a header, ``columns`` spelt as the caller does; None if one is missing or a name stands twice."""
    spelling = {c.lower(): c for c in columns}
    names = tuple(spelling.get(n.lower(), n) for n in next(csv.reader([header])))
    return names if set(columns) <= set(names) and len({n.lower() for n in names}) == len(names) else None


def _by_header(
    spark: SparkSession, paths: list[str], encoding: str, columns: tuple[str, ...]
) -> dict[tuple[str, ...] | None, list[str]]:
    """The files by the column names of their header, with ``columns`` spelt as the caller does.

    A file without any line counts as one with the usual header.  Files whose
    header lacks a column, or has a name twice, come under None.
    """
    headers = _unusual_headers(spark, paths, encoding, ",".join(columns))
    layouts = defaultdict(list)
    for path in paths:
        names = _header_names(headers[path], columns) if path in headers else columns
        layouts[names].append(path)
    return layouts


def _whole_lines(spark: SparkSession, paths: list[str], encoding: str) -> DataFrame:
    """The lines below the header of each file, unparsed: ``path``, ``line``."""
    visible, hidden = [p for p in paths if not is_hidden_path(p)], [p for p in paths if is_hidden_path(p)]
    parts = []
    if visible:
        # A separator that no line holds, and no quotes: one field is the whole line.
        options = {"sep": "\u0001", "quote": "", "header": True, "encoding": encoding, "nullValue": NULL_MARKER}
        with bounded_listing(spark):
            lines = spark.read.schema("line string").options(**options).csv(visible)
        parts.append(lines.select(_logical_path(F.col("_metadata.file_path"), "").alias("path"), "line"))
    if hidden:
        parts.append(_hidden_lines(spark, hidden, encoding, start=1).withColumn("path", _strip_scheme(F.col("path"))))
    return reduce(DataFrame.unionByName, parts)


def read_delivery_files(
    spark: SparkSession,
    paths: list[str],
    root: str = "",
    encoding: str = "GBK",
    columns: Iterable[str] = DELIVERY_COLUMNS,
    corrupt_column: str = CORRUPT_COLUMN,
    header: bool = True,
) -> DataFrame:
    """Read delivered CSV files; one row per data line, every field text.

    ``paths`` are the files to read, each ``root`` followed by the logical path
    the delivery listing records.  The result has ``file_path`` (the logical
    path), ``columns``, and ``corrupt_column`` holding the raw line of any line
    with the wrong number of fields, whose other fields are then null.  Empty
    and header-only files give no rows; ``.gz`` files are decompressed.

    A header may name the columns in any order and have further ones, which
    are left out.  Where it lacks a column, or has a name twice, all lines of
    that file are corrupt records.  With ``header=False`` files start with data,
    and ``columns`` names their fields in order.
    """
    columns = tuple(columns)
    allow_legacy_charsets(spark)
    layouts = _by_header(spark, paths, encoding, columns) if header and paths else {columns: paths}
    parts = []
    for names, files in layouts.items():
        if names is None:
            unread = [F.lit(None).cast("string").alias(c) for c in columns]
            path = logical_path("path", root).alias("file_path")
            parts.append(_whole_lines(spark, files, encoding).select(path, *unread, F.col("line").alias(corrupt_column)))
            continue
        schema = _schema(names, corrupt_column)
        visible = [p for p in files if not is_hidden_path(p)]
        hidden = [p for p in files if is_hidden_path(p)]
        if visible:
            reader = (
                spark.read.schema(schema)
                .options(**_csv_options(corrupt_column))
                .option("header", header)
                .option("enforceSchema", not header)
                .option("encoding", encoding)
                # With pruning, lines with a wrong field count would pass as good ones.
                .option("columnPruning", False)
            )
            with bounded_listing(spark):
                scan = reader.csv(visible)
            path = _logical_path(F.col("_metadata.file_path"), root).alias("file_path")
            parts.append(scan.select(path, *[F.col(f"`{c}`") for c in columns], corrupt_column))
        if hidden:
            parts.append(_read_hidden(spark, hidden, root, encoding, names, corrupt_column, header).select(
                "file_path", *[F.col(f"`{c}`") for c in columns], corrupt_column
            ))
    if not parts:
        fields = [T.StructField("file_path", T.StringType()), *_schema(columns, corrupt_column).fields]
        return spark.createDataFrame([], T.StructType(fields))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _null_corrupt_fields(out, columns, corrupt_column)


def listed_paths(listing: DataFrame, root: str) -> list[str]:
    """The listed files' paths below ``root``, in order."""
    paths = sorted({r.file_path for r in listing.select("file_path").distinct().toLocalIterator()})
    return [(root or "").rstrip("/") + p for p in paths]


def logical_path(path: str, root: str) -> Column:
    """The path that a listing records, from a column with the file's path without scheme."""
    return _below_root(F.col(path), root)


def _is_mounted(root: str) -> bool:
    """True for a landing area in a file system that every node has under the same path."""
    return (root or "").startswith("file:")


def _part_blocks(path: str, start: int = 0, stop: int = 1 << 62) -> Iterator[bytes]:
    """Blocks of whole lines from the part of a file between two places.

    The part before has the line that crosses into this one or begins it.
    """
    with (gzip.open if path.endswith(".gz") else open)(path, "rb") as file:
        if start:
            file.seek(start)
            file.readline()
        while (left := stop - file.tell()) > 0 and (block := file.read(min(left, BLOCK_BYTES))):
            block += file.readline()
            yield re.sub(rb"\r\n?", b"\n", block) if b"\r" in block else block


def _below_header(blocks: Iterator[bytes]) -> tuple[bytes, Iterator[bytes]]:
    """The first line that is not blank, and what follows it."""
    for block in blocks:
        head = re.match(rb"[\x00-\x20]*[^\n]*", block).group()
        if head.strip(BLANK):
            return head.rsplit(b"\n", 1)[-1], chain([block[len(head):]], blocks)
    return b"", iter(())


def _named(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """The path of each listed file once, dealt out by number, as Spark would put so few bytes into one or two tasks."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return listing.select("file_path").repartition(tasks, "file_path").distinct()


def _parts(spark: SparkSession, listing: DataFrame, root: str) -> DataFrame:
    """The listed files in parts of bounded size, dealt out evenly: ``file_path``, ``start``, ``stop``."""
    folder = _strip_root(root)
    part = pa.schema({"file_path": pa.string(), "start": pa.int64(), "stop": pa.int64()})

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for (path,) in _rows([batch]):
                size = os.path.getsize(folder + path)
                # A packed file can only be read from its beginning.
                step = 1 << 62 if path.endswith(".gz") else PART_BYTES
                found += [(path, start, start + step) for start in range(0, max(size, 1), step)]
            yield _batch(found, part)

    found = _named(spark, listing).mapInArrow(parts, "file_path string, start long, stop long")
    return found.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file_path", "start")


def _lines_of(blocks: DataFrame, encoding: str) -> DataFrame:
    """One row per line that is not blank, with its place ``at`` in the block, for blocks of text in column ``text``."""
    others = [c for c in blocks.columns if c != "text"]
    lines = blocks.select(*others, F.posexplode(F.split(F.decode("text", encoding), "\n")).alias("at", "line"))
    return lines.where((F.col("line") >= "!") | F.col("line").rlike(r"[^\x00-\x20]"))


def _read_mounted(
    spark: SparkSession, listing: DataFrame, root: str, encoding: str, columns: tuple[str, ...], corrupt_column: str, header: bool
) -> DataFrame:
    """Like ``read_delivery_files``, with the files named, opened and read by tasks only.

    A header gives each file a width, and to each column its place in the
    lines.  Only the distinct widths reach the caller's process.
    """
    folder, usual = _strip_root(root), ",".join(columns)

    def layout(path: str, start: int, stop: int) -> tuple[int, list[int] | None, Iterator[bytes]]:
        blocks = _part_blocks(folder + path, start, stop)
        if not header:
            return len(columns), None, blocks
        if start:
            head = _below_header(_part_blocks(folder + path))[0]
        else:
            head, blocks = _below_header(blocks)
        text = head.decode(encoding, "replace")
        if text in ("", usual):
            return len(columns), None, blocks
        names = _header_names(text, columns)
        return (0, None, blocks) if names is None else (len(names), [names.index(c) for c in columns], blocks)

    block_of = pa.schema({"file_path": pa.string(), "width": pa.int32(), "places": pa.list_(pa.int32()), "text": pa.binary()})

    def widths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {(layout(path, 0, 1 << 62)[0],) for path, in _rows(batches)}
        yield _batch(list(found), pa.schema({"width": pa.int32()}))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for path, start, stop in _rows(batches):
            width, places, blocks = layout(path, start, stop)
            for block in blocks:
                rows.append((path, width, places, block))
                held += len(block)
                if held >= BLOCK_BYTES:
                    yield _batch(rows, block_of)
                    rows, held = [], 0
        yield _batch(rows, block_of)

    found = {len(columns)}
    if header:
        found |= {r.width for r in _named(spark, listing).mapInArrow(widths, "width int").distinct().collect()}
    blocks = _parts(spark, listing, root).mapInArrow(read, "file_path string, width int, places array<int>, text binary")
    lines = _lines_of(blocks, encoding)
    options, of_width = _csv_options(corrupt_column), {}
    for n in sorted(found - {0}):
        ddl = ", ".join(f"`{c}` string" for c in (*[f"_{i}" for i in range(n)], corrupt_column))
        lines = lines.withColumn(f"_width{n}", F.when(F.col("width") == n, F.from_csv("line", ddl, options)))
        of_width[n] = F.col(f"_width{n}")
    corrupt = F.when(F.col("width") == 0, F.col("line")).otherwise(F.coalesce(*[r[corrupt_column] for r in of_width.values()]))

    def value(i: int) -> Column:
        in_order = of_width[len(columns)][f"_{i}"]
        if not header:
            return in_order
        fields = F.coalesce(*[F.when(F.col("width") == n, F.array(*[r[f"_{k}"] for k in range(n)])) for n, r in of_width.items()])
        return F.when(F.col("places").isNull(), in_order).otherwise(F.get(fields, F.col("places")[i]))

    read_rows = lines.select("file_path", *[value(i).alias(c) for i, c in enumerate(columns)], corrupt.alias(corrupt_column))
    return _null_corrupt_fields(read_rows, columns, corrupt_column)


def read_listed_lines(spark: SparkSession, listing: DataFrame, root: str, encoding: str) -> DataFrame:
    """Lines of the listed files as text: ``file_path``, ``at`` and ``line``, as ``read_lines`` gives them."""
    if not _is_mounted(root):
        lines = read_lines(spark, listed_paths(listing, root), encoding)
        return lines.select(logical_path("path", root).alias("file_path"), "at", "line")
    allow_legacy_charsets(spark)
    folder = _strip_root(root)
    block_of = pa.schema({"file_path": pa.string(), "before": pa.int64(), "text": pa.binary()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for path, start, stop in _rows(batches):
            before = 0
            for block in _part_blocks(folder + path, start, stop):
                rows.append((path, start + before, block))
                before += len(block)
                held += len(block)
                if held >= BLOCK_BYTES:
                    yield _batch(rows, block_of)
                    rows, held = [], 0
        yield _batch(rows, block_of)

    blocks = _parts(spark, listing, root).mapInArrow(read, "file_path string, before long, text binary")
    # A block has fewer lines than bytes, so places rise through the file.
    return _lines_of(blocks, encoding).select("file_path", (F.col("before") + F.col("at")).alias("at"), "line")


def read_deliveries(
    spark: SparkSession,
    listing: DataFrame,
    root: str,
    encoding: str = "GBK",
    columns: Iterable[str] = DELIVERY_COLUMNS,
    corrupt_column: str = CORRUPT_COLUMN,
    header: bool = True,
) -> DataFrame:
    """Read every file of a delivery listing (a DataFrame with ``file_path``).

    A ``root`` that begins with ``file:`` is a folder that every node has under
    the same path.  Tasks then open its files themselves, so any number of them
    can be read.  In other stores Spark's file source reads the files, for
    which the listing's paths are collected; data rows never are.
    """
    if _is_mounted(root):
        allow_legacy_charsets(spark)
        return _read_mounted(spark, listing, root, encoding, tuple(columns), corrupt_column, header)
    return read_delivery_files(spark, listed_paths(listing, root), root, encoding, columns, corrupt_column, header)


def _read_hidden(
    spark: SparkSession,
    paths: list[str],
    root: str,
    encoding: str,
    names: tuple[str, ...],
    corrupt_column: str,
    header: bool,
) -> DataFrame:
    schema = _schema(names, corrupt_column)
    ddl = ", ".join(f"`{c}` string" for c in schema.names)
    parsed = _hidden_lines(spark, paths, encoding, start=int(header)).select(
        _below_root(_strip_scheme(F.col("path")), root).alias("file_path"),
        F.from_csv("line", ddl, _csv_options(corrupt_column)).alias("r"),
    )
    return parsed.select("file_path", "r.*")
