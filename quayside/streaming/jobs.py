"""Structured Streaming versions of the delivery and content jobs.

Each job reads Parquet files as they land in an incoming folder, keeps its
progress in a checkpoint folder, and can be stopped and restarted at any
point: a restart continues from the last committed micro-batch and the output
holds every input row's effect exactly once.

``run_until_caught_up`` drives a job over everything that has landed so far
and stops (``availableNow`` trigger), which is how scheduled runs use them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.config import read_if_written, read_parquet
from quayside.functions.text import (
    base_name,
    from_partition_text,
    has_extension,
    name_prefix,
    partition_text,
    to_decimal,
    wall_clock,
)

LINE_SCHEMA = (
    "file_path string, supplier_name string, part_name string, group_no string, sample_numble string, "
    "measure_data string, update_time string, corrupt_record string"
)
LISTING_SCHEMA = (
    "file_path string, folder string, file_name string, size_bytes bigint, modified_at timestamp_ntz, n_lines bigint"
)
POST_SCHEMA = (
    "content_info_id bigint, content_platform_id bigint, topic_info_id bigint, poster_id bigint, "
    "post_time timestamp_ntz, content_sequence int, content_detail string, site string, ym string"
)
_WRITERS = 4  # tasks that may write one partition of the content table in a micro-batch


@contextmanager
def _state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start a query with ``n`` state partitions.

    A stateful query fixes its partition count at its first start and keeps
    it in the checkpoint, so the session setting only matters during start.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with the ``availableNow`` trigger and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- hourly measurement windows ---------------------------------------------


def hourly_measure_updates(lines: DataFrame) -> DataFrame:
    """Streaming per-supplier hourly counts and sums of the lines.

    No watermark is set: a line may arrive any time after its hour and still
    updates that hour.  The state holds one row per supplier and hour seen,
    which grows with the time span covered, not with the number of lines; for
    years of hours across many suppliers use the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    measured = lines.select(
        name_prefix(base_name("file_path")).alias("supplier_code"),
        wall_clock("update_time").alias("measured_at"),
        to_decimal("measure_data").alias("v"),
    ).where(F.col("measured_at").isNotNull())
    return (
        measured.groupBy("supplier_code", F.window("measured_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("v").alias("sum_value"))
        .select(
            "supplier_code",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n_lines",
            "sum_value",
        )
    )


WINDOW_SCHEMA = (
    "supplier_code string, window_start timestamp_ntz, window_end timestamp_ntz, n_lines bigint, sum_value decimal(28,4)"
)
EPOCHS_PER_SPAN = 16  # micro-batches between two snapshots of all windows


def _windows_after(spark: SparkSession, out_dir: str, span: int) -> DataFrame:
    """All windows as of the end of a span: its snapshot with the span's changes applied."""
    before = read_if_written(spark, f"{out_dir}/snapshots/span={span}", WINDOW_SCHEMA)
    updates = read_parquet(spark, f"{out_dir}/changes/span={span}", f"{WINDOW_SCHEMA}, epoch bigint")
    if before is not None:
        updates = updates.unionByName(before.withColumn("epoch", F.lit(-1).cast("bigint")))
    latest = updates.groupBy("supplier_code", "window_start").agg(
        F.max_by(F.struct("window_end", "n_lines", "sum_value"), "epoch").alias("r")
    )
    return latest.select("supplier_code", "window_start", "r.*")


def start_measure_windows(
    spark: SparkSession,
    incoming_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep hourly window results up to date as line files land in ``incoming_dir``.

    Every micro-batch writes the windows it changed to a folder of its own
    under ``out_dir/changes``, replacing that folder if the batch is run again
    after a failure, so each epoch's output is written exactly once.  Before
    the first batch of each span of ``EPOCHS_PER_SPAN`` epochs, a snapshot of
    all windows goes to ``out_dir/snapshots``; older changes are then no longer
    read.  ``state_partitions`` sets the number of state partitions on the
    query's first start.
    """
    lines = spark.readStream.schema(LINE_SCHEMA).parquet(incoming_dir)

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        span = epoch_id // EPOCHS_PER_SPAN
        changes = f"{out_dir}/changes/span={span}"
        # Readers use a snapshot once changes follow it, so it is complete by then and never written again.
        if span and read_if_written(batch.sparkSession, changes, WINDOW_SCHEMA) is None:
            _windows_after(batch.sparkSession, out_dir, span - 1).write.mode("overwrite").parquet(f"{out_dir}/snapshots/span={span}")
        batch.write.mode("overwrite").parquet(f"{changes}/epoch={epoch_id}")

    writer = (
        hourly_measure_updates(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_epoch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _state_partitions(spark, state_partitions):
        return writer.start()


def read_measure_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current hourly windows: for each supplier and hour, its latest update.

    Reads one snapshot and the changes after it, however long the query has run.
    """
    snapshots = read_if_written(spark, f"{out_dir}/snapshots", WINDOW_SCHEMA)
    names = [] if snapshots is None else snapshots.inputFiles()
    span = max((int(re.search(r"/span=(\d+)/", name)[1]) for name in names), default=0)
    if span and read_if_written(spark, f"{out_dir}/changes/span={span}", WINDOW_SCHEMA) is None:
        span -= 1  # the last snapshot is still being written
    return _windows_after(spark, out_dir, span)


# --- content ingestion -------------------------------------------------------


def start_content_ingest(
    spark: SparkSession, incoming_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append arriving posts to a table partitioned by site and crawl month.

    The file sink records every committed batch in its metadata log, so a
    restarted query neither loses nor repeats rows; readers of ``table_dir``
    see committed files only (``read_ingested`` also restores empty sites and months).
    """
    posts = spark.readStream.schema(POST_SCHEMA).parquet(incoming_dir)
    # Few tasks write each partition; the extra key keeps a large one from landing in a single task.
    spread = F.pmod(F.xxhash64("content_info_id"), F.lit(_WRITERS))
    posts = posts.withColumns({c: partition_text(F.col(c)) for c in ("site", "ym")}).repartition("site", "ym", spread)
    writer = (
        posts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("site", "ym")
        .option("path", table_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    stored = read_parquet(spark, table_dir, POST_SCHEMA).select(*[f.split()[0] for f in POST_SCHEMA.split(", ")])
    return stored.withColumns({c: from_partition_text(F.col(c)) for c in ("site", "ym")})


# --- delivery value-set verdicts ---------------------------------------------

VERDICT_SCHEMA = "file_path string, extension_ok boolean, matched boolean, n_missing bigint, n_unexpected bigint"
_SEEN = ("file_path", "extension_ok", "n_lines", "value", "hit", "n")
_CHECKED_SCHEMA = (
    f"{VERDICT_SCHEMA}, n_lines bigint, seen array<struct<value: string, hit: boolean, n: bigint>>, complete boolean"
)


def _checked_files(seen: DataFrame, n_expected: int) -> DataFrame:
    """One row per file: its verdict if it is listed and complete, else the distinct values seen so far."""
    values = seen.groupBy("file_path", "value", "hit").agg(
        F.sum("n").alias("n"), F.max("extension_ok").alias("extension_ok"), F.max("n_lines").alias("n_lines")
    )
    files = values.groupBy("file_path").agg(
        F.max("extension_ok").alias("extension_ok"),
        F.max("n_lines").alias("n_lines"),
        F.sum("n").alias("n_seen"),
        (F.lit(n_expected) - F.count_if("hit")).alias("n_missing"),
        F.count_if(~F.col("hit")).alias("n_unexpected"),
        F.collect_list(F.struct("value", "hit", "n")).alias("seen"),
    )
    complete = F.coalesce(~F.col("extension_ok") | (F.col("n_seen") >= F.col("n_lines")), F.lit(False))
    ok = F.col("extension_ok")
    return files.select(
        "file_path",
        "extension_ok",
        (ok & (F.col("n_missing") == 0) & (F.col("n_unexpected") == 0)).alias("matched"),
        F.when(ok, F.col("n_missing")).alias("n_missing"),
        F.when(ok, F.col("n_unexpected")).alias("n_unexpected"),
        "n_lines",
        F.when(~complete, F.col("seen")).alias("seen"),
        complete.alias("complete"),
    )


def start_delivery_checks(
    spark: SparkSession,
    lines_dir: str,
    listing_dir: str,
    expected: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    column: str = "sample_numble",
    available_now: bool = True,
) -> StreamingQuery:
    """Emit each delivered file's value-set verdict once, as soon as the file is complete.

    A listing row says how many lines its file has (``n_lines``; null counts
    as none).  The file is complete once that row and so many lines have
    arrived, in any order and over any number of restarts.  Every micro-batch
    writes a folder of its own under ``out_dir``, replacing that folder if the
    batch is run again after a failure.  It holds the verdicts of the files
    that became complete, and for the others the distinct values seen so far,
    from which the next micro-batch goes on.  ``expected`` has one column
    ``value``; nulls are members like other values.
    """
    exp = expected.select(F.col("value").alias("_e")).distinct()
    n_expected = exp.count()
    lines = spark.readStream.schema(LINE_SCHEMA).parquet(lines_dir)
    files = spark.readStream.schema(LISTING_SCHEMA).parquet(listing_dir)
    tagged = (
        lines.where(has_extension(base_name("file_path")))
        .select("file_path", F.col(column).alias("value"))
        .join(exp.withColumn("_hit", F.lit(True)), F.col("value").eqNullSafe(F.col("_e")), "left")
        .select(
            "file_path",
            F.lit(None).cast("boolean").alias("extension_ok"),
            F.lit(None).cast("bigint").alias("n_lines"),
            "value",
            F.coalesce(F.col("_hit"), F.lit(False)).alias("hit"),
            F.lit(1).cast("bigint").alias("n"),
        )
    )
    listed = files.select(
        "file_path",
        has_extension("file_name").alias("extension_ok"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("boolean").alias("hit"),
        F.lit(0).cast("bigint").alias("n"),
    )

    def check_epoch(batch: DataFrame, epoch_id: int) -> None:
        before = read_if_written(batch.sparkSession, f"{out_dir}/epoch={epoch_id - 1}", _CHECKED_SCHEMA)
        if before is not None:
            waiting = before.where(~F.col("complete"))
            batch = batch.unionByName(waiting.select("file_path", "extension_ok", "n_lines", F.inline("seen")).select(*_SEEN))
        checked = _checked_files(batch, n_expected)
        checked.write.mode("overwrite").partitionBy("complete").parquet(f"{out_dir}/epoch={epoch_id}")

    writer = tagged.unionByName(listed).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(check_epoch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_verdicts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The verdicts of all files that are complete so far."""
    checked = read_if_written(spark, out_dir, f"{_CHECKED_SCHEMA}, epoch bigint")
    if checked is None:
        return spark.createDataFrame([], VERDICT_SCHEMA)
    return checked.where("complete").select("file_path", "extension_ok", "matched", "n_missing", "n_unexpected")
