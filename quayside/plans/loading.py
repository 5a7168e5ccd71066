"""Load crawled content into a target table partitioned by site and crawl month.

The target keeps the source's seven data columns, two audit stamps
(``created_at``, ``updated_at``, text 'yyyy-MM-dd HH:mm:ss') and the partition
keys ``site`` and ``ym``.  A load replaces exactly the (site, ym) partitions
that receive rows and keeps every other partition, whether the target is a
folder or a catalog table.  A null site or month is a partition of its own, and
so is an empty one: folders hold it under a mark that ``read_target`` removes,
while catalog tables cannot hold it and refuse such rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import read_if_written, read_parquet
from quayside.functions.text import from_partition_text, partition_text

DATA_COLUMNS = (
    "content_info_id",
    "content_platform_id",
    "topic_info_id",
    "poster_id",
    "post_time",
    "content_sequence",
    "content_detail",
)
AUDIT_COLUMNS = ("created_at", "updated_at")
PARTITION_COLUMNS = ("site", "ym")
TARGET_COLUMNS = (*DATA_COLUMNS, *AUDIT_COLUMNS, *PARTITION_COLUMNS)
TARGET_SCHEMA = (
    "content_info_id bigint, content_platform_id bigint, topic_info_id bigint, poster_id bigint, "
    "post_time timestamp_ntz, content_sequence int, content_detail string, created_at string, "
    "updated_at string, site string, ym string"
)
SOURCE_SCHEMA = (
    "content_info_id bigint, content_platform_id bigint, topic_info_id bigint, poster_id bigint, "
    "post_time timestamp_ntz, content_sequence int, content_detail string, site string, ym string"
)
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def in_month_range(start_ym: str, end_ym: str) -> F.Column:
    """Crawl months from ``start_ym`` to ``end_ym``, both included, compared as text.

    On a table partitioned by ``ym`` this becomes a partition filter.
    """
    return F.col("ym").between(F.lit(start_ym), F.lit(end_ym))


def stamped(source: DataFrame, loaded_at: str) -> DataFrame:
    """Source rows in target layout, both audit columns set to one load time."""
    stamp = F.lit(loaded_at)
    return source.select(*DATA_COLUMNS, stamp.alias("created_at"), stamp.alias("updated_at"), *PARTITION_COLUMNS)


@contextmanager
def _dynamic_overwrite(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_OVERWRITE_MODE, None)
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OVERWRITE_MODE)
        else:
            spark.conf.set(_OVERWRITE_MODE, before)


def _refuse_empty(column: str) -> F.Column:
    """The column; an empty text stops the write, which then replaces nothing."""
    message = F.lit(f"a catalog table cannot hold an empty {column}: it would turn into null")
    return F.when(F.col(column) == "", F.raise_error(message).cast("string")).otherwise(F.col(column)).alias(column)


def overwrite_partitions(rows: DataFrame, target: str, partition_columns=PARTITION_COLUMNS) -> None:
    """Replace only the partitions of ``target`` that receive rows.

    ``target`` is a folder path (anything with a '/') or a catalog table name.
    For a folder the writer's dynamic overwrite option is used; a catalog
    table ignores that option, so the session setting is switched to dynamic
    for the duration of the write and restored afterwards.  Columns are bound
    by name.  The rows are rebalanced on the partition keys first so that each
    partition is written by a few tasks instead of by every task.
    """
    spark = rows.sparkSession
    if "/" in target:
        coded = rows.withColumns({c: partition_text(F.col(c)) for c in partition_columns})
        (
            coded.hint("rebalance", *partition_columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_columns)
            .parquet(target)
        )
        return
    checked = rows.withColumns({c: _refuse_empty(c) for c in partition_columns})
    ordered = checked.hint("rebalance", *partition_columns).select(*spark.table(target).columns)
    with _dynamic_overwrite(spark):
        ordered.write.insertInto(target, overwrite=True)


def backfill(source: DataFrame, target: str, start_ym: str, end_ym: str, loaded_at: str) -> None:
    """Copy the crawl months ``start_ym``..``end_ym`` of ``source`` into ``target``."""
    overwrite_partitions(stamped(source.where(in_month_range(start_ym, end_ym)), loaded_at), target)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """A target folder or table, partition columns read as text."""
    if "/" in target:
        stored = read_parquet(spark, target, TARGET_SCHEMA).select(*TARGET_COLUMNS)
        return stored.withColumns({c: from_partition_text(F.col(c)) for c in PARTITION_COLUMNS})
    return spark.table(target).select(*TARGET_COLUMNS)


def write_target(rows: DataFrame, folder: str) -> None:
    """Create a target folder from rows in target layout."""
    coded = rows.select(*TARGET_COLUMNS).withColumns({c: partition_text(F.col(c)) for c in PARTITION_COLUMNS})
    coded.write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(folder)


def backfill_by_month(
    source: DataFrame,
    target: str,
    start_ym: str,
    end_ym: str,
    loaded_at: str,
    progress_dir: str,
) -> list[str]:
    """Backfill one crawl month at a time, recording each finished month.

    Each month is committed on its own and then appended to the progress
    table at ``progress_dir``.  A restart reads that table, keeps the load
    time of the first run, and continues with the first month not recorded.
    A stop between a month's write and its record only means the month is
    written again, which replaces the same partitions with the same rows.
    Returns the months loaded by this run.
    """
    spark = source.sparkSession
    done = read_if_written(spark, progress_dir, "ym string, loaded_at string")
    finished: set[str] = set()
    if done is not None:
        recorded = done.collect()
        finished = {r.ym for r in recorded}
        stamps = {r.loaded_at for r in recorded}
        if stamps:
            loaded_at = min(stamps)
    in_range = source.where(in_month_range(start_ym, end_ym))
    # The months present in the range: a short list, one entry per month.
    months = sorted(r.ym for r in in_range.select("ym").distinct().collect())
    todo = [m for m in months if m not in finished]
    for month in todo:
        overwrite_partitions(stamped(in_range.where(F.col("ym") == month), loaded_at), target)
        spark.createDataFrame([(month, loaded_at)], "ym string, loaded_at string").write.mode("append").parquet(
            progress_dir
        )
    return todo


def partition_plan(source: DataFrame, target: DataFrame, start_ym: str | None, end_ym: str | None) -> DataFrame:
    """Per (site, ym) partition: source and target rows and the load's action.

    ``replace`` when both sides have rows, ``add`` when only the source has,
    ``keep`` when only the target has.  Without a range every source row counts.
    """
    src = source if start_ym is None else source.where(in_month_range(start_ym, end_ym))
    s = src.groupBy("site", "ym").agg(F.count(F.lit(1)).alias("source_rows"))
    t = target.groupBy("site", "ym").agg(F.count(F.lit(1)).alias("target_rows"))
    cond = s["site"].eqNullSafe(t["site"]) & s["ym"].eqNullSafe(t["ym"])
    joined = s.join(t, cond, "full")
    sr = F.coalesce(s["source_rows"], F.lit(0)).cast("bigint")
    tr = F.coalesce(t["target_rows"], F.lit(0)).cast("bigint")
    action = F.when((sr > 0) & (tr > 0), "replace").when(sr > 0, "add").otherwise("keep")
    return joined.select(
        F.coalesce(s["site"], t["site"]).alias("site"),
        F.coalesce(s["ym"], t["ym"]).alias("ym"),
        sr.alias("source_rows"),
        tr.alias("target_rows"),
        action.alias("action"),
    )


def write_new_parquet(rows: DataFrame, folder: str) -> None:
    """Write rows to a folder that must not exist yet; an existing folder is an error."""
    rows.write.mode("errorifexists").parquet(folder)
