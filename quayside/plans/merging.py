"""Keep one row per post in a partitioned target while posts are crawled again and again.

The target is a folder with two tables.  ``posts`` holds rows by load, site and
crawl month; ``partitions`` names the (site, ym) partitions that each load has
rewritten.  A partition's content is that of its last finished load.  So a
merge rewrites only the partitions it changes, a post can leave a partition
even if that becomes empty, and a merge that stops half-way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import settle
from quayside.plans import loads
from quayside.plans.loading import DATA_COLUMNS, PARTITION_COLUMNS, TARGET_COLUMNS, TARGET_SCHEMA

_SOURCE_COLUMNS = (*DATA_COLUMNS, *PARTITION_COLUMNS)
_COMPARED = DATA_COLUMNS[1:]
_PLACE = "site string, ym string"


def read_merged(spark: SparkSession, folder: str) -> DataFrame:
    """The target's rows as of its last finished merge."""
    rows = loads.read(spark, folder, "posts", TARGET_SCHEMA, PARTITION_COLUMNS)
    rewritten = loads.read(spark, folder, "partitions", _PLACE)
    current = rewritten.groupBy(*PARTITION_COLUMNS).agg(F.max("number").alias("_last")).withColumnsRenamed({"site": "_site", "ym": "_ym"})
    # One row for each partition, which Spark broadcasts; it then reads no older load of them.
    same = F.col("site").eqNullSafe(F.col("_site")) & F.col("ym").eqNullSafe(F.col("_ym")) & (F.col("number") == F.col("_last"))
    return rows.join(current, same, "left_semi").select(*TARGET_COLUMNS)


def _replace(rows: DataFrame, places: DataFrame, folder: str) -> None:
    """Make ``rows`` the whole content of the partitions listed in ``places``."""
    load = loads.new_load()
    loads.write(rows.select(*TARGET_COLUMNS), folder, "posts", load, PARTITION_COLUMNS)
    loads.write(places.select(*PARTITION_COLUMNS).coalesce(1), folder, "partitions", load)
    loads.finish(rows.sparkSession, folder, load)


def create_merged(rows: DataFrame, folder: str) -> None:
    """Start a target from rows in target layout; the first merge cleans out older copies of posts."""
    _replace(rows, rows.select(*PARTITION_COLUMNS).distinct(), folder)


def merge_posts(posts: DataFrame, folder: str, loaded_at: str) -> int:
    """Bring the newest crawl of every post into the target; returns the number of posts that changed.

    A post's newest crawl is the row of ``posts`` with the largest ``ym``; its
    row in the target is the one with the largest ``updated_at``.  Ties go to
    the largest values of the other columns, null being the smallest.  A post
    keeps the ``created_at`` of its first load, and its ``updated_at`` unless
    one of its data columns has changed.  Posts that are only in the target
    stay.  Afterwards every post has one row, and merging again changes nothing.
    Rows without ``content_info_id`` are not posts and are left out.
    """
    spark = posts.sparkSession
    stored = read_merged(spark, folder)
    crawled = posts.where("content_info_id is not null").groupBy("content_info_id").agg(
        F.max(F.struct("ym", F.struct(*_SOURCE_COLUMNS).alias("row"))).alias("new")
    )
    held = stored.groupBy("content_info_id").agg(
        F.max(F.struct("updated_at", F.struct(*TARGET_COLUMNS).alias("row"))).alias("old"),
        F.collect_set(F.struct(*PARTITION_COLUMNS)).alias("places"),
        F.count("*").alias("copies"),
    )
    old, new, stamp = F.col("old.row"), F.col("new.row"), F.lit(loaded_at)
    same = F.struct(*[old[c].alias(c) for c in _COMPARED]).eqNullSafe(F.struct(*[new[c].alias(c) for c in _COMPARED]))
    merged = F.when(F.col("new").isNull(), old).otherwise(F.struct(
        *[new[c].alias(c) for c in DATA_COLUMNS],
        F.when(F.col("old").isNull(), stamp).otherwise(old["created_at"]).alias("created_at"),
        F.when(F.col("old").isNotNull() & same, old["updated_at"]).otherwise(stamp).alias("updated_at"),
        *[new[c].alias(c) for c in PARTITION_COLUMNS],
    ))
    both = crawled.join(held, "content_info_id", "full").select(merged.alias("row"), "old", "places", "copies")
    # Most posts stay as they are, so what changes is stored once and used three times.
    changes = settle(both.where((F.coalesce("copies", F.lit(0)) != 1) | ~F.col("row").eqNullSafe(old)).select("row", "places"))
    n_changes = changes.count()
    if n_changes:
        place = F.array(F.struct(F.col("row.site").alias("site"), F.col("row.ym").alias("ym")))
        left = F.coalesce("places", F.array().cast("array<struct<site:string,ym:string>>"))
        places = changes.select(F.inline(F.array_union(left, place))).distinct()
        there = places.withColumnsRenamed({"site": "_site", "ym": "_ym"})
        touched = F.col("site").eqNullSafe(F.col("_site")) & F.col("ym").eqNullSafe(F.col("_ym"))
        rows = changes.select("row.*")
        stay = stored.join(there, touched, "left_semi").join(rows.select("content_info_id"), "content_info_id", "left_anti")
        _replace(stay.unionByName(rows), places, folder)
    return n_changes
