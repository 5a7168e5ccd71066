"""Reports over crawled content: volumes, threads, re-crawls and late crawls.

The content source holds crawled posts partitioned by ``site`` and crawl month
``ym``.  Every report here is an aggregation that Spark combines map-side, so
a hot thread or author costs no more than its number of distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.config import read_table
from quayside.operators.sequence import neighbours
from quayside.plans.loading import partition_plan


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "content_posts")


def monthly_counts(posts: DataFrame) -> DataFrame:
    return posts.groupBy("site", "ym").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("content_info_id").alias("n_posts"),
        F.count_distinct("poster_id").alias("n_posters"),
    )


def content_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and crawl month: rows, distinct posts and distinct authors."""
    return monthly_counts(_posts(spark, data_dir))


CONTENT_MONTHLY_COUNTS_SQL = """
SELECT site, ym, count(*)::BIGINT AS n_rows, count(DISTINCT content_info_id)::BIGINT AS n_posts,
       count(DISTINCT poster_id)::BIGINT AS n_posters
FROM content_posts GROUP BY 1, 2
"""


def top_topics(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` threads with most distinct posts per crawl month.

    The rank filter sits directly on the window, so Spark keeps only the best
    ``k`` rows per month in each task before the window's shuffle.
    """
    per_topic = (
        posts.where(F.col("ym").isNotNull() & F.col("topic_info_id").isNotNull())
        .groupBy("ym", "topic_info_id")
        .agg(F.count_distinct("content_info_id").alias("n_posts"))
    )
    w = Window.partitionBy("ym").orderBy(F.col("n_posts").desc(), F.col("topic_info_id").asc())
    return (
        per_topic.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("ym", "rank", "topic_info_id", "n_posts")
    )


def top_topics_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten threads with the most distinct posts in each crawl month."""
    return top_topics(_posts(spark, data_dir))


TOP_TOPICS_PER_MONTH_SQL = """
WITH t AS (SELECT ym, topic_info_id, count(DISTINCT content_info_id) AS n_posts FROM content_posts
           WHERE ym IS NOT NULL AND topic_info_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ym ORDER BY n_posts DESC, topic_info_id) AS rank FROM t)
SELECT ym, rank::INTEGER AS rank, topic_info_id, n_posts::BIGINT AS n_posts FROM r WHERE rank <= 10
"""


def recrawls(posts: DataFrame) -> DataFrame:
    """Posts seen in two or more crawl months, their span and whether the text changed.

    "Changed" means more than one distinct text, a null text counting as one
    value.  Texts are compared by their SHA-256, so none is shuffled.
    """
    text = F.col("text_hash")
    has_null = F.count(F.lit(1)) > F.count(text)
    some_text = F.count(text) > 0
    changed = (F.min(text) != F.max(text)) | (has_null & some_text)
    return (
        posts.select("content_info_id", "ym", F.sha2("content_detail", 256).alias("text_hash"))
        .distinct()
        .groupBy("content_info_id")
        .agg(
            F.count_distinct("ym").alias("n_months"),
            F.min("ym").alias("first_ym"),
            F.max("ym").alias("last_ym"),
            F.coalesce(changed, F.lit(False)).alias("text_changed"),
        )
        .where(F.col("n_months") >= 2)
    )


def recrawled_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts crawled in more than one month, with the month span and whether their text changed."""
    return recrawls(_posts(spark, data_dir))


RECRAWLED_CONTENT_SQL = """
SELECT content_info_id, count(DISTINCT ym)::BIGINT AS n_months, min(ym) AS first_ym, max(ym) AS last_ym,
       (count(DISTINCT content_detail) + max(CASE WHEN content_detail IS NULL THEN 1 ELSE 0 END)) > 1 AS text_changed
FROM content_posts GROUP BY 1 HAVING count(DISTINCT ym) >= 2
"""


def late_rows(posts: DataFrame) -> DataFrame:
    post_ym = F.date_format("post_time", "yyyyMM")
    return (
        posts.where(F.col("ym").isNotNull())
        .groupBy("site", "ym")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("ym") > post_ym).alias("n_late"))
    )


def late_content_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and crawl month, how many rows were crawled after their posting month."""
    return late_rows(_posts(spark, data_dir))


LATE_CONTENT_ROWS_SQL = """
SELECT site, ym, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE ym > strftime(post_time, '%Y%m'))::BIGINT AS n_late
FROM content_posts WHERE ym IS NOT NULL GROUP BY 1, 2
"""


def backfill_plan(
    spark: SparkSession, data_dir: str, start_ym: str = "201703", end_ym: str = "201904"
) -> DataFrame:
    """Before a backfill: per partition, source and target rows and whether it is replaced, added or kept."""
    target = read_table(spark, data_dir, "content_target")
    return partition_plan(_posts(spark, data_dir), target, start_ym, end_ym)


BACKFILL_PLAN_SQL = """
WITH s AS (SELECT site, ym, count(*) AS n FROM content_posts WHERE ym BETWEEN '201703' AND '201904' GROUP BY 1, 2),
t AS (SELECT site, ym, count(*) AS n FROM content_target GROUP BY 1, 2),
j AS (SELECT coalesce(s.site, t.site) AS site, coalesce(s.ym, t.ym) AS ym,
             coalesce(s.n, 0)::BIGINT AS source_rows, coalesce(t.n, 0)::BIGINT AS target_rows
      FROM s FULL OUTER JOIN t ON s.site IS NOT DISTINCT FROM t.site AND s.ym IS NOT DISTINCT FROM t.ym)
SELECT site, ym, source_rows, target_rows,
       CASE WHEN source_rows > 0 AND target_rows > 0 THEN 'replace' WHEN source_rows > 0 THEN 'add' ELSE 'keep' END AS action
FROM j
"""


def posting_bursts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per author with at least ``n`` posts, the shortest time in which they wrote ``n`` in a row.

    A post counts once, at its earliest time.  Of equally short runs the
    earliest is given.
    """
    if n < 2:
        raise ValueError("a run has at least two posts")
    posts = (
        _posts(spark, data_dir).where("poster_id is not null")
        .groupBy("poster_id", "content_info_id").agg(F.min("post_time").alias("post_time"))
    )
    runs = neighbours(posts, ["poster_id"], ["post_time"], F.to_date("post_time"), "post_time", "start", n - 1)
    span = F.when(F.col("start").isNotNull(), F.struct((F.col("post_time") - F.col("start")).alias("length"), "start", "post_time"))
    shortest = runs.groupBy("poster_id").agg(F.count("*").alias("n_posts"), F.min(span).alias("run"))
    return shortest.where(F.col("n_posts") >= n).select(
        "poster_id", "n_posts", F.col("run.start").alias("burst_start"), F.col("run.post_time").alias("burst_end")
    )


POSTING_BURSTS_SQL = """
WITH p AS (SELECT poster_id, content_info_id, min(post_time) AS t FROM content_posts WHERE poster_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT poster_id, t, lag(t, 4) OVER (PARTITION BY poster_id ORDER BY t) AS s FROM p)
SELECT poster_id, count(*) AS n_posts, arg_min(s, (t - s, s)) FILTER (WHERE s IS NOT NULL) AS burst_start, arg_min(t, (t - s, s)) FILTER (WHERE s IS NOT NULL) AS burst_end
FROM r GROUP BY 1 HAVING count(*) >= 5
"""


def recrawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs of positions that no crawled post of a thread holds, to decide what to crawl again.

    Also given: when the post after each gap was written, and how many
    positions the whole thread misses.
    """
    held = (
        _posts(spark, data_dir).where("topic_info_id is not null and content_sequence >= 0")
        .groupBy("topic_info_id", "content_sequence").agg(F.min("post_time").alias("next_post_time"))
    )
    # Threads of any length are handled a thousand positions at a time.
    slices = F.floor(F.col("content_sequence") / 1000)
    gaps = neighbours(held, ["topic_info_id"], ["content_sequence"], slices, "content_sequence", "before", 1, -1).where(
        "content_sequence - before > 1"
    )
    missing = held.groupBy("topic_info_id").agg((F.max("content_sequence") + 1 - F.count("*")).cast("bigint").alias("thread_missing"))
    return gaps.join(missing, "topic_info_id").select(
        "topic_info_id", (F.col("before") + 1).alias("gap_start"), (F.col("content_sequence") - 1).alias("gap_end"),
        "next_post_time", "thread_missing",
    )


RECRAWL_PLAN_SQL = """
WITH h AS (SELECT topic_info_id, content_sequence AS s, min(post_time) AS next_post_time FROM content_posts
           WHERE topic_info_id IS NOT NULL AND content_sequence >= 0 GROUP BY 1, 2),
g AS (SELECT *, coalesce(lag(s) OVER (PARTITION BY topic_info_id ORDER BY s), -1) AS b FROM h)
SELECT topic_info_id, b + 1 AS gap_start, s - 1 AS gap_end, next_post_time,
       sum(s - b - 1) OVER (PARTITION BY topic_info_id)::BIGINT AS thread_missing
FROM g WHERE s - b > 1
"""
