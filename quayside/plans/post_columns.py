"""Column, window and ordering operations over crawled posts.

Jobs take ``(spark, data_dir)`` and read ``content_posts``; the ``*_SQL``
constants state the same result in plain SQL.  Per-author and per-thread
sequences go through ``quayside.operators.sequence`` day by day, because one
author or thread may hold a large share of all posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import read_table
from quayside.functions.text import epoch_seconds
from quayside.operators.sequence import neighbours, number_rows
from quayside.plans.loading import in_month_range


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "content_posts")


# --- dates and times ---------------------------------------------------------


def shift_months(date: F.Column, months: int, keep_month_end: bool = False) -> F.Column:
    """A date moved by calendar months.

    The day number is kept, or clamped to the last day of a shorter month.
    With ``keep_month_end`` a date on the last day of its month stays on the
    last day (the rule of Spark before 3.0).
    """
    moved = F.add_months(date, months)
    if not keep_month_end:
        return moved
    return F.when(date == F.last_day(date), F.last_day(moved)).otherwise(moved)


def add_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post date one month later, under the current and the old month-end rule."""
    post_date = F.to_date("post_time")
    return _posts(spark, data_dir).select(
        "content_info_id",
        post_date.alias("post_date"),
        shift_months(post_date, 1).alias("next_month"),
        shift_months(post_date, 1, keep_month_end=True).alias("next_month_end_kept"),
    )


ADD_MONTHS_SQL = """
SELECT content_info_id, post_time::DATE AS post_date, (post_time::DATE + INTERVAL 1 MONTH)::DATE AS next_month,
       CASE WHEN post_time::DATE = last_day(post_time::DATE) THEN last_day((post_time::DATE + INTERVAL 1 MONTH)::DATE)
            ELSE (post_time::DATE + INTERVAL 1 MONTH)::DATE END AS next_month_end_kept
FROM content_posts
"""


def trunc_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day of each post's year and month."""
    day = F.to_date("post_time")
    return _posts(spark, data_dir).select(
        "content_info_id", F.trunc(day, "year").alias("year_start"), F.trunc(day, "month").alias("month_start")
    )


TRUNC_DATE_SQL = """
SELECT content_info_id, date_trunc('year', post_time)::DATE AS year_start, date_trunc('month', post_time)::DATE AS month_start
FROM content_posts
"""


def second(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole seconds of each post time."""
    return _posts(spark, data_dir).select("content_info_id", F.second("post_time").alias("sec"))


SECOND_SQL = "SELECT content_info_id, second(post_time)::INTEGER AS sec FROM content_posts"


def epoch_text(epoch_s: F.Column) -> F.Column:
    """Epoch seconds written as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session zone.

    Built from whole days and seconds of the day: time arithmetic on
    timestamps would apply the session zone's daylight-saving gaps.
    """
    days = F.floor(epoch_s / 86400)
    in_day = epoch_s - days * 86400

    def two(v: F.Column) -> F.Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit(" "),
        two(F.floor(in_day / 3600)),
        F.lit(":"),
        two(F.floor(in_day % 3600 / 60)),
        F.lit(":"),
        two(in_day % 60),
    )


def from_unixtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post time as epoch seconds and back as stamp text."""
    epoch = epoch_seconds("post_time")
    return _posts(spark, data_dir).select("content_info_id", epoch.alias("epoch_s"), epoch_text(epoch).alias("stamp"))


FROM_UNIXTIME_SQL = """
SELECT content_info_id, floor(epoch(post_time))::BIGINT AS epoch_s, strftime(post_time, '%Y-%m-%d %H:%M:%S') AS stamp
FROM content_posts
"""


def cast_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post time as text, fraction of a second only when not zero."""
    return _posts(spark, data_dir).select("content_info_id", F.col("post_time").cast("string").alias("post_time_text"))


CAST_STRING_SQL = """
SELECT content_info_id,
       strftime(post_time, '%Y-%m-%d %H:%M:%S') ||
       CASE WHEN microsecond(post_time) % 1000000 <> 0
            THEN '.' || rtrim(lpad((microsecond(post_time) % 1000000)::VARCHAR, 6, '0'), '0') ELSE '' END AS post_time_text
FROM content_posts
"""


def add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with their calendar date appended."""
    return _posts(spark, data_dir).select("content_info_id", "post_time").withColumn(
        "post_date", F.to_date("post_time")
    )


ADD_COLUMN_SQL = "SELECT content_info_id, post_time, post_time::DATE AS post_date FROM content_posts"


def substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl year: the first four characters of the month key."""
    return _posts(spark, data_dir).select("content_info_id", "ym", F.substring("ym", 1, 4).alias("ym_year"))


SUBSTRING_SQL = "SELECT content_info_id, ym, substring(ym, 1, 4) AS ym_year FROM content_posts"


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length of every post text in Unicode code points."""
    return _posts(spark, data_dir).select("content_info_id", "ym", F.char_length("content_detail").alias("n_chars"))


STRING_LENGTH_SQL = "SELECT content_info_id, ym, length(content_detail)::INTEGER AS n_chars FROM content_posts"


def struct_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end of each post's ten-minute window, read from the window struct."""
    w = _posts(spark, data_dir).select("content_info_id", F.window("post_time", "10 minutes").alias("window"))
    return w.select("content_info_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"))


STRUCT_FIELD_SQL = """
SELECT content_info_id, time_bucket(INTERVAL 10 MINUTE, post_time, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 10 MINUTE, post_time, TIMESTAMP '1970-01-01') + INTERVAL 10 MINUTE AS window_end
FROM content_posts
"""


def range_filter(spark: SparkSession, data_dir: str, start_ym: str = "201703", end_ym: str = "201904") -> DataFrame:
    """Posts whose crawl month lies in a range, both ends included."""
    return _posts(spark, data_dir).where(in_month_range(start_ym, end_ym))


RANGE_FILTER_SQL = "SELECT * FROM content_posts WHERE ym BETWEEN '201703' AND '201904'"


# --- aggregates --------------------------------------------------------------


def approx_distinct(spark: SparkSession, data_dir: str, rsd: float = 0.05) -> DataFrame:
    """Estimated distinct authors per site (HyperLogLog++, relative error ``rsd``)."""
    return _posts(spark, data_dir).groupBy("site").agg(F.approx_count_distinct("poster_id", rsd).alias("approx_posters"))


EXACT_DISTINCT_POSTERS_SQL = "SELECT site, count(DISTINCT poster_id)::BIGINT AS approx_posters FROM content_posts GROUP BY 1"


def group_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every thread, the id of its earliest post (ties: smallest id)."""
    per_time = _posts(spark, data_dir).groupBy("topic_info_id", "post_time").agg(F.min("content_info_id").alias("id"))
    return per_time.groupBy("topic_info_id").agg(F.min_by("id", "post_time").alias("first_content_id"))


GROUP_FIRST_SQL = """
SELECT topic_info_id, arg_min(content_info_id, (post_time, content_info_id)) AS first_content_id
FROM content_posts GROUP BY 1
"""


def group_sum_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per thread, the sum of the distinct positions its posts occupy."""
    return (
        _posts(spark, data_dir)
        .groupBy("topic_info_id")
        .agg(F.sum_distinct("content_sequence").cast("bigint").alias("sum_distinct_seq"))
    )


GROUP_SUM_DISTINCT_SQL = (
    "SELECT topic_info_id, sum(DISTINCT content_sequence)::BIGINT AS sum_distinct_seq FROM content_posts GROUP BY 1"
)


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest post time in the source."""
    return _posts(spark, data_dir).agg(F.max("post_time").alias("latest_post_time"))


GLOBAL_MAX_SQL = "SELECT max(post_time) AS latest_post_time FROM content_posts"


def sliding_window_sum(
    spark: SparkSession, data_dir: str, size: str = "1 day", slide: str = "6 hours"
) -> DataFrame:
    """Per site, posts and the sum of their thread positions in sliding day windows."""
    w = F.window("post_time", size, slide).alias("w")
    return (
        _posts(spark, data_dir)
        .groupBy("site", w)
        .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("content_sequence").alias("sum_sequence"))
        .select(
            "site",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n_posts",
            "sum_sequence",
        )
    )


SLIDING_WINDOW_SUM_SQL = """
WITH b AS (SELECT site, content_sequence,
                  time_bucket(INTERVAL 6 HOUR, post_time, TIMESTAMP '1970-01-01') AS last_start FROM content_posts),
w AS (SELECT site, content_sequence, last_start - INTERVAL (6 * k) HOUR AS window_start
      FROM b CROSS JOIN range(4) AS r(k))
SELECT site, window_start, window_start + INTERVAL 1 DAY AS window_end, count(*)::BIGINT AS n_posts,
       sum(content_sequence)::BIGINT AS sum_sequence
FROM w GROUP BY 1, 2, 3
"""


# --- sequences and order -----------------------------------------------------


def _time_order() -> list[F.Column]:
    """Post time, then id, then crawl month with null first: a total order up to exact repeats."""
    return [F.col("post_time").asc(), F.col("content_info_id").asc(), F.col("ym").asc_nulls_first()]


def row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's posts numbered from 1 in time order."""
    posts = _posts(spark, data_dir).select("poster_id", "content_info_id", "ym", "post_time")
    return number_rows(posts, ["poster_id"], _time_order(), F.to_date("post_time")).drop("post_time")


ROW_NUMBER_SQL = """
SELECT poster_id, content_info_id, ym,
       row_number() OVER (PARTITION BY poster_id ORDER BY post_time, content_info_id, ym NULLS FIRST)::INTEGER AS rn
FROM content_posts
"""


def lag(spark: SparkSession, data_dir: str, offset: int = 1, default: int | None = None) -> DataFrame:
    """For each post, the author of the post ``offset`` places before it in its thread.

    ``default`` stands where the thread has no such post.
    """
    posts = _posts(spark, data_dir).select("topic_info_id", "content_info_id", "ym", "post_time", "poster_id")
    # Rows tied on time, id and month are ordered by author too, so the answer
    # does not depend on the order in which ties happen to arrive.
    order = [*_time_order(), F.col("poster_id").asc_nulls_first()]
    day = F.to_date("post_time")
    return neighbours(posts, ["topic_info_id"], order, day, "poster_id", "prev_poster_id", offset, default).drop("post_time", "poster_id")


LAG_SQL = """
SELECT topic_info_id, content_info_id, ym,
       lag(poster_id) OVER (PARTITION BY topic_info_id
                            ORDER BY post_time, content_info_id, ym NULLS FIRST, poster_id NULLS FIRST) AS prev_poster_id
FROM content_posts
"""


def lead(spark: SparkSession, data_dir: str, offset: int = 1) -> DataFrame:
    """For each post, the time of the same author's next post, or of one further on."""
    posts = _posts(spark, data_dir).select("poster_id", "content_info_id", "ym", "post_time")
    day = F.to_date("post_time")
    return neighbours(posts, ["poster_id"], _time_order(), day, "post_time", "next_post_time", -offset).drop("post_time")


LEAD_SQL = """
SELECT poster_id, content_info_id, ym,
       lead(post_time) OVER (PARTITION BY poster_id ORDER BY post_time, content_info_id, ym NULLS FIRST) AS next_post_time
FROM content_posts
"""


def sort_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All posts in ascending post time, a null time first.

    A global sort range-partitions on the sort key, so no key lands in one task.
    """
    return _posts(spark, data_dir).select("content_info_id", "post_time", "ym").orderBy(F.col("post_time").asc_nulls_first())


SORT_ASC_SQL = "SELECT content_info_id, post_time, ym FROM content_posts ORDER BY post_time NULLS FIRST"
