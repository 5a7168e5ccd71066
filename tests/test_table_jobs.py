"""Jobs over the sample tables agree with their SQL statement of the result."""

import pytest

from quayside.plans import content
from quayside.plans import line_columns as lines
from quayside.plans import post_columns as posts
from tests.compare import assert_same


def test_sorted_jobs_return_rows_in_order(spark, sf001):
    times = [r.post_time for r in posts.sort_asc(spark, sf001).collect()]
    assert times == sorted(times)
    modified = [r.modified_at for r in lines.sort_desc(spark, sf001).collect()]
    assert modified == sorted(modified, reverse=True)


def test_approx_distinct_within_three_standard_deviations(spark, sf001, duck001):
    exact = {r[0]: r[1] for r in duck001.execute(posts.EXACT_DISTINCT_POSTERS_SQL).fetchall()}
    got = {r.site: r.approx_posters for r in posts.approx_distinct(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for site, n in exact.items():
        assert abs(got[site] - n) <= 0.15 * n


def test_cached_table_counts_and_leaves_nothing_cached(spark, tables_dir, duck_tables):
    from quayside.plans import deliveries

    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    got = deliveries.cached_table(spark, tables_dir)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
    assert_same(got.select("file_path", "n_lines", "format_violations"), duck_tables, f"""
        SELECT file_path, n_lines, n_violations AS format_violations FROM ({deliveries.CHECK_FORMAT_SQL})""")
    for column, sql in (("constant_violations", deliveries.CHECK_CONSTANT_SQL), ("group_size_violations", deliveries.CHECK_GROUP_SIZE_SQL)):
        assert_same(got.select("file_path", column), duck_tables, f"SELECT file_path, n_violations AS {column} FROM ({sql})")


def test_time_jobs_do_not_depend_on_the_session_zone(spark, sf001, duck001):
    from quayside.plans import deliveries

    jobs = [
        (posts.from_unixtime, posts.FROM_UNIXTIME_SQL),
        (posts.struct_field, posts.STRUCT_FIELD_SQL),
        (posts.sliding_window_sum, posts.SLIDING_WINDOW_SUM_SQL),
        (posts.cast_string, posts.CAST_STRING_SQL),
        (lines.unix_timestamp, lines.UNIX_TIMESTAMP_SQL),
        (lines.tumbling_window_sum, lines.TUMBLING_WINDOW_SUM_SQL),
        (content.late_content_rows, content.LATE_CONTENT_ROWS_SQL),
        (deliveries.check_filename_date, deliveries.CHECK_FILENAME_DATE_SQL),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for job, sql in jobs:
            assert_same(job(spark, sf001), duck001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
