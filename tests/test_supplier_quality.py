"""Supplier reviews, revisions, author bursts and thread gaps on small made-up tables."""

import datetime as dt

import pytest

from quayside.plans import content, supplier_quality
from quayside.plans.loading import SOURCE_SCHEMA, TARGET_SCHEMA
from tests.compare import assert_same

SQL = {
    supplier_quality.control_chart: supplier_quality.CONTROL_CHART_SQL,
    supplier_quality.gauge_code_drift: supplier_quality.GAUGE_CODE_DRIFT_SQL,
    supplier_quality.supplier_scorecard: supplier_quality.SUPPLIER_SCORECARD_SQL,
    content.posting_bursts: content.POSTING_BURSTS_SQL,
    content.recrawl_plan: content.RECRAWL_PLAN_SQL,
}


@pytest.mark.parametrize("job", SQL, ids=lambda job: job.__name__)
def test_sample_tables(spark, tables_dir, duck_tables, job):
    assert_same(job(spark, tables_dir), duck_tables, SQL[job])


@pytest.fixture()
def save(spark, scratch):
    def write(name, schema, rows):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    return write


def lines(path, group, values, supplier="KLM"):
    return [(path, supplier, "p", group, str(i + 1), v, "2019-12-01 10:00:00", None) for i, v in enumerate(values)]


@pytest.mark.parametrize("n, start, end", [(2, 8, 9), (3, 8, 10), (5, 0, 10)])
def test_shortest_runs(spark, scratch, save, n, start, end):
    day = dt.datetime(2019, 1, 1)
    hours = [0, 5, 8, 9, 10, 10 + 24 * 40]
    posts = [(i, 1, None, 7, day + dt.timedelta(hours=h), 0, "", "x", "201901") for i, h in enumerate(hours)]
    again = [(i, p, t, 7, when + dt.timedelta(minutes=1), *rest) for i, p, t, _, when, *rest in posts]
    save("content_posts", SOURCE_SCHEMA, posts + again + [(99, 1, None, 8, day, 0, "", "x", "201901"), (98, 1, None, None, day, 0, "", "x", "201901")])
    got = content.posting_bursts(spark, scratch, n).collect()
    assert [tuple(r) for r in got] == [(7, 6, day + dt.timedelta(hours=start), day + dt.timedelta(hours=end))]


def test_gaps_of_a_long_thread(spark, scratch, save):
    at = dt.datetime(2019, 1, 1)
    held = [(1, s) for s in (2, 3, 999, 1000, 1001, 2500)] + [(2, 0), (2, 1), (3, -1), (None, 5), (3, None)]
    save("content_posts", SOURCE_SCHEMA, [(i, 1, t, 7, at, s, "", "x", "201901") for i, (t, s) in enumerate(held)] * 2)
    got = sorted(tuple(r) for r in content.recrawl_plan(spark, scratch).collect())
    assert got == [(1, 0, 1, at, 2495), (1, 4, 998, at, 2495), (1, 1002, 2499, at, 2495)]
