"""Merging crawls of made-up posts into a target, over several loads."""

import datetime as dt
import os

import pytest

from quayside.plans import merging
from quayside.plans.loading import SOURCE_SCHEMA, TARGET_SCHEMA

DAY = dt.datetime(2019, 1, 1)


def crawls(spark, *rows):
    """(id, text, site, ym)"""
    return spark.createDataFrame([(i, 1, None, 2, DAY, 0, text, site, ym) for i, text, site, ym in rows], SOURCE_SCHEMA)


def held(spark, folder):
    return sorted(
        ((r.content_info_id, r.content_detail, r.created_at, r.updated_at, r.site, r.ym) for r in merging.read_merged(spark, folder).collect()),
        key=repr,
    )


@pytest.fixture()
def target(spark, scratch):
    rows = [(1, "a", "c1", "u1", "x", "201901"), (1, "b", "c2", "u2", "x", "201902"), (2, "old", "c", "u", "legacy", "201801"),
            (3, "same", "c", "u", "", "201901"), (4, None, "c", "u", None, "201901")]
    merging.create_merged(
        spark.createDataFrame([(i, 1, None, 2, DAY, 0, t, c, u, s, ym) for i, t, c, u, s, ym in rows], TARGET_SCHEMA), scratch
    )
    return scratch


def test_posts_move_and_keep_their_stamps(spark, target):
    posts = crawls(spark, (1, "b", "x", "201902"), (3, "same", "", "201903"), (4, "new", None, "201901"), (5, "z", "x", "201902"),
                   (5, "first", "x", "201901"), (5, "a", "x", "201902"), (5, None, None, None))
    merged = [
        (1, "b", "c2", "u2", "x", "201902"),
        (2, "old", "c", "u", "legacy", "201801"),
        (3, "same", "c", "u", "", "201903"),
        (4, "new", "c", "L1", None, "201901"),
        (5, "z", "L1", "L1", "x", "201902"),
    ]
    assert merging.merge_posts(posts, target, "L1") == 4
    assert held(spark, target) == merged
    assert merging.merge_posts(posts, target, "L2") == 0
    assert held(spark, target) == merged
    assert merging.merge_posts(crawls(spark, (5, "z", "y", "201904")), target, "L3") == 1
    assert held(spark, target) == [*merged[:4], (5, "z", "L1", "L1", "y", "201904")]


def test_a_merge_rewrites_only_what_it_touches(spark, target):
    merging.merge_posts(crawls(spark, (1, "b", "x", "201902")), target, "L1")
    before = {f for f, _, _ in os.walk(f"{target}/posts")}
    merging.merge_posts(crawls(spark, (4, "new", None, "201901")), target, "L2")
    new = {f.split("/load=")[-1].split("/", 1)[-1] for f, _, _ in os.walk(f"{target}/posts") if f not in before and "ym=" in f}
    assert new == {"site=__HIVE_DEFAULT_PARTITION__/ym=201901"}


def test_merge_into_an_empty_target(spark, scratch):
    assert merging.merge_posts(crawls(spark), scratch, "L0") == 0
    assert merging.merge_posts(crawls(spark, (1, "a", "x", "201901")), scratch, "L1") == 1
    assert held(spark, scratch) == [(1, "a", "L1", "L1", "x", "201901")]
