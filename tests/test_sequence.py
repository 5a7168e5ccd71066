"""Row numbers and neighbours of a skewed table agree with plain window functions."""

import contextlib
import io
import random

import pytest
from pyspark.sql import functions as F
from quayside.plans import post_columns
from tests.compare import assert_same

ORDER = ["t", "id"]


def fives():
    return F.floor(F.col("t") / 5)


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up rows: one key holds a third of them, others have one or two, some are null; some rows repeat."""
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        r = rnd.random()
        key = "hot" if r < 0.35 else (None if r < 0.40 else f"k{rnd.randrange(600)}")
        rows.append((key, rnd.randrange(50), i, rnd.choice([None, rnd.randrange(1000)])))
    return spark.createDataFrame(rows + rows[:20] * 3, "key string, t int, id int, v int")


def same(got, want):
    assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count()


def test_author_two_posts_back(spark, tables_dir, duck_tables):
    sql = post_columns.LAG_SQL.replace("lag(poster_id)", "lag(poster_id, 2, -1)")
    assert_same(post_columns.lag(spark, tables_dir, offset=2, default=-1), duck_tables, sql)
