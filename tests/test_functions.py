"""Column functions against plain Python on small hand-built values."""

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions import text as t

TOKENS = st.text(alphabet="ab.-/ 乗", max_size=8)


def one_column(spark, values, name="s", ddl="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {ddl}")


@settings(max_examples=10, deadline=None)
@given(st.lists(TOKENS, min_size=1, max_size=12))
def test_tokens_agree_with_python_split(spark, values):
    df = one_column(spark, values).select(
        "s", t.first_token("s", ".").alias("f"), t.last_token("s", ".").alias("l"), t.first_token("s", "-").alias("d")
    )
    for r in df.collect():
        assert r.f == r.s.split(".")[0]
        assert r.l == r.s.split(".")[-1]
        assert r.d == r.s.split("-")[0]


def test_overlapping_delimiters_and_nulls(spark):
    r = one_column(spark, ["aaa", None]).select(t.last_token("s", "aa").alias("l")).collect()
    assert [x.l for x in r] == ["a", None]


def test_empty_delimiter_is_refused():
    import pytest

    with pytest.raises(ValueError):
        t.first_token("s", "")


def test_extension_rule(spark):
    names = ["a.b.csv", "x.CSV", "x.csv.gz", "notes.txt", "csv", "a.", "b.bak.csv", None]
    got = [r.ok for r in one_column(spark, names).select(t.has_extension("s").alias("ok")).collect()]
    assert got == [True, False, False, False, False, False, True, False]


def test_name_date(spark):
    names = [
        "klm-steer-measuredate-20191201.csv",
        "klm-steer-measuredate.csv",
        "klm-steer-measuredate-20190230.csv",
        "a-12345678-20200101.csv",
        "a-123456789.csv",
    ]
    got = [r.d for r in one_column(spark, names).select(t.name_date("s").alias("d")).collect()]
    assert got == [dt.date(2019, 12, 1), None, None, dt.date(2020, 1, 1), None]


def test_decimal_text(spark):
    texts = ["12.5", "-3.2", "84", "12345678901", "n/a", "", "1,2..", "12.5 ", " 84", "1.23456", "123456789012345", None]
    df = one_column(spark, texts).select(
        t.is_decimal_text("s").alias("ok"), t.to_decimal("s").alias("d"), t.to_decimal("s", 10, 0).alias("w")
    )
    rows = df.collect()
    assert [r.ok for r in rows] == [True, True, True, True] + [False] * 8
    assert rows[0].d == decimal.Decimal("12.5000") and rows[0].w == decimal.Decimal("13")
    assert rows[1].w == decimal.Decimal("-3")
    assert rows[3].d == decimal.Decimal("12345678901") and rows[3].w is None


def test_wall_clock_is_strict(spark):
    texts = [
        "2019-05-12 15:43:09",
        "2019/05/12 15:43",
        "0000-00-00 00:00:00",
        "2019-02-29 10:00:00",
        "2019-05-12 24:00:00",
        "2019-05-12 10:00:60",
        "2019-05-12 10:00:00 ",
        "2019-05-12",
        None,
    ]
    df = one_column(spark, texts).select(t.wall_clock("s").alias("w"), t.text_date("s").alias("d"))
    rows = df.collect()
    assert rows[0].w == dt.datetime(2019, 5, 12, 15, 43, 9)
    assert all(r.w is None for r in rows[1:])
    assert [r.d for r in rows] == [dt.date(2019, 5, 12)] + [None] * 6 + [dt.date(2019, 5, 12), None]


def test_epoch_seconds_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = one_column(spark, ["2019-05-12 15:43:09", "1970-01-01 00:00:00"])
        got = [r.e for r in df.select(t.epoch_seconds(t.wall_clock("s")).alias("e")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1557675789, 0]


def test_glob_regex(spark):
    names = ["a.csv", "x.CSV", "x.csv.gz", "a b.csv", "a+b.csv", "(x).csv", "ab.cs"]
    rows = one_column(spark, names).select(F.col("s").rlike(t.glob_regex("*.csv")).alias("m")).collect()
    assert [r.m for r in rows] == [True, False, False, True, True, True, False]
    rows = one_column(spark, ["a1.csv", "ab.csv", "a12.csv"]).select(F.col("s").rlike(t.glob_regex("a?.csv")).alias("m"))
    assert [r.m for r in rows.collect()] == [True, True, False]


def test_exact_mean(spark):
    df = spark.createDataFrame([("1.0001",), ("2.0002",), ("4",)], "v string")
    got = df.agg(t.exact_mean(t.to_decimal("v")).alias("m")).first().m
    assert abs(got - 7.0003 / 3) < 1e-12
