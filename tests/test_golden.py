"""Small worked examples of the catalogued operations, with their known results."""

import datetime as dt
import decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.functions import text as t
from quayside.functions.udfs import code_point_length, register_code_point_length
from quayside.plans.post_columns import shift_months


def grouped(spark):
    return spark.createDataFrame(
        [("a", "2015-04-08", 1), ("a", "2019-04-09", 3), ("c", "2019-05-09", 2)], "d string, e string, f long"
    )


def test_aggregates(spark):
    g = grouped(spark)
    got = {
        r.d: tuple(r)[1:]
        for r in g.groupBy("d")
        .agg(F.avg("f"), F.min_by("f", "e"), F.max("f"), F.sum_distinct("f"))
        .collect()
    }
    assert got == {"a": (2.0, 1, 3, 4), "c": (2.0, 2, 2, 2)}
    assert g.agg(F.count("f")).first()[0] == 3
    three = spark.createDataFrame([("2015-04-08",), ("2019-04-09",), ("2019-05-09",)], "d string")
    assert three.agg(F.approx_count_distinct("d")).first()[0] == 3


def test_sort_and_windows(spark):
    unsorted = spark.createDataFrame([("2015-04-08", 1), ("2019-04-09", 3), ("2019-05-09", 2)], "d string, e long")
    assert [r.d for r in unsorted.orderBy(F.col("e").asc()).collect()] == ["2015-04-08", "2019-05-09", "2019-04-09"]
    rn = grouped(spark).select("d", F.row_number().over(Window.partitionBy("d").orderBy("e")).alias("rn"))
    assert sorted(tuple(r) for r in rn.collect()) == [("a", 1), ("a", 2), ("c", 1)]
    offsets = spark.createDataFrame([(1, 2, 3)] * 3 + [(1, 2, 1), (3, 6, 3)], "a long, b long, c long")
    w = Window.partitionBy("b").orderBy("c")
    out = offsets.select("b", F.lag("a", 1, 2).over(w).alias("lag"), F.lead("a", 1, 2).over(w).alias("lead"))
    rows = out.collect()
    assert sorted(r.lag for r in rows if r.b == 2) == [1, 1, 1, 2]
    assert sorted(r.lead for r in rows if r.b == 2) == [1, 1, 1, 2]
    assert [r.lag for r in rows if r.b == 6] == [2]


def test_string_functions(spark):
    one = spark.createDataFrame([("ab12cd", "a.b.c.d", "abcd")], "x string, y string, z string")
    r = one.select(
        F.split("x", "[0-9]+").alias("split"),
        F.substring_index("y", ".", 2).alias("head"),
        F.substring_index("y", ".", -3).alias("tail"),
        F.substring("z", 1, 2).alias("sub"),
        F.locate("b", "z", 1).alias("pos"),
        F.rpad("z", 6, "#").alias("pad"),
        F.translate(F.lit("translate"), "rnlt", "123").alias("tr"),
    ).first()
    assert r.split == ["ab", "cd"] and r.head == "a.b" and r.tail == "b.c.d"
    assert (r.sub, r.pos, r.pad, r.tr) == ("ab", 2, "abcd##", "1a2s3ae")


def test_dates_and_numbers(spark):
    two = spark.createDataFrame([("2015-04-08",), ("2019-04-09",), ("2021-01-31",), ("2021-02-28",)], "d string")
    d = F.to_date("d")
    rows = two.select(shift_months(d, 1).alias("n"), shift_months(d, 1, keep_month_end=True).alias("k")).collect()
    assert [r.n for r in rows] == [dt.date(2015, 5, 8), dt.date(2019, 5, 9), dt.date(2021, 2, 28), dt.date(2021, 3, 28)]
    assert rows[3].k == dt.date(2021, 3, 31)
    one = spark.createDataFrame([("1997-02-28 10:30:00", "2015-04-08 13:08:15")], "a string, b string")
    r = one.select(
        F.to_date("a").alias("day"),
        F.trunc(F.to_date("a"), "YYYY").alias("y"),
        F.trunc(F.to_date("a"), "mon").alias("m"),
        F.second(t.wall_clock("b")).alias("s"),
        F.format_number(F.lit(5), 4).alias("f"),
        F.format_number(t.to_decimal(F.lit("1234.56")), 4).alias("g"),
    ).first()
    assert (r.day, r.y, r.m, r.s, r.f, r.g) == (
        dt.date(1997, 2, 28), dt.date(1997, 1, 1), dt.date(1997, 2, 1), 15, "5.0000", "1,234.5600"
    )
    cast = spark.createDataFrame([("1234.56",), ("-10.5",)], "v string").select(t.to_decimal("v", 10, 0).alias("w"))
    assert [r.w for r in cast.collect()] == [decimal.Decimal("1235"), decimal.Decimal("-11")]


def test_arrays_and_time_windows(spark):
    ages = spark.createDataFrame([(2,), (5,)], "age long")
    assert [r.a for r in ages.select(F.array("age", "age").alias("a")).collect()] == [[2, 2], [5, 5]]
    lists = spark.createDataFrame([(["a", "b", "c"],), ([],)], "data array<string>")
    assert [r.c for r in lists.select(F.array_contains("data", "a").alias("c")).collect()] == [True, False]
    event = spark.createDataFrame([("2016-03-11 09:00:07", 1)], "date string, val long")
    w = event.groupBy(F.window(t.wall_clock("date"), "5 seconds")).agg(F.sum("val").alias("s")).first()
    assert (w.window.start, w.window.end, w.s) == (
        dt.datetime(2016, 3, 11, 9, 0, 5), dt.datetime(2016, 3, 11, 9, 0, 10), 1
    )


def test_user_code_on_columns_and_in_sql(spark):
    g = grouped(spark)
    assert [r.n for r in g.select(code_point_length()("e").alias("n")).collect()] == [10, 10, 10]
    register_code_point_length(spark, "text_len")
    g.createOrReplaceTempView("grouped_rows")
    assert [r.n for r in spark.sql("SELECT text_len(e) AS n FROM grouped_rows").collect()] == [10, 10, 10]
    nulls = spark.createDataFrame([("转向节",), (None,)], "p string")
    assert [r.n for r in nulls.select(code_point_length()("p").alias("n")).collect()] == [3, None]
