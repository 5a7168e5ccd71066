"""Text that ends in a line break is not a number, time or matching name, and never stops a query."""

import pytest
from pyspark.sql import functions as F

from quayside.functions import text, udfs
from quayside.plans import content


@pytest.mark.parametrize("end", ["\n", "\r", "\u2028", "\u0085"])
def test_trailing_line_ends(spark, end):
    rows = spark.createDataFrame([("84" + end, "2019-12-01 12:37:11" + end, "a.csv" + end)], "n string, t string, f string")
    got = rows.select(
        text.to_decimal("n"), text.is_digits("n"), text.wall_clock("t"), text.text_date("t"),
        F.col("f").rlike(text.glob_regex("*.csv")),
    ).first()
    assert tuple(got) == (None, False, None, None, False)


def test_user_code_gets_whole_numbers_and_no_nulls(spark):
    rows = spark.createDataFrame([(1,), (None,)], "n bigint")
    assert [r[0] for r in rows.select(udfs.per_value(str, "string")("n")).collect()] == ["1", None]


def test_texts_of_recrawled_posts_are_not_shuffled(spark):
    rows = spark.createDataFrame([(1, "201901", "a"), (1, "201902", None), (2, "201901", "b"), (2, "201902", "b"), (3, "201901", "c")],
                                 "content_info_id bigint, ym string, content_detail string")
    found = content.recrawls(rows)
    assert {(r[0], r[1], r[4]) for r in found.collect()} == {(1, 2, True), (2, 2, False)}
    exchanges = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in x]
    assert exchanges and not any("content_detail" in x for x in exchanges)
