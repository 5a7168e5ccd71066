"""Partition loads replace only partitions that receive rows; month-by-month loads resume.

All rows are made up for the tests.
"""

import datetime as dt
import os

import pytest

from quayside.plans import loading

T0 = dt.datetime(2017, 3, 5, 10, 0, 0)


def post(i, site, ym, text="t"):
    return (i, 1, 100, 7, T0, 0, text, site, ym)


def target_row(i, site, ym, stamp="2016-01-01 00:00:00"):
    return (i, 1, 100, 7, T0, 0, "old", stamp, stamp, site, ym)


@pytest.fixture()
def source(spark):
    rows = [post(1, "a", "201703"), post(2, "a", "201703"), post(2, "a", "201703"), post(3, None, "201704"),
            post(4, "b", "201612"), post(5, "b", None), post(6, "a", "201905")]
    return spark.createDataFrame(rows, loading.SOURCE_SCHEMA)


@pytest.fixture()
def target(spark, scratch):
    rows = [target_row(10, "a", "201703"), target_row(11, "a", "201702"), target_row(12, "z", "201703"),
            target_row(13, None, "201704"), target_row(14, "legacy", "201801")]
    folder = os.path.join(scratch, "target")
    loading.write_target(spark.createDataFrame(rows, loading.TARGET_SCHEMA), folder)
    return folder


def ids(df):
    return sorted(((r.content_info_id, r.site, r.ym, r.created_at) for r in df.collect()), key=repr)


def test_backfill_replaces_only_receiving_partitions(spark, source, target):
    stamp = "2020-01-15 08:00:00"
    loading.backfill(source, target, "201703", "201904", stamp)
    got = ids(loading.read_target(spark, target))
    assert got == sorted([
        (1, "a", "201703", stamp), (2, "a", "201703", stamp), (2, "a", "201703", stamp),
        (3, None, "201704", stamp),
        (11, "a", "201702", "2016-01-01 00:00:00"), (12, "z", "201703", "2016-01-01 00:00:00"),
        (14, "legacy", "201801", "2016-01-01 00:00:00"),
    ], key=repr)
    # Loading again with the same time changes nothing.
    loading.backfill(source, target, "201703", "201904", stamp)
    assert ids(loading.read_target(spark, target)) == got


def test_catalog_table_keeps_other_partitions(spark, source, target):
    cols = loading.TARGET_SCHEMA.replace("timestamp_ntz", "timestamp_ntz")
    spark.sql(f"CREATE TABLE load_target ({cols}) USING parquet PARTITIONED BY (site, ym) LOCATION '{target}'")
    try:
        spark.sql("MSCK REPAIR TABLE load_target")
        loading.overwrite_partitions(loading.stamped(source.where("ym = '201703'"), "L"), "load_target")
        got = ids(loading.read_target(spark, "load_target"))
        assert (11, "a", "201702", "2016-01-01 00:00:00") in got
        assert (12, "z", "201703", "2016-01-01 00:00:00") in got
        assert not any(r[0] == 10 for r in got)
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    finally:
        spark.sql("DROP TABLE IF EXISTS load_target")


def test_month_by_month_resume(spark, source, target, scratch):
    progress = os.path.join(scratch, "progress")
    first = loading.backfill_by_month(source, target, "201703", "201703", "L1", progress)
    assert first == ["201703"]
    rest = loading.backfill_by_month(source, target, "201703", "201904", "L2", progress)
    assert rest == ["201704"]
    assert loading.backfill_by_month(source, target, "201703", "201904", "L3", progress) == []
    got = loading.read_target(spark, target)
    # Every loaded row carries the first run's time; kept partitions keep theirs.
    assert {r.created_at for r in got.where("content_info_id < 10").collect()} == {"L1"}
    assert {r.content_info_id for r in got.where("created_at = '2016-01-01 00:00:00'").collect()} == {11, 12, 14}


def test_partition_plan(spark, source, target):
    plan = loading.partition_plan(source, loading.read_target(spark, target), "201703", "201904")
    got = {(r.site, r.ym): (r.source_rows, r.target_rows, r.action) for r in plan.collect()}
    assert got[("a", "201703")] == (3, 1, "replace")
    assert got[(None, "201704")] == (1, 1, "replace")
    assert ("a", "201905") not in got and ("b", "201612") not in got
    assert got[("legacy", "201801")] == (0, 1, "keep")


def test_new_parquet_folder_refuses_existing(spark, source, scratch):
    folder = os.path.join(scratch, "copy")
    loading.write_new_parquet(source, folder)
    with pytest.raises(Exception):
        loading.write_new_parquet(source, folder)
    assert spark.read.parquet(folder).count() == source.count()


def test_empty_site_is_not_the_null_site(spark, target):
    rows = [post(20, "", "201704"), post(21, "__EMPTY__", "201704")]
    source = spark.createDataFrame(rows, loading.SOURCE_SCHEMA)
    loading.overwrite_partitions(loading.stamped(source, "L"), target)
    got = {(r.content_info_id, r.site) for r in loading.read_target(spark, target).where("ym = '201704'").collect()}
    assert got == {(13, None), (20, ""), (21, "__EMPTY__")}


def test_catalog_table_refuses_an_empty_site(spark, target):
    spark.sql(f"CREATE TABLE strict_target ({loading.TARGET_SCHEMA}) USING parquet PARTITIONED BY (site, ym) LOCATION '{target}'")
    try:
        spark.sql("MSCK REPAIR TABLE strict_target")
        before = ids(loading.read_target(spark, "strict_target"))
        source = spark.createDataFrame([post(20, "", "201704")], loading.SOURCE_SCHEMA)
        with pytest.raises(Exception, match="empty site"):
            loading.overwrite_partitions(loading.stamped(source, "L"), "strict_target")
        assert ids(loading.read_target(spark, "strict_target")) == before
    finally:
        spark.sql("DROP TABLE IF EXISTS strict_target")
