"""The physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import os

from quayside.config import read_parquet, read_table
from quayside.plans import checks, content, deliveries, loading
from quayside.plans import line_columns as lines


def plan_of(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_month_range_prunes_partitions(spark, sf001, scratch):
    folder = os.path.join(scratch, "posts")
    read_table(spark, sf001, "content_posts").write.partitionBy("site", "ym").parquet(folder)
    posts = read_parquet(spark, folder, loading.SOURCE_SCHEMA)
    plan = plan_of(posts.where(loading.in_month_range("201703", "201904")))
    assert "PartitionFilters: [isnotnull(ym" in plan and "201703" in plan


def test_single_rule_reads_only_its_columns(spark, sf001):
    plan = plan_of(deliveries.check_constant(spark, sf001))
    assert "ReadSchema: struct<file_path:string,supplier_name:string,group_no:string>" in plan


def test_rules_run_without_python(spark, sf001):
    listing, rows, suppliers, expected = (
        read_table(spark, sf001, t) for t in ("delivery_files", "measure_rows", "suppliers", "expected_values")
    )
    plan = plan_of(checks.validate(listing, rows, suppliers, expected))
    assert "Python" not in plan


def test_only_user_code_runs_python(spark, sf001):
    assert "ArrowEvalPython" in plan_of(lines.dataframe_udf(spark, sf001))
    for job in (lines.cast_decimal, lines.tumbling_window_sum, lines.group_avg):
        assert "Python" not in plan_of(job(spark, sf001))


def test_top_threads_are_limited_before_the_shuffle(spark, sf001):
    plan = plan_of(content.top_topics_per_month(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_small_configuration_tables_are_broadcast(spark, sf001):
    plan = plan_of(deliveries.check_group_size(spark, sf001))
    assert "BroadcastHashJoin" in plan
