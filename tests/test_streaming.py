"""Streaming jobs restart from their checkpoints and emit every result once.

All rows are made up for the tests.
"""

import datetime as dt
import os

from quayside.streaming import jobs

LINE = "KLM,转向节,1,1,2.5,2019-12-01 12:37:11"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, jobs.LINE_SCHEMA)


def test_hourly_windows_take_late_lines(spark, scratch):
    inc, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    path = "/b/klm-x-measuredate-20191201.csv"
    first = [(path, "KLM", "p", "1", "1", "2.5", "2019-12-01 12:37:11", None)]
    late = [(path, "KLM", "p", "1", "2", "1.5", "2019-12-01 12:59:59", None),
            (path, "KLM", "p", "1", "3", "n/a", "2019-12-01 13:00:00", None)]
    lines_df(spark, first).write.parquet(f"{inc}/c=0")
    jobs.run_until_caught_up(jobs.start_measure_windows(spark, inc, out, ckpt))
    lines_df(spark, late).write.parquet(f"{inc}/c=1")
    jobs.run_until_caught_up(jobs.start_measure_windows(spark, inc, out, ckpt))
    got = {r.window_start.hour: (r.n_lines, float(r.sum_value) if r.sum_value is not None else None)
           for r in jobs.read_measure_windows(spark, out).collect()}
    assert got == {12: (2, 4.0), 13: (1, None)}


def test_old_window_changes_are_not_read_again(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "EPOCHS_PER_SPAN", 2)
    inc, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    for k in range(5):
        line = (f"/b/{'ab'[k % 2]}-x-20191201.csv", "A", "p", "1", "1", str(k), "2019-12-01 12:00:00", None)
        lines_df(spark, [line]).write.parquet(f"{inc}/c={k}")
        jobs.run_until_caught_up(jobs.start_measure_windows(spark, inc, out, ckpt, state_partitions=2))
        got = {r.supplier_code: (r.n_lines, int(r.sum_value)) for r in jobs.read_measure_windows(spark, out).collect()}
        seen = {"a": range(0, k + 1, 2), "b": range(1, k + 1, 2)}
        assert got == {code: (len(v), sum(v)) for code, v in seen.items() if v}
    read = {name.split("/out/")[1].rsplit("/", 1)[0] for name in jobs.read_measure_windows(spark, out).inputFiles()}
    assert read == {"snapshots/span=2", "changes/span=2/epoch=4"}
    # A snapshot without changes after it may be incomplete.
    spark.createDataFrame([], jobs.WINDOW_SCHEMA).write.parquet(f"{out}/snapshots/span=3")
    assert jobs.read_measure_windows(spark, out).count() == 2


def test_content_ingest_exactly_once(spark, scratch):
    inc, table, ckpt = (os.path.join(scratch, p) for p in ("in", "t", "ckpt"))
    t = dt.datetime(2018, 1, 1)
    rows = [(1, 1, 1, 1, t, 0, "a", "s", "201801"), (1, 1, 1, 1, t, 0, "a", "s", "201801"),
            (2, 1, 1, None, t, None, None, None, None), (3, 1, 1, 1, t, 0, "b", "", "")]
    spark.createDataFrame(rows[:2], jobs.POST_SCHEMA).write.parquet(f"{inc}/c=0")
    jobs.run_until_caught_up(jobs.start_content_ingest(spark, inc, table, ckpt))
    # A restart with nothing new adds nothing.
    jobs.run_until_caught_up(jobs.start_content_ingest(spark, inc, table, ckpt))
    spark.createDataFrame(rows[2:], jobs.POST_SCHEMA).write.parquet(f"{inc}/c=1")
    jobs.run_until_caught_up(jobs.start_content_ingest(spark, inc, table, ckpt))
    got = sorted((tuple(r) for r in jobs.read_ingested(spark, table).collect()), key=repr)
    assert got == sorted(rows, key=repr)


def test_delivery_verdict_emitted_once_when_complete(spark, scratch):
    lines_in, files_in, out, ckpt = (os.path.join(scratch, p) for p in ("l", "f", "o", "c"))
    expected = spark.createDataFrame([("1",), ("2",)], "value string")
    a, b, c = "/b/a-x-measuredate-20191201.csv", "/b/b-x-measuredate-20191201.CSV", "/b/c-x-measuredate-20191201.csv"
    t = dt.datetime(2019, 12, 1, 20)

    def arrive(n, lines, files):
        """Let lines (path, sample number) and listing rows (path, line count) land, then run once."""
        lines_df(spark, [(f, "A", "p", "1", v, "1", "x", None) for f, v in lines]).write.parquet(f"{lines_in}/c={n}")
        listed = [(f, "/b", f[3:], 10, t, count) for f, count in files]
        spark.createDataFrame(listed, jobs.LISTING_SCHEMA).write.parquet(f"{files_in}/c={n}")
        jobs.run_until_caught_up(jobs.start_delivery_checks(spark, lines_in, files_in, expected, out, ckpt))
        return sorted(tuple(r) for r in jobs.read_verdicts(spark, out).collect())

    # Lines first, the listing between them, and a file whose lines all come late.
    assert arrive(0, [(a, "1")], []) == []
    assert arrive(1, [(a, "1")], [(a, 3), (b, 5), (c, 2)]) == [(b, False, False, None, None)]
    assert arrive(2, [(a, None), (c, "2")], []) == [(a, True, False, 1, 1), (b, False, False, None, None)]
    done = [(a, True, False, 1, 1), (b, False, False, None, None), (c, True, True, 0, 0)]
    assert arrive(3, [(c, "1")], []) == done
    assert arrive(4, [], []) == done


def test_equal_values_wait_as_one_with_their_count(spark, scratch):
    lines_in, files_in, out, ckpt = (os.path.join(scratch, p) for p in ("l", "f", "o", "c"))
    path = "/b/a-x-measuredate-20191201.csv"
    lines_df(spark, [(path, "A", "p", "1", v, "1", "x", None) for v in ("1", "1", "1", None)]).write.parquet(f"{lines_in}/c=0")
    spark.createDataFrame([], jobs.LISTING_SCHEMA).write.parquet(f"{files_in}/c=0")
    expected = spark.createDataFrame([("1",)], "value string")
    jobs.run_until_caught_up(jobs.start_delivery_checks(spark, lines_in, files_in, expected, out, ckpt))
    waiting = spark.read.parquet(f"{out}/epoch=0").where("not complete").collect()
    assert [(r.file_path, {(s.value, s.hit, s.n) for s in r.seen}) for r in waiting] == [(path, {("1", True, 3), (None, False, 1)})]
