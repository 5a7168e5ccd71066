"""The five delivery rules on small made-up deliveries."""

import datetime as dt

import pytest

from quayside.plans import checks

LINES = "file_path string, supplier_name string, part_name string, group_no string, sample_numble string, " \
        "measure_data string, update_time string, corrupt_record string"
LISTING = "file_path string, folder string, file_name string, size_bytes bigint, modified_at timestamp_ntz"


def listing_row(name, modified=dt.datetime(2019, 12, 1, 20, 0)):
    return (f"/in/b1/{name}", "/in/b1", name, 100, modified)


@pytest.fixture()
def tables(spark):
    good = "/in/b1/klm-s-measuredate-20191201.csv"
    bad = "/in/b1/klm-s-measuredate-20191202.CSV"
    lines = []
    for g in ("1", "2"):
        for s in ("1", "2", "3"):
            lines.append((good, "KLM", "转向节", g, s, "12.50", "2019-12-01 08:00:00", None))
    lines += [
        (bad, "klm", "转向节", "1", "01", "n/a", "2019-12-03 08:00:00", None),
        (bad, "KLM ", "转向节", "1", "2", "1,2", "2019/12/02 08:00", None),
        (bad, None, None, None, None, None, None, "KLM,x,1,2,3,4,5"),
    ]
    listing = spark.createDataFrame(
        [listing_row("klm-s-measuredate-20191201.csv"), listing_row("klm-s-measuredate-20191202.CSV"),
         listing_row("klm-s-measuredate.csv")],
        LISTING,
    )
    rows = spark.createDataFrame(lines, LINES)
    suppliers = spark.createDataFrame(
        [("klm", "KLM", "s", "转向节", [3, 5], None, dt.datetime(2017, 1, 1))],
        "supplier_code string, supplier_name string, part_code string, part_name string, "
        "group_sizes array<int>, contact string, onboarded_at timestamp_ntz",
    )
    expected = spark.createDataFrame(
        [("supplier_constant", "klm", "supplier_name", "KLM"), ("sample_no_set", None, "sample_numble", "1"),
         ("sample_no_set", None, "sample_numble", "2"), ("sample_no_set", None, "sample_numble", "3")],
        "check_name string, supplier_code string, column_name string, expected_value string",
    )
    return listing, rows, suppliers, expected


def test_rule_report(spark, tables):
    report = checks.validate(*tables)
    got = {(r.file_path.rsplit("/", 1)[1], r.rule): (r.passed, r.n_violations, r.all_passed) for r in report.collect()}
    good, bad, undated = "klm-s-measuredate-20191201.csv", "klm-s-measuredate-20191202.CSV", "klm-s-measuredate.csv"
    assert {k: v for k, v in got.items() if k[0] == good} == {
        (good, r): (True, 0, True) for r in checks.RULES
    }
    assert got[(bad, "extension")] == (False, 1, False)
    assert got[(bad, "constant")] == (False, 3, False)
    assert got[(bad, "filename_date")] == (False, 3, False)
    # Group '1' holds two lines, which is not an allowed size.
    assert got[(bad, "group_size")] == (False, 1, False)
    assert got[(bad, "format")] == (False, 3, False)
    # A file without lines passes the line rules; without a name date it fails that rule.
    assert got[(undated, "constant")] == (True, 0, False)
    assert got[(undated, "filename_date")] == (False, 0, False)


def test_value_set_check(spark, tables):
    listing, rows, _, expected = tables
    got = {r.file_path.rsplit("/", 1)[1]: tuple(r)[1:] for r in checks.value_set_check(listing, rows, expected).collect()}
    assert got["klm-s-measuredate-20191201.csv"] == (True, True, 0, 0)
    assert got["klm-s-measuredate-20191202.CSV"] == (False, False, None, None)
    assert got["klm-s-measuredate.csv"] == (True, False, 3, 0)
