"""Delivery jobs over the tables agree with their SQL statement of the result."""

import pytest

from quayside.plans import deliveries as d
from tests.compare import assert_same

CASES = [
    (d.check_extension, d.CHECK_EXTENSION_SQL),
    (d.check_constant, d.CHECK_CONSTANT_SQL),
    (d.check_filename_date, d.CHECK_FILENAME_DATE_SQL),
    (d.check_group_size, d.CHECK_GROUP_SIZE_SQL),
    (d.check_format, d.CHECK_FORMAT_SQL),
    (d.set_unexpected, d.SET_UNEXPECTED_SQL),
    (d.set_missing, d.SET_MISSING_SQL),
    (d.set_match, d.SET_MATCH_SQL),
    (d.supplier_daily_stats, d.SUPPLIER_DAILY_STATS_SQL),
    (d.redelivered_files, d.REDELIVERED_FILES_SQL),
    (d.duplicate_lines, d.DUPLICATE_LINES_SQL),
    (d.late_uploads, d.LATE_UPLOADS_SQL),
    (d.supplier_monthly_pass_rate, d.SUPPLIER_MONTHLY_PASS_RATE_SQL),
    (d.file_find, d.FILE_FIND_SQL),
    (d.file_inventory, d.FILE_INVENTORY_SQL),
    (d.array_contains, d.ARRAY_CONTAINS_SQL),
    (d.batch_summary, d.BATCH_SUMMARY_SQL),
    (d.off_day_lines, d.OFF_DAY_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, duck_tables, job, sql):
    assert_same(job(spark, tables_dir), duck_tables, sql)
