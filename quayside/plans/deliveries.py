"""Delivery jobs over the delivery listing and the delivered lines as tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over those tables; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import read_table, settle
from quayside.functions.text import (
    base_name,
    exact_mean,
    has_extension,
    name_date,
    name_prefix,
    to_decimal,
    wall_clock,
)
from quayside.operators import setops
from quayside.plans import checks
from quayside.sources.listing import files_in_folder, find_in_listing


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def _rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    listing, rows, suppliers, expected = _tables(
        spark, data_dir, "delivery_files", "measure_rows", "suppliers", "expected_values"
    )
    return checks.file_rule_table(listing, checks.file_line_counts(rows, suppliers, expected))


def check_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail listed files whose extension is not exactly 'csv'."""
    (listing,) = _tables(spark, data_dir, "delivery_files")
    ok = has_extension("file_name")
    return listing.select("file_path", ok.alias("passed"), F.when(ok, 0).otherwise(1).cast("bigint").alias("n_violations"))


CHECK_EXTENSION_SQL = """
SELECT file_path,
       coalesce(contains(file_name, '.') AND string_split(file_name, '.')[-1] = 'csv', false) AS passed,
       CASE WHEN coalesce(contains(file_name, '.') AND string_split(file_name, '.')[-1] = 'csv', false)
            THEN 0 ELSE 1 END::BIGINT AS n_violations
FROM delivery_files
"""


def check_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file, lines whose supplier name is not the supplier's constant."""
    t = _rule_table(spark, data_dir)
    return t.select("file_path", F.col("constant_passed").alias("passed"), F.col("constant_violations").alias("n_violations"))


CHECK_CONSTANT_SQL = """
WITH f AS (SELECT file_path, string_split(file_name, '-')[1] AS prefix FROM delivery_files),
c AS (SELECT supplier_code, list(expected_value) FILTER (WHERE expected_value IS NOT NULL) AS vals
      FROM expected_values WHERE check_name = 'supplier_constant' AND supplier_code IS NOT NULL GROUP BY 1),
v AS (SELECT m.file_path,
             count(*) FILTER (WHERE NOT coalesce(list_contains(c.vals, m.supplier_name), false)) AS n
      FROM measure_rows m JOIN f USING (file_path) LEFT JOIN c ON c.supplier_code = f.prefix GROUP BY 1)
SELECT f.file_path, coalesce(v.n, 0) = 0 AS passed, coalesce(v.n, 0)::BIGINT AS n_violations
FROM f LEFT JOIN v USING (file_path)
"""


def check_filename_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file, lines not measured on the name date, and whether the upload was that day."""
    t = _rule_table(spark, data_dir)
    return t.select(
        "file_path",
        "name_date",
        F.col("filename_date_passed").alias("passed"),
        F.col("filename_date_violations").alias("n_violations"),
        "upload_ok",
    )


NAME_DATE_SQL = (
    "CASE WHEN regexp_extract(file_name, '-([0-9]{8})\\.', 1) <> '' "
    "THEN try_strptime(regexp_extract(file_name, '-([0-9]{8})\\.', 1), '%Y%m%d')::DATE END"
)
_WALL_CLOCK_SQL = (
    "CASE WHEN regexp_full_match(update_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(update_time, '%Y-%m-%d %H:%M:%S') END"
)
_DECIMAL_SQL = "coalesce(regexp_full_match({c}, '-?[0-9]{{1,14}}(\\.[0-9]{{1,4}})?'), false)"

CHECK_FILENAME_DATE_SQL = f"""
WITH f AS (SELECT file_path, modified_at, {NAME_DATE_SQL} AS name_date FROM delivery_files),
v AS (SELECT m.file_path,
             count(*) FILTER (WHERE NOT coalesce(({_WALL_CLOCK_SQL})::DATE = f.name_date, false)) AS n
      FROM measure_rows m JOIN f USING (file_path) GROUP BY 1)
SELECT f.file_path, f.name_date,
       f.name_date IS NOT NULL AND coalesce(v.n, 0) = 0 AS passed,
       coalesce(v.n, 0)::BIGINT AS n_violations,
       coalesce(f.modified_at::DATE = f.name_date, false) AS upload_ok
FROM f LEFT JOIN v USING (file_path)
"""


def check_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file, sample groups whose size is not allowed for the supplier."""
    t = _rule_table(spark, data_dir)
    return t.select(
        "file_path",
        "n_groups",
        F.col("group_size_passed").alias("passed"),
        F.col("group_size_violations").alias("n_violations"),
    )


CHECK_GROUP_SIZE_SQL = """
WITH f AS (SELECT file_path, string_split(file_name, '-')[1] AS prefix FROM delivery_files),
g AS (SELECT m.file_path, m.group_no, count(*) AS n FROM measure_rows m JOIN f USING (file_path)
      WHERE m.group_no IS NOT NULL GROUP BY 1, 2),
v AS (SELECT g.file_path, count(*) AS n_groups,
             count(*) FILTER (WHERE NOT coalesce(list_contains(s.group_sizes, g.n::INTEGER), false)) AS n_bad
      FROM g JOIN f USING (file_path) LEFT JOIN suppliers s ON s.supplier_code = f.prefix GROUP BY 1)
SELECT f.file_path, coalesce(v.n_groups, 0)::BIGINT AS n_groups, coalesce(v.n_bad, 0) = 0 AS passed,
       coalesce(v.n_bad, 0)::BIGINT AS n_violations
FROM f LEFT JOIN v USING (file_path)
"""


def check_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file, lines that are malformed, incomplete or hold badly written numbers."""
    t = _rule_table(spark, data_dir)
    return t.select(
        "file_path",
        "n_lines",
        F.col("format_passed").alias("passed"),
        F.col("format_violations").alias("n_violations"),
    )


_MALFORMED_SQL = (
    "corrupt_record IS NOT NULL OR supplier_name IS NULL OR part_name IS NULL OR group_no IS NULL "
    "OR sample_numble IS NULL OR measure_data IS NULL OR update_time IS NULL "
    "OR NOT regexp_full_match(group_no, '[0-9]+') OR NOT regexp_full_match(sample_numble, '[0-9]+') "
    "OR NOT " + _DECIMAL_SQL.format(c="measure_data")
)

CHECK_FORMAT_SQL = f"""
WITH v AS (SELECT file_path, count(*) AS n_lines,
                  count(*) FILTER (WHERE coalesce({_MALFORMED_SQL}, true)) AS n_bad
           FROM measure_rows GROUP BY 1)
SELECT f.file_path, coalesce(v.n_lines, 0)::BIGINT AS n_lines, coalesce(v.n_bad, 0) = 0 AS passed,
       coalesce(v.n_bad, 0)::BIGINT AS n_violations
FROM delivery_files f LEFT JOIN v USING (file_path)
"""


def _csv_sample_numbers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    listing, rows, expected_values = _tables(spark, data_dir, "delivery_files", "measure_rows", "expected_values")
    files = listing.where(has_extension("file_name")).select("file_path")
    # Lines are reduced to distinct (file, value) pairs, cheaply pre-filtered
    # on their own path, before the join that keeps only listed csv files.
    found = (
        rows.where(has_extension(base_name("file_path")))
        .select("file_path", F.col("sample_numble").alias("value"))
        .distinct()
    )
    actual = found.join(files, "file_path", "left_semi")
    expected = expected_values.where(F.col("check_name") == "sample_no_set").select(
        F.col("expected_value").alias("value")
    )
    return files, actual, expected


def set_unexpected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per csv file, sample numbers present that are not expected."""
    _, actual, expected = _csv_sample_numbers(spark, data_dir)
    return setops.set_unexpected(actual, expected, by=["file_path"])


_CSV_FILES_SQL = (
    "SELECT file_path FROM delivery_files "
    "WHERE coalesce(contains(file_name, '.') AND string_split(file_name, '.')[-1] = 'csv', false)"
)
_SAMPLE_SET_SQL = "SELECT DISTINCT expected_value AS value FROM expected_values WHERE check_name = 'sample_no_set'"

SET_UNEXPECTED_SQL = f"""
WITH f AS ({_CSV_FILES_SQL}), e AS ({_SAMPLE_SET_SQL})
SELECT DISTINCT m.file_path, m.sample_numble AS value
FROM measure_rows m JOIN f USING (file_path)
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.value IS NOT DISTINCT FROM m.sample_numble)
"""


def set_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per csv file, expected sample numbers that never occur in it."""
    files, actual, expected = _csv_sample_numbers(spark, data_dir)
    return setops.set_missing(files, actual, expected, by=["file_path"])


SET_MISSING_SQL = f"""
WITH f AS ({_CSV_FILES_SQL}), e AS ({_SAMPLE_SET_SQL})
SELECT f.file_path, e.value
FROM f CROSS JOIN e
WHERE NOT EXISTS (SELECT 1 FROM measure_rows m
                  WHERE m.file_path = f.file_path AND m.sample_numble IS NOT DISTINCT FROM e.value)
"""


def set_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the sample numbers of all csv files together equal the expected set?"""
    _, actual, expected = _csv_sample_numbers(spark, data_dir)
    return setops.compare_pooled(actual, expected)


SET_MATCH_SQL = f"""
WITH f AS ({_CSV_FILES_SQL}), e AS ({_SAMPLE_SET_SQL}),
a AS (SELECT DISTINCT m.sample_numble AS value FROM measure_rows m JOIN f USING (file_path)),
c AS (SELECT (SELECT count(*) FROM e WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.value IS NOT DISTINCT FROM e.value)) AS n_missing,
             (SELECT count(*) FROM a WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.value IS NOT DISTINCT FROM a.value)) AS n_unexpected)
SELECT n_missing = 0 AND n_unexpected = 0 AS matched, n_missing::BIGINT AS n_missing, n_unexpected::BIGINT AS n_unexpected FROM c
"""


def supplier_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and measurement day: lines, readable values, their mean and maximum."""
    (rows,) = _tables(spark, data_dir, "measure_rows")
    value = to_decimal("measure_data")
    day = F.to_date(wall_clock("update_time"))
    return (
        rows.select(name_prefix(base_name("file_path")).alias("supplier_code"), day.alias("measure_date"), value.alias("v"))
        .where(F.col("measure_date").isNotNull())
        .groupBy("supplier_code", "measure_date")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count("v").alias("n_values"),
            exact_mean("v").alias("avg_value"),
            F.max("v").alias("max_value"),
        )
    )


SUPPLIER_CODE_SQL = "string_split(string_split(file_path, '/')[-1], '-')[1]"
VALUE_SQL = f"CASE WHEN {_DECIMAL_SQL.format(c='measure_data')} THEN measure_data::DECIMAL(18,4) END"

SUPPLIER_DAILY_STATS_SQL = f"""
WITH l AS (SELECT {SUPPLIER_CODE_SQL} AS supplier_code, ({_WALL_CLOCK_SQL})::DATE AS measure_date,
                  {VALUE_SQL} AS v FROM measure_rows)
SELECT supplier_code, measure_date, count(*)::BIGINT AS n_lines, count(v)::BIGINT AS n_values,
       avg(v)::DOUBLE AS avg_value, max(v) AS max_value
FROM l WHERE measure_date IS NOT NULL GROUP BY 1, 2
"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names delivered more than once, how often and when."""
    (listing,) = _tables(spark, data_dir, "delivery_files")
    return (
        listing.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
        )
        .where(F.col("n_copies") >= 2)
    )


REDELIVERED_FILES_SQL = """
SELECT file_name, count(*)::BIGINT AS n_copies, min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM delivery_files GROUP BY 1 HAVING count(*) >= 2
"""

_LINE_COLUMNS = (
    "file_path",
    "supplier_name",
    "part_name",
    "group_no",
    "sample_numble",
    "measure_data",
    "update_time",
    "corrupt_record",
)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file that repeats a line: its lines, distinct lines and repeats.

    Lines are first counted per distinct line (a map-side combined
    aggregation), then per file, so no file's lines are ever held together.
    """
    (rows,) = _tables(spark, data_dir, "measure_rows")
    per_line = rows.groupBy(*_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_line.groupBy("file_path").agg(
        F.sum("_n").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_file.select(
        "file_path", "n_lines", "n_distinct", (F.col("n_lines") - F.col("n_distinct")).alias("n_repeats")
    ).where(F.col("n_repeats") > 0)


DUPLICATE_LINES_SQL = """
WITH d AS (SELECT file_path, count(*) AS n FROM measure_rows
           GROUP BY file_path, supplier_name, part_name, group_no, sample_numble, measure_data, update_time, corrupt_record)
SELECT file_path, sum(n)::BIGINT AS n_lines, count(*)::BIGINT AS n_distinct, (sum(n) - count(*))::BIGINT AS n_repeats
FROM d GROUP BY 1 HAVING sum(n) > count(*)
"""


def late_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files uploaded on another day than the one written in their name."""
    (listing,) = _tables(spark, data_dir, "delivery_files")
    nd = name_date("file_name")
    up = F.to_date("modified_at")
    return listing.select(
        "file_path",
        nd.alias("name_date"),
        up.alias("upload_date"),
        F.date_diff(up, nd).alias("days_late"),
    ).where(F.col("name_date").isNotNull() & (F.col("name_date") != F.col("upload_date")))


LATE_UPLOADS_SQL = f"""
WITH f AS (SELECT file_path, {NAME_DATE_SQL} AS name_date, modified_at::DATE AS upload_date FROM delivery_files)
SELECT file_path, name_date, upload_date, (upload_date - name_date)::INTEGER AS days_late
FROM f WHERE name_date IS NOT NULL AND name_date <> upload_date
"""


def supplier_monthly_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier prefix and name month: files, files that passed every rule, and the rate."""
    listing, rows, suppliers, expected = _tables(
        spark, data_dir, "delivery_files", "measure_rows", "suppliers", "expected_values"
    )
    report = checks.validate(listing, rows, suppliers, expected)
    verdicts = checks.file_verdicts(report)
    files = listing.select(
        "file_path",
        name_prefix("file_name").alias("prefix"),
        F.trunc(name_date("file_name"), "month").alias("month"),
    ).join(verdicts, "file_path", "left")
    return (
        files.groupBy("prefix", "month")
        .agg(F.count(F.lit(1)).alias("n_files"), F.count_if(F.col("all_passed")).alias("n_passed"))
        .select("prefix", "month", "n_files", "n_passed", (F.col("n_passed") / F.col("n_files")).alias("pass_rate"))
    )


# The per-file, per-rule validation report over the delivery tables.
VALIDATION_REPORT_SQL = f"""
WITH ext AS ({CHECK_EXTENSION_SQL}), con AS ({CHECK_CONSTANT_SQL}), dat AS ({CHECK_FILENAME_DATE_SQL}),
grp AS ({CHECK_GROUP_SIZE_SQL}), fmt AS ({CHECK_FORMAT_SQL}),
r AS (
  SELECT file_path, 'extension' AS rule, passed, n_violations FROM ext
  UNION ALL SELECT file_path, 'constant', passed, n_violations FROM con
  UNION ALL SELECT file_path, 'filename_date', passed, n_violations FROM dat
  UNION ALL SELECT file_path, 'group_size', passed, n_violations FROM grp
  UNION ALL SELECT file_path, 'format', passed, n_violations FROM fmt)
SELECT file_path, rule, passed, n_violations, bool_and(passed) OVER (PARTITION BY file_path) AS all_passed FROM r
"""

SUPPLIER_MONTHLY_PASS_RATE_SQL = f"""
WITH v AS (SELECT file_path, bool_and(passed) AS all_passed FROM ({VALIDATION_REPORT_SQL}) GROUP BY 1),
f AS (SELECT d.file_path, string_split(d.file_name, '-')[1] AS prefix,
             date_trunc('month', {NAME_DATE_SQL.replace('file_name', 'd.file_name')})::DATE AS month, v.all_passed
      FROM delivery_files d LEFT JOIN v USING (file_path))
SELECT prefix, month, count(*)::BIGINT AS n_files, count(*) FILTER (WHERE all_passed)::BIGINT AS n_passed,
       (count(*) FILTER (WHERE all_passed))::DOUBLE / count(*) AS pass_rate
FROM f GROUP BY 1, 2
"""


def file_inventory(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The data files directly inside one batch folder, from the listing.

    Without ``folder`` the folder of the first listed path (in path order) is used.
    """
    (listing,) = _tables(spark, data_dir, "delivery_files")
    if folder is None:
        folder = listing.agg(F.min("file_path").alias("p")).select(
            F.regexp_extract("p", r"^(.*)/[^/]*$", 1).alias("f")
        ).first()["f"]
    return files_in_folder(listing, folder)


def file_find(
    spark: SparkSession, data_dir: str, root: str = "/warehouse/raw/measure", glob: str = "*.csv"
) -> DataFrame:
    """Data files at any depth under ``root`` whose name matches ``glob``, from the listing."""
    (listing,) = _tables(spark, data_dir, "delivery_files")
    return find_in_listing(listing, root, glob)


FILE_FIND_SQL = """
SELECT file_path, file_name, size_bytes, modified_at FROM delivery_files
WHERE starts_with(file_path, '/warehouse/raw/measure/') AND file_name GLOB '*.csv' AND size_bytes > 0
  AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
"""

FILE_INVENTORY_SQL = """
WITH f AS (SELECT regexp_extract(min(file_path), '^(.*)/[^/]*$', 1) AS folder FROM delivery_files)
SELECT file_path, file_name, size_bytes, modified_at FROM delivery_files
WHERE folder = (SELECT folder FROM f) AND size_bytes > 0
  AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
"""


def cached_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several checks over one cached copy of the lines.

    The lines are cached once; the format, constant and group-size counts
    and the sample-number verdict all read that copy, not the source again.
    The copy is released once the result is stored, so that later jobs read
    the current files.  Returns one row per listed file with the counts of
    each check.
    """
    listing, rows, suppliers, expected = _tables(
        spark, data_dir, "delivery_files", "measure_rows", "suppliers", "expected_values"
    )
    lines = rows.cache()
    try:
        rules = checks.file_rule_table(listing, checks.file_line_counts(lines, suppliers, expected))
        values = checks.value_set_check(listing, lines, expected)
        return settle(
            rules.select(
                "file_path", "n_lines", "format_violations", "constant_violations", "group_size_violations"
            ).join(values.select("file_path", "matched"), "file_path", "left")
        )
    finally:
        lines.unpersist()


def array_contains(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Per supplier: is ``size`` samples per group allowed (null when unknown because of a null size)?"""
    (suppliers,) = _tables(spark, data_dir, "suppliers")
    return suppliers.select("supplier_code", F.array_contains("group_sizes", size).alias("allows_five"))


ARRAY_CONTAINS_SQL = """
SELECT supplier_code,
       CASE WHEN list_contains(group_sizes, 5) THEN true
            WHEN list_count(group_sizes) < len(group_sizes) THEN NULL
            ELSE false END AS allows_five
FROM suppliers
"""


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch folder: files, empty files, lines, files passing every rule, and the upload span.

    A quick health view of each delivery batch before its lines are loaded.
    """
    listing, rows, suppliers, expected = _tables(
        spark, data_dir, "delivery_files", "measure_rows", "suppliers", "expected_values"
    )
    table = checks.file_rule_table(listing, checks.file_line_counts(rows, suppliers, expected))
    passed = F.lit(True)
    for r in checks.RULES:
        passed = passed & F.col(f"{r}_passed")
    per_file = table.select("file_path", "n_lines", passed.alias("all_passed")).join(
        listing.select("file_path", "folder", "size_bytes", "modified_at"), "file_path"
    )
    return per_file.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("size_bytes") == 0).alias("n_empty_files"),
        F.sum("n_lines").alias("n_lines"),
        F.count_if("all_passed").alias("n_passed"),
        F.min("modified_at").alias("first_upload"),
        F.max("modified_at").alias("last_upload"),
    )


BATCH_SUMMARY_SQL = f"""
WITH v AS (SELECT file_path, bool_and(passed) AS all_passed FROM ({VALIDATION_REPORT_SQL}) GROUP BY 1),
n AS (SELECT file_path, count(*) AS n FROM measure_rows GROUP BY 1)
SELECT d.folder, count(*)::BIGINT AS n_files, count(*) FILTER (WHERE d.size_bytes = 0)::BIGINT AS n_empty_files,
       sum(coalesce(n.n, 0))::BIGINT AS n_lines, count(*) FILTER (WHERE v.all_passed)::BIGINT AS n_passed,
       min(d.modified_at) AS first_upload, max(d.modified_at) AS last_upload
FROM delivery_files d JOIN v USING (file_path) LEFT JOIN n USING (file_path)
GROUP BY 1
"""


def off_day_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and name date: lines measured on another day than the file name says.

    Counts readable measurement times only, split into days early and late,
    to spot suppliers whose gauge clocks drift or who batch old measurements.
    """
    (rows,) = _tables(spark, data_dir, "measure_rows")
    name = base_name("file_path")
    nd = name_date(name)
    day = F.to_date(wall_clock("update_time"))
    lines = rows.select(name_prefix(name).alias("supplier_code"), nd.alias("name_date"), day.alias("day")).where(
        F.col("name_date").isNotNull() & F.col("day").isNotNull()
    )
    return (
        lines.groupBy("supplier_code", "name_date")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("day") < F.col("name_date")).alias("n_early"),
            F.count_if(F.col("day") > F.col("name_date")).alias("n_late"),
        )
        .where((F.col("n_early") + F.col("n_late")) > 0)
    )


OFF_DAY_LINES_SQL = f"""
WITH l AS (SELECT string_split(string_split(file_path, '/')[-1], '-')[1] AS supplier_code,
                  {NAME_DATE_SQL.replace('file_name', "string_split(file_path, '/')[-1]")} AS name_date,
                  ({_WALL_CLOCK_SQL})::DATE AS day
           FROM measure_rows)
SELECT supplier_code, name_date, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE day < name_date)::BIGINT AS n_early, count(*) FILTER (WHERE day > name_date)::BIGINT AS n_late
FROM l WHERE name_date IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE day <> name_date) > 0
"""
