"""Delivery rules: check every delivered file and report per file and rule.

Five rules are checked:

``extension``      the file name ends in exactly ``.csv``;
``constant``       every line names the supplier the file name says it is from;
``filename_date``  every line was measured on the day written in the file name;
``group_size``     every sample group holds an allowed number of samples;
``format``         every line is well formed, complete and numeric where needed.

All line-level rules are evaluated in one pass over the lines: the small
configuration tables (suppliers, expected values) are joined on the supplier
code taken from each line's own path, lines are first counted per file and
sample group, then per file.  Both aggregations combine map-side, so a supplier
or file with far more lines than the rest does not overload one task.  The
per-file counts are finally joined to the file listing, so files without any
line are reported too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import (
    base_name,
    has_extension,
    is_decimal_text,
    is_digits,
    name_date,
    name_prefix,
    wall_clock,
)
from quayside.operators import setops
from quayside.sources.deliveries import DELIVERY_COLUMNS

RULES = ("extension", "constant", "filename_date", "group_size", "format")


def supplier_constants(expected_values: DataFrame, check: str = "supplier_constant") -> DataFrame:
    """Per supplier code, the accepted values of the constant column."""
    return (
        expected_values.where((F.col("check_name") == check) & F.col("supplier_code").isNotNull())
        .groupBy("supplier_code")
        .agg(F.collect_set("expected_value").alias("_constants"))
    )


def allowed_sizes(suppliers: DataFrame) -> DataFrame:
    """Per supplier code, the allowed numbers of samples per group."""
    return suppliers.select("supplier_code", F.col("group_sizes").alias("_sizes"))


def line_is_malformed(corrupt_column: str = "corrupt_record") -> Column:
    """True for a line that breaks the file format rule."""
    missing = F.lit(False)
    for c in DELIVERY_COLUMNS:
        missing = missing | F.col(c).isNull()
    return (
        F.col(corrupt_column).isNotNull()
        | missing
        | ~is_digits("group_no")
        | ~is_digits("sample_numble")
        | ~is_decimal_text("measure_data")
    )


def line_date_is_wrong(expected_date: Column) -> Column:
    """True when a line's measurement time is unreadable or not on ``expected_date``."""
    day = F.to_date(wall_clock("update_time"))
    return F.coalesce(day != expected_date, F.lit(True))


def file_line_counts(rows: DataFrame, suppliers: DataFrame, expected_values: DataFrame) -> DataFrame:
    """Per file path with lines: counts of lines and of each line-level rule's violations.

    Columns: ``file_path``, ``n_lines``, ``constant_violations``,
    ``date_violations``, ``format_violations``, ``n_groups``, ``group_violations``.
    """
    name = base_name("file_path")
    lines = rows.select(
        "file_path",
        "group_no",
        name_prefix(name).alias("supplier_code"),
        name_date(name).alias("_name_date"),
        "supplier_name",
        line_is_malformed().alias("_malformed"),
        "update_time",
    )
    lines = lines.join(supplier_constants(expected_values), "supplier_code", "left")
    # Only numbers are aggregated over the lines, so Spark hashes instead of sorting them.
    per_group = lines.groupBy("file_path", "group_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~F.coalesce(F.array_contains("_constants", F.col("supplier_name")), F.lit(False))).alias("_const"),
        F.count_if(line_date_is_wrong(F.col("_name_date"))).alias("_date"),
        F.count_if("_malformed").alias("_fmt"),
    ).withColumn("supplier_code", name_prefix(name)).join(allowed_sizes(suppliers), "supplier_code", "left")
    grouped = F.col("group_no").isNotNull()
    size_ok = F.coalesce(F.array_contains("_sizes", F.col("_n").cast("int")), F.lit(False))
    return per_group.groupBy("file_path").agg(
        F.sum("_n").alias("n_lines"),
        F.sum("_const").alias("constant_violations"),
        F.sum("_date").alias("date_violations"),
        F.sum("_fmt").alias("format_violations"),
        F.count_if(grouped).alias("n_groups"),
        F.count_if(grouped & ~size_ok).alias("group_violations"),
    )


def file_rule_table(listing: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per listed file with every rule's violations and verdict."""
    c = counts.alias("c")
    files = listing.select("file_path", "file_name", "modified_at").join(c, "file_path", "left")

    def zero(col: str) -> Column:
        return F.coalesce(F.col(col), F.lit(0)).cast("bigint")

    nd = name_date("file_name")
    ext_ok = has_extension("file_name")
    return files.select(
        "file_path",
        nd.alias("name_date"),
        F.coalesce(F.to_date("modified_at") == nd, F.lit(False)).alias("upload_ok"),
        zero("n_lines").alias("n_lines"),
        zero("n_groups").alias("n_groups"),
        ext_ok.alias("extension_passed"),
        F.when(ext_ok, 0).otherwise(1).cast("bigint").alias("extension_violations"),
        zero("constant_violations").alias("constant_violations"),
        zero("date_violations").alias("filename_date_violations"),
        zero("group_violations").alias("group_size_violations"),
        zero("format_violations").alias("format_violations"),
    ).select(
        "*",
        (F.col("constant_violations") == 0).alias("constant_passed"),
        (F.col("name_date").isNotNull() & (F.col("filename_date_violations") == 0)).alias("filename_date_passed"),
        (F.col("group_size_violations") == 0).alias("group_size_passed"),
        (F.col("format_violations") == 0).alias("format_passed"),
    )


def validate(listing: DataFrame, rows: DataFrame, suppliers: DataFrame, expected_values: DataFrame) -> DataFrame:
    """The validation report: one row per listed file and rule.

    Columns: ``file_path``, ``rule``, ``passed``, ``n_violations``, ``all_passed``.
    """
    table = file_rule_table(listing, file_line_counts(rows, suppliers, expected_values))
    all_passed = F.lit(True)
    for r in RULES:
        all_passed = all_passed & F.col(f"{r}_passed")
    per_rule = F.array(
        *[
            F.struct(
                F.lit(r).alias("rule"),
                F.col(f"{r}_passed").alias("passed"),
                F.col(f"{r}_violations").alias("n_violations"),
            )
            for r in RULES
        ]
    )
    return table.select("file_path", all_passed.alias("all_passed"), F.inline(per_rule)).select(
        "file_path", "rule", "passed", "n_violations", "all_passed"
    )


def file_verdicts(report: DataFrame) -> DataFrame:
    """One row per file: ``file_path`` and ``all_passed`` from a validation report."""
    return report.groupBy("file_path").agg(F.bool_and("passed").alias("all_passed"))


def value_set_check(
    listing: DataFrame,
    rows: DataFrame,
    expected_values: DataFrame,
    check: str = "sample_no_set",
    column: str = "sample_numble",
) -> DataFrame:
    """Per listed file: does the set of ``column`` values equal the expected set?

    Only files named ``*.csv`` are compared (``extension_ok``); others get
    ``matched`` false and null counts.  A csv file without lines has an empty
    value set, so it misses every expected value.
    """
    expected = expected_values.where(F.col("check_name") == check).select(F.col("expected_value").alias("value"))
    csv_rows = rows.where(has_extension(base_name("file_path"))).select("file_path", F.col(column).alias("value"))
    per_file = setops.compare_sets(csv_rows, expected, by=["file_path"])
    n_expected = setops.expected_count(expected)
    files = listing.select("file_path", has_extension("file_name").alias("extension_ok")).join(
        per_file, "file_path", "left"
    )
    ok = F.col("extension_ok")
    n_missing = F.when(ok, F.coalesce(F.col("n_missing"), n_expected))
    n_unexpected = F.when(ok, F.coalesce(F.col("n_unexpected"), F.lit(0)))
    return files.select(
        "file_path",
        "extension_ok",
        F.when(ok, (n_missing == 0) & (n_unexpected == 0)).otherwise(F.lit(False)).alias("matched"),
        n_missing.cast("bigint").alias("n_missing"),
        n_unexpected.cast("bigint").alias("n_unexpected"),
    )
