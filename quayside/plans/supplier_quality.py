"""Watch suppliers over time: control charts, gauge drift and scorecards.

Each job takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.config import read_table, settle
from quayside.functions.text import base_name, exact_mean, first_token, name_date, name_prefix, to_decimal
from quayside.operators.medians import medians
from quayside.plans import checks
from quayside.plans.deliveries import (
    CHECK_CONSTANT_SQL,
    CHECK_EXTENSION_SQL,
    CHECK_FILENAME_DATE_SQL,
    CHECK_FORMAT_SQL,
    CHECK_GROUP_SIZE_SQL,
    NAME_DATE_SQL,
    SUPPLIER_CODE_SQL,
    VALUE_SQL,
)

# Constants of median charts by number of samples: for the limits of means, and for the limit of ranges.
CHART_FACTORS = {3: (1.091, 2.745), 5: (0.594, 2.179)}
_TOLERANCE = 0.000001


def control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample groups of 3 or 5 readable measurements, and whether their mean or range is out of the ordinary.

    The limits come from the medians over all groups of the same supplier and
    size, so a few wild groups do not widen them.
    """
    value = to_decimal("measure_data")
    groups = (
        read_table(spark, data_dir, "measure_rows").where("group_no is not null")
        .groupBy("file_path", "group_no")
        .agg(
            F.count("*").cast("int").alias("n_samples"), F.count(value).alias("n_values"), exact_mean(value).alias("mean_value"),
            (F.max(value) - F.min(value)).cast("double").alias("range_value"),
        )
        .where(F.col("n_samples").isin(*CHART_FACTORS) & (F.col("n_samples") == F.col("n_values")))
        .withColumn("supplier_code", name_prefix(base_name("file_path")))
        .drop("n_values")
    )
    charted = settle(groups)
    usual = medians(charted, ["supplier_code", "n_samples"], ["mean_value", "range_value"]).withColumnsRenamed(
        {"mean_value": "_mean", "range_value": "_range"}
    )
    a, b = (F.element_at(F.create_map(*[F.lit(x) for n, f in CHART_FACTORS.items() for x in (n, f[i])]), F.col("n_samples")) for i in (0, 1))
    lower, upper = F.col("_mean") - a * F.col("_range"), F.col("_mean") + a * F.col("_range")
    mean = F.col("mean_value")
    return charted.join(usual, ["supplier_code", "n_samples"]).select(
        "file_path", "group_no", "supplier_code", "n_samples", "mean_value", "range_value",
        lower.alias("lower_limit"), upper.alias("upper_limit"),
        ((mean < lower - _TOLERANCE) | (mean > upper + _TOLERANCE)).alias("mean_out"),
        (F.col("range_value") > b * F.col("_range") + _TOLERANCE).alias("range_out"),
    )


CONTROL_CHART_SQL = f"""
WITH g AS (SELECT file_path, group_no, {SUPPLIER_CODE_SQL} AS supplier_code, count(*)::INTEGER AS n_samples,
                  sum({VALUE_SQL})::DOUBLE / count(*) AS mean_value, (max({VALUE_SQL}) - min({VALUE_SQL}))::DOUBLE AS range_value
           FROM measure_rows WHERE group_no IS NOT NULL GROUP BY 1, 2, 3
           HAVING count(*) IN (3, 5) AND count({VALUE_SQL}) = count(*)),
m AS (SELECT supplier_code, n_samples, median(mean_value) AS m, median(range_value) AS r,
             CASE n_samples WHEN 3 THEN 1.091::DOUBLE ELSE 0.594::DOUBLE END AS a,
             CASE n_samples WHEN 3 THEN 2.745::DOUBLE ELSE 2.179::DOUBLE END AS b
      FROM g GROUP BY 1, 2)
SELECT file_path, group_no, supplier_code, n_samples, mean_value, range_value, m - a * r AS lower_limit, m + a * r AS upper_limit,
       mean_value < m - a * r - 0.000001 OR mean_value > m + a * r + 0.000001 AS mean_out, range_value > b * r + 0.000001 AS range_out
FROM g JOIN m USING (supplier_code, n_samples)
"""


def gauge_code_drift(spark: SparkSession, data_dir: str, supplier: str = "hzt") -> DataFrame:
    """Per file of a supplier that sends gauge codes, and per week, the share of codes outside the allowed set.

    Lines are read once and cut to one row for each file and code before they
    meet the allowed codes and the listing.
    """
    mark = F.lit(f"{supplier}-")
    allowed = (
        read_table(spark, data_dir, "expected_values")
        .where((F.col("check_name") == "gauge_code_set") & F.coalesce(F.col("supplier_code") == supplier, F.lit(True)))
        .select(F.col("expected_value").alias("measure_data"), F.lit(0).alias("_outside")).distinct()
    )
    codes = (
        read_table(spark, data_dir, "measure_rows")
        .where(base_name("file_path").startswith(mark) & F.col("measure_data").isNotNull())
        .groupBy("file_path", "measure_data").count()
        .join(allowed, "measure_data", "left")
        .groupBy("file_path")
        .agg(F.sum("count").alias("n_codes"), F.sum(F.coalesce("_outside", F.lit(1)) * F.col("count")).alias("n_outside"))
    )
    day = name_date("file_name")
    files = (
        read_table(spark, data_dir, "delivery_files").where(F.col("file_name").startswith(mark))
        .join(codes, "file_path", "left")
        .select(
            "file_path", day.alias("name_date"), F.trunc(day, "week").alias("week_start"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_codes", "n_outside")],
        )
    )
    week = Window.partitionBy("week_start")
    return files.select(
        "file_path", "name_date", "n_codes", "n_outside",
        F.try_divide("n_outside", "n_codes").alias("outside_share"),
        "week_start",
        F.when(F.col("week_start").isNotNull(), F.try_divide(F.sum("n_outside").over(week), F.sum("n_codes").over(week))).alias("week_share"),
    )


GAUGE_CODE_DRIFT_SQL = f"""
WITH e AS (SELECT expected_value FROM expected_values
           WHERE check_name = 'gauge_code_set' AND coalesce(supplier_code = 'hzt', true) AND expected_value IS NOT NULL),
c AS (SELECT file_path, count(measure_data) AS n, count(measure_data) FILTER (WHERE measure_data NOT IN (FROM e)) AS o
      FROM measure_rows GROUP BY 1),
f AS (SELECT file_path, {NAME_DATE_SQL} AS name_date, coalesce(n, 0) AS n, coalesce(o, 0) AS o
      FROM delivery_files LEFT JOIN c USING (file_path) WHERE starts_with(file_name, 'hzt-')),
w AS (SELECT *, date_trunc('week', name_date)::DATE AS week_start FROM f)
SELECT file_path, name_date, n AS n_codes, o AS n_outside, o / nullif(n, 0)::DOUBLE AS outside_share, week_start,
       CASE WHEN week_start IS NOT NULL THEN sum(o) OVER k / nullif(sum(n) OVER k, 0)::DOUBLE END AS week_share
FROM w WINDOW k AS (PARTITION BY week_start)
"""


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and quarter: files that fail each rule, the share of lines in failing files, and a rank by it.

    Rank 1 is the worst supplier of its quarter; equal shares rank equally.
    """
    listing, rows, suppliers, expected = (
        read_table(spark, data_dir, t) for t in ("delivery_files", "measure_rows", "suppliers", "expected_values")
    )
    rules = checks.file_rule_table(listing, checks.file_line_counts(rows, suppliers, expected))
    failed = {rule: ~F.col(f"{rule}_passed") for rule in checks.RULES}
    known = suppliers.select("supplier_code").distinct()
    files = (
        listing.select("file_path", first_token("file_name", "-").alias("_code")).join(rules, "file_path")
        .join(known, F.col("_code") == F.col("supplier_code"), "left")
        .withColumn("quarter", F.trunc("name_date", "quarter"))
    )
    n_rejected = F.sum(F.when(F.greatest(*failed.values()), F.col("n_lines")).otherwise(0))
    scores = files.groupBy("supplier_code", "quarter").agg(
        F.count("*").alias("n_files"),
        *[F.count_if(bad).alias(f"failed_{rule}") for rule, bad in failed.items()],
        F.sum("n_lines").alias("n_lines"),
        F.try_divide(n_rejected, F.sum("n_lines")).alias("rejected_share"),
    )
    ranked = F.col("supplier_code").isNotNull() & F.col("rejected_share").isNotNull()
    place = F.rank().over(Window.partitionBy("quarter", ranked).orderBy(F.col("rejected_share").desc()))
    return scores.withColumn("review_rank", F.when(ranked, place))


_FAILED_SQL = {
    "extension": CHECK_EXTENSION_SQL, "constant": CHECK_CONSTANT_SQL, "filename_date": CHECK_FILENAME_DATE_SQL,
    "group_size": CHECK_GROUP_SIZE_SQL, "format": CHECK_FORMAT_SQL,
}
SUPPLIER_SCORECARD_SQL = f"""
WITH {", ".join(f"f_{rule} AS ({sql})" for rule, sql in _FAILED_SQL.items())},
l AS (SELECT file_path, count(*) AS n FROM measure_rows GROUP BY 1),
f AS (SELECT s.supplier_code, date_trunc('quarter', {NAME_DATE_SQL})::DATE AS quarter, coalesce(l.n, 0) AS n,
             {", ".join(f"NOT f_{rule}.passed AS {rule}" for rule in _FAILED_SQL)}
      FROM delivery_files d {" ".join(f"JOIN f_{rule} USING (file_path)" for rule in _FAILED_SQL)} LEFT JOIN l USING (file_path)
      LEFT JOIN suppliers s ON string_split(file_name, '-')[1] = s.supplier_code),
g AS (SELECT supplier_code, quarter, count(*) AS n_files,
             {", ".join(f"count(*) FILTER (WHERE {rule}) AS failed_{rule}" for rule in _FAILED_SQL)}, sum(n)::BIGINT AS n_lines,
             coalesce(sum(n) FILTER (WHERE {" OR ".join(_FAILED_SQL)}), 0) / nullif(sum(n), 0)::DOUBLE AS rejected_share
      FROM f GROUP BY 1, 2)
SELECT *, CASE WHEN supplier_code IS NOT NULL AND rejected_share IS NOT NULL
               THEN 1 + (SELECT count(*) FROM g o WHERE o.quarter IS NOT DISTINCT FROM g.quarter AND o.supplier_code IS NOT NULL
                                                   AND o.rejected_share > g.rejected_share) END::INTEGER AS review_rank
FROM g
"""
