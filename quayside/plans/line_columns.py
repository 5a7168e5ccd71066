"""Column operations over delivered lines and the delivery listing.

Each job applies Spark's built-in functions to whole tables; they run inside
whole-stage code generation except the two jobs whose point is user-written
Python (``dataframe_udf``, ``sql_udf``).  Jobs take ``(spark, data_dir)``;
the ``*_SQL`` constants state the same result in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import read_table
from quayside.functions.text import (
    base_name,
    epoch_seconds,
    exact_mean,
    first_token,
    last_token,
    name_prefix,
    text_date,
    to_decimal,
    wall_clock,
)
from quayside.functions.udfs import code_point_length, register_code_point_length


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measure_rows")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_files")


def supplier_code(path: str = "file_path") -> F.Column:
    """The supplier code of a line: its file name's text before the first '-'."""
    return name_prefix(base_name(path))


_SUPPLIER_CODE_SQL = "string_split(string_split(file_path, '/')[-1], '-')[1]"
_QUALIFIES_SQL = "coalesce(regexp_full_match(measure_data, '-?[0-9]{1,14}(\\.[0-9]{1,4})?'), false)"
_VALUE_SQL = f"CASE WHEN {_QUALIFIES_SQL} THEN measure_data::DECIMAL(18,4) END"
_WALL_CLOCK_SQL = (
    "CASE WHEN regexp_full_match(update_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(update_time, '%Y-%m-%d %H:%M:%S') END"
)


# --- projections -----------------------------------------------------------


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier name and measurement of every line under new names."""
    return _rows(spark, data_dir).select(F.col("supplier_name").alias("supplier"), F.col("measure_data").alias("value"))


PROJECT_ALIAS_SQL = "SELECT supplier_name AS supplier, measure_data AS value FROM measure_rows"

RENAMED_LINE_COLUMNS = (
    "file_path",
    "supplier",
    "part",
    "group_no",
    "sample_no",
    "value",
    "measured_text",
    "raw_line",
)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight line columns renamed by position."""
    return _rows(spark, data_dir).toDF(*RENAMED_LINE_COLUMNS)


RENAME_COLUMNS_SQL = """
SELECT file_path, supplier_name AS supplier, part_name AS part, group_no, sample_numble AS sample_no,
       measure_data AS value, update_time AS measured_text, corrupt_record AS raw_line
FROM measure_rows
"""


def sql_expression(spark: SparkSession, data_dir: str, expression: str = "upper(trim(supplier_name))") -> DataFrame:
    """A SQL expression given as text, evaluated on every line."""
    return _rows(spark, data_dir).select("supplier_name", F.expr(expression).alias("supplier_norm"))


SQL_EXPRESSION_SQL = "SELECT supplier_name, upper(trim(supplier_name, ' ')) AS supplier_norm FROM measure_rows"


def sql_over_view(
    spark: SparkSession,
    data_dir: str,
    view: str = "csvdf",
    sql_text: str = "select distinct sample_numble from csvdf",
) -> DataFrame:
    """Name the lines as a temporary view and run the caller's SQL over it.

    Registering the same name again replaces the earlier view.
    """
    _rows(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(sql_text)


SQL_OVER_VIEW_SQL = "SELECT DISTINCT sample_numble FROM measure_rows"


# --- text functions on lines ----------------------------------------------


def rpad(spark: SparkSession, data_dir: str, width: int = 8, pad: str = "#") -> DataFrame:
    """Supplier names padded on the right (or cut) to ``width`` characters."""
    return _rows(spark, data_dir).select("supplier_name", F.rpad("supplier_name", width, pad).alias("padded"))


RPAD_SQL = "SELECT supplier_name, rpad(supplier_name, 8, '#') AS padded FROM measure_rows"


def rtrim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier names without trailing spaces (tabs and other white space stay)."""
    return _rows(spark, data_dir).select("supplier_name", F.rtrim("supplier_name").alias("trimmed"))


RTRIM_SQL = "SELECT supplier_name, rtrim(supplier_name, ' ') AS trimmed FROM measure_rows"


def translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement texts with every comma and space deleted by character mapping."""
    return _rows(spark, data_dir).select("measure_data", F.translate("measure_data", ", ", "").alias("cleaned"))


TRANSLATE_SQL = "SELECT measure_data, replace(replace(measure_data, ',', ''), ' ', '') AS cleaned FROM measure_rows"


def make_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """[group number, sample number] of every line; null fields stay null elements."""
    return _rows(spark, data_dir).select("file_path", F.array("group_no", "sample_numble").alias("position"))


MAKE_ARRAY_SQL = "SELECT file_path, [group_no, sample_numble] AS position FROM measure_rows"


# --- dates, times and numbers in lines -------------------------------------


def to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date of each update time text, null when it cannot be read."""
    return _rows(spark, data_dir).select("update_time", text_date("update_time").alias("update_date"))


TO_DATE_SQL = """
SELECT update_time,
       CASE WHEN regexp_full_match(update_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(update_time, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(update_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(update_time, '%Y-%m-%d %H:%M:%S')::DATE END AS update_date
FROM measure_rows
"""


def unix_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds of each update time text read as UTC wall-clock time."""
    return _rows(spark, data_dir).select("update_time", epoch_seconds(wall_clock("update_time")).alias("epoch_s"))


UNIX_TIMESTAMP_SQL = f"SELECT update_time, epoch(({_WALL_CLOCK_SQL}))::BIGINT AS epoch_s FROM measure_rows"


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measurement as decimal(18,4) and rounded to decimal(10,0)."""
    return _rows(spark, data_dir).select(
        "measure_data",
        to_decimal("measure_data").alias("value_18_4"),
        to_decimal("measure_data", 10, 0).alias("value_10_0"),
    )


CAST_DECIMAL_SQL = f"""
SELECT measure_data, {_VALUE_SQL} AS value_18_4,
       CASE WHEN {_QUALIFIES_SQL} AND abs(round(measure_data::DECIMAL(18,4), 0)) < 10000000000
            THEN round(measure_data::DECIMAL(18,4), 0)::DECIMAL(10,0) END AS value_10_0
FROM measure_rows
"""


def format_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable measurements with four decimals and thousands separators."""
    return _rows(spark, data_dir).select(
        "measure_data", F.format_number(to_decimal("measure_data"), 4).alias("formatted")
    )


FORMAT_NUMBER_SQL = f"""
WITH v AS (SELECT measure_data, {_VALUE_SQL} AS d FROM measure_rows)
SELECT measure_data,
       CASE WHEN d IS NOT NULL THEN
         (CASE WHEN d < 0 THEN '-' ELSE '' END) || format('{{:,}}', trunc(abs(d))::BIGINT) || '.' ||
         lpad(((abs(d) - trunc(abs(d))) * 10000)::BIGINT::VARCHAR, 4, '0') END AS formatted
FROM v
"""


# --- user-written code -------------------------------------------------------


def dataframe_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code-point length of each part name, computed by user Python code."""
    return _rows(spark, data_dir).select("part_name", code_point_length()("part_name").alias("name_len"))


DATAFRAME_UDF_SQL = "SELECT part_name, length(part_name)::INTEGER AS name_len FROM measure_rows"


def sql_udf(spark: SparkSession, data_dir: str, name: str = "name_len", view: str = "delivery_listing") -> DataFrame:
    """The same user code registered under a name and called from SQL over the listing."""
    register_code_point_length(spark, name)
    _files(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT file_path, {name}(file_name) AS name_len FROM {view}")


SQL_UDF_SQL = "SELECT file_path, length(file_name)::INTEGER AS name_len FROM delivery_files"


# --- aggregates over lines ---------------------------------------------------


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct supplier names found in the lines, null included."""
    return _rows(spark, data_dir).select("supplier_name").distinct()


DISTINCT_VALUES_SQL = "SELECT DISTINCT supplier_name FROM measure_rows"


def count_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines carry a (non-null) measurement."""
    return _rows(spark, data_dir).agg(F.count("measure_data").alias("n_values"))


COUNT_COLUMN_SQL = "SELECT count(measure_data)::BIGINT AS n_values FROM measure_rows"


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean readable measurement per supplier."""
    rows = _rows(spark, data_dir)
    return rows.groupBy(supplier_code().alias("supplier_code")).agg(
        exact_mean(to_decimal("measure_data")).alias("avg_value")
    )


GROUP_AVG_SQL = f"SELECT {_SUPPLIER_CODE_SQL} AS supplier_code, avg({_VALUE_SQL})::DOUBLE AS avg_value FROM measure_rows GROUP BY 1"


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest readable measurement per supplier, compared as numbers."""
    rows = _rows(spark, data_dir)
    return rows.groupBy(supplier_code().alias("supplier_code")).agg(F.max(to_decimal("measure_data")).alias("max_value"))


GROUP_MAX_SQL = f"SELECT {_SUPPLIER_CODE_SQL} AS supplier_code, max({_VALUE_SQL}) AS max_value FROM measure_rows GROUP BY 1"


def tumbling_window_sum(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Per supplier and hour of measurement time: counted lines and the sum of readable values."""
    rows = _rows(spark, data_dir)
    measured = rows.select(
        supplier_code().alias("supplier_code"),
        wall_clock("update_time").alias("measured_at"),
        to_decimal("measure_data").alias("v"),
    ).where(F.col("measured_at").isNotNull())
    return (
        measured.groupBy("supplier_code", F.window("measured_at", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("v").alias("sum_value"))
        .select(
            "supplier_code",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n_lines",
            "sum_value",
        )
    )


TUMBLING_WINDOW_SUM_SQL = f"""
WITH l AS (SELECT {_SUPPLIER_CODE_SQL} AS supplier_code, {_WALL_CLOCK_SQL} AS t, {_VALUE_SQL} AS v FROM measure_rows)
SELECT supplier_code, time_bucket(INTERVAL 1 HOUR, t, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 1 HOUR, t, TIMESTAMP '1970-01-01') + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS n_lines, sum(v)::DECIMAL(28,4) AS sum_value
FROM l WHERE t IS NOT NULL GROUP BY 1, 2, 3
"""


# --- the delivery listing ----------------------------------------------------


def file_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extension of each listed file: its name after the last '.'."""
    return _files(spark, data_dir).select("file_path", last_token("file_name", ".").alias("extension"))


FILE_EXTENSIONS_SQL = "SELECT file_path, string_split(file_name, '.')[-1] AS extension FROM delivery_files"


def supplier_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplier prefix of each listed file: its name before the first '-'."""
    return _files(spark, data_dir).select("file_path", first_token("file_name", "-").alias("prefix"))


SUPPLIER_PREFIXES_SQL = "SELECT file_path, string_split(file_name, '-')[1] AS prefix FROM delivery_files"


def regex_split(spark: SparkSession, data_dir: str, pattern: str = "[-.]") -> DataFrame:
    """Each file name split at every match of a regex; empty pieces are kept."""
    return _files(spark, data_dir).select("file_path", F.split("file_name", pattern, -1).alias("pieces"))


REGEX_SPLIT_SQL = "SELECT file_path, string_split_regex(file_name, '[-.]') AS pieces FROM delivery_files"


def substring_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each path's landing-area head (before the fourth '/') and last two fields."""
    return _files(spark, data_dir).select(
        "file_path",
        F.substring_index("file_path", "/", 4).alias("head"),
        F.substring_index("file_path", "/", -2).alias("tail"),
    )


SUBSTRING_INDEX_SQL = """
SELECT file_path,
       CASE WHEN len(string_split(file_path, '/')) > 4 THEN array_to_string(string_split(file_path, '/')[1:4], '/')
            ELSE file_path END AS head,
       CASE WHEN len(string_split(file_path, '/')) > 2 THEN array_to_string(string_split(file_path, '/')[-2:], '/')
            ELSE file_path END AS tail
FROM delivery_files
"""


def locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1-based position of the first '-' in each file name, 0 if none."""
    return _files(spark, data_dir).select("file_path", F.locate("-", "file_name", 1).alias("dash_pos"))


LOCATE_SQL = "SELECT file_path, strpos(file_name, '-')::INTEGER AS dash_pos FROM delivery_files"


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All listed files, most recently modified first (a null last)."""
    return _files(spark, data_dir).select("file_path", "modified_at").orderBy(F.col("modified_at").desc_nulls_last())


SORT_DESC_SQL = "SELECT file_path, modified_at FROM delivery_files ORDER BY modified_at DESC NULLS LAST"
