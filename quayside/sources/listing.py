"""Find delivered files: in a file system, or in a listing table of one.

The file-system functions list with Spark's ``binaryFile`` source and never
select the file contents, so only names, sizes and times are read.  Like any
Hadoop listing they skip hidden names (starting with '_' or '.') and empty
files.  The listing-table functions apply the same rules to a table with
``file_path``, ``folder``, ``file_name``, ``size_bytes`` and ``modified_at``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import glob_regex

LISTING_COLUMNS = ("file_path", "file_name", "size_bytes", "modified_at")
_LISTING_SCHEMA = "file_path string, file_name string, size_bytes bigint, modified_at timestamp_ntz"


def _data_file(listing: DataFrame) -> F.Column:
    name = F.col("file_name")
    return (F.col("size_bytes") > 0) & ~name.startswith("_") & ~name.startswith(".")


def files_in_folder(listing: DataFrame, folder: str) -> DataFrame:
    """Data files directly inside ``folder`` (exact text), from a listing table."""
    return listing.where((F.col("folder") == F.lit(folder)) & _data_file(listing)).select(*LISTING_COLUMNS)


def find_in_listing(listing: DataFrame, root: str = "/warehouse/raw/measure", glob: str = "*.csv") -> DataFrame:
    """Data files at any depth under ``root`` whose whole name matches ``glob``."""
    prefix = root.rstrip("/") + "/"
    return listing.where(
        F.col("file_path").startswith(F.lit(prefix)) & F.col("file_name").rlike(glob_regex(glob)) & _data_file(listing)
    ).select(*LISTING_COLUMNS)


def list_files(
    spark: SparkSession, root: str, glob: str | None = None, recursive: bool = False, missing_ok: bool = False
) -> DataFrame:
    """Files in a file system folder: path, name, size and modification time.

    The modification time is given as wall-clock time in the session zone,
    like the listing tables.  ``recursive`` descends into sub-folders;
    ``glob`` filters names.  A missing
    folder raises unless ``missing_ok``, which gives an empty table instead.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        files = reader.load(root)
    except AnalysisException:
        if missing_ok:
            return spark.createDataFrame([], _LISTING_SCHEMA)
        raise
    path = F.col("path")
    return files.select(
        path.alias("file_path"),
        F.regexp_extract(path, r"([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def find_files(spark: SparkSession, root: str, glob: str = "*.csv", missing_ok: bool = True) -> DataFrame:
    """Files at any depth under ``root`` matching ``glob``; none found is an empty table."""
    return list_files(spark, root, glob=glob, recursive=True, missing_ok=missing_ok)
