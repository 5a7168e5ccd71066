"""Session-level settings the jobs rely on, and reading tables by folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Java charsets beyond the few that Spark 4 accepts, and a mark instead of an error for bytes they cannot decode.
LEGACY_CHARSETS = ("spark.sql.legacy.javaCharsets", "spark.sql.legacy.codingErrorAction")
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def allow_legacy_charsets(spark: SparkSession) -> None:
    """Let readers and writers use Java charsets such as GBK.

    The settings have to stay until the read has run, so they are left on.
    """
    for setting in LEGACY_CHARSETS:
        spark.conf.set(setting, "true")


@contextmanager
def bounded_listing(spark: SparkSession) -> Iterator[None]:
    """List files in few tasks while a file-based DataFrame is created.

    By default Spark runs up to 10,000 listing tasks, one per path, which costs
    far more than the listing itself.  File sources list their paths when the
    DataFrame is created, so the setting only holds during that call.
    """
    before = spark.conf.get(_LISTING_TASKS, None)
    spark.conf.set(_LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_LISTING_TASKS)
        else:
            spark.conf.set(_LISTING_TASKS, before)


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet folder, partitioned or not."""
    with bounded_listing(spark):
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Read a Parquet folder, or give None when there is none yet; other errors are raised."""
    try:
        return read_parquet(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty DataFrame that, unlike one made from a list, starts no Python workers."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])


def settle(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and cut its lineage through the shared checkpoint folder.

    The folder is the session's ``spark.checkpoint.dir``.  Only a local session
    without one gets a temporary folder.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
