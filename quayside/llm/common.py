"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACES = " \t\n\v\f\r"


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of anything but space, tab, newline, \\v, \\f and \\r, as UTF-8."""
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """Like ``words``, with the letters A-Z in lower case."""
    return text.encode().translate(ASCII_LOWER).split() if text else []


def count_spaces(text: str) -> int:
    """Number of characters that separate words."""
    return sum(map(text.count, _SPACES))


def row_function(func: Callable, kind: str) -> Callable[..., Column]:
    """A column function calling ``func`` on each row in Arrow batches; usable before a session exists."""
    return lambda *columns: F.udf(func, kind, useArrow=True)(*columns)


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


def task_count(spark: SparkSession) -> int:
    """How many tasks a shuffle of this session feeds."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
