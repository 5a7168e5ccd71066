"""Run user-written per-value Python code on a column.

User code is the slow path: it cannot take part in code generation, so it is
handed over in Arrow batches, never as pickled objects.  Values keep their
type: a nullable whole number arrives as an int.  Nulls are passed through without calling the user's code,
so a function such as ``len`` never fails on a missing value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def per_value(func: Callable, return_type: str):
    """A column function applying ``func`` to every non-null value, Arrow-batched."""

    return F.udf(lambda value: None if value is None else func(value), return_type, useArrow=True)


def code_point_length():
    """User code measuring text: the number of Unicode code points (Python's ``len``)."""
    return per_value(len, "int")


def register_code_point_length(spark: SparkSession, name: str = "name_len"):
    """Make the length function callable from SQL as ``name(text)``."""
    return spark.udf.register(name, code_point_length())
