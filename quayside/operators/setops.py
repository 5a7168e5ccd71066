"""Compare the values found in data with an expected value set.

Values compare as exact text and null is a member like any other value, the
way Python sets behave.  Both sides are reduced to distinct values before they
meet, the expected set is joined by null-safe equality (it is a configuration
set; Spark broadcasts it when its measured size is under the broadcast
threshold and shuffles otherwise), and no per-value data reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUE = "value"


def _same_type(actual: DataFrame, expected: DataFrame, value: str) -> None:
    """Refuse to compare values of different types.

    Spark would coerce text and numbers to a common type, so '01' would
    match 1; values here compare as they are written, so that is an error.
    """
    a, e = actual.schema[value].dataType, expected.schema[value].dataType
    if a != e:
        raise TypeError(f"cannot compare {a.simpleString()} values with an expected set of {e.simpleString()}")


def _expected_set(expected: DataFrame, value: str = VALUE) -> DataFrame:
    return expected.select(F.col(value).alias("_expected")).distinct()


def expected_count(expected: DataFrame, value: str = VALUE) -> Column:
    """The size of the expected set as a scalar subquery (null counts as a value)."""
    return _expected_set(expected, value).select(F.count(F.lit(1))).scalar()


def tag_expected(actual: DataFrame, expected: DataFrame, by: Sequence[str] = (), value: str = VALUE) -> DataFrame:
    """Distinct ``(*by, value)`` rows of ``actual`` with ``expected`` true or false."""
    _same_type(actual, expected, value)
    found = actual.select(*by, value).distinct()
    exp = _expected_set(expected, value).withColumn("_hit", F.lit(True))
    joined = found.join(exp, found[value].eqNullSafe(exp["_expected"]), "left")
    return joined.select(*by, value, F.coalesce(F.col("_hit"), F.lit(False)).alias("expected"))


def set_unexpected(actual: DataFrame, expected: DataFrame, by: Sequence[str] = (), value: str = VALUE) -> DataFrame:
    """Values present in ``actual`` (per ``by`` group) that the expected set lacks."""
    return tag_expected(actual, expected, by, value).where(~F.col("expected")).select(*by, value)


def set_missing(
    groups: DataFrame, actual: DataFrame, expected: DataFrame, by: Sequence[str], value: str = VALUE
) -> DataFrame:
    """Expected values that never occur in a group.

    ``groups`` lists every group to report (with the ``by`` columns), so a
    group without any value misses the whole set.  Each group carries the
    expected values it did see (at most the size of the expected set) and the
    missing ones are the difference with the expected set, which is read once
    as a scalar subquery.
    """
    seen = (
        tag_expected(actual, expected, by, value)
        .where(F.col("expected"))
        .groupBy(*by)
        .agg(F.collect_list(F.struct(F.col(value).alias("v"))).alias("_seen"))
    )
    wanted = _expected_set(expected, value).select(F.collect_list(F.struct(F.col("_expected").alias("v")))).scalar()
    empty = F.array().cast(T.ArrayType(T.StructType([T.StructField("v", actual.schema[value].dataType)])))
    missing = (
        groups.select(*by)
        .distinct()
        .join(seen, list(by), "left")
        .select(*by, F.explode(F.array_except(wanted, F.coalesce(F.col("_seen"), empty))).alias("_m"))
    )
    return missing.select(*by, F.col("_m.v").alias(value))


def compare_sets(actual: DataFrame, expected: DataFrame, by: Sequence[str] = (), value: str = VALUE) -> DataFrame:
    """Per ``by`` group of ``actual``: ``n_missing``, ``n_unexpected`` and ``matched``.

    Only groups that hold at least one value appear;
    ``quayside.plans.checks.value_set_check`` also gives a verdict for listed
    files without any line.
    """
    n_expected = expected_count(expected, value)
    counts = tag_expected(actual, expected, by, value).groupBy(*by).agg(
        F.count_if(F.col("expected")).alias("_hits"),
        F.count_if(~F.col("expected")).alias("n_unexpected"),
    )
    return counts.select(
        *by,
        ((F.col("n_unexpected") == 0) & (F.col("_hits") == n_expected)).alias("matched"),
        (n_expected - F.col("_hits")).alias("n_missing"),
        "n_unexpected",
    )


def compare_pooled(actual: DataFrame, expected: DataFrame, value: str = VALUE) -> DataFrame:
    """One row: do all values of ``actual`` together equal the expected set?

    Both sides are tagged, unioned and grouped by value, which takes one
    shuffle of distinct values; both sets empty gives ``matched`` true.
    """
    _same_type(actual, expected, value)
    a = actual.select(F.col(value).alias("_v"), F.lit(True).alias("_a"), F.lit(False).alias("_e"))
    e = expected.select(F.col(value).alias("_v"), F.lit(False).alias("_a"), F.lit(True).alias("_e"))
    per_value = a.unionByName(e).groupBy("_v").agg(F.bool_or("_a").alias("_a"), F.bool_or("_e").alias("_e"))
    counts = per_value.agg(
        F.count_if(F.col("_e") & ~F.col("_a")).alias("n_missing"),
        F.count_if(F.col("_a") & ~F.col("_e")).alias("n_unexpected"),
    )
    return counts.select(
        ((F.col("n_missing") == 0) & (F.col("n_unexpected") == 0)).alias("matched"),
        "n_missing",
        "n_unexpected",
    )


def list_differences(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Every value in the first column of either side: ``value`` as text, ``found``, ``expected``, ``matched``.

    Numbers of different types compare by value; a text and a number are
    never equal, even when they are written alike.
    """
    numeric = [isinstance(side.schema[0].dataType, T.NumericType) for side in (actual, expected)]
    sides = []
    for i, side in enumerate((actual, expected)):
        value = F.col(f"`{side.columns[0]}`")
        # With unlike types the kind keeps equal spellings apart; nulls are equal all the same.
        kind = F.lit(0) if numeric[0] == numeric[1] else F.when(value.isNull(), 0).otherwise(i)
        text = value if all(numeric) else value.cast("string")
        sides.append(side.select(kind.alias("_kind"), text.alias("value"), F.lit(i == 0).alias("_a"), F.lit(i == 1).alias("_e")))
    per_value = sides[0].unionByName(sides[1]).groupBy("_kind", "value").agg(
        F.bool_or("_a").alias("found"), F.bool_or("_e").alias("expected")
    )
    n_different = per_value.select(F.count_if(F.col("found") != F.col("expected"))).scalar()
    return per_value.select(F.col("value").cast("string").alias("value"), "found", "expected", (n_different == 0).alias("matched"))
