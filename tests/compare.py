"""Compare a Spark result with a DuckDB result of the same question."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "delivery_files",
    "measure_rows",
    "suppliers",
    "expected_values",
    "content_posts",
    "content_target",
    "model_brands",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def _coarse(row: tuple) -> str:
    return repr(tuple(float(f"{v:.6g}") if isinstance(v, float) else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_coarse)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_coarse)


def same_rows(got: list[tuple], want: list[tuple]) -> list:
    """Pairs of rows that differ, after sorting both sides the same way."""
    return [(a, b) for a, b in zip(got, want) if not _close(a, b)]


# How the types of the two engines correspond; DuckDB sums may be wider than Spark's.
_KINDS = {
    "string": "VARCHAR", "boolean": "BOOLEAN", "date": "DATE", "timestamp_ntz": "TIMESTAMP", "timestamp": "TIMESTAMP WITH TIME ZONE",
    "double": "DOUBLE", "int": "INTEGER", "bigint": "BIGINT",
}


def _same_columns(df, con, sql: str) -> None:
    """Both sides have the same column names and types."""
    columns = con.execute(f"DESCRIBE {sql}").fetchall()
    assert df.columns == [c[0] for c in columns]
    for field, (name, kind, *_) in zip(df.schema, columns):
        wanted = _KINDS.get(field.dataType.simpleString())
        assert wanted is None or wanted == kind, f"{name}: {field.dataType.simpleString()}, expected {kind}"


def assert_same(df, con, sql: str) -> None:
    _same_columns(df, con, sql)
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = same_rows(got, want)
    if diff:
        raise AssertionError(f"{len(diff)} rows differ, first: {diff[:3]}")
