"""Compare a Spark result with rows from DuckDB or from a brute-force computation."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return (value - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, float):
        return round(value, 9)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of ``df`` with timestamps as epoch micros, dates as ISO text, bytes as hex."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(field.dataType, T.DateType):
            c = c.cast("string")
        elif isinstance(field.dataType, T.BinaryType):
            c = F.hex(c)
        cols.append(c.alias(field.name))
    out = []
    for row in df.select(*cols).collect():
        out.append(tuple(v.lower() if isinstance(v, str) and f.dataType == T.BinaryType() else v
                         for v, f in zip(row, df.schema.fields)))
    return [tuple(_norm(v) for v in r) for r in out]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], context: str = "") -> None:
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{context}: {len(actual)} rows vs {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}"
        )
