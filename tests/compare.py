"""Row-set comparison of a Spark result with a DuckDB result.

Timestamps become epoch microseconds and binary columns upper-case hex on the Spark
side; the reference SQL returns timestamps without zone and bytes as hex."""

from __future__ import annotations

import datetime
import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = datetime.datetime(1970, 1, 1)


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp")) if isinstance(f.dataType, T.TimestampType) else F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        cols.append(c.alias(f.name))
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    out = []
    for r in con.execute(sql).fetchall():
        out.append(tuple(_norm(_duck_value(v)) for v in r))
    return out


def _duck_value(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (v - EPOCH) // datetime.timedelta(microseconds=1)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex().upper()
    return v


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{label}: {len(actual)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
