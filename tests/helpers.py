"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt

from tallyflow.sources.tables import MESSAGES_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def seconds(ts: dt.datetime) -> float:
    """Epoch seconds of a collected timestamp (PySpark returns naive local times)."""
    return ts.timestamp()


def messages(spark, rows, topic="tags"):
    """Bus records from ``(seconds, value)`` or ``(seconds, value, partition, offset)`` rows."""
    out = []
    for i, r in enumerate(rows):
        t, v = r[0], r[1]
        part = r[2] if len(r) > 2 else 0
        off = r[3] if len(r) > 3 else i
        body = v.encode("utf-8") if isinstance(v, str) else v
        out.append((None, body, r[4] if len(r) > 4 else topic, part, off, at(t), 0))
    return spark.createDataFrame(out, MESSAGES_SCHEMA)


def java_split(text: str, delimiter: str) -> list[str]:
    """``java.lang.String.split`` for a one-character literal delimiter."""
    if text == "":
        return [""]
    parts = text.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts
