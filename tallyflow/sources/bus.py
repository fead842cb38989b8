"""Message-bus records: live subscription, replay of a stored log, topic selection and
exactly-once record identity.

A record is identified by ``(topic, partition, offset)``; a redelivered copy carries
the same identity and identical columns, so keeping one row per identity makes counts
exactly-once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.sources.tables import MESSAGES_SCHEMA

RECORD_ID = ["topic", "partition", "offset"]


def parse_topics(topics: str | Iterable[str]) -> list[str]:
    """Topics from a comma-separated list (names match exactly, blanks are not trimmed)."""
    if isinstance(topics, str):
        return [t for t in topics.split(",") if t != ""]
    return list(topics)


def read_bus_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Iterable[str],
    starting_offsets: str = "earliest",
    group_id_prefix: str | None = None,
    min_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to topics on a Kafka-compatible bus as a stream with the bus schema
    (key, value, topic, partition, offset, timestamp, timestampType).

    Source progress (offsets) is recorded in the query's checkpoint, so a restarted
    query continues after the last committed offsets.  Needs the Kafka connector on the
    classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(parse_topics(topics)))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in MESSAGES_SCHEMA.fields])


def replay_bus_log(
    spark: SparkSession,
    log_dir: str,
    topics: str | Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a stored bus log (Parquet files with the bus schema) as if it arrived
    from the bus, file by file in the order they were written.  A long log is read in
    micro-batches of about so many files or bytes, which bounds what one task gets at a time, also
    of a very frequent word.

    The file source records which files were read in the checkpoint, so a restarted
    query picks up only the files it has not yet processed.
    """
    reader = spark.readStream.schema(MESSAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    df = reader.parquet(log_dir)
    return select_topics(df, topics) if topics is not None else df


def select_topics(df: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    names = parse_topics(topics)
    return df.filter(F.col("topic").isin(names))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    A redelivered record is an identical copy, so dropping duplicate rows of the
    projected columns (which must include the record id) keeps exactly one row per
    record.  This plans as a hash aggregate with map-side combining on all projected
    columns, which also spreads a hot bus partition over many tasks because the offset
    is part of the key; a key-only ``dropDuplicates`` would need a sort-based aggregate
    to carry variable-length columns such as the body along."""
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns missing: {missing}")
    return df.distinct()


def distinct_records_streaming(df: DataFrame, event_time: str, max_delay: str) -> DataFrame:
    """Streaming form of :func:`distinct_records`: state for a record id is kept until
    the watermark on ``event_time`` passes it, so redeliveries arriving within
    ``max_delay`` of the newest event time are dropped and state stays bounded."""
    return df.withWatermark(event_time, max_delay).dropDuplicatesWithinWatermark(RECORD_ID)
