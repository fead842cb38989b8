"""Inputs shared by the query plans: records of a topic counted once, and their tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.tokenize import message_tokens
from tallyflow.sources.bus import distinct_records, select_topics
from tallyflow.sources.tables import read_messages

RECORD_COLUMNS = ("topic", "partition", "offset", "timestamp", "value")


def topic_records(spark: SparkSession, data_dir: str, topics: str | None, columns=RECORD_COLUMNS) -> DataFrame:
    """Records of the given topics (all when None), one row per record id.  The topic
    filter and the column list reach the Parquet scan before the de-duplicating shuffle."""
    m = read_messages(spark, data_dir)
    if topics is not None:
        m = select_topics(m, topics)
    return distinct_records(m.select(*columns))


def tags_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated tokens of the tags topic: ``(partition, offset, pos, ts, word)``."""
    return message_tokens(topic_records(spark, data_dir, "tags"), ",")


def chat_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated tokens of the chat topic: ``(partition, offset, pos, ts, word)``."""
    return message_tokens(topic_records(spark, data_dir, "chat"), " ")
