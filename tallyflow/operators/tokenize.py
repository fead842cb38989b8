"""Message text and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import first_token, split_tokens, utf8_text


def message_values(records: DataFrame) -> DataFrame:
    """Drop the key and keep the body as text (UTF-8 with U+FFFD for bad bytes)."""
    return records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), utf8_text(F.col("value")).alias("value")
    )


def tokenize(records: DataFrame, delimiter: str, text_col: str = "text", keep: tuple[str, ...] = ("partition", "offset", "ts")) -> DataFrame:
    """One row per token of ``text_col`` split with Java rules, with its 0-based position
    among the kept tokens: columns ``keep + (pos, word)``."""
    return records.select(
        *keep, F.posexplode(split_tokens(F.col(text_col), delimiter)).alias("pos", "word")
    ).withColumn("pos", F.col("pos").cast("int"))


def message_tokens(records: DataFrame, delimiter: str) -> DataFrame:
    """Tokens of bus records: ``(partition, offset, pos, ts, word)``."""
    texts = records.select(
        "partition", "offset", F.col("timestamp").alias("ts"), utf8_text(F.col("value")).alias("text")
    )
    return tokenize(texts, delimiter).select("partition", "offset", "pos", "ts", "word")


def unit_pairs(tokens: DataFrame) -> DataFrame:
    """Give every token weight one: the (word, 1) pairs stage before counting."""
    return tokens.withColumn("weight", F.lit(1).cast("bigint"))


def first_tokens(records: DataFrame, delimiter: str = " ") -> DataFrame:
    """First token of each record's text as a debug column."""
    return records.select(
        "partition", "offset", first_token(utf8_text(F.col("value")), delimiter).alias("first_token")
    )
