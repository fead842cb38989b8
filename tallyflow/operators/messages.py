"""Health checks of a message log: redeliveries, late records and partition progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.sources.bus import RECORD_ID


def redelivered(messages: DataFrame) -> DataFrame:
    """Records carried by more than one row, with the number of copies."""
    return (
        messages.groupBy(*RECORD_ID)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def partition_progress(messages: DataFrame) -> DataFrame:
    """Per bus partition: distinct records, first and last offset, the offset a restarted
    reader resumes from, newest event time and records with a null value.

    Two aggregation levels, both combined map-side: per record id first (which collapses
    copies and spreads a hot partition over many tasks), then per partition.
    """
    per_record = messages.groupBy(*RECORD_ID).agg(
        F.max("timestamp").alias("ts"), F.max(F.col("value").isNull().cast("int")).alias("null_value")
    )
    return per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.max("ts").alias("max_ts"),
        F.sum("null_value").cast("bigint").alias("null_values"),
    )


def mark_late(records: DataFrame, delay_seconds: int, block_offsets: int = 1 << 20) -> DataFrame:
    """Every record with ``behind_us`` (how far its event time lags the newest event time
    of earlier offsets of the same bus partition, null for the first record) and ``late``
    (lag above ``delay_seconds``).

    The running maximum is a prefix scan per partition.  A hot bus partition may hold a
    large share of the log, so the scan is split into blocks of ``block_offsets`` offsets:
    each block's maximum is computed in parallel, a small scan over block maxima gives
    what every block inherits from the blocks before it, and the exact scan runs inside
    each block only.  No task ever holds more than one block.
    """
    part = ["topic", "partition"]
    df = records.select(*part, "offset", F.col("timestamp").alias("ts")).withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block_offsets))
    )
    ts_us = F.unix_micros(F.col("ts"))
    block_max = df.groupBy(*part, "_block").agg(F.max(ts_us).alias("_bmax"))
    earlier_blocks = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(*part, "_block", F.max("_bmax").over(earlier_blocks).alias("_carry"))
    earlier_rows = Window.partitionBy(*part, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    marked = df.join(carried, [*part, "_block"]).withColumn(
        "_mark", F.greatest(F.max(ts_us).over(earlier_rows), F.col("_carry"))
    )
    behind = F.col("_mark") - ts_us
    return marked.select(
        *part, "offset", "ts", behind.alias("behind_us"),
        F.coalesce(behind > F.lit(delay_seconds * 1_000_000), F.lit(False)).alias("late"),
    )


def late_records(records: DataFrame, delay_seconds: int, block_offsets: int = 1 << 20) -> DataFrame:
    """Records whose event time is more than ``delay_seconds`` behind the newest event
    time of earlier offsets of the same bus partition (the first record is never late)."""
    marked = mark_late(records, delay_seconds, block_offsets)
    return marked.filter(F.col("late")).select("topic", "partition", "offset", "ts", "behind_us")
