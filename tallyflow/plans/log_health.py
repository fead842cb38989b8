"""Checks of the message log itself: redeliveries, late records and partition progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tallyflow.functions.times import grid_end
from tallyflow.operators.messages import late_records, mark_late, partition_progress, redelivered
from tallyflow.plans.common import topic_records
from tallyflow.sources.tables import read_messages


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the bus delivered more than once, with their number of copies."""
    return redelivered(read_messages(spark, data_dir).select("topic", "partition", "offset"))


REDELIVERED_MESSAGES_SQL = """
SELECT topic, partition, "offset", CAST(count(*) AS BIGINT) AS copies FROM messages
GROUP BY ALL HAVING count(*) > 1"""


def bus_partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bus partition: records, offset range, resume offset, newest event time and
    null bodies."""
    return partition_progress(read_messages(spark, data_dir).select("topic", "partition", "offset", "timestamp", "value"))


BUS_PARTITION_PROGRESS_SQL = """
SELECT topic, partition, CAST(count(*) AS BIGINT) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") + 1 AS next_offset, make_timestamp(epoch_us(max(ts))) AS max_ts, CAST(sum(null_value) AS BIGINT) AS null_values
FROM (SELECT topic, partition, "offset", max("timestamp") AS ts, max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS null_value
      FROM messages GROUP BY ALL)
GROUP BY ALL"""


def late_messages(spark: SparkSession, data_dir: str, delay_seconds: int = 20) -> DataFrame:
    """Records more than ``delay_seconds`` behind the newest event time of earlier offsets
    in their bus partition."""
    recs = topic_records(spark, data_dir, None, ("topic", "partition", "offset", "timestamp"))
    return late_records(recs, delay_seconds)


LATE_MESSAGES_SQL = """
SELECT topic, partition, "offset", make_timestamp(ts_us) AS ts, mark - ts_us AS behind_us FROM (
  SELECT *, max(ts_us) OVER (PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM (SELECT DISTINCT topic, partition, "offset", epoch_us("timestamp") AS ts_us FROM messages))
WHERE ts_us < mark - 20000000"""


def late_share_per_partition_hour(spark: SparkSession, data_dir: str, delay_seconds: int = 20) -> DataFrame:
    """Per bus partition and hour of event time: records, late records (more than
    ``delay_seconds`` behind the partition's newest earlier event time), their share and
    the largest lag, for spotting producers whose clocks or buffers fall behind."""
    recs = topic_records(spark, data_dir, None, ("topic", "partition", "offset", "timestamp"))
    marked = mark_late(recs, delay_seconds)
    return (
        marked.select("topic", "partition", grid_end(F.col("ts"), 3600).alias("hour_end"), "late", "behind_us")
        .groupBy("topic", "partition", "hour_end")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.col("late").cast("bigint")).alias("late_records"),
            F.max(F.when(F.col("late"), F.col("behind_us"))).alias("max_behind_us"),
        )
        .withColumn("late_share", F.col("late_records") / F.col("records"))
    )


LATE_SHARE_PER_PARTITION_HOUR_SQL = """
SELECT topic, partition, make_timestamp(ts_us - ((ts_us % 3600000000) + 3600000000) % 3600000000 + 3600000000) AS hour_end,
       CAST(count(*) AS BIGINT) AS records, CAST(sum(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS late_records,
       max(CASE WHEN late THEN mark - ts_us END) AS max_behind_us,
       sum(CASE WHEN late THEN 1 ELSE 0 END) / count(*) AS late_share
FROM (SELECT *, coalesce(ts_us < mark - 20000000, false) AS late FROM (
  SELECT *, max(ts_us) OVER (PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM (SELECT DISTINCT topic, partition, "offset", epoch_us("timestamp") AS ts_us FROM messages)))
GROUP BY 1, 2, 3"""
