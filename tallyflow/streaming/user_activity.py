"""A keyed table of each user's latest action and latest number, kept from JSON payloads.

The latest record of a cell has the greatest timestamp, then partition, then offset.  A
cell's version is the timestamp in microseconds, and its value begins with the partition
and the offset as big-endian bytes.  The store keeps the greatest version and then the
greatest value, which is the latest record's in whatever order and however often records
arrive, so the stream needs neither state nor a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.binary import bytes_to_int64, int32_bytes, int64_bytes, utf8_bytes
from tallyflow.functions.text import utf8_text
from tallyflow.operators.cells import CELL, current_cells, pivot_qualifiers, row_cells
from tallyflow.operators.payloads import parse_payloads
from tallyflow.sinks.cells import CellStore
from tallyflow.sinks.tables import BatchTable

TABLE = "user_activity"
#: Bytes of partition and offset before a cell's own value.
ORDER_BYTES = 12


def activity_cells(events: DataFrame) -> DataFrame:
    """Cells ``data:action`` and ``data:n`` of events with a user.  A null member gives no cell,
    so that the stored one stays."""
    order = F.concat(int32_bytes(F.col("partition")), int64_bytes(F.col("offset")))
    values = {"action": F.concat(order, utf8_bytes(F.col("action"))), "n": F.concat(order, int64_bytes(F.col("n")))}
    cells = row_cells(events.withColumn("version", F.unix_micros("ts")), utf8_bytes(F.col("user")), "data", values, keep=["version"])
    return cells.filter(F.col("value").isNotNull()).withColumn("table_name", F.lit(TABLE))


def user_activity_job(records: DataFrame, store_dir: str, rejects_dir: str, checkpoint: str, topic: str = "payloads",
                      trigger: dict | None = None) -> StreamingQuery:
    """Upsert the cells of each micro-batch; payloads that are no JSON object or name no user go
    to a rejects table with the reason."""
    store, bad = CellStore(store_dir), BatchTable(rejects_dir)
    reason = F.when(~F.col("valid"), F.lit("not_an_object")).when(F.coalesce("user", F.lit("")) == "", F.lit("no_user"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        texts = batch.select("partition", "offset", F.col("timestamp").alias("ts"), utf8_text(F.col("value")).alias("text"))
        events = parse_payloads(texts, keep=("partition", "offset", "ts", "text")).withColumn("reason", reason).persist()
        try:
            bad.write(events.filter("reason is not null").select("partition", "offset", "ts", "text", "reason").distinct(), batch_id)
            store.put(current_cells(activity_cells(events.filter("reason is null"))).select(*CELL, "value", "version"), batch_id)
        finally:
            events.unpersist()

    bodies = records.filter((F.col("topic") == topic) & F.col("value").isNotNull())
    return bodies.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).trigger(**(trigger or {"availableNow": True})).start()


def read_user_activity(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per user: ``(row_key, user, action, action_ts, n, n_ts)``, with the times of the
    records that gave the cells; null where a cell is absent."""
    users = pivot_qualifiers(CellStore(store_dir).current(spark).filter(F.col("table_name") == TABLE), ["action", "n"])

    def value(name: str):
        return F.substring(F.col(f"{name}.value"), ORDER_BYTES + 1, 2**31 - 1)

    def time(name: str):
        return F.timestamp_micros(F.col(f"{name}.version")).alias(f"{name}_ts")

    return users.select("row_key", utf8_text(F.col("row_key")).alias("user"), utf8_text(value("action")).alias("action"), time("action"),
                        bytes_to_int64(value("n")).alias("n"), time("n"))
