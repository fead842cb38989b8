"""Parquet tables written one folder per writer and micro-batch.

``write`` overwrites the folder of its batch id, so a replayed batch replaces its own
earlier output and nothing is doubled.  Streams number their batches from 0, so the folder
also names the writer: a stream's query id, which its checkpoint keeps across restarts.
Readers see all batches through partition discovery (columns ``writer`` and ``batch_id``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def writer_of(df: DataFrame) -> str:
    """The id of the streaming query whose micro-batch is being written, ``batch`` outside of one."""
    return df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


class BatchTable:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, writer: str | None = None, part: int | None = None) -> None:
        """Write a micro-batch's rows; those that come in several writes name each ``part``."""
        folder = f"{self.path}/writer={writer or writer_of(df)}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(folder if part is None else f"{folder}/part={part}")

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField("writer", T.StringType()), T.StructField("batch_id", T.LongType())]))
        return reader.parquet(self.path)

    def read_batch(self, batch: DataFrame, batch_id: int, schema: str) -> DataFrame:
        """What has been written for the micro-batch ``batch``; no rows if that is nothing."""
        written = batch.sparkSession.read.schema(schema).option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true")
        return written.parquet(f"{self.path}/writer={writer_of(batch)}/batch_id={batch_id}")
