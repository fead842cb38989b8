"""An archive of the message stream: every record once and unchanged, by hour and topic.

Records lie in ``hour=<UTC hour>/topic_folder=<topic>/write=<stream and micro-batch>``.  A
redelivered copy has the timestamp of its original and so belongs to the same hour:
looking there tells whether it is archived already, however late it comes.  No watermark
drops late records and no state grows with the stream.  A micro-batch that is replayed
after a failure leaves its own folders out of that look and writes them anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.times import MICROS
from tallyflow.sinks.tables import writer_of
from tallyflow.sources.bus import RECORD_ID, distinct_records
from tallyflow.sources.tables import MESSAGES_SCHEMA

HOUR = 3600 * MICROS
FOLDERS = ["hour", "topic_folder", "write"]
STORED = T.StructType([*MESSAGES_SCHEMA.fields, *[T.StructField(name, T.StringType()) for name in FOLDERS]])


def hour_name(ts: Column) -> Column:
    """The full UTC hour that holds ``ts``, such as ``2026-03-02T09``, in any session time zone."""
    hours = F.floor(F.unix_micros(ts) / F.lit(HOUR)).cast("bigint")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hours / 24).cast("int"))
    return F.concat(day.cast("string"), F.lit("T"), F.lpad(F.pmod(hours, F.lit(24)).cast("string"), 2, "0"))


class MessageArchive:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _archived(self, spark: SparkSession, hours: list[str] | None = None) -> DataFrame:
        """Stored records, of the given hours only if there are any; other hours' folders are
        not even listed."""
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        folders = [f"{self.path}/hour={h}" for h in hours or []]
        there = [f for f in folders if files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f))]
        if (hours is not None and not there) or not files.exists(root):
            return spark.createDataFrame([], STORED)
        return spark.read.schema(STORED).option("basePath", self.path).parquet(*(there if hours is not None else [self.path]))

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Archive the records of a micro-batch that are not archived yet."""
        spark = records.sparkSession
        write = f"{writer_of(records)}-{batch_id}"
        batch = records.select(*MESSAGES_SCHEMA.fieldNames()).withColumn("hour", hour_name(F.col("timestamp"))).persist()
        try:
            hours = [r.hour for r in batch.select("hour").distinct().collect()]
            first, last = batch.agg(F.min("offset"), F.max("offset")).first()
            if first is None:
                return
            earlier = self._archived(spark, hours).filter(F.col("write") != write)
            known = earlier.filter(F.col("offset").between(first, last)).select(*RECORD_ID)
            new = distinct_records(batch).join(known, RECORD_ID, "left_anti")
            # ranges of offsets split a busy topic over tasks and give each other folder few files
            placed = new.withColumns({"topic_folder": F.col("topic"), "write": F.lit(write)}).repartitionByRange("hour", "topic", "partition", "offset")
            placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*FOLDERS).parquet(self.path)
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """All archived records: the start of their hour and the columns of the bus, unchanged."""
        start = F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(HOUR))
        columns = ["topic", "partition", "offset", "timestamp", "timestampType", "key", "value"]
        return self._archived(spark).select(F.timestamp_micros(start).alias("hour"), *columns)


def archive_job(records: DataFrame, archive_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive a stream of bus records; started again on its checkpoint it goes on where it stopped."""
    archive = MessageArchive(archive_dir)
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(archive.add)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
