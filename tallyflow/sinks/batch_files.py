"""Per-batch output folders of (word, count) results.

* Text: one folder ``<prefix>-<batch_ms>.<suffix>`` per batch, lines ``(word,count)``.
* Key/value: typed Parquet files (word string, count int) in one folder per batch.

Batches are written in one Spark job each call (partitioned by batch, one task per batch
so each folder gets one file), never one job per batch.  Rewriting a batch replaces its folder: Spark's dynamic partition overwrite for
key/value files; for text folders the previous folder is moved aside into
``_replaced/`` rather than merged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _writers(df: DataFrame) -> int:
    """Tasks that write batch folders: an explicit count, because adaptive execution would
    otherwise coalesce a small result into one task that writes every folder in turn."""
    return df.sparkSession.sparkContext.defaultParallelism * 4


def text_lines(counts: DataFrame, word: str = "word", count: str = "total") -> DataFrame:
    """``(batch_ms, line)`` with line = "(" + word + "," + count + ")"."""
    return counts.select("batch_ms", F.concat(F.lit("("), F.col(word), F.lit(","), F.col(count).cast("string"), F.lit(")")).alias("line"))


def write_text_batches(counts: DataFrame, base_dir: str, prefix: str, suffix: str) -> list[int]:
    """Write ``(batch_ms, word, total)`` rows as one text folder per batch and return the
    batch times written."""
    spark = counts.sparkSession
    base = base_dir.rstrip("/")
    staging = f"{base}/_staging-{uuid.uuid4().hex[:12]}"
    lines = text_lines(counts)
    lines.repartition(_writers(lines), "batch_ms").write.partitionBy("batch_ms").text(staging)
    fs, jvm = _fs(spark, staging)
    written = []
    replaced = f"{base}/_replaced/{uuid.uuid4().hex[:12]}"
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging)):
        name = status.getPath().getName()
        if not name.startswith("batch_ms="):
            continue
        ms = int(name.split("=", 1)[1])
        target = jvm.org.apache.hadoop.fs.Path(f"{base}/{prefix}-{ms}.{suffix}")
        if fs.exists(target):
            fs.mkdirs(jvm.org.apache.hadoop.fs.Path(replaced))
            fs.rename(target, jvm.org.apache.hadoop.fs.Path(f"{replaced}/{prefix}-{ms}.{suffix}"))
        fs.rename(status.getPath(), target)
        written.append(ms)
    return sorted(written)


def read_text_batches(spark: SparkSession, base_dir: str, prefix: str, suffix: str) -> DataFrame:
    """Lines of every batch folder as ``(batch_ms, line)``.  Lines end at ``\\n`` only, so
    a ``\\r`` written inside a word is read back as written."""
    base = base_dir.rstrip("/")
    glob = f"{base}/{prefix}-*.{suffix}"
    pattern = f"/{prefix}-([0-9]+)[.]{suffix}/"
    return spark.read.option("lineSep", "\n").text(glob).select(
        F.regexp_extract(F.col("_metadata.file_path"), pattern, 1).cast("bigint").alias("batch_ms"),
        F.col("value").alias("line"),
    )


def write_keyvalue_batches(counts: DataFrame, base_dir: str) -> None:
    """Write ``(batch_ms, word, count)`` as typed Parquet, one folder per batch; a batch
    written again replaces its folder (dynamic partition overwrite)."""
    typed = counts.select("batch_ms", F.col("word").cast("string"), F.col("count").cast("int"))
    (
        typed.repartition(_writers(typed), "batch_ms")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_ms")
        .parquet(base_dir)
    )


def read_keyvalue_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema("word string, count int, batch_ms bigint").parquet(base_dir).select("batch_ms", "word", "count")
