"""Landing folders of text files, bounded line sets and network sockets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_dir_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, recursive: bool = False
) -> DataFrame:
    """Stream the lines of new files dropped into ``landing_dir``.

    Each file is read whole (``wholetext``), so line numbers are exact even when a cluster
    would otherwise split a file across tasks; landing files are small, and each file is
    still a separate row spread over tasks.  Lines are split on ``\\n`` only, so a trailing
    ``\\r`` stays in its line, and a final newline does not make an extra empty line.
    Columns: path, line_no (1-based), ts (the file's modification time), value.
    With ``recursive`` files in sub-folders are picked up as well.

    The file source records processed files in the checkpoint, so every new file is
    picked up once, also after a restart.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing_dir).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("ts"),
        F.col("value"),
    )
    return files_to_lines(files)


def files_to_lines(files: DataFrame) -> DataFrame:
    """Explode whole-file texts ``(path, ts, value)`` into ``(path, line_no, ts, value)``."""
    body = F.regexp_replace(F.col("value"), "\\n\\z", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(
        F.split(body, "\\n", -1)
    )
    return files.select("path", "ts", F.posexplode(lines).alias("pos", "line")).select(
        "path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "ts",
        F.col("line").alias("value"),
    )


def lines_from_table(file_lines: DataFrame) -> DataFrame:
    """The stored form of landed lines ``(path, line_no, line, modified)`` as a line
    stream frame ``(path, line_no, ts, value)``."""
    return file_lines.select(
        "path", "line_no", F.col("modified").alias("ts"), F.col("line").alias("value")
    )


def bounded_lines(
    spark: SparkSession, lines: Sequence[str], order_name: str = "load_seq"
) -> DataFrame:
    """A bounded, in-memory set of lines as a dataset, one row per line in load order.
    For large inputs read files with :func:`lines_in_load_order` instead."""
    return spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(lines)], f"{order_name} long, value string"
    )


def lines_in_load_order(lines: DataFrame, order_col: str = "load_seq", line_col: str = "line") -> DataFrame:
    """Stored delimited lines as ``(load_seq, value)``, unchanged: no trimming, empty and
    repeated lines kept."""
    return lines.select(F.col(order_col).alias("load_seq"), F.col(line_col).alias("value"))


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP socket as a stream ``(ts, value)`` stamped with
    arrival time.  The socket source is not replayable, so it suits demos and tests;
    use the bus or a landing folder for anything that must survive restarts."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .option("includeTimestamp", "true")
        .load()
        .select(F.col("timestamp").alias("ts"), "value")
    )
