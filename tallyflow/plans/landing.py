"""Lines of text files dropped into a landing folder, timed by their file's modification
time.  Every line counts, including files dropped twice under another path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.tokenize import tokenize
from tallyflow.operators.windows import tumbling_counts, tumbling_row_counts
from tallyflow.plans import duckdb_sql as q
from tallyflow.sources.files import lines_from_table
from tallyflow.sources.tables import read_file_lines


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored landed lines as ``(path, line_no, ts, value)``, unchanged."""
    return lines_from_table(read_file_lines(spark, data_dir))


LANDED_LINES_SQL = "SELECT path, line_no, make_timestamp(epoch_us(modified)) AS ts, line AS value FROM file_lines"


def line_word_counts(lines: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Space-separated words of lines ``(ts, value)`` counted per tumbling batch."""
    words = tokenize(lines.select("ts", F.col("value").alias("text")), " ", keep=("ts",))
    return tumbling_counts(words, "ts", batch_seconds, "word", "batch_end")


def landed_word_counts_per_batch(spark: SparkSession, data_dir: str, batch_seconds: int = 5) -> DataFrame:
    """Words of landed lines counted per tumbling batch of file time."""
    return line_word_counts(landed_lines(spark, data_dir), batch_seconds)


def landed_lines_per_batch(spark: SparkSession, data_dir: str, batch_seconds: int = 5) -> DataFrame:
    """All landed lines (empty ones included) counted per tumbling batch of file time."""
    return tumbling_row_counts(landed_lines(spark, data_dir), "ts", batch_seconds, "batch_end", "lines")


LANDED_WORD_COUNTS_PER_BATCH_SQL = f"""
SELECT make_timestamp({q.grid_end_us('ts_us', 5)}) AS batch_end, word, CAST(count(*) AS BIGINT) AS total
FROM (SELECT epoch_us(modified) AS ts_us, unnest({q.java_split('line', ' ')}) AS word FROM file_lines)
GROUP BY ALL"""

LANDED_LINES_PER_BATCH_SQL = f"""
SELECT make_timestamp({q.grid_end_us('epoch_us(modified)', 5)}) AS batch_end, CAST(count(*) AS BIGINT) AS lines
FROM file_lines GROUP BY 1"""
