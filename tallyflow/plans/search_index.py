"""A keyed index over landed files: for any word, the files that hold it and how much it tells
about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.binary import bytes_to_int32, bytes_to_int64, int32_bytes, int64_bytes, utf8_bytes
from tallyflow.functions.text import utf8_text
from tallyflow.operators.tokenize import tokenize
from tallyflow.plans import duckdb_sql as q
from tallyflow.runtime import scratch_path
from tallyflow.sinks.cells import CellStore
from tallyflow.sources.tables import read_file_lines

INDEX, FILES = "search_index", "indexed_files"


def build_index(lines: DataFrame, store: CellStore, write_id: int = 0) -> None:
    """Index the space-separated words of lines ``(path, line_no, line)``.

    Table ``search_index`` has a row for each word and in it a cell for each file that holds
    it: the word's occurrences, its first line and the number of files with the word.
    Table ``indexed_files`` has a row for each file, also for those without words.
    """
    words = tokenize(lines, " ", "line", ("path", "line_no")).filter("word != ''")
    in_files = words.groupBy("word", "path").agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line"))
    spread = in_files.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    entry = F.concat(int64_bytes(F.col("occurrences")), int32_bytes(F.col("first_line")), int64_bytes(F.col("files")))
    entries = in_files.join(spread, "word").select(F.lit(INDEX).alias("table_name"), utf8_bytes(F.col("word")).alias("row_key"), F.col("path").alias("qualifier"), entry.alias("value"))
    files = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(FILES).alias("table_name"), utf8_bytes(F.col("path")).alias("row_key"), F.lit("lines").alias("qualifier"), int64_bytes(F.col("n")).alias("value"))
    store.put(entries.unionByName(files).withColumns({"family": F.lit("data"), "version": F.lit(write_id).cast("bigint")}), write_id)


def search(spark: SparkSession, store: CellStore, word: str | None = None) -> DataFrame:
    """The files that hold ``word``, or all words' files: ``(row_key, word, path, occurrences,
    first_line, files, weight)``.  ``weight`` is the occurrences times the natural logarithm
    of all files over those with the word, 0 for a word that every file holds."""
    cells = store.current(spark)
    entries = cells.filter(F.col("table_name") == INDEX)
    if word is not None:
        entries = entries.filter(F.col("row_key") == F.lit(word.encode("utf-8")))
    n_files = cells.filter(F.col("table_name") == FILES).agg(F.count(F.lit(1)).alias("n_files"))  # a single row
    part = lambda start, length: F.substring("value", start, length)
    read = entries.select("row_key", utf8_text(F.col("row_key")).alias("word"), F.col("qualifier").alias("path"), bytes_to_int64(part(1, 8)).alias("occurrences"),
                          bytes_to_int32(part(9, 4)).alias("first_line"), bytes_to_int64(part(13, 8)).alias("files"))
    return read.crossJoin(F.broadcast(n_files)).withColumn("weight", F.col("occurrences") * F.log(F.col("n_files") / F.col("files"))).drop("n_files")


def indexed_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all landed files in a new store and read the index back."""
    store = CellStore(scratch_path(spark, "search-index"))
    build_index(read_file_lines(spark, data_dir), store)
    return search(spark, store)


SEARCH_INDEX_SQL = f"""
WITH words AS (SELECT path, line_no, unnest({q.java_split('line', ' ')}) AS word FROM file_lines),
entries AS (SELECT word, path, CAST(count(*) AS BIGINT) AS occurrences, min(line_no) AS first_line FROM words WHERE word <> '' GROUP BY ALL)
SELECT hex(encode(word)) AS row_key, word, path, occurrences, first_line, count(*) OVER (PARTITION BY word) AS files,
       occurrences * ln((SELECT count(DISTINCT path) FROM file_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM entries"""
