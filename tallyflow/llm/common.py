"""Table reading and small column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than space and the ASCII controls tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside the
    lambda of an array function (a plain column would be computed again for each element)."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def join_small(left: DataFrame, right: DataFrame, on, most_rows: int = 100_000, how: str = "inner") -> DataFrame:
    """Join that broadcasts ``right`` after checking that it has at most ``most_rows`` rows;
    beyond that it is an ordinary join."""
    few = right.limit(most_rows + 1).count() <= most_rows
    return left.join(F.broadcast(right) if few else right, on, how)


def in_few_tasks(stored: DataFrame, rows_each: int = 500_000) -> DataFrame:
    """A frame that is stored already, in as many tasks as its rows need, so that what follows a
    small one doesn't write a file for each of many nearly empty tasks."""
    return stored.coalesce(stored.count() // rows_each + 1)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has made and that nothing reads any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
