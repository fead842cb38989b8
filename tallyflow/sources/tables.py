"""Fixed schemas of the stored inputs and readers for them.

Schemas are declared, never inferred, so a reader sees the same columns whether the
folder holds one file or thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

FILE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("modified", T.TimestampType()),
    ]
)

ACCOUNT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("load_seq", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CELL_PUTS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.BinaryType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("version", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

SCHEMAS = {
    "messages": MESSAGES_SCHEMA,
    "file_lines": FILE_LINES_SCHEMA,
    "account_lines": ACCOUNT_LINES_SCHEMA,
    "cell_puts": CELL_PUTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (``<data_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_lines")


def read_account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_lines")


def read_cell_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_puts")
