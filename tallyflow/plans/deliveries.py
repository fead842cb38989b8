"""Deliveries of computed results, each written to its store and read back.

Outputs go to a fresh folder under the session's checkpoint folder (the shared folder a
cluster names in ``spark.checkpoint.dir``); the functions return what reading the
written output gives, so a test of the result is a round trip through the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.binary import decimal_text_bytes, int64_bytes
from tallyflow.functions.times import grid_end
from tallyflow.operators.cells import account_cells, row_cells
from tallyflow.operators.records import keep_valid, rejects, with_account_fields
from tallyflow.plans.common import topic_records
from tallyflow.plans import duckdb_sql as q
from tallyflow.plans.records import ACCOUNT_LINE_CELLS_SQL, ACCOUNT_REJECTS_SQL, ACCOUNT_TABLE_SQL, VALID_PERSONS_SQL, parsed_persons
from tallyflow.plans.words import TAGS_WORD_COUNTS_PER_2S_SQL, tags_batch_previews, tags_word_counts_per_batch
from tallyflow.runtime import cut_lineage, scratch_path
from tallyflow.sinks.batch_files import read_keyvalue_batches, read_text_batches, write_keyvalue_batches, write_text_batches
from tallyflow.sinks.cells import CellStore
from tallyflow.sinks.tables import BatchTable
from tallyflow.sources.tables import read_account_lines
from tallyflow.streaming.closed_batches import print_each_batch


def _tags_batch_counts(spark: SparkSession, data_dir: str, batch_seconds: int) -> DataFrame:
    counts = tags_word_counts_per_batch(spark, data_dir, batch_seconds)
    return counts.withColumn("batch_ms", F.unix_millis("batch_end"))


def previewed_tags_batches(spark: SparkSession, data_dir: str, batch_seconds: int = 2, rows: int = 10) -> DataFrame:
    """Print the first ``rows`` tags word counts of each batch to the console and return them."""
    heads = cut_lineage(tags_batch_previews(spark, data_dir, batch_seconds, rows))
    print_each_batch(heads, "batch_end", "word counts")
    return heads


def tags_counts_as_text_batches(spark: SparkSession, data_dir: str, batch_seconds: int = 2,
                                prefix: str = "wordcounts", suffix: str = "txt") -> DataFrame:
    """Write each batch of tags word counts as a text folder
    ``<prefix>-<batch_ms>.<suffix>`` of ``(word,count)`` lines; return the lines read
    back as ``(batch_ms, line)``."""
    base = scratch_path(spark, "text-batches")
    write_text_batches(_tags_batch_counts(spark, data_dir, batch_seconds), base, prefix, suffix)
    return read_text_batches(spark, base, prefix, suffix)


def tags_counts_as_keyvalue_files(spark: SparkSession, data_dir: str, batch_seconds: int = 2) -> DataFrame:
    """Write each batch of tags word counts as typed files (word text, count int) in one
    folder per batch; return what reading them back gives: ``(batch_ms, word, count)``."""
    base = scratch_path(spark, "keyvalue-batches")
    counts = _tags_batch_counts(spark, data_dir, batch_seconds).withColumnRenamed("total", "count")
    write_keyvalue_batches(counts, base)
    return read_keyvalue_batches(spark, base)


def load_accounts(lines: DataFrame, store: CellStore, rejects_table: BatchTable, write_id: int, mode: str = "reject") -> None:
    """Bulk-load ``(load_seq, line)`` account lines: valid lines become cells ``CF:name``
    and ``CF:age`` under the 4-byte id key with ``version = load_seq`` (so later lines
    win), bad lines go to the rejects table with their reason (mode ``reject``) or stop
    the load (mode ``fail``)."""
    parsed = with_account_fields(lines.select("load_seq", "line")).persist()
    try:
        if mode == "reject":
            rejects_table.write(rejects(parsed).select("load_seq", "line", "reason"), write_id)
        valid = keep_valid(parsed, mode, "account line")
        cells = account_cells(valid).withColumnRenamed("load_seq", "version").withColumn("table_name", F.lit("accounts"))
        store.put(cells, write_id)
    finally:
        parsed.unpersist()


def delivered_persons(spark: SparkSession, data_dir: str, mode: str = "reject") -> DataFrame:
    """Valid persons records ``(partition, offset, ts, gender, tall, age, driver_age)``; the bad
    ones go to a rejects table with their reason (mode ``reject``) or raise (``fail``)."""
    parsed = cut_lineage(parsed_persons(spark, data_dir))
    if mode == "reject":
        BatchTable(scratch_path(spark, "person-rejects")).write(rejects(parsed).select("partition", "offset", "ts", "text", "reason"), 0)
    return keep_valid(parsed, mode, "person record").select("partition", "offset", "ts", "gender", "tall", "age", "driver_age")


def read_account_table(spark: SparkSession, store: CellStore) -> DataFrame:
    """Accounts from the store's current cells: ``(id, name, age, load_seq, row_key)``."""
    from tallyflow.plans.cells import accounts_view

    view = accounts_view(store.current(spark))
    return view.select("id", "name", "age", F.col("name_version").alias("load_seq"), "row_key")


def loaded_account_table(spark: SparkSession, data_dir: str, mode: str = "reject") -> DataFrame:
    """Load the account lines into a fresh cell store and read the account table back."""
    root = scratch_path(spark, "account-load")
    store, bad = CellStore(f"{root}/store"), BatchTable(f"{root}/rejects")
    load_accounts(read_account_lines(spark, data_dir), store, bad, 0, mode)
    return read_account_table(spark, store)


def account_cells_loaded_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid account lines into a cell store twice and read the current cells
    back: ``(row_key, family, qualifier, value, version)``; the second write changes
    nothing."""
    root = scratch_path(spark, "account-cells")
    store, bad = CellStore(f"{root}/store"), BatchTable(f"{root}/rejects")
    lines = read_account_lines(spark, data_dir)
    load_accounts(lines, store, bad, 0)
    load_accounts(lines, store, bad, 1)
    return store.current(spark).select("row_key", "family", "qualifier", "value", "version")


def delivered_account_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the bad account lines to a rejects table while good lines load, and read
    the rejects back: ``(load_seq, line, reason)``."""
    root = scratch_path(spark, "account-rejects")
    store, bad = CellStore(f"{root}/store"), BatchTable(f"{root}/rejects")
    load_accounts(read_account_lines(spark, data_dir), store, bad, 0)
    return bad.read(spark).select("load_seq", "line", "reason")


def message_counts_as_time_cells(spark: SparkSession, data_dir: str, batch_seconds: int = 2) -> DataFrame:
    """Append one cell per tumbling batch holding the number of records received in it
    (``pv1:pv``, decimal text) under the batch end's 8-byte epoch-ms key, and read the
    cells back.  The key and value depend only on the batch, so a retry writes the same
    cell."""
    root = scratch_path(spark, "time-cells")
    store = CellStore(root)
    recs = topic_records(spark, data_dir, None, ("topic", "partition", "offset", "timestamp"))
    counts = recs.select(grid_end(F.col("timestamp"), batch_seconds).alias("window_end")).groupBy("window_end").count()
    cells = row_cells(
        counts.withColumn("version", F.unix_millis("window_end")),
        int64_bytes(F.unix_millis("window_end")), "pv1", {"pv": decimal_text_bytes(F.col("count"))}, keep=["version"],
    ).withColumn("table_name", F.lit("record_counts"))
    store.put(cells, 0)
    return store.current(spark).select(
        F.timestamp_millis(F.col("version")).alias("window_end"), "row_key", "family", "qualifier", "value"
    )


TAGS_COUNTS_AS_TEXT_BATCHES_SQL = f"""
SELECT epoch_ms(batch_end) AS batch_ms, '(' || word || ',' || CAST(total AS VARCHAR) || ')' AS line
FROM ({TAGS_WORD_COUNTS_PER_2S_SQL})"""

TAGS_COUNTS_AS_KEYVALUE_FILES_SQL = f"""
SELECT epoch_ms(batch_end) AS batch_ms, word, CAST(total AS INTEGER) AS count FROM ({TAGS_WORD_COUNTS_PER_2S_SQL})"""

DELIVERED_PERSONS_SQL = VALID_PERSONS_SQL

LOADED_ACCOUNT_TABLE_SQL = ACCOUNT_TABLE_SQL

ACCOUNT_CELLS_LOADED_TWICE_SQL = f"""
SELECT row_key, family, qualifier, arg_max(value, load_seq) AS value, max(load_seq) AS version
FROM ({ACCOUNT_LINE_CELLS_SQL}) GROUP BY row_key, family, qualifier"""

DELIVERED_ACCOUNT_REJECTS_SQL = ACCOUNT_REJECTS_SQL

MESSAGE_COUNTS_AS_TIME_CELLS_SQL = f"""
SELECT make_timestamp(e) AS window_end, lpad(hex(e // 1000), 16, '0') AS row_key, 'pv1' AS family, 'pv' AS qualifier,
       hex(encode(CAST(count(*) AS VARCHAR))) AS value
FROM (SELECT {q.grid_end_us('epoch_us("timestamp")', 2)} AS e FROM ({q.records(None)})) GROUP BY e"""
