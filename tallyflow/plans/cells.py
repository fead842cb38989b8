"""Reading the wide-column store: every version, a point in time, the current cells and
typed views of each table layout.

Layouts: ``word_counts`` (UTF-8 word key, ``data:num`` 8-byte count), ``top_words``
(decimal rank key, ``pv1:word`` UTF-8 and ``pv1:count`` decimal text), ``accounts``
(4-byte id key, ``CF:name`` UTF-8, ``CF:age`` 4-byte) and ``record_counts`` (8-byte
epoch-ms key, ``pv1:pv`` decimal text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.binary import bytes_to_int32, bytes_to_int64, decimal_text_to_long, int32_bytes, utf8_bytes
from tallyflow.functions.text import utf8_text
from tallyflow.operators.cells import CELL, cell_versions, cells_as_of, current_cells, non_empty_keys, pivot_qualifiers, word_count_cells
from tallyflow.plans.records import ACCOUNT_TABLE_SQL, account_table
from tallyflow.plans.sliding import TAGS_SLIDING_COUNT_CHANGES_SQL, tags_sliding_count_changes
from tallyflow.runtime import cut_lineage, scratch_path
from tallyflow.sinks.cells import CellStore
from tallyflow.sources.tables import read_cell_puts

AS_OF_VERSION = 1772442000000  # 2026-03-02 09:00:00 UTC in epoch ms


def stored_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged puts with a usable row key."""
    return non_empty_keys(read_cell_puts(spark, data_dir))


def all_cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored version of every cell, newest first (``age_rank`` 1)."""
    return cell_versions(stored_puts(spark, data_dir)).select(*CELL, "version", "value", "age_rank")


def store_as_of(spark: SparkSession, data_dir: str, as_of_version: int = AS_OF_VERSION) -> DataFrame:
    """The store as it stood at ``as_of_version``."""
    return cells_as_of(stored_puts(spark, data_dir), as_of_version).select(*CELL, "value", "version")


def current_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current value of every cell."""
    return current_cells(stored_puts(spark, data_dir)).select(*CELL, "value", "version")


def _current_family(cells: DataFrame, table: str, family: str) -> DataFrame:
    return cells.filter((F.col("table_name") == table) & (F.col("family") == family))


def word_counts_view(cells: DataFrame) -> DataFrame:
    """``word_counts`` cells as ``(word, total, version)``; zero totals are kept."""
    c = _current_family(cells, "word_counts", "data").filter(F.col("qualifier") == "num")
    return c.select(utf8_text(F.col("row_key")).alias("word"), bytes_to_int64(F.col("value")).alias("total"), "version")


def accounts_view(cells: DataFrame) -> DataFrame:
    """``accounts`` cells as typed rows ``(row_key, id, name, age, name_version, age_version)``."""
    c = _current_family(cells, "accounts", "CF")
    p = pivot_qualifiers(c.filter(F.col("qualifier").isin("name", "age")), ["name", "age"])
    return p.select(
        "row_key",
        bytes_to_int32(F.col("row_key")).alias("id"),
        utf8_text(F.col("name.value")).alias("name"),
        bytes_to_int32(F.col("age.value")).alias("age"),
        F.col("name.version").alias("name_version"),
        F.col("age.version").alias("age_version"),
    )


def top_words_view(cells: DataFrame) -> DataFrame:
    """``top_words`` cells as ``(rank, word, total, word_version, total_version)``; the
    versions show which window each cell came from."""
    c = _current_family(cells, "top_words", "pv1")
    p = pivot_qualifiers(c, ["word", "count"])  # keys that hold neither are rows of nulls
    return p.select(
        decimal_text_to_long(F.col("row_key")).cast("int").alias("rank"),
        utf8_text(F.col("word.value")).alias("word"),
        decimal_text_to_long(F.col("count.value")).alias("total"),
        F.col("word.version").alias("word_version"),
        F.col("count.version").alias("total_version"),
    )


def record_counts_view(cells: DataFrame) -> DataFrame:
    """``record_counts`` cells as a time series ``(window_end, pv, version)``."""
    c = _current_family(cells, "record_counts", "pv1").filter(F.col("qualifier") == "pv")
    return c.select(
        F.timestamp_millis(bytes_to_int64(F.col("row_key"))).alias("window_end"),
        decimal_text_to_long(F.col("value")).alias("pv"),
        "version",
    )


def current_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current word-count table as words, counts and versions."""
    return word_counts_view(current_store(spark, data_dir))


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current account table as typed account rows."""
    return accounts_view(current_store(spark, data_dir))


def current_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current top-words table as ranks, words and counts with the window each cell came from."""
    return top_words_view(current_store(spark, data_dir))


def current_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current time-keyed record-count table as a time series."""
    return record_counts_view(current_store(spark, data_dir))


def compacted_store(spark: SparkSession, data_dir: str, horizon: int = AS_OF_VERSION) -> DataFrame:
    """Load the logged puts into a store, compact it for readers as of ``horizon`` or later
    and read the new store's puts back."""
    root = scratch_path(spark, "compaction")
    store = CellStore(f"{root}/store")
    store.put(read_cell_puts(spark, data_dir), 0)
    return store.compact_into(spark, f"{root}/compacted", horizon).puts(spark).select(*CELL, "version", "value")


def word_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each word's cell in the live count table ``(word, version, window_end,
    total)``, read back from the store; differences from the change log are reported on the
    console."""
    changes = cut_lineage(tags_sliding_count_changes(spark, data_dir).filter("word != ''"))
    store = CellStore(scratch_path(spark, "word-count-history"))
    store.put(word_count_cells(changes.withColumn("version", F.unix_millis("window_end"))), 0)
    history = word_counts_view(store.versions(spark)).select("word", "version", F.timestamp_millis("version").alias("window_end"), "total")
    stored = history.select("window_end", "word", "total")
    differences = changes.exceptAll(stored).count() + stored.exceptAll(changes).count()
    print(f"word count history: {differences} rows differ from the change log")
    return history


def account_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts on which the store and the account files disagree, with both sides' values:
    ``missing`` from the store, ``extra`` there, or ``different``."""
    files = account_table(spark, data_dir).select("row_key", F.col("name").alias("file_name"), F.col("age").alias("file_age"), F.lit(True).alias("in_files"))
    cells = _current_family(current_store(spark, data_dir), "accounts", "CF").filter(F.col("qualifier").isin("name", "age"))
    stored = pivot_qualifiers(cells, ["name", "age"]).select("row_key", F.col("name.value").alias("n"), F.col("age.value").alias("a"), F.lit(True).alias("in_store"))
    agree = F.coalesce((F.col("n") == utf8_bytes(F.col("file_name"))) & (F.col("a") == int32_bytes(F.col("file_age"))), F.lit(False))
    status = F.when(F.col("in_store").isNull(), "missing").when(F.col("in_files").isNull(), "extra").when(~agree, "different")
    return files.join(stored, "row_key", "full").withColumn("status", status).filter("status is not null").select(
        "row_key", "status", "file_name", "file_age", utf8_text(F.col("n")).alias("stored_name"), bytes_to_int32(F.col("a")).alias("stored_age"))


_PUTS = "SELECT DISTINCT * FROM cell_puts WHERE octet_length(row_key) > 0"

ALL_CELL_VERSIONS_SQL = f"""
SELECT table_name, hex(row_key) AS row_key, family, qualifier, version, hex(max(value)) AS value,
       CAST(row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC) AS INTEGER) AS age_rank
FROM ({_PUTS}) GROUP BY table_name, row_key, family, qualifier, version"""


def _latest_sql(where: str) -> str:
    return f"""
SELECT table_name, row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn
  FROM ({_PUTS}) {where}) WHERE rn = 1"""


_CURRENT = _latest_sql("")

STORE_AS_OF_SQL = f"""
SELECT table_name, hex(row_key) AS row_key, family, qualifier, hex(value) AS value, version
FROM ({_latest_sql(f'WHERE version <= {AS_OF_VERSION}')})"""

CURRENT_STORE_SQL = f"""
SELECT table_name, hex(row_key) AS row_key, family, qualifier, hex(value) AS value, version FROM ({_CURRENT})"""


def _be_signed_sql(blob: str, nbytes: int) -> str:
    bits = nbytes * 8
    u = f"CAST(('0x' || hex({blob}))::UHUGEINT AS HUGEINT)"
    return f"CASE WHEN octet_length({blob}) = {nbytes} THEN CAST(CASE WHEN {u} >= (CAST(1 AS HUGEINT) << {bits - 1}) THEN {u} - (CAST(1 AS HUGEINT) << {bits}) ELSE {u} END AS BIGINT) END"


def _decimal_sql(blob: str) -> str:
    from tallyflow.plans.duckdb_sql import utf8_decode

    s = utf8_decode(blob)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"


def _utf8(blob: str) -> str:
    from tallyflow.plans.duckdb_sql import utf8_decode

    return utf8_decode(blob)


CURRENT_WORD_COUNTS_SQL = f"""
SELECT {_utf8('row_key')} AS word, {_be_signed_sql('value', 8)} AS total, version
FROM ({_CURRENT}) WHERE table_name = 'word_counts' AND family = 'data' AND qualifier = 'num'"""

CURRENT_ACCOUNTS_SQL = f"""
WITH c AS (SELECT * FROM ({_CURRENT}) WHERE table_name = 'accounts' AND family = 'CF' AND qualifier IN ('name', 'age'))
SELECT hex(row_key) AS row_key, CAST({_be_signed_sql('row_key', 4)} AS INTEGER) AS id,
       {_utf8("max(CASE WHEN qualifier = 'name' THEN value END)")} AS name,
       CAST({_be_signed_sql("max(CASE WHEN qualifier = 'age' THEN value END)", 4)} AS INTEGER) AS age,
       max(CASE WHEN qualifier = 'name' THEN version END) AS name_version,
       max(CASE WHEN qualifier = 'age' THEN version END) AS age_version
FROM c GROUP BY row_key"""

CURRENT_TOP_WORDS_SQL = f"""
WITH c AS (SELECT * FROM ({_CURRENT}) WHERE table_name = 'top_words' AND family = 'pv1')
SELECT CAST({_decimal_sql('row_key')} AS INTEGER) AS rank,
       {_utf8("max(CASE WHEN qualifier = 'word' THEN value END)")} AS word,
       {_decimal_sql("max(CASE WHEN qualifier = 'count' THEN value END)")} AS total,
       max(CASE WHEN qualifier = 'word' THEN version END) AS word_version,
       max(CASE WHEN qualifier = 'count' THEN version END) AS total_version
FROM c GROUP BY row_key"""

CURRENT_RECORD_COUNTS_SQL = f"""
SELECT make_timestamp({_be_signed_sql('row_key', 8)} * 1000) AS window_end, {_decimal_sql('value')} AS pv, version
FROM ({_CURRENT}) WHERE table_name = 'record_counts' AND family = 'pv1' AND qualifier = 'pv'"""

COMPACTED_STORE_SQL = f"""
SELECT table_name, hex(row_key) AS row_key, family, qualifier, version, hex(max(value)) AS value
FROM ({_PUTS}) p WHERE version > {AS_OF_VERSION} OR version = (
  SELECT max(version) FROM cell_puts o WHERE o.version <= {AS_OF_VERSION} AND o.table_name = p.table_name
    AND o.row_key = p.row_key AND o.family = p.family AND o.qualifier = p.qualifier)
GROUP BY table_name, p.row_key, family, qualifier, version"""

WORD_COUNT_HISTORY_SQL = f"""
SELECT word, epoch_ms(window_end) AS version, window_end, total FROM ({TAGS_SLIDING_COUNT_CHANGES_SQL}) WHERE word <> ''"""

ACCOUNT_DIFFERENCES_SQL = f"""
WITH f AS ({ACCOUNT_TABLE_SQL}),
s AS (SELECT hex(row_key) AS row_key, max(CASE WHEN qualifier = 'name' THEN value END) AS n, max(CASE WHEN qualifier = 'age' THEN value END) AS a
      FROM ({_CURRENT}) WHERE table_name = 'accounts' AND family = 'CF' AND qualifier IN ('name', 'age') GROUP BY ALL)
SELECT coalesce(f.row_key, s.row_key) AS row_key,
       CASE WHEN s.row_key IS NULL THEN 'missing' WHEN f.row_key IS NULL THEN 'extra' ELSE 'different' END AS status,
       f.name AS file_name, f.age AS file_age, {_utf8('s.n')} AS stored_name, CAST({_be_signed_sql('s.a', 4)} AS INTEGER) AS stored_age
FROM f FULL JOIN s ON f.row_key = s.row_key
WHERE f.row_key IS NULL OR s.row_key IS NULL OR hex(s.n) IS DISTINCT FROM hex(encode(f.name))
   OR hex(s.a) IS DISTINCT FROM right(lpad(hex(CAST(f.age AS BIGINT)), 16, '0'), 8)"""
