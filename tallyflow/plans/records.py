"""Delimited account lines, person records and JSON payloads: parsing, rejects,
summaries and the cells they load into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.binary import int64_bytes
from tallyflow.functions.text import utf8_text
from tallyflow.functions.times import grid_end
from tallyflow.operators.approx import approx_quantiles
from tallyflow.operators.cells import account_cells
from tallyflow.operators.payloads import parse_payloads
from tallyflow.operators.records import keep_valid, rejects, with_account_fields, with_person_fields
from tallyflow.plans import duckdb_sql as q
from tallyflow.plans.common import topic_records
from tallyflow.sources.files import lines_in_load_order
from tallyflow.sources.tables import read_account_lines

# --- accounts -----------------------------------------------------------------------

def account_lines_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bounded set of account lines as a dataset ``(load_seq, value)``, unchanged."""
    return lines_in_load_order(read_account_lines(spark, data_dir))


ACCOUNT_LINES_IN_ORDER_SQL = "SELECT load_seq, line AS value FROM account_lines"


def parsed_account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account lines with ``id``, ``name``, ``age`` and a ``reason`` (null when good)."""
    return with_account_fields(read_account_lines(spark, data_dir).select("load_seq", "line"))


def valid_accounts(spark: SparkSession, data_dir: str, mode: str = "reject") -> DataFrame:
    """Valid account lines as typed rows ``(load_seq, id, name, age)``; duplicates and
    updates are kept.  ``mode="fail"`` raises on the first bad line instead."""
    return keep_valid(parsed_account_lines(spark, data_dir), mode, "account line").select("load_seq", "id", "name", "age")


def account_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad account lines, unchanged, with the first failed check as ``reason``."""
    return rejects(parsed_account_lines(spark, data_dir)).select("load_seq", "line", "reason")


def account_table(spark: SparkSession, data_dir: str, mode: str = "reject") -> DataFrame:
    """The account table after a bulk load: per id the valid line with the greatest
    ``load_seq``, with its 4-byte big-endian row key."""
    valid = valid_accounts(spark, data_dir, mode)
    latest = valid.groupBy("id").agg(F.max(F.struct("load_seq", "name", "age")).alias("_l"))
    cells_key = account_cells(latest.select("id", "_l.name", "_l.age", "_l.load_seq"), keep=["id", "name", "age", "load_seq"])
    return cells_key.filter(F.col("qualifier") == "name").select("id", "name", "age", "load_seq", "row_key")


def account_line_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid account line as two cells, ``CF:name`` and ``CF:age``, under its 4-byte
    id key."""
    return account_cells(valid_accounts(spark, data_dir)).select("load_seq", "row_key", "family", "qualifier", "value")


_INT = "' *[+-]?[0-9]+ *'"


def _strict_int_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_INT}) THEN TRY_CAST(trim({x}) AS INTEGER) END"


_ACCOUNT_FIELDS = f"""
SELECT load_seq, line, f, {_strict_int_sql('f[1]')} AS id, f[2] AS name, {_strict_int_sql('f[3]')} AS age
FROM (SELECT load_seq, line, {q.java_split('line', ',')} AS f FROM account_lines)"""

_ACCOUNT_REASONS = f"""
SELECT *, CASE WHEN len(f) < 3 THEN 'too_few_fields' WHEN id IS NULL THEN 'bad_id'
               WHEN age IS NULL THEN 'bad_age' END AS reason
FROM ({_ACCOUNT_FIELDS})"""

VALID_ACCOUNTS_SQL = f"SELECT load_seq, id, name, age FROM ({_ACCOUNT_REASONS}) WHERE reason IS NULL"
ACCOUNT_REJECTS_SQL = f"SELECT load_seq, line, reason FROM ({_ACCOUNT_REASONS}) WHERE reason IS NOT NULL"
ACCOUNT_TABLE_SQL = f"""
SELECT id, arg_max(name, load_seq) AS name, arg_max(age, load_seq) AS age, max(load_seq) AS load_seq,
       right(lpad(hex(CAST(id AS BIGINT)), 16, '0'), 8) AS row_key
FROM ({VALID_ACCOUNTS_SQL}) GROUP BY id"""
ACCOUNT_LINE_CELLS_SQL = f"""
SELECT load_seq, right(lpad(hex(CAST(id AS BIGINT)), 16, '0'), 8) AS row_key, 'CF' AS family, 'name' AS qualifier, hex(encode(name)) AS value FROM ({VALID_ACCOUNTS_SQL})
UNION ALL
SELECT load_seq, right(lpad(hex(CAST(id AS BIGINT)), 16, '0'), 8), 'CF', 'age', right(lpad(hex(CAST(age AS BIGINT)), 16, '0'), 8) FROM ({VALID_ACCOUNTS_SQL})"""


# --- persons ------------------------------------------------------------------------

def _person_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = topic_records(spark, data_dir, "persons").filter(F.col("value").isNotNull())
    return recs.select("partition", "offset", F.col("timestamp").alias("ts"), utf8_text(F.col("value")).alias("text"))


def parsed_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons records with typed fields and a ``reason`` (null when good)."""
    return with_person_fields(_person_texts(spark, data_dir))


def valid_persons(spark: SparkSession, data_dir: str, mode: str = "reject") -> DataFrame:
    """Valid persons records ``(partition, offset, ts, gender, tall, age, driver_age)``."""
    return keep_valid(parsed_persons(spark, data_dir), mode, "person record").select(
        "partition", "offset", "ts", "gender", "tall", "age", "driver_age"
    )


def person_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad persons records with their body and the first failed check as reason."""
    return rejects(parsed_persons(spark, data_dir)).select("partition", "offset", "ts", "text", "reason")


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected account lines and person records counted by source and reason."""
    accounts = account_rejects(spark, data_dir).select(F.lit("account_lines").alias("source"), "reason")
    persons = person_rejects(spark, data_dir).select(F.lit("persons").alias("source"), "reason")
    return accounts.unionByName(persons).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def person_height_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender: the exact count of valid records and approximate median and 90th
    percentile of height."""
    return approx_quantiles(
        valid_persons(spark, data_dir), ["gender"], "tall", {"p50_tall": 0.5, "p90_tall": 0.9}, "records"
    )


def valid_person_counts_per_batch(spark: SparkSession, data_dir: str, batch_seconds: int = 2) -> DataFrame:
    """Valid persons records counted per tumbling batch, as the time-keyed cell rows of
    the record-count series: 8-byte big-endian epoch-ms row key and the count as decimal
    text.  Batches without valid records give no row."""
    counts = (
        valid_persons(spark, data_dir)
        .select(grid_end(F.col("ts"), batch_seconds).alias("window_end"))
        .groupBy("window_end").agg(F.count(F.lit(1)).alias("_n"))
    )
    return counts.select(
        "window_end", int64_bytes(F.unix_millis("window_end")).alias("row_key"), F.col("_n").cast("string").alias("pv")
    )


_DEC = "' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *'"


def _strict_double_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, {_DEC}) AND isfinite(TRY_CAST(trim({x}) AS DOUBLE)) "
        f"THEN TRY_CAST(trim({x}) AS DOUBLE) END"
    )


_PERSON_FIELDS = f"""
SELECT partition, "offset", ts, f, f[1] AS gender, {_strict_double_sql('f[2]')} AS tall,
       {_strict_int_sql('f[3]')} AS age, {_strict_double_sql('f[4]')} AS driver_age
FROM (SELECT partition, "offset", "timestamp" AS ts, {q.java_split(q.utf8_decode('value'), ',')} AS f
      FROM ({q.records('persons')}) WHERE value IS NOT NULL)"""

_PERSON_REASONS = f"""
SELECT *, CASE WHEN len(f) < 4 THEN 'too_few_fields' WHEN tall IS NULL THEN 'bad_tall'
               WHEN age IS NULL THEN 'bad_age' WHEN driver_age IS NULL THEN 'bad_driver_age' END AS reason
FROM ({_PERSON_FIELDS})"""

VALID_PERSONS_SQL = f"""
SELECT partition, "offset", make_timestamp(epoch_us(ts)) AS ts, gender, tall, age, driver_age
FROM ({_PERSON_REASONS}) WHERE reason IS NULL"""

REJECT_COUNTS_SQL = f"""
SELECT 'account_lines' AS source, reason, CAST(count(*) AS BIGINT) AS rejects FROM ({ACCOUNT_REJECTS_SQL}) GROUP BY reason
UNION ALL
SELECT 'persons', reason, CAST(count(*) AS BIGINT) FROM ({_PERSON_REASONS}) WHERE reason IS NOT NULL GROUP BY reason"""

VALID_PERSON_COUNTS_PER_BATCH_SQL = f"""
SELECT make_timestamp(e) AS window_end, lpad(hex(e // 1000), 16, '0') AS row_key, CAST(count(*) AS VARCHAR) AS pv
FROM (SELECT {q.grid_end_us('epoch_us(ts)', 2)} AS e FROM ({_PERSON_REASONS}) WHERE reason IS NULL)
GROUP BY e"""


# --- payloads -----------------------------------------------------------------------

def parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON object in each payloads record as ``(valid, user, action, n, tags)``."""
    recs = topic_records(spark, data_dir, "payloads").filter(F.col("value").isNotNull())
    texts = recs.select("partition", "offset", F.col("timestamp").alias("ts"), utf8_text(F.col("value")).alias("text"))
    return parse_payloads(texts)


def payload_action_counts(spark: SparkSession, data_dir: str, window_seconds: int = 600) -> DataFrame:
    """Valid payload events with an action, per tumbling window and action: the number
    of events and the sum of their integer ``n`` (null when none has one)."""
    p = parsed_payloads(spark, data_dir).filter(F.col("valid") & F.col("action").isNotNull())
    return (
        p.select(grid_end(F.col("ts"), window_seconds).alias("window_end"), "action", "n")
        .groupBy("window_end", "action")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("n").alias("sum_n"))
    )


def payload_tag_counts(spark: SparkSession, data_dir: str, window_seconds: int = 600) -> DataFrame:
    """Tag occurrences inside payload ``tags`` arrays, per tumbling window and tag."""
    p = parsed_payloads(spark, data_dir).filter(F.col("tags").isNotNull())
    return (
        p.select(grid_end(F.col("ts"), window_seconds).alias("window_end"), F.explode("tags").alias("tag"))
        .groupBy("window_end", "tag")
        .agg(F.count(F.lit(1)).alias("total"))
    )


_PAYLOAD_TEXT = f"""
SELECT partition, "offset", "timestamp" AS ts, {q.utf8_decode('value')} AS text
FROM ({q.records('payloads')}) WHERE value IS NOT NULL"""

_PAYLOAD_FIELDS = f"""
SELECT partition, "offset", ts, valid,
       CASE WHEN json_type(j, '$.user') = 'VARCHAR' THEN j ->> '$.user' END AS "user",
       CASE WHEN json_type(j, '$.action') = 'VARCHAR' THEN j ->> '$.action' END AS action,
       CASE WHEN json_type(j, '$.n') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.n' AS BIGINT) END AS n,
       CASE WHEN json_type(j, '$.tags') = 'ARRAY'
                 AND coalesce(list_bool_and(list_transform(json_extract(j, '$.tags[*]'), lambda x: json_type(x) = 'VARCHAR')), true)
            THEN CAST(json_extract_string(j, '$.tags[*]') AS VARCHAR[]) END AS tags
FROM (SELECT *, CASE WHEN valid THEN text END AS j
      FROM (SELECT *, coalesce(json_valid(text) AND json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT', false) AS valid
            FROM ({_PAYLOAD_TEXT})))"""

PARSED_PAYLOADS_SQL = f"""
SELECT partition, "offset", make_timestamp(epoch_us(ts)) AS ts, valid, "user", action, n, tags FROM ({_PAYLOAD_FIELDS})"""

PAYLOAD_ACTION_COUNTS_SQL = f"""
SELECT make_timestamp({q.grid_end_us('epoch_us(ts)', 600)}) AS window_end, action, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(n) AS BIGINT) AS sum_n
FROM ({_PAYLOAD_FIELDS}) WHERE valid AND action IS NOT NULL GROUP BY 1, 2"""

PAYLOAD_TAG_COUNTS_SQL = f"""
SELECT make_timestamp({q.grid_end_us('epoch_us(ts)', 600)}) AS window_end, tag, CAST(count(*) AS BIGINT) AS total
FROM (SELECT ts, unnest(tags) AS tag FROM ({_PAYLOAD_FIELDS}) WHERE tags IS NOT NULL) GROUP BY 1, 2"""
