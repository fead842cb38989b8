"""Account files loaded one after another into one keyed table, with a log of what each changed.

Every file is a write of its own in the store and replaces only what it wrote before, so
earlier loads stay and loading a file again adds nothing.  The log is read from the
stored versions: each load's line of an account is compared with the line before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.binary import bytes_to_int32, utf8_bytes
from tallyflow.functions.text import utf8_text
from tallyflow.operators.cells import account_cells, row_cells
from tallyflow.operators.records import keep_valid, rejects, with_account_fields
from tallyflow.plans.records import VALID_ACCOUNTS_SQL
from tallyflow.runtime import scratch_path
from tallyflow.sinks.cells import CellStore
from tallyflow.sources.tables import read_account_lines

#: Positions in load order that are compared together in one task.
BLOCK = 1 << 20


def load_account_files(lines: DataFrame, store: CellStore, rejects_dir: str) -> None:
    """Load account lines ``(load_seq, source_file, line)`` of one or more files: valid ones as
    cells ``CF:name`` and ``CF:age`` under the 4-byte id, with the file's name in table
    ``account_loads`` beside them, bad ones with their reason to ``rejects_dir``."""
    load = F.xxhash64("source_file")
    parsed = with_account_fields(lines.select("load_seq", "source_file", "line")).withColumn("load", load).persist()
    try:
        bad = rejects(parsed).select("load_seq", "source_file", "line", "reason", "load")
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(rejects_dir)
        valid = keep_valid(parsed, "reject", "account line")
        cells = account_cells(valid, keep=["load_seq", "load", "id", "source_file"]).withColumn("table_name", F.lit("accounts"))
        ages = cells.filter("qualifier = 'age'").drop("family", "qualifier", "value", "table_name")
        files = row_cells(ages, F.col("row_key"), "CF", {"source_file": utf8_bytes(F.col("source_file"))}, keep=["load_seq", "load"])
        both = cells.drop("id", "source_file").unionByName(files.withColumn("table_name", F.lit("account_loads")))
        store.put_by(both.withColumnRenamed("load_seq", "version"), "load")
    finally:
        parsed.unpersist()


def account_load_log(puts: DataFrame) -> DataFrame:
    """Every line that created or changed an account, from all stored puts: ``(load_seq,
    source_file, id, action, old_name, old_age, name, age)``.

    An account's lines are compared within blocks of the load order, and a block's first
    line with the last line of the account's block before it, so that no task holds all
    lines of an account that changes all the time.
    """
    def cell(name: str):
        return F.max(F.when(F.col("qualifier") == name, F.col("value")))

    stored = puts.filter(F.col("table_name").isin("accounts", "account_loads")).groupBy("row_key", F.col("version").alias("load_seq"))
    lines = stored.agg(cell("name").alias("name"), cell("age").alias("age"), cell("source_file").alias("source_file"))
    lines = lines.withColumns({"block": F.floor(F.col("load_seq") / BLOCK), "line": F.struct("load_seq", "name", "age")})
    blocks = lines.groupBy("row_key", "block").agg(F.max("line").alias("last"))
    carried = blocks.select("row_key", "block", F.lag("last").over(Window.partitionBy("row_key").orderBy("block")).alias("carried"))
    within = F.lag("line").over(Window.partitionBy("row_key", "block").orderBy("load_seq"))
    compared = lines.join(carried, ["row_key", "block"]).withColumn("old", F.coalesce(within, "carried"))
    action = F.when(F.col("old").isNull(), F.lit("insert")).when((F.col("old.name") != F.col("name")) | (F.col("old.age") != F.col("age")), F.lit("update"))
    return compared.withColumn("action", action).filter("action is not null").select(
        "load_seq", utf8_text(F.col("source_file")).alias("source_file"), bytes_to_int32(F.col("row_key")).alias("id"), "action",
        utf8_text(F.col("old.name")).alias("old_name"), bytes_to_int32(F.col("old.age")).alias("old_age"),
        utf8_text(F.col("name")).alias("name"), bytes_to_int32(F.col("age")).alias("age"))


def logged_account_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all account files into a new store and list the accounts that each load created or changed."""
    root = scratch_path(spark, "account-files")
    store = CellStore(f"{root}/store")
    load_account_files(read_account_lines(spark, data_dir), store, f"{root}/rejects")
    return account_load_log(store.puts(spark))


ACCOUNT_LOAD_LOG_SQL = f"""
SELECT load_seq, source_file, id, CASE WHEN before IS NULL THEN 'insert' ELSE 'update' END AS action, old_name, old_age, name, age
FROM (SELECT *, lag(load_seq) OVER w AS before, lag(name) OVER w AS old_name, lag(age) OVER w AS old_age
      FROM ({VALID_ACCOUNTS_SQL}) WINDOW w AS (PARTITION BY id ORDER BY load_seq))
JOIN (SELECT load_seq, source_file FROM account_lines) USING (load_seq)
WHERE before IS NULL OR old_name <> name OR old_age <> age"""
