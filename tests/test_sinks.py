from pyspark.sql import functions as F

from tallyflow.runtime import scratch_path
from tallyflow.sinks.batch_files import read_keyvalue_batches, read_text_batches, write_keyvalue_batches, write_text_batches


def _counts(spark, rows):
    return spark.createDataFrame(rows, "batch_ms long, word string, total long")


def test_text_batches_round_trip_and_replace(spark):
    base = scratch_path(spark, "t-text")
    write_text_batches(_counts(spark, [(2000, "a", 2), (2000, "", 1), (4000, "b\r", 3)]), base, "out", "txt")
    write_text_batches(_counts(spark, [(4000, "c", 1)]), base, "out", "txt")
    got = sorted((r.batch_ms, r.line) for r in read_text_batches(spark, base, "out", "txt").collect())
    assert got == [(2000, "(,1)"), (2000, "(a,2)"), (4000, "(c,1)")]


def test_keyvalue_files_keep_types_and_replace(spark):
    base = scratch_path(spark, "t-kv")
    c = _counts(spark, [(2000, "é", 2), (4000, "b", 3)]).withColumnRenamed("total", "count")
    write_keyvalue_batches(c, base)
    write_keyvalue_batches(_counts(spark, [(4000, "z", 7)]).withColumnRenamed("total", "count"), base)
    back = read_keyvalue_batches(spark, base)
    assert dict(back.dtypes)["count"] == "int"
    assert sorted((r.batch_ms, r.word, r["count"]) for r in back.collect()) == [(2000, "é", 2), (4000, "z", 7)]
    assert back.filter(F.col("batch_ms") == 4000).count() == 1
