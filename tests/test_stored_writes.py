"""What is stored stays stored, whoever writes next."""

from pyspark.sql import functions as F
from tallyflow.operators.payloads import parse_payloads

PUT = "table_name string, row_key binary, family string, qualifier string, value binary, version long"


def test_only_one_whole_object_is_valid(spark):
    texts = {
        '{"user":"a"}': True, ' {"user":"a"} \n': True, '{"user":"b","user":"a"}': True, "{}": True, '{"user":"a"} {"user":"b"}': False,
        '{"user":"a"}}': False, '{"user":"a"} x }': False, '{"user":"a"},{"user":"b"}': False, '{"user":"a"},"k":{}': False, "[]": False,
        "null": False, "": False, '{"user":': False, "text": False, None: False,
    }
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: (r.valid, r.user) for r in parse_payloads(rows, keep=("i",)).collect()}
    assert got == {i: (v, "a" if v and t != "{}" else None) for i, (t, v) in enumerate(texts.items())}
