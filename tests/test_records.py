import pytest
from pyspark.sql import functions as F

from tallyflow.operators.cells import account_cells
from tallyflow.operators.records import keep_valid, rejects, with_account_fields, with_person_fields

ACCOUNT_LINES = ["1,jack,15", "2,Lily,16", "3,mike,16", "-1,x,0", "4,ann,20,extra", "5,,20", "6,bob", "7,cy,",
                 "x,di,20", "2147483648,ed,20", "", "8,eve, 30", "9,zoe,20.0"]


def _accounts(spark):
    df = spark.createDataFrame([(i + 1, s) for i, s in enumerate(ACCOUNT_LINES)], "load_seq long, line string")
    return with_account_fields(df)


def test_account_lines_parse_by_position(spark):
    good = {r.load_seq: (r.id, r.name, r.age) for r in keep_valid(_accounts(spark)).collect()}
    assert good == {1: (1, "jack", 15), 2: (2, "Lily", 16), 3: (3, "mike", 16), 4: (-1, "x", 0),
                    5: (4, "ann", 20), 6: (5, "", 20), 12: (8, "eve", 30)}
    bad = {r.load_seq: r.reason for r in rejects(_accounts(spark)).collect()}
    assert bad == {7: "too_few_fields", 8: "too_few_fields", 9: "bad_id", 10: "bad_id", 11: "too_few_fields", 13: "bad_age"}


def test_account_cells_layout(spark):
    cells = account_cells(keep_valid(_accounts(spark)).filter(F.col("load_seq") <= 4))
    got = sorted((r.load_seq, r.row_key.hex().upper(), r.family, r.qualifier, r.value.hex().upper()) for r in cells.collect())
    assert got[:2] == [(1, "00000001", "CF", "age", "0000000F"), (1, "00000001", "CF", "name", "6A61636B")]
    assert (2, "00000002", "CF", "name", "4C696C79") in got and (3, "00000003", "CF", "age", "00000010") in got
    assert (4, "FFFFFFFF", "CF", "age", "00000000") in got


def test_fail_mode_raises_even_for_a_count(spark):
    with pytest.raises(Exception, match="bad account line"):
        keep_valid(_accounts(spark), "fail", "account line").count()
    assert keep_valid(_accounts(spark).filter(F.col("load_seq") <= 3), "fail", "account line").count() == 3


def test_person_records_trim_only_numbers(spark):
    texts = ["m,1.80,30,5.5", " f, 1.65 , 28 , 3", "f,1.70,41,20", "m,tall,30,1", "f,inf,20,1", "m,1.7,n/a,2",
             "x,1.6,2147483648,3", "M,1.6,20", "f,1.6,20,", ",1.5,20,4,extra"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    parsed = with_person_fields(df)
    good = {r.i: (r.gender, r.tall, r.age, r.driver_age) for r in keep_valid(parsed).collect()}
    assert good == {0: ("m", 1.8, 30, 5.5), 1: (" f", 1.65, 28, 3.0), 2: ("f", 1.7, 41, 20.0), 9: ("", 1.5, 20, 4.0)}
    bad = {r.i: r.reason for r in rejects(parsed).collect()}
    assert bad == {3: "bad_tall", 4: "bad_tall", 5: "bad_age", 6: "bad_age", 7: "too_few_fields", 8: "too_few_fields"}
    with pytest.raises(Exception, match="bad person record"):
        keep_valid(parsed, "fail", "person record").count()


def test_three_literal_accounts_load_as_cells(spark):
    from tallyflow.sources.files import bounded_lines

    lines = bounded_lines(spark, ["1,jack,15", "2,Lily,16", "3,mike,16"]).withColumnRenamed("value", "line")
    cells = account_cells(keep_valid(with_account_fields(lines)))
    got = {(r.row_key.hex().upper(), r.qualifier): r.value.hex().upper() for r in cells.collect()}
    assert got == {
        ("00000001", "name"): "6A61636B", ("00000001", "age"): "0000000F",
        ("00000002", "name"): "4C696C79", ("00000002", "age"): "00000010",
        ("00000003", "name"): "6D696B65", ("00000003", "age"): "00000010",
    }
