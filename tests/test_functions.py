import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.functions.binary import bytes_to_int32, bytes_to_int64, int32_bytes, int64_bytes
from tallyflow.functions.numbers import strict_finite_double, strict_int
from tallyflow.functions.text import first_token, split_tokens, utf8_text
from tallyflow.functions.times import grid_end

from .helpers import at, java_split, seconds


def test_comma_split_follows_java_rules(spark):
    cases = ["a,,a", ",a", "a,,", "a, a", ",,", "", None, "a", "a,b,", " , ", "é,é"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r.w for r in df.select(split_tokens(F.col("t"), ",").alias("w")).collect()]
    assert got[:6] == [["a", "", "a"], ["", "a"], ["a"], ["a", " a"], [], [""]]
    assert got[6] is None
    for text, tokens in zip(cases[7:], got[7:]):
        assert tokens == java_split(text, ",")


def test_space_split_keeps_tabs_and_carriage_returns(spark):
    cases = ["a  b", " a", "a b  ", "   ", "a\tb c\r", ""]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r.w for r in df.select(split_tokens(F.col("t"), " ").alias("w")).collect()]
    assert got == [java_split(c, " ") for c in cases]
    firsts = [r.f for r in df.select(first_token(F.col("t")).alias("f")).collect()]
    assert firsts == ["a", "", "a", None, "a\tb", ""]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "b", ",", " ", "\n", "é", "​"]), max_size=12), min_size=1, max_size=20))
def test_split_matches_java_on_generated_texts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.w for r in df.select(split_tokens(F.col("t"), ",").alias("w")).collect()]
    assert got == [java_split(t, ",") for t in texts]


def test_utf8_decoding_replaces_maximal_subparts(spark):
    rng = random.Random(7)
    pool = [0x41, 0x80, 0xBF, 0xC2, 0xE0, 0xE2, 0xED, 0xF0, 0xF4, 0xF5, 0xFF, 0x9F, 0xA0, 0x90]
    # made-up byte strings, deliberately ill-formed UTF-8
    samples = [b"\xff\xfe", b"a\xe2\x82b", b"\xf0\x90\x80", b"", None]
    samples += [bytes(rng.choice(pool) for _ in range(rng.randint(0, 7))) for _ in range(300)]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(samples)], "i int, b binary")
    for r in df.select("i", utf8_text(F.col("b")).alias("s")).collect():
        raw = samples[r.i]
        assert r.s == (None if raw is None else raw.decode("utf-8", "replace"))


def test_fixed_width_codecs_round_trip(spark):
    values = [1, 15, 16, -1, 0, 2147483647, -2147483648]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    rows = df.select(
        F.hex(int32_bytes(F.col("v"))).alias("h4"), F.hex(int64_bytes(F.col("v"))).alias("h8"),
        bytes_to_int32(int32_bytes(F.col("v"))).alias("back4"), bytes_to_int64(int64_bytes(F.col("v"))).alias("back8"),
    ).collect()
    assert [r.h4 for r in rows][:5] == ["00000001", "0000000F", "00000010", "FFFFFFFF", "00000000"]
    assert rows[3].h8 == "FFFFFFFFFFFFFFFF"
    assert [r.back4 for r in rows] == values and [r.back8 for r in rows] == values
    short = spark.createDataFrame([(b"\x01\x02",)], "b binary").select(bytes_to_int32(F.col("b")).alias("x"))
    assert short.first().x is None


def test_strict_number_parsing(spark):
    ints = [" 15", "+5", "-0", "2147483648", "x7", "20.0", "", "1 2", "\t7"]
    got = [r.x for r in spark.createDataFrame([(s,) for s in ints], "s string").select(strict_int(F.col("s")).alias("x")).collect()]
    assert got == [15, 5, 0, None, None, None, None, None, None]
    dbl = [" 1.65 ", "3", "inf", "n/a", "tall", "", "1e400", ".5", "NaN", "1d"]
    got = [r.x for r in spark.createDataFrame([(s,) for s in dbl], "s string").select(strict_finite_double(F.col("s")).alias("x")).collect()]
    assert got == [1.65, 3.0, None, None, None, None, None, 0.5, None, None]


def test_grid_end_is_half_open(spark):
    df = spark.createDataFrame([(at(t),) for t in [0, 1.999999, 2, 3.5, -0.5]], "ts timestamp")
    ends = [seconds(r.e) for r in df.select(grid_end(F.col("ts"), 2).alias("e")).collect()]
    assert ends == [2, 2, 4, 4, 0]
