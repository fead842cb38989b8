from pyspark.sql import functions as F

from tallyflow.operators.ranking import by_count, rank_within, top_k, with_global_position
from tallyflow.operators.tokenize import message_tokens
from tallyflow.operators.windows import expand_changes, sliding_change_log, sliding_totals, tumbling_counts
from tallyflow.plans.words import top_words_table
from tallyflow.sources.bus import distinct_records

from .helpers import messages, seconds

F3 = [(100, "a"), (101, "a,b"), (102, "a"), (120, "c"), (121, "c")]


def _tokens(spark, rows, delim=",", topic="tags"):
    return message_tokens(distinct_records(messages(spark, rows, topic)), delim)


def _rows(df, end="window_end"):
    return sorted((r.word, int(seconds(r[end])), r.total) for r in df.collect())


def test_change_log_reports_one_zero_on_expiry(spark):
    changes = sliding_change_log(_tokens(spark, F3), "ts", 6, 2)
    got = sorted((r.word, r.end_us // 1_000_000, r.total) for r in changes.collect())
    assert got == [
        ("a", 102, 2), ("a", 104, 3), ("a", 108, 1), ("a", 110, 0),
        ("b", 102, 1), ("b", 108, 0), ("c", 122, 2), ("c", 128, 0),
    ]


def test_sliding_counts_expand_the_change_log(spark):
    tokens = _tokens(spark, F3)
    expanded = _rows(expand_changes(sliding_change_log(tokens, "ts", 6, 2), 2))
    direct = _rows(sliding_totals(tokens, "ts", 6, 2))
    assert expanded == direct
    assert [r for r in expanded if r[0] == "a"] == [("a", 102, 2), ("a", 104, 3), ("a", 106, 3), ("a", 108, 1)]
    # every token is counted in size / slide windows
    assert sum(r[2] for r in expanded) == 3 * tokens.count()


def test_fill_forward_to_an_end_time(spark):
    filled = _rows(expand_changes(sliding_change_log(_tokens(spark, F3), "ts", 6, 2), 2, until_us=112_000_000))
    assert [r for r in filled if r[0] == "b"] == [("b", 102, 1), ("b", 104, 1), ("b", 106, 1), ("b", 108, 0), ("b", 110, 0), ("b", 112, 0)]
    assert [r for r in filled if r[0] == "c"] == []


def test_redelivered_records_count_once(spark):
    rows = F3 + [(101, "a,b", 0, 1)]
    assert _rows(sliding_totals(_tokens(spark, rows), "ts", 6, 2)) == _rows(sliding_totals(_tokens(spark, F3), "ts", 6, 2))


def test_top_five_per_window_and_final_table(spark):
    tokens = _tokens(spark, [(30, "a a a b b c d e f"), (34, "f f f")], " ", "chat")
    totals = sliding_totals(tokens, "ts", 10, 3)
    ranked = rank_within(totals, ["window_end"], by_count(), "rank", 5)
    got = {}
    for r in ranked.collect():
        got.setdefault(int(seconds(r.window_end)), []).append((r.rank, r.word, r.total))
    assert sorted(got[33]) == [(1, "a", 3), (2, "b", 2), (3, "c", 1), (4, "d", 1), (5, "e", 1)]
    assert sorted(got[36]) == sorted(got[39]) == [(1, "f", 4), (2, "a", 3), (3, "b", 2), (4, "c", 1), (5, "d", 1)]
    assert sorted(got[42]) == [(1, "f", 3)]
    table = sorted((r.rank, r.word, r.total, r.version) for r in top_words_table(ranked).collect())
    assert table == [(1, "f", 3, 42000), (2, "a", 3, 39000), (3, "b", 2, 39000), (4, "c", 1, 39000), (5, "d", 1, 39000)]


def test_per_batch_counts_are_not_running_totals(spark):
    tokens = _tokens(spark, [(0, "a b a"), (4, "A"), (5, "a")], " ", "chat")
    got = _rows(tumbling_counts(tokens, "ts", 5, "word", "batch_end"), "batch_end")
    assert got == [("A", 5, 1), ("a", 5, 2), ("a", 10, 1), ("b", 5, 1)]


def test_global_position_and_top_k(spark):
    df = spark.createDataFrame([(w, t) for w, t in [("b", 3), ("a", 3), ("c", 9), ("d", 1), ("e", 3)] * 1], "word string, total long")
    pos = sorted((r.pos, r.word) for r in with_global_position(df.repartition(3), by_count(), "pos").collect())
    assert pos == [(1, "c"), (2, "a"), (3, "b"), (4, "e"), (5, "d")]
    top = sorted((r.rank, r.word) for r in top_k(df, by_count(), 2).collect())
    assert top == [(1, "c"), (2, "a")]


def test_positions_are_gapless_on_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("total"), F.format_string("w%05d", "id").alias("word"))
    rows = with_global_position(df.repartition(13), by_count(), "pos").orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 5001))
    totals = [r.total for r in rows]
    assert totals == sorted(totals, reverse=True)
