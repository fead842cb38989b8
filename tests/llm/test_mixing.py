from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyflow.llm import mixing


def shared_again(sizes, weights=(1, 2, 3)):
    """Targets by sharing what sources above their limits leave over, step by step."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free = {}, set(sizes)
    while True:
        rest = sum(sizes.values()) - sum(target.values())
        shares = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if shares[s] > 3 * sizes[s]}
        if not above:
            return target | shares
        target |= {s: 3 * sizes[s] for s in above}
        free -= above


def documents(spark, counts):
    rows = [(i * 7 + n, source, "w " * (1 + (i * i + n) % 400), n) for n, (source, count) in enumerate(counts.items()) for i in range(count)]
    rows += [(-1, "a", None, 0), (None, "a", "no id here", 0), (-3, "b", " \n", 0), (5, "b", "same row", 0), (5, "b", "same row", 0)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size int")


@pytest.mark.parametrize("counts", [{"a": 40, "b": 300, "é": 3, None: 20, "": 60}, {"a": 900, "b": 1, "c": 1, "d": 2}])
def test_sources_meet_their_targets(spark, counts):
    docs = documents(spark, counts)
    rows = mixing.taken_words(docs, block_words=64).collect()
    assert len(rows) == docs.count()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, mixing.taken_words(docs.repartition(5), block_words=64).collect()), key=repr)
    source_of = {(r.doc_id, r.shuffle): r.source for r in docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("shuffle")).collect()}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        source = source_of[r.doc_id, r.shuffle]
        assert r.taken <= 3 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
    assert target == pytest.approx(shared_again(sizes))
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 1


def test_every_stretch_of_the_mix_has_the_right_shares(spark):
    sized = documents(spark, {"a": 500, "b": 500, "c": 500}).select("source", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("size"))
    targets = mixing.source_targets(sized)
    order = [r.source_no for r in mixing.slot_schedule(targets, 100).orderBy("slot").collect()]
    shares = {r.source_no: r.high - r.low for r in targets.collect()}
    for start in range(0, len(order) - 200, 97):
        for source, share in shares.items():
            assert abs(order[start:start + 200].count(source) - 200 * share) < 5


def test_mix_lists_each_taken_word_in_blocks(spark):
    docs = documents(spark, {"a": 30, "b": 90})
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit("w")), F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("shuffle"))
    targets = mixing.source_targets(sized)
    slots = defaultdict(int)
    for r in mixing.mix_schedule(mixing.laid_out(sized, targets), targets, 50).collect():
        slots[r.slot, r.source_no] += r.last_word - r.first_word
    assert len({slot for slot, _ in slots}) == len(slots)
    assert sum(n != 50 for n in slots.values()) <= 2


def test_repeated_rows_keep_their_columns(spark):
    docs = documents(spark, {"a": 50, "b": 300, "c": 40})
    mixed = mixing.repeat_to_targets(docs)
    assert mixed.columns == docs.columns
    per_row = mixed.groupBy("doc_id", "source", "text").count().agg(F.max("count")).first()[0]
    assert 1 < per_row <= 3 * 2


def test_empty_table(spark):
    assert mixing.taken_words(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
