"""The message archive and the user activity table: stops, redeliveries, late records and odd names."""

import json
import random

from pyspark.sql import functions as F

from tallyflow.functions.binary import utf8_bytes
from tallyflow.runtime import scratch_path
from tallyflow.sources.bus import replay_bus_log
from tallyflow.streaming.archive import MessageArchive, archive_job
from tallyflow.streaming.user_activity import read_user_activity, user_activity_job

from .helpers import messages, seconds


def _append(df, log):
    df.coalesce(1).write.mode("append").parquet(log)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_archive_holds_each_record_once_after_a_stop(spark):
    root = scratch_path(spark, "t-archive")
    log, out, ck = f"{root}/log", f"{root}/out", f"{root}/ck"
    first = [(3599.999999, "a", 0, 0, "x/y=1 %é"), (3600, None, 0, 1, "x/y=1 %é"), (7300, "", 1, 0, "007"), (7300, "", 1, 0, "007")]
    later = [(3600, None, 0, 1, "x/y=1 %é"), (10, "late by two hours", 0, 2, "007"), (7301, "b", 1, 1, "007"), (90_000, "c", 0, 0, "_t"), (-1, "old", 0, 1, "_t")]
    _append(messages(spark, first), log)
    _run(archive_job(replay_bus_log(spark, log), out, ck))
    _append(messages(spark, later), log)
    _run(archive_job(replay_bus_log(spark, log), out, ck))
    stored = MessageArchive(out).read(spark)
    assert _rows(stored.drop("hour").select(*messages(spark, first).columns)) == _rows(messages(spark, first + later).distinct())
    assert {(r.topic, r.offset): seconds(r.hour) for r in stored.filter("topic != 'x/y=1 %é'").collect()} == {
        ("007", 0): 7200, ("007", 2): 0, ("007", 1): 7200, ("_t", 0): 90_000, ("_t", 1): -3600}


def test_replayed_batch_changes_nothing(spark):
    archive = MessageArchive(scratch_path(spark, "t-archive-again"))
    assert archive.read(spark).count() == 0
    archive.add(messages(spark, [(1, "a"), (5000, "b")]), 0)
    batch = messages(spark, [(1, "a", 0, 0), (2, "c", 0, 2), (5001, "d", 0, 3)])
    archive.add(batch, 1)
    before = _rows(archive.read(spark))
    archive.add(batch, 1)
    archive.add(batch.limit(0), 2)
    assert len(before) == 4 and _rows(archive.read(spark)) == before


def test_user_table_does_not_depend_on_order_or_redelivery(spark):
    rng = random.Random(3)
    users = ["ann", "Ann", "é", "", None, "bo"]  # made up
    rows = []
    for offset in range(200):
        event = {"user": rng.choice(users), "action": rng.choice(["click", "", None, "zoom"]), "n": rng.choice([None, -5, 7, 2**40])}
        rows.append((rng.randrange(40), json.dumps(event), rng.randrange(3), offset, "payloads"))
    rows += [(50, "no object", 0, 900, "payloads"), (50, None, 0, 901, "payloads"), (60, '{"user": "ann"}', 0, 902, "payloads")]
    expected = {}
    for t, text, partition, offset, _ in sorted(r for r in rows if r[1] and r[1].startswith("{")):
        event = json.loads(text)
        if event["user"]:
            for name in ("action", "n"):
                if event.get(name) is not None:
                    expected.setdefault(event["user"], {}).setdefault(name, []).append(((t, partition, offset), event[name]))
    expected = {(u, *[x for name in ("action", "n") for x in ((max(c[name])[1], max(c[name])[0][0]) if name in c else (None, None))]) for u, c in expected.items()}
    for shuffle in range(2):
        root = scratch_path(spark, "t-activity")
        log, out, bad, ck = f"{root}/log", f"{root}/out", f"{root}/bad", f"{root}/ck"
        rng.shuffle(rows)
        for part in (rows[:90], rows[60:]):
            _append(messages(spark, part), log)
            _run(user_activity_job(replay_bus_log(spark, log), out, bad, ck))
        table = read_user_activity(spark, out)
        got = {(r.user, r.action, r.action_ts and seconds(r.action_ts), r.n, r.n_ts and seconds(r.n_ts)) for r in table.collect()}
        assert got == expected
        assert table.filter(F.col("row_key") != utf8_bytes(F.col("user"))).count() == 0
        reasons = {r.reason for r in spark.read.parquet(bad).select("reason").distinct().collect()}
        assert reasons == {"not_an_object", "no_user"}
