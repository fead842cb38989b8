"""Ten-minute sliding word counts over the tags topic, updated every two seconds.

Built from pane counts (see :mod:`tallyflow.operators.windows`): the change log is the
primary result; positive counts at every slide, zero-filled series and the live count
table are all derived from it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.binary import int64_bytes, utf8_bytes
from tallyflow.operators.tokenize import message_values, tokenize
from tallyflow.operators.trends import trending_words
from tallyflow.operators.windows import expand_changes, sliding_change_log
from tallyflow.plans import duckdb_sql as q
from tallyflow.plans.common import tags_tokens, topic_records

SIZE_SECONDS = 600
SLIDE_SECONDS = 2


def epoch_micros(when: str | datetime) -> int:
    """Epoch microseconds of an ISO time (UTC when no zone is given)."""
    dt = datetime.fromisoformat(when) if isinstance(when, str) else when
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) * 1_000_000 + dt.microsecond


def tags_change_log(spark: SparkSession, data_dir: str, size_seconds: int = SIZE_SECONDS, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """``(end_us, word, total)`` wherever a word's sliding count changes."""
    return sliding_change_log(tags_tokens(spark, data_dir), "ts", size_seconds, slide_seconds)


def tags_sliding_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tags word's ten-minute count only where it changes, with one zero row when
    the word leaves the window."""
    return tags_change_log(spark, data_dir).select(
        F.timestamp_micros("end_us").alias("window_end"), "word", "total"
    )


def sliding_count_changes_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-minute change log of every topic at once, bodies split on commas: each word is
    counted apart in each topic."""
    texts = message_values(topic_records(spark, data_dir, None))
    tokens = tokenize(texts, ",", "value", ("topic", "ts")).select("ts", F.struct("topic", "word").alias("key"))
    changes = sliding_change_log(tokens, "ts", SIZE_SECONDS, SLIDE_SECONDS, "key")
    return changes.select("key.topic", F.timestamp_micros("end_us").alias("window_end"), "key.word", "total")


def tags_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tags word's ten-minute count at every two-second slide where it is present."""
    return expand_changes(tags_change_log(spark, data_dir), SLIDE_SECONDS)


def tags_sliding_counts_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive counts at every slide plus, after each run of positive windows, one row
    with total 0 at the first window end after the run."""
    changes = tags_change_log(spark, data_dir)
    zeros = changes.filter(F.col("total") == 0).select(
        F.timestamp_micros("end_us").alias("window_end"), "word", "total"
    )
    return expand_changes(changes, SLIDE_SECONDS).unionByName(zeros)


def tags_counts_filled_until(spark: SparkSession, data_dir: str, until: str = "2026-03-02T10:10:00+00:00") -> DataFrame:
    """Every word's ten-minute count at every slide from its first positive window to
    ``until`` inclusive, zeros included: the endless zero reports of expired words,
    rebuilt from the change log."""
    return expand_changes(tags_change_log(spark, data_dir), SLIDE_SECONDS, until_us=epoch_micros(until))


def tags_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two seconds the five tags words whose ten-minute count rose most against the ten
    minutes before."""
    return trending_words(tags_change_log(spark, data_dir), SIZE_SECONDS, SLIDE_SECONDS)


def live_count_table(changes: DataFrame, as_of_us: int) -> DataFrame:
    """The word-count table after applying every window ending at or before ``as_of_us``:
    per non-empty word its count in the window ending at ``as_of_us`` (0 once expired),
    the time of its latest change as ``version`` (epoch ms), the UTF-8 row key and the
    8-byte big-endian count cell ``num``."""
    applied = changes.filter((F.col("end_us") <= F.lit(as_of_us)) & (F.col("word") != ""))
    latest = applied.groupBy("word").agg(F.max(F.struct("end_us", "total")).alias("_l"))
    return latest.select(
        utf8_bytes(F.col("word")).alias("row_key"),
        "word",
        F.col("_l.total").alias("total"),
        int64_bytes(F.col("_l.total")).alias("num"),
        F.floor(F.col("_l.end_us") / 1000).cast("bigint").alias("version"),
    )


def tags_live_count_table(spark: SparkSession, data_dir: str, as_of: str = "2026-03-02T09:00:00+00:00") -> DataFrame:
    """State of the live ten-minute word-count table at ``as_of``."""
    return live_count_table(tags_change_log(spark, data_dir), epoch_micros(as_of))


# Brute force: every token is crossed with the 300 window ends holding it.
TAGS_SLIDING_COUNTS_SQL = f"""
SELECT make_timestamp(e) AS window_end, word, CAST(count(*) AS BIGINT) AS total
FROM (SELECT word, unnest(range({q.grid_end_us('ts_us', 2)}, ts_us + 600000001, 2000000)) AS e
      FROM ({q.tokens('tags', ',')}))
GROUP BY ALL"""

_POSITIVE = f"SELECT epoch_us(window_end) AS e, word, total FROM ({TAGS_SLIDING_COUNTS_SQL})"

TAGS_SLIDING_COUNT_CHANGES_SQL = f"""
WITH p AS ({_POSITIVE})
SELECT make_timestamp(p.e) AS window_end, p.word, p.total
FROM p LEFT JOIN p AS prev ON prev.word = p.word AND prev.e = p.e - 2000000
WHERE prev.total IS NULL OR prev.total <> p.total
UNION ALL
SELECT make_timestamp(p.e + 2000000), p.word, CAST(0 AS BIGINT)
FROM p LEFT JOIN p AS nxt ON nxt.word = p.word AND nxt.e = p.e + 2000000
WHERE nxt.total IS NULL"""

SLIDING_COUNT_CHANGES_PER_TOPIC_SQL = f"""
WITH t AS (SELECT topic, epoch_us("timestamp") AS ts_us, unnest({q.java_split(q.utf8_decode('value'), ',')}) AS word FROM ({q.records(None)})),
p AS (SELECT topic, word, e, CAST(count(*) AS BIGINT) AS total
      FROM (SELECT topic, word, unnest(range({q.grid_end_us('ts_us', 2)}, ts_us + 600000001, 2000000)) AS e FROM t) GROUP BY ALL)
SELECT topic, make_timestamp(p.e) AS window_end, word, p.total
FROM p LEFT JOIN (SELECT topic, word, e + 2000000 AS e, total FROM p) AS before USING (topic, word, e)
WHERE before.total IS NULL OR before.total <> p.total
UNION ALL
SELECT topic, make_timestamp(e + 2000000), word, CAST(0 AS BIGINT)
FROM p ANTI JOIN (SELECT topic, word, e - 2000000 AS e FROM p) AS after USING (topic, word, e)"""

TAGS_SLIDING_COUNTS_WITH_EXPIRY_SQL = f"""
WITH p AS ({_POSITIVE})
SELECT make_timestamp(e) AS window_end, word, total FROM p
UNION ALL
SELECT make_timestamp(p.e + 2000000), p.word, CAST(0 AS BIGINT)
FROM p LEFT JOIN p AS nxt ON nxt.word = p.word AND nxt.e = p.e + 2000000
WHERE nxt.total IS NULL"""

TAGS_TRENDING_WORDS_SQL = f"""
WITH p AS ({_POSITIVE}),
rising AS (SELECT p.e, p.word, p.total, coalesce(before.total, 0) AS previous_total
           FROM p LEFT JOIN p AS before ON before.word = p.word AND before.e = p.e - 600000000)
SELECT make_timestamp(e) AS window_end, CAST(row_number() OVER w AS INTEGER) AS rank, word, total, previous_total
FROM rising WHERE total > previous_total
WINDOW w AS (PARTITION BY e ORDER BY total - previous_total DESC, encode(word))
QUALIFY row_number() OVER w <= 5"""

_UNTIL_US = 1772446200 * 1_000_000  # 2026-03-02 10:10:00 UTC

TAGS_COUNTS_FILLED_UNTIL_SQL = f"""
WITH p AS ({_POSITIVE}),
firsts AS (SELECT word, min(e) AS first_e FROM p GROUP BY word),
grid AS (SELECT word, unnest(range(first_e, {_UNTIL_US} + 1, 2000000)) AS e FROM firsts WHERE first_e <= {_UNTIL_US})
SELECT make_timestamp(grid.e) AS window_end, grid.word, CAST(coalesce(p.total, 0) AS BIGINT) AS total
FROM grid LEFT JOIN p ON p.word = grid.word AND p.e = grid.e"""

_AS_OF_US = 1772442000 * 1_000_000  # 2026-03-02 09:00:00 UTC

TAGS_LIVE_COUNT_TABLE_SQL = f"""
WITH changes AS ({TAGS_SLIDING_COUNT_CHANGES_SQL}),
applied AS (SELECT epoch_us(window_end) AS e, word, total FROM changes WHERE epoch_us(window_end) <= {_AS_OF_US} AND word <> '')
SELECT hex(encode(word)) AS row_key, word, arg_max(total, e) AS total,
       hex(unhex(lpad(hex(arg_max(total, e)), 16, '0'))) AS num, max(e) // 1000 AS version
FROM applied GROUP BY word"""
