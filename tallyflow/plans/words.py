"""Tokens, per-batch word counts and word rankings over the message topics.

Topics: ``tags`` bodies are comma-separated words, ``chat`` bodies space-separated lines.
Every query counts each bus record once, decodes bodies as UTF-8 (U+FFFD for bad bytes)
and splits with Java rules; nothing is trimmed or case-folded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.times import grid_end
from tallyflow.operators.ranking import by_count, number_within, rank_within, top_k, with_global_position
from tallyflow.operators.tokenize import first_tokens, message_values, unit_pairs
from tallyflow.operators.windows import sliding_rows, sliding_totals, tumbling_counts
from tallyflow.plans import duckdb_sql as q
from tallyflow.plans.common import chat_tokens, tags_tokens, topic_records


# --- tokens -----------------------------------------------------------------------

def comma_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma-separated token of each tags message."""
    return tags_tokens(spark, data_dir)


def space_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token of each chat message (tabs and ``\\r`` stay
    inside tokens, a doubled space gives an empty token)."""
    return chat_tokens(spark, data_dir)


COMMA_TOKENS_SQL = f"SELECT partition, \"offset\", pos, make_timestamp(ts_us) AS ts, word FROM ({q.tokens('tags', ',')})"
SPACE_TOKENS_SQL = f"SELECT partition, \"offset\", pos, make_timestamp(ts_us) AS ts, word FROM ({q.tokens('chat', ' ')})"


def comma_unit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tags token with weight one, the pairs stage before counting."""
    return unit_pairs(tags_tokens(spark, data_dir)).select("partition", "offset", "pos", "word", "weight")


COMMA_UNIT_PAIRS_SQL = f"SELECT partition, \"offset\", pos, word, CAST(1 AS BIGINT) AS weight FROM ({q.tokens('tags', ',')})"


def chat_first_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """First space-separated token of every chat message with a body."""
    recs = topic_records(spark, data_dir, "chat").filter(F.col("value").isNotNull())
    return first_tokens(recs, " ")


CHAT_FIRST_TOKENS_SQL = f"""
SELECT partition, "offset", toks[1] AS first_token
FROM (SELECT partition, "offset", {q.java_split(q.utf8_decode('value'), ' ')} AS toks
      FROM ({q.records('chat')}) WHERE value IS NOT NULL)"""


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's body as text with its key dropped."""
    return message_values(topic_records(spark, data_dir, None))


MESSAGE_TEXTS_SQL = f"""
SELECT topic, partition, "offset", make_timestamp(epoch_us("timestamp")) AS ts, {q.utf8_decode('value')} AS value
FROM ({q.records(None)})"""


# --- per-batch counts -------------------------------------------------------------

def chat_word_counts_per_batch(spark: SparkSession, data_dir: str, batch_seconds: int = 5) -> DataFrame:
    """Chat words counted within each tumbling batch (never running totals)."""
    return tumbling_counts(chat_tokens(spark, data_dir), "ts", batch_seconds, "word", "batch_end")


def tags_word_counts_per_batch(spark: SparkSession, data_dir: str, batch_seconds: int = 2) -> DataFrame:
    """Tags words counted within each tumbling batch."""
    return tumbling_counts(tags_tokens(spark, data_dir), "ts", batch_seconds, "word", "batch_end")


def _batch_counts_sql(topic: str, delim: str, seconds: int) -> str:
    return f"""
SELECT make_timestamp({q.grid_end_us('ts_us', seconds)}) AS batch_end, word, CAST(count(*) AS BIGINT) AS total
FROM ({q.tokens(topic, delim)}) GROUP BY ALL"""


CHAT_WORD_COUNTS_PER_5S_SQL = _batch_counts_sql("chat", " ", 5)
TAGS_WORD_COUNTS_PER_2S_SQL = _batch_counts_sql("tags", ",", 2)
CHAT_WORD_COUNTS_PER_3S_SQL = _batch_counts_sql("chat", " ", 3)


def chat_word_counts_per_batch_sql(spark: SparkSession, data_dir: str, batch_seconds: int = 3) -> DataFrame:
    """Chat words per tumbling batch, counted by a SQL statement over a named table of the
    batches' words ``(batch_end, word)``.  The statement groups by batch, so each batch's
    counts come from that batch's rows only."""
    words = chat_tokens(spark, data_dir).select(grid_end(F.col("ts"), batch_seconds).alias("batch_end"), "word")
    view = f"chat_words_{uuid.uuid4().hex[:8]}"
    words.createOrReplaceTempView(view)
    return spark.sql(f"SELECT batch_end, word, count(*) AS total FROM {view} GROUP BY batch_end, word")


def tags_batch_previews(spark: SparkSession, data_dir: str, batch_seconds: int = 2, rows: int = 10) -> DataFrame:
    """A repeatable preview of each batch: its first ``rows`` word counts by count then
    word, numbered by ``pos``."""
    counts = tags_word_counts_per_batch(spark, data_dir, batch_seconds)
    return rank_within(counts, ["batch_end"], by_count(), "pos", rows).select("batch_end", "pos", "word", "total")


TAGS_BATCH_PREVIEWS_SQL = f"""
SELECT batch_end, CAST(pos AS INTEGER) AS pos, word, total FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_end ORDER BY total DESC, word) AS pos
  FROM ({TAGS_WORD_COUNTS_PER_2S_SQL})) WHERE pos <= 10"""


def messages_with_batch_end(spark: SparkSession, data_dir: str, batch_seconds: int = 2) -> DataFrame:
    """Every record with the end of the tumbling interval holding its event time."""
    recs = topic_records(spark, data_dir, None, ("topic", "partition", "offset", "timestamp"))
    return recs.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"),
        grid_end(F.col("timestamp"), batch_seconds).alias("batch_end"),
    )


MESSAGES_WITH_BATCH_END_SQL = f"""
SELECT topic, partition, "offset", make_timestamp(epoch_us("timestamp")) AS ts,
       make_timestamp({q.grid_end_us('epoch_us("timestamp")', 2)}) AS batch_end
FROM ({q.records(None)})"""


def persons_records_per_batch(spark: SparkSession, data_dir: str, batch_seconds: int = 2) -> DataFrame:
    """Persons records with a body counted per tumbling batch; batches without records
    produce no row, so downstream writers skip empty batches."""
    recs = topic_records(spark, data_dir, "persons").filter(F.col("value").isNotNull())
    return (
        recs.select(grid_end(F.col("timestamp"), batch_seconds).alias("batch_end"))
        .groupBy("batch_end").agg(F.count(F.lit(1)).alias("records"))
    )


PERSONS_RECORDS_PER_BATCH_SQL = f"""
SELECT make_timestamp({q.grid_end_us('epoch_us("timestamp")', 2)}) AS batch_end, CAST(count(*) AS BIGINT) AS records
FROM ({q.records('persons')}) WHERE value IS NOT NULL GROUP BY ALL"""


# --- whole-table counts and rankings ------------------------------------------------

def chat_word_totals_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chat word counted over the whole table by a SQL statement over a named
    temporary table of the tokens."""
    view = f"chat_tokens_{uuid.uuid4().hex[:8]}"
    chat_tokens(spark, data_dir).select("word").createOrReplaceTempView(view)
    return spark.sql(f"SELECT word, count(*) AS total FROM {view} GROUP BY word")


CHAT_WORD_TOTALS_SQL = f"SELECT word, CAST(count(*) AS BIGINT) AS total FROM ({q.tokens('chat', ' ')}) GROUP BY word"


def _chat_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat_tokens(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def chat_words_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All chat words by falling count (ties by word), with their 1-based position."""
    ranked = with_global_position(_chat_word_totals(spark, data_dir), by_count(), "pos")
    return ranked.select("pos", "word", "total")


CHAT_WORDS_BY_COUNT_SQL = f"""
SELECT row_number() OVER (ORDER BY total DESC, word) AS pos, word, total FROM ({CHAT_WORD_TOTALS_SQL})"""


def chat_top_words(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent chat words."""
    return top_k(_chat_word_totals(spark, data_dir), by_count(), k, "rank").select("rank", "word", "total")


CHAT_TOP_WORDS_SQL = f"""
SELECT CAST(pos AS INTEGER) AS rank, word, total FROM ({CHAT_WORDS_BY_COUNT_SQL}) WHERE pos <= 5"""


# --- sliding windows over chat (10 s sliding by 3 s) --------------------------------

def chat_messages_per_sliding_window(spark: SparkSession, data_dir: str, size_seconds: int = 10, slide_seconds: int = 3) -> DataFrame:
    """Every chat record (null bodies included) once per sliding window holding it, with
    its stored bytes."""
    recs = topic_records(spark, data_dir, "chat")
    return sliding_rows(recs, "timestamp", size_seconds, slide_seconds).select("window_end", "partition", "offset", "value")


CHAT_MESSAGES_PER_SLIDING_WINDOW_SQL = f"""
SELECT make_timestamp(e) AS window_end, partition, "offset", hex(value) AS value
FROM (SELECT *, unnest(range({q.grid_end_us('epoch_us("timestamp")', 3)},
                             epoch_us("timestamp") + 10000001, 3000000)) AS e
      FROM ({q.records('chat')}))"""


def _chat_window_totals(spark: SparkSession, data_dir: str, size_seconds: int, slide_seconds: int) -> DataFrame:
    return sliding_totals(chat_tokens(spark, data_dir), "ts", size_seconds, slide_seconds)


def chat_word_ranks_per_window(spark: SparkSession, data_dir: str, size_seconds: int = 10, slide_seconds: int = 3) -> DataFrame:
    """Every chat word of each sliding window numbered 1, 2, 3 ... by falling count."""
    totals = _chat_window_totals(spark, data_dir, size_seconds, slide_seconds)
    return number_within(totals, "window_end", by_count()).select("window_end", "rank", "word", "total")


def chat_top_words_per_window(spark: SparkSession, data_dir: str, k: int = 5, size_seconds: int = 10, slide_seconds: int = 3) -> DataFrame:
    """The ``k`` most frequent chat words of each sliding window."""
    totals = _chat_window_totals(spark, data_dir, size_seconds, slide_seconds)
    return rank_within(totals, ["window_end"], by_count(), "rank", k).select("window_end", "rank", "word", "total")


CHAT_WINDOW_TOTALS_SQL = f"""
SELECT make_timestamp(e) AS window_end, word, CAST(count(*) AS BIGINT) AS total
FROM (SELECT word, unnest(range({q.grid_end_us('ts_us', 3)}, ts_us + 10000001, 3000000)) AS e
      FROM ({q.tokens('chat', ' ')}))
GROUP BY ALL"""

CHAT_WORD_RANKS_PER_WINDOW_SQL = f"""
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY total DESC, word) AS INTEGER) AS rank, word, total
FROM ({CHAT_WINDOW_TOTALS_SQL})"""

CHAT_TOP_WORDS_PER_WINDOW_SQL = f"SELECT * FROM ({CHAT_WORD_RANKS_PER_WINDOW_SQL}) WHERE rank <= 5"


def top_words_table(ranked: DataFrame) -> DataFrame:
    """The rank-keyed table left after applying each window's top words in window-end
    order, each window overwriting only the ranks it has: per rank, the row of the latest
    window holding that rank, with ``version`` = that window's end in epoch ms."""
    latest = F.max(F.struct("window_end", "word", "total")).alias("_w")
    return ranked.groupBy("rank").agg(latest).select(
        "rank", "_w.word", "_w.total", F.unix_millis("_w.window_end").alias("version")
    )


def chat_top_words_table(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Final state of the top-words table over chat windows of 10 s sliding by 3 s."""
    return top_words_table(chat_top_words_per_window(spark, data_dir, k))


CHAT_TOP_WORDS_TABLE_SQL = f"""
SELECT rank, arg_max(word, window_end) AS word, arg_max(total, window_end) AS total,
       epoch_ms(max(window_end)) AS version
FROM ({CHAT_TOP_WORDS_PER_WINDOW_SQL}) GROUP BY rank"""
