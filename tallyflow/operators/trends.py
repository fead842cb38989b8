"""Words whose sliding count rises most, found from change logs without listing every window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.times import MICROS
from tallyflow.operators.ranking import rank_within


def rising_stretches(changes: DataFrame, size_seconds: int) -> DataFrame:
    """``(word, first_us, next_us, total, previous_total)``: stretches of window ends, from
    ``first_us`` up to, but not including, ``next_us``, over which both counts stay as they are
    and the count exceeds that of the window before.

    ``changes`` holds ``(end_us, word, total)`` wherever a word's sliding count changes.  A
    change of the count is one of the previous window's count ``size_seconds`` later.
    """
    in_order = Window.partitionBy("word").orderBy("end_us")
    steps = changes.select("word", "end_us", (F.col("total") - F.coalesce(F.lag("total").over(in_order), F.lit(0))).alias("d"))
    both = F.array(F.struct("end_us", F.col("d").alias("now"), F.lit(0).cast("bigint").alias("before")),
                   F.struct((F.col("end_us") + size_seconds * MICROS).alias("end_us"), F.lit(0).cast("bigint").alias("now"), F.col("d").alias("before")))
    net = steps.select("word", F.inline(both)).groupBy("word", "end_us").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = net.select("word", F.col("end_us").alias("first_us"), F.lead("end_us").over(in_order).alias("next_us"),
                        F.sum("now").over(so_far).alias("total"), F.sum("before").over(so_far).alias("previous_total"))
    return counts.filter("total > previous_total")


def trending_words(changes: DataFrame, size_seconds: int = 600, slide_seconds: int = 2, k: int = 5, block_slides: int = 32) -> DataFrame:
    """At each window end the ``k`` words whose count rose most against the window before:
    ``(window_end, rank, word, total, previous_total)``, ties by word.

    Window ends are taken in blocks.  If ``k`` words rise by at least some number throughout a
    block, a word that never rises by as much there is in none of its top ``k``.  Only the
    other words are listed for each window end.
    """
    slide, block = slide_seconds * MICROS, block_slides * slide_seconds * MICROS
    rise = F.col("total") - F.col("previous_total")
    spread = rising_stretches(changes, size_seconds).withColumn("rise", rise).withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("first_us") / block), F.floor((F.col("next_us") - 1) / block))))
    parts = spread.withColumns({"first_us": F.greatest("first_us", F.col("block") * block), "next_us": F.least("next_us", (F.col("block") + 1) * block)})
    per_word = parts.groupBy("block", "word").agg(
        F.min("rise").alias("least"), F.max("rise").alias("most"), F.sum(F.col("next_us") - F.col("first_us")).alias("covered"),
        F.collect_list(F.struct("first_us", "next_us", "total", "previous_total", "rise")).alias("parts"))  # at most one for each slide of a block
    throughout = per_word.filter(F.col("covered") == block).select("block", "word", "least")
    bound = rank_within(throughout, ["block"], [F.desc("least"), F.col("word")], "place", k).filter(F.col("place") == k).select("block", F.col("least").alias("bound"))
    able = per_word.join(bound, "block", "left").filter(F.col("most") >= F.coalesce("bound", F.lit(0)))
    at_ends = able.select("word", F.inline("parts")).withColumn("end_us", F.explode(F.sequence("first_us", F.col("next_us") - slide, F.lit(slide))))
    best = rank_within(at_ends, ["end_us"], [F.desc("rise"), F.col("word")], "rank", k)
    return best.select(F.timestamp_micros("end_us").alias("window_end"), "rank", "word", "total", "previous_total")
