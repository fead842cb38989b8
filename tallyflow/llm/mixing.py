"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a series of slots of equal size.  Slot ``i`` takes the golden-ratio point ``i *
phi mod 1``, and the source whose interval of cumulative weights holds that point fills it.
These points lie so evenly that every stretch of the mix, short or long, has nearly the
right shares.  The slots of a source are numbered and take its blocks in turn: its documents
in shuffled order, laid end to end and cut into blocks of equal size, over again when the
target exceeds what the source holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.common import WORD_PATTERN, join_small, read_table
from tallyflow.runtime import cut_lineage

GOLDEN = (5**0.5 - 1) / 2
#: Equal cells of the unit interval by which points find their source.
CELLS = 4096
#: Slots, and values of the shuffling hash, that are numbered together in one task.
CHUNK = 1 << 16


def golden_point(i: Column) -> Column:
    """``i * phi mod 1``, in two steps so that large ``i`` lose no precision."""
    high = F.pmod(F.floor(i / (1 << 20)) * F.lit((GOLDEN * (1 << 20)) % 1.0), F.lit(1.0))
    return F.pmod(high + F.pmod(i, F.lit(1 << 20)) * F.lit(GOLDEN), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most_repeats: int = 3) -> DataFrame:
    """Words to take from each source: ``(source_no, source, source_size, target, low, high)``.

    ``sizes`` holds ``(source, size)`` per document.  Sources in code-point order, null last,
    get the weights in turn and share the total of all sizes by them.  A target stops at
    ``most_repeats`` times its source's size and the excess is shared again: targets are
    ``min(limit, level * weight)`` for the one level that gives the total.  ``low`` and
    ``high`` bound the source's interval of cumulative shares.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = Window.orderBy(F.asc_nulls_last("source"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = totals.withColumn("source_no", F.row_number().over(ordered) - 1).withColumn(
        "weight", F.get(F.lit(list(weights)), F.pmod("source_no", F.lit(len(weights))).cast("int"))).withColumn("limit", F.col("source_size") * most_repeats)
    # sources reach their limits in this order as the level rises
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    levels = weighed.withColumn("level", shared / open_weight).withColumn("order", F.row_number().over(rising))
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("order", "level"))).over(everything)["level"]
    targets = levels.withColumn("target", F.least(F.col("limit").cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight")))
    share = F.col("target") / F.greatest(F.sum("target").over(everything), F.lit(1e-300))
    return targets.withColumn("share", share).withColumn("high", F.sum("share").over(ordered.rowsBetween(Window.unboundedPreceding, 0))).select(
        "source_no", "source", "source_size", "target", (F.col("high") - F.col("share")).alias("low"), "high")


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The order of the mix: ``(slot, source_no, rank)``, where ``rank`` numbers the slots of a
    source from 0 to the last that its target needs.  Slots that the points leave missing
    at the end are appended."""
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    n_slots = int(-(-total // block_words))
    needed = F.ceil(F.round("target") / block_words)
    cells = targets.filter("high > low").select(
        "source_no", "low", "high",
        F.explode(F.sequence(F.floor(F.col("low") * CELLS).cast("int"), F.least(F.floor(F.col("high") * CELLS).cast("int"), F.lit(CELLS - 1)))).alias("cell"))
    points = spark.range(n_slots).select(F.col("id").alias("slot"), golden_point(F.col("id")).alias("x")).withColumn("cell", F.floor(F.col("x") * CELLS).cast("int"))
    drawn = join_small(points, cells, "cell").filter("low <= x and x < high").select("slot", "source_no", F.floor(F.col("slot") / CHUNK).alias("chunk"))
    in_chunks = drawn.groupBy("source_no", "chunk").agg(F.count(F.lit(1)).alias("n"))
    earlier = in_chunks.select("source_no", "chunk", (F.sum("n").over(Window.partitionBy("source_no").orderBy("chunk")) - F.col("n")).alias("earlier"))
    numbered = drawn.withColumn("within", F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot")) - 1).join(earlier, ["source_no", "chunk"])
    ranked = numbered.select("slot", "source_no", (F.col("within") + F.col("earlier")).alias("rank"))
    kept = join_small(ranked, targets.select("source_no", needed.alias("needed")), "source_no").filter("rank < needed").select("slot", "source_no", "rank")
    counts = in_chunks.groupBy("source_no").agg(F.sum("n").alias("n"))
    short = targets.select("source_no", needed.alias("needed")).join(counts, "source_no", "left").withColumn("n", F.coalesce("n", F.lit(0))).filter("n < needed")
    missing = short.select("source_no", F.explode(F.sequence(F.col("n"), F.col("needed") - 1)).alias("rank"))
    appended = missing.select((F.lit(n_slots) + F.row_number().over(Window.orderBy("rank", "source_no")) - 1).alias("slot"), "source_no", "rank")
    return kept.unionByName(appended)


def laid_out(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``sized`` with each document's ``start`` in the shuffled row of its source's documents.

    ``sized`` holds ``(doc_id, source, size, shuffle)``.  Running sums are taken within ranges
    of the shuffling hash and then over the ranges, so no task holds a whole source.
    """
    matched = join_small(sized, targets.select(F.col("source").alias("of"), "source_no", "source_size", "target"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    ranged = matched.withColumn("range", F.shiftrightunsigned("shuffle", 52))
    sums = ranged.groupBy("source_no", "range").agg(F.sum("size").alias("n"))
    earlier = sums.select("source_no", "range", (F.sum("n").over(Window.partitionBy("source_no").orderBy("range")) - F.col("n")).alias("earlier"))
    order = Window.partitionBy("source_no", "range").orderBy("shuffle", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.withColumn("within", F.sum("size").over(order) - F.col("size"))
    return within.join(earlier, ["source_no", "range"]).withColumn("start", F.col("within") + F.col("earlier")).drop("range", "within", "earlier", "shuffle")


def mix_schedule(placed: DataFrame, targets: DataFrame, block_words: int = 1024) -> DataFrame:
    """The mix in order: ``(slot, source_no, start, doc_id, first_word, last_word)``, with words
    ``first_word`` up to, but not including, ``last_word`` of a document in each row.

    ``placed`` comes from :func:`laid_out`.  Documents stand in their source's row once for
    every time it is gone through, and meet the slots in whose blocks they lie.
    """
    quota = F.round("target").cast("long")
    last_pass = F.floor((quota - F.col("start") - 1) / F.col("source_size"))
    passes = placed.filter((F.col("size") > 0) & (quota > F.col("start"))).withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), last_pass)))
    spread = passes.withColumn("at", F.col("at") * F.col("source_size") + F.col("start")).withColumn("end", F.least(F.col("at") + F.col("size"), quota))
    blocks = spread.withColumn("rank", F.explode(F.sequence(F.floor(F.col("at") / block_words), F.floor((F.col("end") - 1) / block_words))))
    first, last = F.greatest("at", F.col("rank") * block_words), F.least("end", (F.col("rank") + 1) * block_words)
    return slot_schedule(targets, block_words).join(blocks, ["source_no", "rank"]).select(
        "slot", "source_no", "start", "doc_id", (first - F.col("at")).alias("first_word"), (last - F.col("at")).alias("last_word"))


def taken_words(docs: DataFrame, block_words: int = 1024) -> DataFrame:
    """What the mix takes of every row of ``docs`` (``doc_id``, ``source``, ``text``): ``(doc_id,
    shuffle, size, source_size, target, taken)``.

    A null text has no words; repeated rows are documents of their own.  The shuffle depends
    on id and text only, so reruns agree.
    """
    sized = cut_lineage(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("shuffle")))
    targets = cut_lineage(source_targets(sized))
    placed = cut_lineage(laid_out(sized.withColumn("key", F.col("shuffle")), targets))
    taken = mix_schedule(placed, targets, block_words).groupBy("source_no", "start").agg(F.sum(F.col("last_word") - F.col("first_word")).alias("taken"))
    full = placed.filter("size > 0").join(taken, ["source_no", "start"], "left")
    both = full.unionByName(placed.filter("size = 0").withColumn("taken", F.lit(0).cast("long")))
    return both.select("doc_id", F.col("key").alias("shuffle"), "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that the mix of all sources takes from it."""
    return taken_words(read_table(spark, data_dir, "documents")).drop("shuffle")


def repeat_to_targets(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, rounded to whole documents; rows
    without words are left out.  Equal rows share their repeats evenly."""
    copies = taken_words(docs).filter("size > 0").groupBy("shuffle").agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")).filter("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("shuffle"))
    return rows.join(copies, "shuffle").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
