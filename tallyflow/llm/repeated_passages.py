"""Passages that repeat across documents.

Texts are cut into short paragraphs where the words themselves say so: before a word pair
whose hash is the smallest nearby.  A passage copied into the middle of another text is
therefore cut in the same places, and its paragraphs are found again.  Equal paragraphs
are one class.  Others are brought together by MinHash bands over shingles of five words
and verified by exact Jaccard similarity; what is linked forms components.  Where a band
brings together more paragraphs than are compared side by side, these meet once more by their
rarest shingles, of which similar ones always share some, and all that are left in different
components are compared in blocks.  Runs of adjoining repeated paragraphs make up the passages
that are reported.

With one row a band, ``BANDS`` bands find a paragraph pair of similarity 0.8 with a chance
of 1 - 0.2 ** BANDS, over 99 %.  Cuts seldom fall on a passage's ends, so what is found is a little
shorter than what was copied: of 51 copied words at least 15 are found in 99.5 % of cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.common import join_small, read_table
from tallyflow.llm.components import component_labels
from tallyflow.llm.near_duplicates import groups_in_lists, links_in_vicinities, neighbour_pairs, rarest_lists
from tallyflow.llm.words import MIX, scramble, shingle_hashes, text_chunks, word_hashes
from tallyflow.runtime import cut_lineage, scratch_path

BANDS, SHINGLE = 3, 5
#: A cut is the smallest hash among so many words before and behind it.
REACH = 5


def paragraph_starts(hashes: np.ndarray) -> np.ndarray:
    """Positions of the words of one text before which it is cut, the first included."""
    if len(hashes) <= REACH:
        return np.zeros(min(1, len(hashes)), np.int64)
    pairs = shingle_hashes(hashes, 2)
    edge = np.full(REACH, np.iinfo(np.uint64).max, np.uint64)
    nearby = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, pairs, edge]), REACH)
    before, behind = nearby[:len(pairs)].min(axis=1), nearby[REACH + 1:].min(axis=1)
    cuts = np.flatnonzero((pairs < before) & (pairs <= behind))
    return np.concatenate([[0], cuts[cuts > 0]])


def _paragraphs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Starts, lengths, keys and minima of the paragraphs of one text."""
    starts = paragraph_starts(hashes)
    lengths = np.diff(starts, append=len(hashes))
    inside = (np.arange(len(hashes)) - np.repeat(starts, lengths)).astype(np.uint64)
    keys = scramble(np.add.reduceat(scramble(hashes + inside * MIX), starts) + lengths.astype(np.uint64))
    shingles = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    if len(hashes) >= SHINGLE:
        shingles[: len(hashes) - SHINGLE + 1] = shingle_hashes(hashes, SHINGLE)
    outside = inside.astype(np.int64) > np.repeat(lengths, lengths) - SHINGLE
    short = lengths < SHINGLE
    minima = []
    for band in range(BANDS):
        values = scramble(shingles + np.uint64(band + 1) * MIX) >> np.uint64(32)
        values[outside] = 1 << 32
        minima.append(np.where(short, keys >> np.uint64(32), np.minimum.reduceat(values, starts)).astype(np.int64) + (band << 33))
    return starts, lengths, keys, minima


def paragraphs(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, n_words, key, bands)`` for each paragraph of ``(doc_id, text)``, in words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch, "text"):
                hashes, counts = word_hashes(texts)
                ends = np.cumsum(counts)
                rows = [i for i, n in enumerate(counts) if n]
                found = [_paragraphs(hashes[ends[i] - counts[i]:ends[i]]) for i in rows]
                if not found:
                    continue
                starts, lengths, keys, minima = zip(*found)
                row = np.repeat(np.array(rows) + start, [len(s) for s in starts])
                bands = np.stack([np.concatenate([m[band] for m in minima]) for band in range(BANDS)], axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(row)), pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(lengths).astype(np.int32)),
                    pa.array(np.concatenate(keys).view(np.int64)), pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32)), pa.array(bands.ravel())),
                ], names=["doc_id", "start", "n_words", "key", "bands"])

    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, start int, n_words int, key long, bands array<long>")


def _shingles(places: DataFrame, docs: DataFrame) -> DataFrame:
    """``(key, shingles)``, the set of shingles of each paragraph in ``places`` (``key``, ``doc_id``, ``start``, ``n_words``)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sets = [], []
            for start, texts in text_chunks(batch, "text"):
                hashes, counts = word_hashes(texts)
                for wanted, end, n in zip(batch.column("wanted").slice(start, len(texts)).to_pylist(), np.cumsum(counts), counts):
                    for w in wanted:
                        own = hashes[end - n + w["start"]:end - n + w["start"] + w["n_words"]]
                        keys.append(w["key"])
                        sets.append(np.unique(shingle_hashes(own, SHINGLE)).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["key", "shingles"])

    wanted = cut_lineage(places.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "n_words")).alias("wanted")))
    texts = join_small(docs.select("doc_id", F.col("text").cast("binary").alias("text")), wanted, "doc_id", 200_000)
    return cut_lineage(texts.select("text", "wanted").mapInArrow(read, "key long, shingles array<long>").dropDuplicates(["key"]))


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of keys whose paragraphs have a Jaccard similarity of at least 0.8."""
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(5 * shared >= 4 * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def similar_paragraphs(stored: DataFrame, docs: DataFrame, neighbours: int = 4) -> DataFrame:
    """``(node, label)`` for the keys of :func:`paragraphs` that are linked with others, by component."""
    entries = stored.filter(F.col("n_words") >= SHINGLE).select(F.explode("bands").alias("list"), F.col("key").alias("place1"), F.lit(0).alias("place2"), F.col("key").alias("member"), F.col("n_words").cast("long").alias("size"))
    pairs, long_lists = neighbour_pairs(entries, neighbours)
    crowded = cut_lineage(join_small(entries, long_lists, "list", 1_000_000).select(F.col("member").alias("key")).distinct())
    asked = pairs.select(F.explode(F.array("a", "b")).alias("key")).union(crowded).distinct()
    places = join_small(stored.select("key", "doc_id", "start", "n_words"), cut_lineage(asked), "key", 1_000_000).groupBy("key").agg(F.min(F.struct("doc_id", "start", "n_words")).alias("p")).select("key", "p.*")
    sets = _shingles(places, docs)
    shorter = cut_lineage(rarest_lists(sets.join(crowded, "key", "left_semi").select(F.col("key").alias("member"), F.size("shingles").cast("long").alias("size"), F.col("shingles").alias("held")), 0.8))
    more, long_lists = neighbour_pairs(shorter, neighbours)
    links = cut_lineage(_alike(pairs.union(more).distinct(), sets))
    labels = component_labels(links)
    members = cut_lineage(groups_in_lists(shorter, long_lists, labels))
    if members.isEmpty():
        return labels
    return component_labels(links.unionByName(links_in_vicinities(members, sets.toDF("doc_id", "shingles"), 80)))


def repeated_passages(docs: DataFrame, min_words: int = 15) -> DataFrame:
    """``(doc_id, first_word, n_words, kept_doc_id, removed)`` for each passage of at least
    ``min_words`` words that other documents share.

    Of the copies of a paragraph, that in the document with the smallest id is kept, and the
    passages there have ``removed`` false.  Lines repeated within one document only are no
    matter here.  Null and empty texts and rows without an id have no passages; rows with
    the same id count as one document.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "paragraphs")
    paragraphs(docs).write.parquet(path)
    stored = spark.read.parquet(path)
    labels = similar_paragraphs(stored, docs)
    # classes that occur in several documents: equal paragraphs, and components of similar ones
    spans = stored.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    classes = spans.join(labels.toDF("key", "label"), "key", "left").withColumn("own", F.coalesce("label", "key"))
    linked = classes.filter("label is not null").groupBy("own").agg(F.min("low").alias("least"), F.max("high").alias("most"))
    alone = classes.filter("label is null and low < high").select("key", F.col("low").alias("kept_doc_id"))
    together = classes.filter("label is not null").join(linked.filter("least < most"), "own").select("key", F.col("least").alias("kept_doc_id"))
    repeated = cut_lineage(alone.unionByName(together))
    found = join_small(stored.select("doc_id", "start", "n_words", "key"), repeated, "key", 1_000_000).distinct().withColumn("removed", F.col("doc_id") != F.col("kept_doc_id"))
    order = Window.partitionBy("doc_id", "removed").orderBy("start")
    begins = F.coalesce(F.lag(F.col("start") + F.col("n_words")).over(order) != F.col("start"), F.lit(True))
    runs = found.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
    return runs.groupBy("doc_id", "removed", "run").agg(
        F.min("start").alias("first_word"), F.sum("n_words").alias("n_words"), F.min("kept_doc_id").alias("kept_doc_id")).filter(
        F.col("n_words") >= min_words).select("doc_id", "first_word", "n_words", "kept_doc_id", "removed")


def passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 15 words or more that several documents share."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
