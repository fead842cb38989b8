"""Documents whose sets of word shingles nearly agree, found with parity sketches.

Every shingle flips one bit of its document's sketch, so two sketches differ in no more bits
than the sets differ in shingles.  How many shingles may differ follows from the sizes: sets
are joined in bands of similar size, and in each band a sketch is cut into more parts than
differences are allowed.  Linked documents then agree in several whole parts.  Equal parts
bring documents together, the distance of whole sketches sorts most of them out, and full
sets decide.

The more parts there are to spare, the more of its most crowded parts a document can leave
out: of the parts that two linked documents share, the least crowded one always remains.

Documents that share a part meet its first document, not each other.  What these links join
is one group.  Where members of several groups still share a part, they are compared in
blocks, sketch by sketch, so that no link between groups is missed and no task holds a whole
crowd.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.common import in_few_tasks, join_small, read_table, remove_folder
from tallyflow.llm.components import component_labels
from tallyflow.llm.words import MIX, scramble, shingle_hashes, text_chunks, word_hashes
from tallyflow.runtime import cut_lineage, scratch_path


@dataclass(frozen=True)
class Agreement:
    """Sets of shingles of ``words`` words are linked when ``100 * shared >= percent * united``."""

    words: int = 5
    percent: int = 80

    def differences(self, sizes: int | np.ndarray) -> int | np.ndarray:
        """Shingles in which two linked sets with ``sizes`` shingles together differ at most."""
        return sizes * (100 - self.percent) // (100 + self.percent)


@cache
def _band_starts(percent: int) -> list[int]:
    """Smallest set of each band.  A set is linked with larger ones of its own or the next band only."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return starts


@cache
def parts_of_band(band: int, what: Agreement) -> tuple[int, int]:
    """How many parts sketches of a band have, and how many of them linked documents share at least."""
    largest = _band_starts(what.percent)[band + 1] - 1
    differ = what.differences(largest + largest * 100 // what.percent)
    shared = 1 + differ // 8
    return differ + shared, shared


def part_keys(shingles: np.ndarray, band: int, what: Agreement) -> np.ndarray:
    """A key for each part of a band's sketch of a sorted set.  It is made of the part's whole
    hashes instead of single bits, so that parts hardly ever agree by chance.  The last bit
    tells neighbouring bands apart.  Keys have 40 bits of their own, as they take up most of the disk."""
    parts, _ = parts_of_band(band, what)
    begins = np.searchsorted(shingles >> np.uint64(32), (np.arange(parts, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts))
    ends = np.append(begins[1:], len(shingles))
    flipped = np.bitwise_xor.reduceat(np.append(scramble(shingles + MIX), np.uint64(0)), begins)
    flipped[begins == ends] = 0
    keys = scramble(flipped + scramble(np.arange(parts, dtype=np.uint64) * MIX + np.uint64(band)))
    return keys & ~np.uint64(0xFFFFFF) | np.uint64(band & 1)


def parity_bits(shingles: np.ndarray) -> bytes:
    """The sketch of a set with 8 to 16 bits for each shingle.  Its halves laid over each other by
    XOR are the sketch of half the length."""
    n_bits = max(64, 1 << (8 * len(shingles) - 1).bit_length())
    flips = np.bincount((scramble(shingles ^ MIX) & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def _shingle_sets(batch: pa.RecordBatch, what: Agreement) -> Iterator[tuple[int | None, np.ndarray]]:
    """For each text its set as sorted hashes, and a number that equal sets share (null for the empty set)."""
    for _, texts in text_chunks(batch, "text"):
        hashes, counts = word_hashes(texts)
        at = 0
        for n in counts.tolist():
            found = np.unique(shingle_hashes(hashes[at:at + n], what.words))
            yield int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True) if n else None, found
            at += n


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def drawn_sketches(docs: DataFrame, what: Agreement) -> DataFrame:
    """``(doc_id, n_shingles, kind, bits, keys, even, odd)`` for each row: equal sets have equal
    ``kind``, null for empty ones and rows without an id; ``keys`` are those of the parts in both
    bands in which the set takes part; ``even`` and ``odd`` tell how many parts linked documents
    share in the band of that number.  A task draws the sketch of equal sets once."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            rows = []
            named = batch.column("doc_id").is_valid().to_pylist()
            for has_id, (kind, shingles) in zip(named, _shingle_sets(batch, what)):
                if kind is None or kind in known or not has_id:
                    rows.append((len(shingles), kind if has_id else None, None, None, None, None))
                    continue
                known.add(kind)
                band = bisect_right(_band_starts(what.percent), len(shingles)) - 1
                bands = [b for b in (band - 1, band) if b >= 0 and parts_of_band(b, what)[0] > 1]
                shared = {b % 2: parts_of_band(b, what)[1] for b in bands}
                keys = np.concatenate([part_keys(shingles, b, what) for b in bands]).view(np.int64) if bands else None
                rows.append((len(shingles), kind, parity_bits(shingles), keys, shared.get(0), shared.get(1)))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.int32())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 6, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_shingles", "kind", "bits", "keys", "even", "odd"])

    return _texts(docs).mapInArrow(draw, "doc_id long, n_shingles long, kind long, bits binary, keys array<long>, even int, odd int")


def hot_keys(entries: DataFrame, share: float = 1e-4, sample: int = 64) -> DataFrame:
    """Keys that at least ``share`` of all sets hold, as seen in one set of ``sample``.  As a set has few
    hundred keys, there are at most some millions of them."""
    some = entries.filter(F.pmod("kind", F.lit(sample)) == 0)
    least = max(32, int(share * some.agg(F.approx_count_distinct("kind")).first()[0]))
    return cut_lineage(some.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least).select("key"))


def common_parts(drawn: DataFrame) -> DataFrame:
    """``(key, kind, first)`` for the parts by which a set may find others, with the smallest set
    that has the same part.  Each set leaves out its most crowded parts, one fewer than linked
    sets share.

    Entries are shuffled once, by key, but for those of hot keys, which stay where they are."""

    def met(entries: DataFrame, small: bool) -> DataFrame:
        crowds = entries.groupBy("key").agg(F.min("kind").alias("first"), F.max("kind").alias("last"), F.count(F.lit(1)).alias("n")).filter("first != last").drop("last")
        return (join_small(entries, cut_lineage(crowds), "key", 5_000_000) if small else entries.join(crowds, "key")).distinct()

    held = drawn.filter("keys is not null")
    entries = held.select("kind", F.explode("keys").alias("key"))
    hot = hot_keys(entries)
    cold = join_small(entries, hot, "key", 5_000_000, "left_anti").select("key", "kind").repartition("key")
    both = met(cold, False).unionByName(met(join_small(entries, hot, "key", 5_000_000, "left_semi"), True))
    shared = held.groupBy("kind").agg(F.min("even").alias("even"), F.min("odd").alias("odd"))
    crowded_first = Window.partitionBy("kind", F.col("key").bitwiseAND(1)).orderBy(F.desc("n"), "key")
    return both.join(shared, "kind").withColumn("place", F.row_number().over(crowded_first)).filter("place >= if(key & 1 = 0, even, odd)").select("key", "kind", "first")


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bits.reshape(len(bits), -1, width), axis=1)


def _sketch_rows(column: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(len(column), -1)


def near_pairs(pairs: DataFrame, sketches: DataFrame, what: Agreement) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches differ in few enough bits, with that ``distance``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            distance = np.empty(len(n), np.int64)
            for i, (a, b) in enumerate(zip(batch.column("bits_a").to_pylist(), batch.column("bits_b").to_pylist())):
                a, b = _sketch_rows([a]), _sketch_rows([b])
                width = min(a.shape[1], b.shape[1])
                distance[i] = np.bitwise_count(_folded(a, width) ^ _folded(b, width)).sum()
            near = pa.array(distance <= what.differences(n))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(distance)], names=["a", "b", "distance"]).filter(near)

    side = lambda name: sketches.select(F.col("kind").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"))
    alike = 100 * F.least("n_a", "n_b") >= what.percent * F.greatest("n_a", "n_b")
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(alike).mapInArrow(measure, "a long, b long, distance long")


def verified_links(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, what: Agreement) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the threshold.  Only sets that occur in a pair are made, each from one document."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, sets = zip(*_shingle_sets(batch, what)) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["kind", "shingles"])

    pairs = in_few_tasks(cut_lineage(pairs))
    asked = pairs.select(F.explode(F.array("a", "b")).alias("kind")).distinct()
    ids = cut_lineage(sketches.join(asked, "kind", "left_semi").select("doc_id").distinct())
    sets = cut_lineage(_texts(join_small(docs, ids, "doc_id", 1_000_000, "left_semi")).mapInArrow(full, "kind long, shingles array<long>"))
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return in_few_tasks(cut_lineage(both.filter(100 * shared >= what.percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")))


def _labelled(rows: DataFrame, labels: DataFrame, column: str, name: str) -> DataFrame:
    return rows.join(labels.toDF(column, name), column, "left").withColumn(name, F.coalesce(name, column))


def apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that lie in different groups."""
    return _labelled(_labelled(pairs, labels, "a", "of_a"), labels, "b", "of_b").filter("of_a != of_b").select("a", "b")


def crowds_of_groups(parts: DataFrame, labels: DataFrame) -> DataFrame:
    """``(kind, label, crowd, outside)`` for sets that share a part with another group.  Groups that do
    so, also by way of others, form a crowd; ``outside`` is false in its largest group."""
    named = _labelled(parts.select("key", "kind"), labels, "kind", "label")
    mixed = named.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).filter("least != most").select("key", "least")
    members = in_few_tasks(cut_lineage(named.join(mixed, "key").select("kind", "label", "least").distinct()))
    crowds = component_labels(members.select(F.col("label").alias("a"), F.col("least").alias("b"))).toDF("label", "crowd")
    members = in_few_tasks(cut_lineage(members.select("kind", "label").distinct().join(crowds, "label")))
    largest = members.groupBy("crowd", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("crowd").agg(F.max_by("label", F.struct("n", "label")).alias("largest"))
    return members.join(largest, "crowd").select("kind", "label", "crowd", (F.col("label") != F.col("largest")).alias("outside"))


def pairs_in_crowds(members: DataFrame, sketches: DataFrame, what: Agreement, every: bool, block: int = 1 << 19) -> DataFrame:
    """Pairs ``(a, b)`` of different groups whose sketches are near: for each set outside the largest
    group the nearest one of each other group, or ``every`` one.  All of a crowd are compared,
    in blocks of about ``block`` bytes of sketches on either side."""
    held = in_few_tasks(cut_lineage(members.join(sketches.select("kind", "n_shingles", "bits"), "kind")), 50_000)
    blocks = lambda rows: F.greatest(F.lit(1), F.ceil(F.sum(F.when(rows, F.length("bits") + 256)) / block).cast("int"))
    grid = held.groupBy("crowd").agg(blocks(F.col("outside")).alias("rows"), blocks(F.lit(True)).alias("columns"))
    cell, shown = ["crowd", "rows", "columns"], ["kind", "label", "n_shingles", "bits"]

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(grid, "crowd").select(
            "crowd", F.pmod(F.hash("kind"), F.col(own)).alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), *shown).select(*cell, *shown).toDF(*cell, *shown)

    def compare(few: pd.DataFrame, many: pd.DataFrame) -> pd.DataFrame:
        found = []
        for width, some in many.groupby(many["bits"].map(len)):
            some = some.sort_values("n_shingles")
            sizes, kinds, labels, bits = some["n_shingles"].to_numpy(), some["kind"].to_numpy(), some["label"].to_numpy(), _sketch_rows(some["bits"].tolist())
            folded = {bits.shape[1]: bits}
            for kind, label, n, own in zip(few["kind"], few["label"], few["n_shingles"], few["bits"]):
                begin, end = np.searchsorted(sizes, [-(-n * what.percent // 100), n * 100 // what.percent + 1])
                if begin == end:
                    continue
                own = _sketch_rows([own])
                least = min(own.shape[1], bits.shape[1])
                if least not in folded:
                    folded[least] = _folded(bits, least)
                distance = np.bitwise_count(folded[least][begin:end] ^ _folded(own, least)).sum(axis=1, dtype=np.int64)
                near = begin + np.flatnonzero((distance <= what.differences(n + sizes[begin:end])) & (labels[begin:end] != label))
                if not every:
                    near = near[np.argsort(distance[near - begin], kind="stable")]
                    near = near[np.unique(labels[near], return_index=True)[1]]
                found.append(np.stack([np.full(len(near), kind), kinds[near]]))
        both = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
        return pd.DataFrame({"a": np.minimum(*both), "b": np.maximum(*both)})

    rows, columns = dealt(held.filter("outside"), "rows", "columns"), dealt(held, "columns", "rows")
    return rows.groupBy(cell).cogroup(columns.groupBy(cell)).applyInPandas(compare, "a long, b long").distinct()


def linked_groups(docs: DataFrame, what: Agreement | None = None) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id that links lead to, the document's own included.  Words
    have A-Z in lower case; a text with fewer words than a shingle is one shingle.  Null and
    blank texts have empty sets and are linked with nothing.  Rows that share an id are judged
    by their own texts; rows without an id have no ``component_id`` and link nothing.
    """
    what = what or Agreement()
    path = scratch_path(docs.sparkSession, "parity-sketches")
    drawn_sketches(docs, what).write.option("compression", "zstd").parquet(path)
    drawn = docs.sparkSession.read.parquet(path)
    parts = in_few_tasks(cut_lineage(common_parts(drawn)))
    found = parts.select("kind").union(parts.select("first")).distinct()
    sketches = cut_lineage(drawn.join(found, "kind", "left_semi").groupBy("kind").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("bits").alias("bits")))
    drawn = cut_lineage(drawn.select("doc_id", "n_shingles", "kind"))
    remove_folder(docs.sparkSession, path)
    stars = parts.filter("kind != first").select(F.col("first").alias("a"), F.col("kind").alias("b")).distinct()
    likely = in_few_tasks(cut_lineage(near_pairs(stars, sketches, what)))
    # each set with the nearest one first; what these links join needs no more proof
    best = likely.groupBy("b").agg(F.min_by("a", F.struct("distance", "a")).alias("a")).select("a", "b")
    links = verified_links(best, sketches, docs, what)
    labels = component_labels(links)
    links = links.unionByName(verified_links(apart(likely.select("a", "b"), labels), sketches, docs, what))
    labels = component_labels(links)
    for every in (False, True):
        crowds = in_few_tasks(cut_lineage(crowds_of_groups(parts, labels)))
        if crowds.isEmpty():
            break
        links = links.unionByName(verified_links(pairs_in_crowds(crowds, sketches, what, every), sketches, docs, what))
        labels = component_labels(links)
    kinds = _labelled(drawn.filter("kind is not null").groupBy("kind").agg(F.min("doc_id").alias("least")), labels, "kind", "label")
    least = kinds.join(kinds.groupBy("label").agg(F.min("least").alias("component_id")), "label").select("kind", "component_id")
    return drawn.select("doc_id", "n_shingles", "kind").join(least, "kind", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group by shingles of four words that agree to 85 %."""
    return linked_groups(read_table(spark, data_dir, "documents"), Agreement(words=4, percent=85))
