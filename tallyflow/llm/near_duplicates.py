"""Near-duplicate documents from bottom-k sketches.

One hash function orders all shingles; a document's sketch is its ``SKETCH`` smallest
values.  Inverted lists bring together documents that share a value.  Two sketches that are
near enough share many values, so a document needs to stand only in the lists of its rarest
ones, which keeps lists short.

Within a list, documents are sorted by the values that follow, which puts the most alike side
by side, and each meets the few before it, in long lists two.  There every document also meets the list's
hubs: the members whose values are the most common among all.  For each pair the bottom-k
sketch of the union is drawn from both sketches and estimates the similarity; pairs that may
reach the threshold are verified on the full sets of shingles.  Groups are the components of
the verified links, so pairs within a group that is already known need no further proof.

What is left are long lists that still hold several groups.  There each document outside the
largest group is compared with all members, sketch by sketch and in blocks.  Groups that seem
near each other are then compared on their full sets, so that long lists lose nobody.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.common import join_small, read_table
from tallyflow.llm.components import component_labels
from tallyflow.llm.words import shingle_hashes, text_chunks, word_hashes
from tallyflow.runtime import cut_lineage

SKETCH = 32
#: How far an estimate from a union sketch may lie below the threshold: four standard errors.
SLACK = 4 * (0.8 * 0.2 / SKETCH) ** 0.5


@dataclass(frozen=True)
class Similarity:
    """Documents are linked when ``100 * shared >= percent * united`` for their sets of
    shingles of ``words`` words.  In inverted lists of up to ``neighbours`` + 1 documents all meet at first."""

    words: int = 5
    percent: int = 80
    neighbours: int = 6

    @property
    def near(self) -> float:
        """The least estimate with which two documents may be linked."""
        return self.percent / 100 - SLACK


def _shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text in a batch's ``text`` column."""
    for _, texts in text_chunks(batch, "text"):
        hashes, counts = word_hashes(texts)
        at = 0
        for n in counts.tolist():
            yield np.unique(shingle_hashes(hashes[at:at + n], size))
            at += n


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, n_shingles, same, sketch)`` for ``(doc_id, text)``: the size of the set, a key
    that equal sets share (null for the empty set), and the smallest values in order."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None, s[:SKETCH].view(np.int64)) for s in _shingle_sets(batch, size)]
            n, same, low = zip(*sets) if sets else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(low, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "same", "sketch"])

    return _texts(docs).mapInArrow(draw, "doc_id long, n_shingles long, same binary, sketch array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def neighbour_pairs(entries: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs ``(a, b)``, ``a < b``, of all members of a list of up to ``width`` + 1, and of
    those at most two places apart in a longer one, and the longer lists ``(list)``, which have
    other pairs as well.  ``entries`` holds ``(list,
    place1, place2, member, size)``; members whose sizes differ by more than a quarter are no
    candidates.

    The lists are sorted as a whole and dealt by list and place, so a long list spreads over
    many tasks.  A list at the edge of a task may go on in the next and counts as one with other pairs.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not len(batch):
                continue
            new = [batch.column(c).to_numpy() for c in ("list", "member", "size")]
            fresh = 0 if tail is None else len(tail[0])
            lists, members, sizes = new if tail is None else [np.concatenate(x) for x in zip(tail, new)]
            crowded = np.searchsorted(lists, lists, "right") - np.searchsorted(lists, lists) > width + 1
            found = [np.empty((2, 0), np.int64)]
            for lag in range(1, min(width, len(lists) - 1) + 1):
                a, b = members[:-lag], members[lag:]
                near = (lists[:-lag] == lists[lag:]) & (a != b) & (5 * np.minimum(sizes[:-lag], sizes[lag:]) >= 4 * np.maximum(sizes[:-lag], sizes[lag:]))
                near[: max(0, fresh - lag)] = False  # both were in the batch before
                near &= (lag <= 2) | ~crowded[lag:]
                found.append(np.stack([np.minimum(a, b)[near], np.maximum(a, b)[near]]))
            both = np.unique(np.concatenate(found, axis=1), axis=1)
            longer = lists[width + 1:][lists[width + 1:] == lists[:-width - 1]]
            left = np.unique(np.concatenate([longer, lists[:1] if tail is None else lists[:0]]))
            yield _pairs_and_lists(both, left)
            tail = [x[-width - 1:] for x in (lists, members, sizes)]
        if tail is not None:
            yield _pairs_and_lists(np.empty((2, 0), np.int64), tail[0][-1:])

    order = ["list", "place1", "place2", "member"]
    dealt = entries.repartitionByRange(*order).sortWithinPartitions(*order)
    found = cut_lineage(dealt.select("list", "member", "size").mapInArrow(pairs, "a long, b long, list long").distinct())
    return found.filter("list is null").select("a", "b"), found.filter("list is not null").select("list")


def _pairs_and_lists(pairs: np.ndarray, lists: np.ndarray) -> pa.RecordBatch:
    columns = [pa.concat_arrays([pa.array(side), pa.nulls(len(lists), pa.int64())]) for side in pairs]
    return pa.RecordBatch.from_arrays([*columns, pa.concat_arrays([pa.nulls(pairs.shape[1], pa.int64()), pa.array(lists)])], names=["a", "b", "list"])


def rarest_lists(sets: DataFrame, share: float) -> DataFrame:
    """Entries of inverted lists, for :func:`neighbour_pairs`, of ``(member, size, held)`` with a set
    of values in ``held``.  Any two members that have at least ``share`` of either's values in
    common meet in a list: each stands in those of its rarest values, all but as many as
    they share at least, and one more.  The two next values give its place."""
    single = sets.select("member", "size", F.size("held").alias("n_held"), F.explode("held").alias("value"))
    often = single.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")  # others lead to nobody
    rarest = single.join(often, "value").groupBy("member", "size").agg(
        F.min("n_held").alias("n_held"), F.sort_array(F.collect_list(F.struct("n", "value"))).alias("rarest"))
    lists = (F.size("rarest") - F.ceil(F.col("n_held") * share - 1e-9) + 1).cast("int")
    value = lambda i, step: F.element_at("rarest", ((i + step) % F.size("rarest") + 1).cast("int"))["value"]
    places = F.transform(F.sequence(F.lit(0), lists - 1), lambda i: F.struct(value(i, 0).alias("list"), value(i, 1).alias("place1"), value(i, 2).alias("place2")))
    return rarest.filter(lists > 0).select(F.inline(places), "member", "size")


def hub_pairs(entries: DataFrame, longer_than: int, hubs: int = 4) -> DataFrame:
    """Distinct pairs ``(a, b)`` of each member of a list of more than ``longer_than`` members with
    the list's hubs.  A member's weight is the number of members in all its long lists."""
    long = entries.groupBy("list").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > longer_than)
    crowded = cut_lineage(entries.join(long, "list").select("list", "member", "size", "n"))
    weights = crowded.groupBy("member").agg(F.sum("n").alias("weight"))
    order = Window.partitionBy("list").orderBy(F.desc("weight"), "member")
    top = crowded.join(weights, "member").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= hubs)
    met = crowded.join(top.select("list", F.col("member").alias("hub"), F.col("size").alias("hub_size")), "list")
    near = (F.col("member") != F.col("hub")) & (5 * F.least("size", "hub_size") >= 4 * F.greatest("size", "hub_size"))
    return met.filter(near).select(F.least("member", "hub").alias("a"), F.greatest("member", "hub").alias("b")).distinct()


def union_estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets by the bottom-k sketch of their union: the share of its values
    that both sketches hold."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def full_sets(asked: DataFrame, docs: DataFrame, similarity: Similarity) -> DataFrame:
    """``(doc_id, shingles)`` with the full sets of the documents whose distinct ids are in ``asked``."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in _shingle_sets(batch, similarity.words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    texts = _texts(join_small(docs, cut_lineage(asked), "doc_id", 1_000_000, "left_semi"))
    return cut_lineage(texts.mapInArrow(full, "doc_id long, shingles array<long>"))


def verified(pairs: DataFrame, docs: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets of shingles reach the threshold.  Sets are made only
    for documents that occur in a pair."""
    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), docs, similarity)
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(100 * shared >= similarity.percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _across(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that lead from one group to another, with both groups' labels."""
    label = lambda side: labels.toDF(side, f"label_{side}")
    named = pairs.join(label("a"), "a", "left").join(label("b"), "b", "left")
    return named.select("a", "b", F.coalesce("label_a", "a").alias("label_a"), F.coalesce("label_b", "b").alias("label_b")).filter("label_a != label_b")


def shared_counts(few: list[np.ndarray], many: list[np.ndarray], common: int = 64, width: int = 1024) -> np.ndarray:
    """How many values each set of ``few`` (rows) shares with each of ``many`` (columns).  Values that
    fewer than ``common`` columns hold are added one by one, others by products of matrices."""
    sizes = [len(s) for s in many]
    names, place, held = np.unique(np.concatenate(many), return_inverse=True, return_counts=True)
    holders, begins = np.repeat(np.arange(len(many)), sizes)[np.argsort(place, kind="stable")], np.cumsum(held) - held
    asked, row = np.concatenate(few), np.repeat(np.arange(len(few)), [len(s) for s in few])
    at = np.minimum(np.searchsorted(names, asked), len(names) - 1)
    row, at = row[names[at] == asked], at[names[at] == asked]
    shared = np.zeros((len(few), len(many)), np.float32)
    rare = held[at] < common
    some_row, some = row[rare], at[rare]
    for nth in range(common):
        left = held[some] > nth
        some_row, some = some_row[left], some[left]
        np.add.at(shared, (some_row, holders[begins[some] + nth]), np.float32(1))
    often = np.flatnonzero(held >= common)
    column = np.full(len(names), -1)
    column[often] = np.arange(len(often))
    row, at = row[~rare], column[at[~rare]]
    for start in range(0, len(often), width):
        part = often[start:start + width]
        left, right = np.zeros((len(few), len(part)), np.float32), np.zeros((len(part), len(many)), np.float32)
        here = (at >= start) & (at < start + width)
        left[row[here], at[here] - start] = 1
        for i, value in enumerate(part):
            right[i, holders[begins[value]:begins[value] + held[value]]] = 1
        shared += left @ right
    return shared


def beside_largest(members: DataFrame, more_than: int = 1) -> DataFrame:
    """``(doc_id, label, vicinity, outside)`` for ``(doc_id, label, vicinity)``: vicinities of several
    groups and ``more_than`` so many members; ``outside`` is false for those of the largest group."""
    sizes = members.groupBy("vicinity", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("vicinity").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"))
    mixed = largest.filter((F.col("groups") > 1) & (F.col("n") > more_than))
    return members.join(mixed, "vicinity").select("doc_id", "label", "vicinity", (F.col("label") != F.col("largest")).alias("outside"))


def vicinities(across: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, label, vicinity, outside)`` for the documents of all groups that ``across`` leads to
    from others.  Groups that seem near each other, also by way of others, are one vicinity.
    Two single documents are left out, as they have been compared."""
    near = component_labels(across.select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))).toDF("label", "vicinity")
    members = near.join(labels, "label", "left").select(F.coalesce("node", "label").alias("doc_id"), "label", "vicinity")
    return beside_largest(members, 2)


def groups_in_lists(entries: DataFrame, lists: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, label, vicinity, outside)`` for the members of those ``lists`` that hold several groups."""
    members = join_small(entries, lists, "list", 1_000_000).select(F.col("member").alias("node"), F.col("list").alias("vicinity")).distinct()
    return beside_largest(cut_lineage(members.join(labels, "node", "left").select(F.col("node").alias("doc_id"), F.coalesce("label", "node").alias("label"), "vicinity")))


def links_in_vicinities(members: DataFrame, sets: DataFrame, percent: float, block: int = 1 << 20) -> DataFrame:
    """Links ``(a, b)`` between different groups of a vicinity, from all of its pairs: each document
    outside the largest group is compared with all members, in blocks of about ``block``
    shingles on either side.  A block returns as many links as join the groups that are linked in
    it, fewer than it has groups.  ``sets`` has ``(doc_id, shingles)``."""
    held = join_small(sets, members, "doc_id", 1_000_000)
    load = F.size("shingles") + F.lit(256)  # so that a block of short texts is no more than some thousand
    blocks = lambda rows: F.ceil(F.sum(F.when(rows, load)) / block).cast("int")
    grid = cut_lineage(held.groupBy("vicinity").agg(blocks(F.col("outside")).alias("rows"), blocks(F.lit(True)).alias("columns")))
    cell = ["vicinity", "rows", "columns"]

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        place, every = F.pmod(F.hash("doc_id"), F.col(own)).alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return side.join(grid, "vicinity").select("vicinity", place, every, "doc_id", "label", "shingles").select(*cell, "doc_id", "label", "shingles").toDF(*cell, "doc_id", "label", "shingles")

    def compare(few: pd.DataFrame, many: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(few) and len(many):
            shared = shared_counts(few["shingles"].to_list(), many["shingles"].to_list())
            sizes, ids = many["shingles"].map(len).to_numpy(), many["doc_id"].to_numpy()
            names, group = np.unique(np.concatenate([few["label"], many["label"]]), return_inverse=True)
            joined = np.arange(len(names))  # groups with one number are joined by links found here
            for doc_id, own, n, common in zip(few["doc_id"], group, few["shingles"].map(len), shared):
                alike = np.flatnonzero(100 * common.astype(np.int64) >= percent * (sizes + n - common.astype(np.int64)))
                others, first = np.unique(joined[group[len(few) + alike]], return_index=True)
                new = others != joined[own]
                found += [(doc_id, ids[alike[i]]) for i in first[new]]
                if new.any():
                    joined[np.isin(joined, others[new])] = joined[own]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return dealt(held.filter("outside"), "rows", "columns").groupBy(cell).cogroup(dealt(held, "columns", "rows").groupBy(cell)).applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, similarity: Similarity | None = None) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id that links lead to, the document's own included.
    Words have A-Z in lower case; a text with fewer words than a shingle is one shingle.
    Texts without words are linked with nothing.  Rows that share an id are one document
    when their texts have equal sets; rows without an id have no component.
    """
    similarity = similarity or Similarity()
    drawn = cut_lineage(sketches(docs, similarity.words))
    known = drawn.filter("doc_id is not null and same is not null")
    # equal sets are one class, represented by its smallest id
    classes = cut_lineage(known.groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch")))
    low = classes.select("doc_id", "sketch")
    entries = cut_lineage(rarest_lists(classes.select(F.col("doc_id").alias("member"), F.col("n_shingles").alias("size"), F.col("sketch").alias("held")), similarity.near))
    pairs, long_lists = neighbour_pairs(entries, similarity.neighbours)
    pairs = pairs.union(hub_pairs(entries, similarity.neighbours + 1)).distinct()
    judged = pairs.join(low.toDF("a", "low_a"), "a").join(low.toDF("b", "low_b"), "b").withColumn("estimate", union_estimate(F.col("low_a"), F.col("low_b")))
    likely = cut_lineage(judged.filter(F.col("estimate") >= similarity.near).select("a", "b", "estimate"))
    # first each document with its most similar partner; what these links join needs no more proof
    best = likely.groupBy("b").agg(F.max_by("a", "estimate").alias("a")).select("a", "b")
    links = cut_lineage(verified(best, docs, similarity))
    labels = component_labels(links)
    open_pairs = _across(likely, labels).select("a", "b").join(best, ["a", "b"], "left_anti")
    links = cut_lineage(links.unionByName(verified(cut_lineage(open_pairs), docs, similarity)))
    labels = component_labels(links)
    likely = likely.select("a", "b")
    # then the groups that only share a long list; sketches with `near` of their values in common are this much alike
    members = cut_lineage(groups_in_lists(entries, long_lists, labels))
    if not members.isEmpty():
        left = cut_lineage(links_in_vicinities(members, low.toDF("doc_id", "shingles"), 100 * similarity.near / (2 - similarity.near)).distinct())
        links = cut_lineage(links.unionByName(verified(left, docs, similarity)))
        labels, likely = component_labels(links), likely.unionByName(left)
    # and all that seem near each other without being in one group
    members = cut_lineage(vicinities(cut_lineage(_across(likely, labels)), labels))
    if not members.isEmpty():
        sets = full_sets(members.select("doc_id").distinct(), docs, similarity)
        labels = component_labels(cut_lineage(links.unionByName(links_in_vicinities(members, sets, similarity.percent))))
    named = classes.select("same", F.col("doc_id").alias("node")).join(labels, "node", "left").select("same", F.coalesce("label", "node").alias("component_id"))
    return drawn.join(named, "same", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group by shingles of two words, and whether it is the one kept."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), Similarity(words=2))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each_group(docs: DataFrame, similarity: Similarity | None = None) -> DataFrame:
    """``docs`` without near duplicates: the row with the smallest id of each group stays, and of
    rows that share that id the one with the smallest text.  Rows without an id all stay."""
    groups = near_duplicate_groups(docs, similarity)
    dropped = groups.filter("doc_id != component_id").select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    again = left.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 and doc_id is not null").select("doc_id")
    single = left.join(again, "doc_id", "left_anti").select(docs.columns)
    return single.unionByName(left.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
