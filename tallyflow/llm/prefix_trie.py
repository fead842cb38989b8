"""A trie of conversations, whose nodes are the beginnings that conversations share.

Conversations are dealt into shards in the order of their turns, so that a shard holds whole
branches.  A node all of whose conversations lie in one shard is settled there: nodes come in
reverse level order, and each sends the totals of its subtree forward to its parent through a
priority queue, which hands them over when the parent's turn comes.  What is addressed to the
few nodes that lie across shards is added up for each of them, and these nodes are settled
last in the same way.
"""

from __future__ import annotations

import hashlib
import os
import pickle
from collections.abc import Iterator
from heapq import heappop, heappush
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.runtime import cut_lineage

NODE = ["depth", "k1", "k2"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class MessageQueue:
    """Tuples in ascending order.  Beyond ``most`` tuples, sorted runs wait in unnamed files in the
    folders where Spark itself spills; they vanish with the task."""

    def __init__(self, most: int = 500_000):
        self.most, self.held, self.runs = most, [], []

    def push(self, message: tuple) -> None:
        heappush(self.held, message)
        if len(self.held) > self.most:
            file = TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
            for one in sorted(self.held):
                pickle.dump(one, file)
            pickle.dump(None, file)
            file.seek(0)
            self.held = []
            heappush(self.runs, (pickle.load(file), len(self.runs), file))

    def first(self) -> tuple | None:
        heads = [queue[0] for queue in (self.held,) if queue] + [self.runs[0][0] for _ in self.runs[:1]]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if not self.runs or (self.held and self.held[0] <= self.runs[0][0]):
            return heappop(self.held)
        message, nth, file = heappop(self.runs)
        following = pickle.load(file)
        if following is not None:
            heappush(self.runs, (following, nth, file))
        return message


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, hi, lo, chars)`` per conversation: a 128-bit key in two halves for each of its
    beginnings, and the code points of each turn's text."""
    text = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    said = F.unhex(F.md5(F.concat(F.octet_length(text("role")).cast("string"), F.lit(":"), text("role"), text("text")).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", said.alias("said"), F.char_length(text("text")).cast("long").alias("chars"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, size, current, key = [], 0, None, b""

        def batch_of(found: list) -> pa.RecordBatch:
            keys = [np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2) for _, keys, _ in found]
            kind = pa.list_(pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array([c for c, _, _ in found], pa.int64()), pa.array([k[:, 0] for k in keys], kind), pa.array([k[:, 1] for k in keys], kind), pa.array([n for _, _, n in found], kind)],
                names=["conv_id", "hi", "lo", "chars"])

        for batch in batches:
            for conv_id, content, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "chars"))):
                if conv_id != current:
                    if size > 20_000:
                        yield batch_of(ready)
                        ready, size = [], 0
                    current, key = conv_id, b""
                    ready.append((conv_id, [], []))
                if content is not None:
                    key = hashlib.blake2b(key + content, digest_size=16).digest()
                    ready[-1][1].append(key)
                    ready[-1][2].append(chars)
                size += 1
        if ready:
            yield batch_of(ready)

    ordered = rows.filter("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "said")
    return ordered.select("conv_id", "said", "chars").mapInArrow(follow, "conv_id long, hi array<long>, lo array<long>, chars array<long>")


def pass_totals_up(nodes: DataFrame) -> DataFrame:
    """Settles nodes shard by shard.

    Rows are nodes (``is_node``) with their parent's key (``p1``, ``p2``) and own ``saved_tokens``, or
    totals on their way to the node that they name.  Nodes come back with the totals of their
    subtrees; totals for nodes that are not in the shard come back as they are.
    """
    names = ["shard", *NODE, "is_node", "p1", "p2", *TOTALS]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, shard, out = MessageQueue(), None, []

        def unclaimed(before: tuple | None) -> Iterator[tuple]:
            while (first := queue.first()) is not None and (before is None or first[:3] < before):
                level, k1, k2, *totals = queue.pop()
                yield (shard, -level, k1, k2, False, None, None, *totals)

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.bool_() if name == "is_node" else pa.int64()) for name, c in zip(names, zip(*rows))], names=names)

        for batch in batches:
            for at, depth, k1, k2, is_node, p1, p2, children, leaves, saved in zip(*(batch.column(c).to_pylist() for c in names)):
                if at != shard:
                    out.extend(unclaimed(None))
                    shard = at
                place = (-depth, k1, k2)
                if not is_node:
                    queue.push((*place, children, leaves, saved))
                    continue
                out.extend(unclaimed(place))
                while (first := queue.first()) is not None and first[:3] == place:
                    _, _, _, more, below, spared = queue.pop()
                    children, leaves, saved = children + more, leaves + below, saved + spared
                leaves = leaves or 1
                out.append((shard, depth, k1, k2, True, p1, p2, children, leaves, saved))
                if depth:
                    queue.push((1 - depth, p1, p2, 1, leaves, saved))
                if len(out) > 20_000:
                    yield batch_of(out)
                    out = []
        out.extend(unclaimed(None))
        if out:
            yield batch_of(out)

    dealt = nodes.select(names).repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "k1", "k2", "is_node")
    return dealt.mapInArrow(settle, "shard long, depth long, k1 long, k2 long, is_node boolean, p1 long, p2 long, n_children long, n_leaves long, saved_tokens long")


def end_digests(paths: DataFrame) -> DataFrame:
    """``(depth, k1, k2, ends_sha256)`` for nodes where conversations end, from ``paths`` in the order
    of their keys and ids.  Ids are joined to long pieces where they lie, so that the task that
    digests a node with very many of them reads few rows, one after another."""

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, ids = None, []
        batch_of = lambda: pa.RecordBatch.from_arrays([*(pa.array([k], pa.int64()) for k in (*kept, ids[0])), pa.array([",".join(map(str, ids))])], names=[*NODE, "first_id", "ids"])
        for batch in batches:
            for *node, conv_id in zip(*(batch.column(c).to_pylist() for c in (*NODE, "conv_id"))):
                if ids and (node != kept or len(ids) == 10_000):
                    yield batch_of()
                    ids = []
                kept = node
                ids.append(conv_id)
        if ids:
            yield batch_of()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, state, out = None, None, []
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[*NODE, "ends_sha256"])
        for batch in batches:
            for *node, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if node != kept:
                    if kept:
                        out.append((*kept, state.hexdigest()))
                    if len(out) > 20_000:
                        yield batch_of(out)
                        out = []
                    kept, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
        if kept:
            yield batch_of([*out, (*kept, state.hexdigest())])

    last = lambda half: F.coalesce(F.try_element_at(half, F.lit(-1)), F.lit(0))
    ends = paths.select(F.size("hi").cast("long").alias("depth"), last("hi").alias("k1"), last("lo").alias("k2"), "conv_id")
    pieces = ends.mapInArrow(join_ids, "depth long, k1 long, k2 long, first_id long, ids string")
    dealt = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first_id").select(*NODE, "ids")
    return dealt.mapInArrow(digest, "depth long, k1 long, k2 long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (``depth`` 0) on.

    ``turns`` holds ``(conv_id, turn, role, text)``; turns are compared by role and text, null
    counting as empty, and follow each other by ``turn``, null first, those of equal ``turn`` in an
    order that depends on their content alone.  ``conversations`` may name conversations without
    turns.  Rows without ``conv_id`` belong to none.

    * ``conv_id``: the smallest conversation with this beginning; ``parent_conv_id`` that of the
      beginning one turn shorter, null for the empty one
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations, next turns and complete branches
    * ``saved_tokens``: characters that need not be stored again in the subtree, as each node's
      last text is shared by ``n_convs`` conversations
    * ``ends_sha256``: SHA-256 of the ids that end here, ascending, joined by commas
    """
    paths = turn_paths(turns, conversations)
    shards = paths.repartitionByRange("hi", "conv_id").sortWithinPartitions("hi", "conv_id")
    paths = cut_lineage(shards.withColumn("shard", F.spark_partition_id().cast("long")))
    half = lambda name, i: F.when(i > 0, F.get(name, i - 1)).when(i == 0, 0)
    steps = F.transform(F.sequence(F.lit(0), F.size("hi")), lambda i: F.struct(
        i.cast("long").alias("depth"), half("hi", i).alias("k1"), half("lo", i).alias("k2"), half("hi", i - 1).alias("p1"), half("lo", i - 1).alias("p2"),
        F.when(i > 0, F.get("chars", i - 1)).otherwise(0).alias("chars")))
    nodes = paths.select("conv_id", "shard", F.inline(steps)).groupBy(*NODE).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("p1").alias("p1"), F.min("p2").alias("p2"), F.min("chars").alias("chars"),
        F.when(F.min("shard") == F.max("shard"), F.min("shard")).otherwise(-1).alias("shard"))
    nodes = cut_lineage(nodes)
    zero = F.lit(0).cast("long")
    own = nodes.select("shard", *NODE, F.lit(True).alias("is_node"), "p1", "p2", zero.alias("n_children"), zero.alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    settled = cut_lineage(pass_totals_up(own.filter("shard >= 0")))
    sent = settled.filter("not is_node").groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in TOTALS])
    crossing = own.filter("shard < 0").unionByName(sent.withColumns({"shard": F.lit(-1).cast("long"), "is_node": F.lit(False)}), allowMissingColumns=True)
    totals = settled.filter("is_node").unionByName(pass_totals_up(crossing)).select(*NODE, *TOTALS)
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, NODE).join(end_digests(paths), NODE, "left").join(above, ["depth", "p1", "p2"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
    )
