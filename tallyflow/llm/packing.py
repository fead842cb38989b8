"""Packing tokenized documents into sequences of bounded length.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths).  Pieces are placed from long to short, each into the open sequence that
keeps every capacity and is left with the smallest weighted norm of what remains; when
none fits, a new sequence is opened.  Documents longer than a sequence are cut into full
pieces behind a first piece that holds the remainder.

Tokenizing runs where the texts lie; only lengths and checksums are shuffled, into groups
of a bounded number of documents that are packed independently.  A group leaves at most a
few sequences partly filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import read_table
from tallyflow.llm.tokens import encoded, id_encoder, tokenizer_file


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence, and the weights of what remains of each when choosing."""

    tokens: int = 1024
    documents: int = 1024
    cost: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` must fall and fit a sequence.

    Open sequences are stacked by their remaining tokens, and the newest of each stack is a
    candidate, so a piece looks at no more candidates than a sequence has tokens.
    """
    size = capacity.tokens
    stacks: list[list[tuple[int, int, int]]] = [[] for _ in range(size + 1)]
    documents, cost = np.full(size + 1, -1.0), np.full(size + 1, -1.0)  # left in each stack's newest sequence
    by_tokens, by_documents, by_cost = (w / limit**2 for w, limit in zip(capacity.weights, (size, capacity.documents, capacity.cost)))
    rest = by_tokens * np.arange(size + 1.0) ** 2
    numbers, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0

    def show_newest(level: int) -> None:
        documents[level], cost[level] = stacks[level][-1][1:] if stacks[level] else (-1, -1)

    for i, length in enumerate(lengths.tolist()):
        d, c = documents[length:] - 1, cost[length:] - length * length
        norm = np.where((d >= 0) & (c >= 0), rest[: size + 1 - length] + by_documents * d * d + by_cost * c * c, np.inf)
        best = int(norm.argmin())
        if norm[best] < np.inf:
            level = best + length
            number, left, spare = stacks[level].pop()
            show_newest(level)
        else:
            level, number, left, spare = size, opened, capacity.documents, capacity.cost
            opened += 1
        numbers[i], offsets[i] = number, size - level
        if level > length:
            stacks[level - length].append((number, left - 1, spare - length * length))
            show_newest(level - length)
    return numbers, offsets


def tokenized(docs: DataFrame, tokenizer_path: str, piece_tokens: int) -> DataFrame:
    """``(doc_id, n_tokens, checksums)`` of each row of ``docs``: tokens with the end id, and the
    CRC-32 of each piece's ids.  The first piece holds what full pieces leave over."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = id_encoder(tokenizer_path)
        for batch in batches:
            n_tokens, sums = [], []
            for ids in encoded(batch.column(1), ids_of):
                first = (len(ids) // 4 - 1) % piece_tokens * 4 + 4
                cuts = [0, *range(first, len(ids) + 1, 4 * piece_tokens)]
                n_tokens.append(len(ids) // 4)
                sums.append([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_tokens, pa.int64()), pa.array(sums, pa.list_(pa.int64()))], names=["doc_id", "n_tokens", "checksums"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encode, "doc_id long, n_tokens long, checksums array<long>")


def pack(items: DataFrame, n_items: int, capacity: Capacity | None = None, group_items: int = 65536) -> DataFrame:
    """Place the pieces of tokenized documents: ``(doc_id, piece, start, length, ids_crc32,
    sequence_id, offset)``.

    ``items`` comes from :func:`tokenized` with ``n_items`` rows and the same piece length;
    repeated rows are packed each.  A piece that alone exceeds the cost limit still gets a
    sequence of its own.
    """
    capacity = capacity or Capacity()
    size = capacity.tokens

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("checksums", pa.list_(pa.int64()))]))
        if not rows.num_rows:
            return
        n_tokens = rows["n_tokens"].to_numpy()
        pieces = -(-n_tokens // size)
        first = n_tokens - (pieces - 1) * size
        order = np.lexsort((rows["doc_id"].to_numpy(zero_copy_only=False), -first))
        numbers, offsets = np.empty(len(first), np.int64), np.empty(len(first), np.int64)
        numbers[order], offsets[order] = best_fit(first[order], capacity)
        # one row a piece: the first as placed, each full piece in a sequence of its own
        row = np.repeat(np.arange(len(pieces)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        full = piece > 0
        sequence = np.where(full, numbers.max() + np.cumsum(full), numbers[row])
        out = [
            rows["doc_id"].take(pa.array(row)).combine_chunks(),
            pa.array(piece.astype(np.int32)),
            pa.array(np.where(full, first[row] + (piece - 1) * size, 0)),
            pa.array(np.where(full, size, first[row])),
            pa.array(np.concatenate(rows["checksums"].to_numpy(zero_copy_only=False)).astype(np.int64)),
            pa.array(sequence + (TaskContext.get().partitionId() << 32)),
            pa.array(np.where(full, 0, offsets[row])),
        ]
        yield from pa.Table.from_arrays(out, names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]).to_batches(50_000)

    return items.repartition(max(1, -(-n_items // group_items))).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: Capacity | None = None, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize and pack all rows of ``docs`` (``doc_id``, ``text``); a null text counts as empty."""
    capacity = capacity or Capacity()
    path = tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    return pack(tokenized(docs, path, capacity.tokens), docs.count(), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
