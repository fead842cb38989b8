"""Token ids in directly addressable codes.

An id is cut into chunks of eight bits, lowest first.  All first chunks stand in the first
level, one after the other; a bitmap marks ids that go on in the next level, and so forth.
Small ids, which are frequent, take one byte.  A rank directory over each bitmap tells
where an id continues, so any token can be read without decoding those before it.

Files are written by Spark in document order, each row holding the codes of a run of
documents together with their ids and ends.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.common import join_small, read_table
from tallyflow.llm.tokens import encoded, id_encoder, tokenizer_file
from tallyflow.runtime import scratch_path

#: Bits of a bitmap for which the directory holds one count.
RANK_BITS = 512


def encode_ids(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as directly addressable codes: the number of levels, then for each
    level its length, chunks, continuation bitmap and rank directory."""
    levels, rest = [], np.asarray(ids, np.uint32)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))
        counts = np.bitwise_count(bits).reshape(-1, RANK_BITS // 8).sum(axis=1, dtype=np.uint32)
        ranks = (np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4")
        levels.append(struct.pack("<I", len(rest)) + rest.astype(np.uint8).tobytes() + bits.tobytes() + ranks.tobytes())
        rest = rest[more] >> np.uint32(8)
        if not len(rest):
            return struct.pack("<I", len(levels)) + b"".join(levels)


class TokenCodes:
    """Reader of what :func:`encode_ids` wrote."""

    def __init__(self, data: bytes):
        self.levels = []
        at = 4
        for _ in range(struct.unpack_from("<I", data)[0]):
            (n,) = struct.unpack_from("<I", data, at)
            blocks = -(-n // RANK_BITS)
            chunks = np.frombuffer(data, np.uint8, n, at + 4)
            bits = np.frombuffer(data, np.uint8, blocks * RANK_BITS // 8, at + 4 + n)
            ranks = np.frombuffer(data, "<u4", blocks, at + 4 + n + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += 4 + n + len(bits) + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, i: int) -> int:
        """Number of marks before position ``i``."""
        if i // RANK_BITS == len(ranks):
            return int(ranks[-1]) + int(np.bitwise_count(bits[-RANK_BITS // 8:]).sum()) if len(ranks) else 0
        start = i // RANK_BITS * (RANK_BITS // 8)
        inside = np.bitwise_count(bits[start:i // 8]).sum() + (int(bits[i // 8]) & ((1 << i % 8) - 1)).bit_count()
        return int(ranks[i // RANK_BITS]) + int(inside)

    def __getitem__(self, i: int) -> int:
        """Id at position ``i``, found through the rank directories alone."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value, shift = 0, 0
        for chunks, bits, ranks in self.levels:
            value |= int(chunks[i]) << shift
            if not bits[i // 8] >> i % 8 & 1:
                break
            i, shift = self._rank(bits, ranks, i), shift + 8
        return value

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids from ``start`` to ``stop``; nothing before ``start`` is decoded."""
        stop = len(self) if stop is None else stop
        out = np.zeros(stop - start, "<u4")
        places = np.arange(stop - start)
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            if stop <= start:
                break
            out[places] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * depth)
            more = np.unpackbits(bits[start // 8:-(-stop // 8)], bitorder="little")[start % 8:][: stop - start].astype(bool)
            places = places[more]
            start = self._rank(bits, ranks, start)
            stop = start + len(places)
        return out


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, block_tokens: int = 1 << 20) -> None:
    """Encode all texts in ascending ``doc_id`` order into ``path``.

    Rows hold ``(part, block, doc_ids, ends, codes)``: parts and their blocks follow document
    order, and ``ends`` are the positions behind each document's last id within the block.  A
    block takes whole documents until it has ``block_tokens`` ids.  Null ids come first, equal
    ids are ordered by text, and a null text counts as empty.
    """
    tokenizer_path = tokenizer_path or tokenizer_file("word_bpe_49k.json")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part = id_encoder(tokenizer_path), TaskContext.get().partitionId()
        doc_ids, ends, held, block = [], [], [], 0

        def finished() -> pa.RecordBatch:
            codes = encode_ids(np.frombuffer(b"".join(held), "<u4"))
            columns = [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())), pa.array([codes], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["part", "block", "doc_ids", "ends", "codes"])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded(batch.column(1), ids_of)):
                held.append(ids)
                doc_ids.append(doc_id)
                ends.append((ends[-1] if ends else 0) + len(ids) // 4)
                if ends[-1] >= block_tokens:
                    yield finished()
                    doc_ids, ends, held, block = [], [], [], block + 1
        if doc_ids:
            yield finished()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, "part int, block int, doc_ids array<long>, ends array<long>, codes binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``(doc_id, start, n_tokens, ids_crc32)``, where ``start`` counts
    the ids of all documents before it, read from the codes."""
    stored = spark.read.parquet(path)
    sizes = stored.select("part", "block", F.element_at("ends", -1).alias("n"))
    # running totals over parts, of which there are few, and then over the blocks of each part
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    starts = sizes.select("part", "block", within.alias("within")).join(parts, "part").select("part", "block", (F.col("within") + F.col("part_start")).alias("block_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_start, doc_ids, ends, codes in zip(*(batch.column(c) for c in range(4))):
                ids, stops = TokenCodes(codes.as_py()).ids(), ends.as_py()
                begins = [0, *stops[:-1]]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, stops)]
                columns = [doc_ids.values, pa.array([block_start.as_py() + b for b in begins], pa.int64()), pa.array([b - a for a, b in zip(begins, stops)], pa.int64()), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return join_small(stored, starts, ["part", "block"]).select("block_start", "doc_ids", "ends", "codes").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and describe them from what reading the files gives."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path)
