"""Context-triggered piecewise hashing of texts.

A rolling hash over the last few bytes decides where a text is cut, so an edit moves only
the cuts near it.  Each piece gives one character of a signature.  Signatures are made for
a block size and its double, which lets texts of somewhat different lengths be compared:
two fingerprints are alike when the signatures at a common block size have a small edit
distance.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import read_table
from tallyflow.llm.ordering import in_key_ranges

#: Bytes that the rolling hash sees, and the number of pieces aimed at.
SPAN = 7
PIECES = 64
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the last ``SPAN`` bytes at each position."""
    h = np.zeros(len(data), np.uint32)
    for back in range(min(SPAN, len(data))):
        h[back:] += data[: len(data) - back] * np.uint32(pow(0x01000193, back + 1, 1 << 32))
    return (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(8)


def _signature(text: bytes, cuts: np.ndarray) -> str:
    ends = cuts.tolist()
    if not ends or ends[-1] != len(text):
        ends.append(len(text))
    view, start, sums = memoryview(text), 0, []
    for end in ends:
        sums.append(zlib.crc32(view[start:end]) & 63)
        start = end
    return LETTERS[sums].tobytes().decode()


def _cuts(rolled: np.ndarray, block: int) -> np.ndarray:
    """Ends of pieces for a block size.  A cut close behind another is ignored, which keeps
    repetitive texts from falling into countless pieces."""
    cuts = np.flatnonzero(rolled & np.uint32(block - 1) == block - 1) + 1
    return cuts[np.diff(cuts, prepend=-block) >= block // 4]


def fingerprint(text: bytes) -> str:
    """``block:signature:signature at twice the block`` of a text's UTF-8 bytes; ``1::`` for an
    empty text.  The block size is a power of two that gives about ``PIECES`` pieces."""
    if not text:
        return "1::"
    rolled = _rolling(np.frombuffer(text, np.uint8).astype(np.uint32))
    block = 1
    while block * PIECES < len(text):
        block *= 2
    for _ in range(3):
        cuts = _cuts(rolled, block)
        if len(cuts) >= PIECES // 2 or block == 1:
            break
        block //= 2
    else:
        cuts = _cuts(rolled, block)
    return f"{block}:{_signature(text, cuts)}:{_signature(text, _cuts(rolled, 2 * block))}"


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: one minus the edit distance of their
    signatures at a common block size over the longer signature's length, or 0 where no
    block size is common.  Equal fingerprints give 1."""

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest > 0, 1 - F.levenshtein(x, y) / longest).otherwise(0.0)

    part = lambda fp, i: F.split_part(fp, F.lit(":"), F.lit(i))
    block_a, block_b = part(a, 1).cast("long"), part(b, 1).cast("long")
    return (
        F.when(a == b, 1.0)
        .when(block_a == block_b, F.greatest(alike(part(a, 2), part(b, 2)), alike(part(a, 3), part(b, 3))))
        .when(block_a == 2 * block_b, alike(part(a, 2), part(b, 3)))
        .when(block_b == 2 * block_a, alike(part(a, 3), part(b, 2)))
        .otherwise(0.0)
    )


def spliced(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def fingerprint_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents, of the next document in descending ``doc_id`` order, and
    of each text after its last third was replaced by the next text's beginning: ``(doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, next_fingerprint)``.

    ``docs`` holds ``(doc_id, text)``.  The document after the last one is the first; a null
    text counts as empty, a null id comes last, and equal ids are ordered by text.
    """
    ranges = in_key_ranges(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row that waits for the one after it
        for batch in batches:
            out = []
            for part, borrowed, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                row = (part, borrowed, doc_id, text, fingerprint(text.encode()))
                if held and held[0] == part and not held[1]:
                    edited = spliced(held[3], text).encode()
                    out.append((held[2], len(held[3]), hashlib.sha256(edited).hexdigest(), held[4], fingerprint(edited), row[4]))
                held = row
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    types = [pa.int64(), pa.int64(), *[pa.string()] * 4]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"]
    return ranges.mapInArrow(read, ", ".join(f"{n} {'long' if t == pa.int64() else 'string'}" for n, t in zip(names, types)))


def compared_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint with its likeness to the edited text's and to the next document's."""
    found = fingerprint_with_next(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
