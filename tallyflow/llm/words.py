"""Hashing the words of many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

MIX = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value for each 64-bit value; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, text after text, and the number of words
    of each text.  Words are what bytes other than space and tab to carriage return form;
    null has none.  The hash does not depend on the process."""
    words = [text.lower().split() if text else [] for text in texts]
    flat = np.empty(sum(map(len, words)), object)
    flat[:] = list(chain.from_iterable(words))
    hashes = pd.util.hash_array(flat) if len(flat) else np.empty(0, np.uint64)
    return hashes, np.fromiter(map(len, words), np.int64, len(words))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words of one sequence, or one for all words if fewer."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        out = scramble(out * MIX + hashes[i:len(hashes) - size + 1 + i] + np.uint64(i + 1))
    return out


def text_chunks(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 21) -> Iterator[tuple[int, list[bytes | None]]]:
    """Runs of a binary column's values with the row they start at, each of about
    ``most_bytes`` or a single longer value, so that word lists stay small."""
    values, start, held, size = batch.column(column), 0, [], 0
    for i in range(len(values)):
        value = values[i].as_py()
        held.append(value)
        size += len(value or b"")
        if size >= most_bytes:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held
