"""Stretches of a text that say the same words again and again.

A run repeats ``period`` words at least ``least_repeats`` times without a break, and no word
next to it carries the repetition on.  Runs come from the common beginnings of a text's
suffixes.  Neighbours in the sorted suffixes are united in the order of decreasing common
length, each class keeping its positions in order.  When two classes meet at common length
``n``, positions that now stand side by side at a distance of ``d`` words belong to a stretch
of ``n + d`` words with period ``d``; nothing lies between them, so no shorter period exists.

Only suffixes that share as many words as a run needs can matter, so texts without such a
repeated sequence are left after one pass over their hashes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.words import MIX, scramble, text_chunks

RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@dataclass(frozen=True)
class Repetition:
    """What counts as a run: at least ``least_words`` words and ``least_repeats`` periods (two or more)."""

    least_words: int = 24
    least_repeats: int = 3

    def common(self) -> int:
        """Words that the first two periods' suffixes share at least."""
        return -(-self.least_words * (self.least_repeats - 1) // self.least_repeats)


def _repeats_somewhere(codes: np.ndarray, text_of: np.ndarray, n_texts: int, span: int) -> np.ndarray:
    """For each text whether some sequence of ``span`` words may occur in it twice.  ``codes`` differ between texts."""
    hashes, width = scramble(codes.astype(np.uint64) + MIX), 1
    while width < span:
        step = min(width, span - width)
        if len(hashes) <= step:
            return np.zeros(n_texts, bool)
        hashes = scramble(hashes[:-step] * MIX + hashes[step:])
        width += step
    found = np.zeros(n_texts, bool)
    found[text_of[:len(hashes)][pd.Series(hashes).duplicated().to_numpy()]] = True
    return found


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start of each suffix in sorted order and the words it shares with the next one.

    Ranks by the first 1, 2, 4, ... words are kept, as they tell the shared length afterwards."""
    n = len(codes)
    ranks = [np.zeros(n + 1, np.int32)]  # 0 stands for the end
    ranks[0][:n] = np.unique(codes, return_inverse=True)[1] + 1
    while ranks[-1].max() < n:
        step, last = 1 << (len(ranks) - 1), ranks[-1].astype(np.int64)
        both = last[:n] * (n + 1)
        both[:max(0, n - step)] += last[step:n]
        following = np.zeros(n + 1, np.int32)
        following[:n] = np.unique(both, return_inverse=True)[1] + 1
        ranks.append(following)
    order = np.argsort(ranks[-1][:n])
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(max(0, n - 1), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        step = (ranks[level][a] == ranks[level][b]) * (1 << level)
        a, b, shared = a + step, b + step, shared + step
    return order, shared


def find_runs(codes: np.ndarray, what: Repetition) -> list[tuple[int, int, int]]:
    """Every run ``(start, length, period)`` of a sequence of word numbers."""
    order, shared = sorted_suffixes(codes)
    edges = np.flatnonzero(shared >= what.common())
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    root = {int(e): int(e) for e in np.union1d(edges, edges + 1)}
    held = {e: [int(order[e])] for e in root}
    words, runs = codes.tolist(), []

    def top(e: int) -> int:
        while root[e] != e:
            root[e] = e = root[root[e]]
        return e

    def meet(i: int, j: int, common: int) -> None:
        period = j - i
        if period * (what.least_repeats - 1) <= common and period + common >= what.least_words and (not i or words[i - 1] != words[j - 1]):
            runs.append((i, period + common, period))

    for e, common in zip(edges.tolist(), shared[edges].tolist()):
        large, small = top(e), top(e + 1)
        if len(held[large]) < len(held[small]):
            large, small = small, large
        root[small] = large
        into, new = held[large], held.pop(small)
        places = [bisect_left(into, x) for x in new]
        for nth, (x, place) in enumerate(zip(new, places)):
            if place and (not nth or places[nth - 1] != place):
                meet(into[place - 1], x, common)
            if place < len(into) and (nth + 1 == len(new) or places[nth + 1] != place):
                meet(x, into[place], common)
        if len(new) < 8:
            for x, place in zip(reversed(new), reversed(places)):
                into.insert(place, x)
        else:
            into.extend(new)
            into.sort()
    return runs


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut to its first period."""
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return b" ".join([word for word, inside in zip(words, np.cumsum(depth).tolist()) if not inside])


def runs_of_texts(texts: list[bytes | None], what: Repetition) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """For each text its number of words, its runs by start and period, and its collapsed text."""
    split = [text.split() if text else [] for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    flat = np.empty(int(sizes.sum()), object)
    flat[:] = list(chain.from_iterable(split))
    text_of = np.repeat(np.arange(len(split)), sizes)
    codes, names = pd.factorize(flat) if len(flat) else (np.empty(0, np.int64), [])
    codes = codes + text_of * np.int64(len(names))  # so that nothing is shared between two texts
    wanted = _repeats_somewhere(codes, text_of, len(split), what.common())
    runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
    for nth in np.flatnonzero(wanted):
        begin = int(sizes[:nth].sum())
        runs[nth] = sorted(find_runs(codes[begin:begin + sizes[nth]], what), key=lambda run: (run[0], run[2]))
    for words, found in zip(split, runs):
        yield len(words), found, _collapsed(words, found) if found else b" ".join(words)


def repeated_words(docs: DataFrame, what: Repetition | None = None) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for each row of ``docs`` (``doc_id``, ``text``).

    ``runs`` holds ``(start, length, period)`` in words from 0, by start and then period.
    ``collapsed`` is the text with only the first period of each run, its words joined by one
    space.  Words are compared exactly.  Null and blank texts have no words and no runs; rows
    that share an id each keep their own result.
    """
    what = what or Repetition()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch, "text"):
                n, runs, collapsed = zip(*runs_of_texts(texts, what))
                found = [[dict(zip(("start", "length", "period"), run)) for run in each] for each in runs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(n, pa.int64()), pa.array(found, RUN_TYPE), pa.array(collapsed, pa.binary())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(scan, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
