import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyflow.llm import packing
from tallyflow.llm.tokens import tokenizer_file
from tests.llm.texts import ODD_TEXTS, prose


def fill(placed):
    bins = defaultdict(list)
    for r in placed:
        bins[r.sequence_id].append((r.offset, r.length))
    return bins


def test_pieces_hold_every_token_once_and_sequences_have_no_gaps(spark):
    texts = [*ODD_TEXTS, *(prose(i, 7 * i) for i in range(90)), prose(1, 3000)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 1), (None, "no id", 1)]
    placed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, piece int")).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in enumerate(texts)}
    by_doc = defaultdict(list)
    for r in placed:
        by_doc[r.doc_id].append(r)
    assert len(by_doc[None]) == 2
    for i, own in ids.items():
        own_pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in own_pieces] == list(range(len(own_pieces)))
        at = 0
        for r in own_pieces:
            assert r.start == at and r.ids_crc32 == zlib.crc32(own[at:at + r.length].tobytes())
            assert r.length == 1024 or r.piece == 0
            at += r.length
        assert at == len(own)
    bins = fill(placed)
    for parts in bins.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(bins) <= 1.03 * sum(len(i) for i in ids.values()) / 1024 + 1


@pytest.mark.parametrize("capacity", [packing.Capacity(100, 3, 10_000), packing.Capacity(100, 100, 2_000), packing.Capacity(100, 4, 3_000, (0.2, 1.0, 1.0))])
def test_every_capacity_holds(capacity):
    lengths = -np.sort(-np.random.default_rng(0).integers(1, 40, 800))
    numbers, offsets = packing.best_fit(lengths, capacity)
    for n in range(numbers.max() + 1):
        own = lengths[numbers == n]
        assert own.sum() <= capacity.tokens and len(own) <= capacity.documents and (own ** 2).sum() <= capacity.cost
        assert sorted(offsets[numbers == n]) == sorted(np.cumsum(own) - own)
    least = max(lengths.sum() / capacity.tokens, len(lengths) / capacity.documents, (lengths ** 2).sum() / capacity.cost)
    assert numbers.max() + 1 <= 1.25 * least + 1


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
