import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyflow.llm import token_files
from tallyflow.llm.tokens import tokenizer_file
from tests.llm.texts import ODD_TEXTS, prose


@pytest.mark.parametrize("ids", [[], [0], [255], [256], [2**32 - 1, 0, 70000], list(range(0, 50000, 7)), [300] * 512, [300] * 1024 + [1], [3] * 1500])
def test_codes_round_trip_and_give_any_token(ids):
    codes = token_files.TokenCodes(token_files.encode_ids(np.array(ids, np.uint32)))
    assert len(codes) == len(ids) and codes.ids().tolist() == ids
    rng = np.random.default_rng(len(ids))
    for i in rng.integers(0, len(ids), 60) if ids else []:
        assert codes[int(i)] == ids[i]
    for a, b in rng.integers(0, len(ids) + 1, (20, 2)):
        assert codes.ids(min(a, b), max(a, b)).tolist() == ids[min(a, b):max(a, b)]


@pytest.mark.parametrize("block_tokens", [1, 200, 1 << 20])
def test_files_give_documents_back_in_order(spark, tmp_path, block_tokens):
    texts = [*ODD_TEXTS, *(prose(i, 5 * i) for i in range(40))]
    rows = [(i * 13 % 97, t, 5) for i, t in enumerate(texts)] + [(None, "no id", 0), (3, "a b"), (3, "a b")]
    docs = spark.createDataFrame([(*r, 0)[:3] for r in rows], "doc_id long, text string, part int")
    token_files.write_token_files(docs, f"{tmp_path}/files", block_tokens=block_tokens)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    at, expected = 0, []
    for doc_id, text in sorted((r[:2] for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    got = token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()
    assert [tuple(r) for r in got] == expected


def test_empty_table(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/files")
    assert token_files.read_token_files(spark, f"{tmp_path}/files").count() == 0
