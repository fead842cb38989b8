import os

import numpy as np
import pytest

from tallyflow.llm.common import read_table
from tallyflow.llm.shingle_join import Agreement, linked_groups, parity_bits, part_keys, parts_of_band, _band_starts
from tests.llm.brute import components, shingles
from tests.llm.test_near_duplicates import corpus, edited
from tests.llm.texts import prose


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (2, 60)])
def test_groups_equal_those_of_all_pairs(spark, words, percent):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows] + [(None, rows[40][1], 1, "x")], "doc_id long, text string, kind int, bits string").repartition(7)
    got = linked_groups(docs, Agreement(words, percent)).collect()
    assert {r.doc_id: r.component_id for r in got} == components(rows, words, percent) | {None: None}
    assert {r.doc_id: r.n_shingles for r in got if r.doc_id is not None} == {i: len(shingles(t, words)) for i, t in rows}
    assert linked_groups(docs.limit(0)).count() == 0


def test_copies_among_texts_from_one_template_are_found(spark):
    rng = np.random.default_rng(8)
    template = prose(4000, 170)
    texts = [f"{template} {prose(5000 + i, 30)}" for i in range(500)]  # no two of these are linked
    rows = list(enumerate(texts + [edited(t, rng, 0.005) for t in texts[:200]]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.component_id for r in linked_groups(docs, Agreement(4, 85)).collect()} == components(rows, 4, 85)


def test_linked_sets_share_parts_and_near_sketches():
    rng, what = np.random.default_rng(6), Agreement(4, 85)
    for n in [*range(3, 40), 300, 2000]:
        for _ in range(8):
            whole = np.unique(rng.integers(0, 1 << 63, n + 1).astype(np.uint64))
            least = -(-len(whole) * what.percent // 100)
            lost = rng.permutation(len(whole))[:len(whole) - least]
            cut = int(rng.integers(0, len(lost) + 1))
            a, b = np.delete(whole, lost[:cut]), np.delete(whole, lost[cut:])  # exactly at the threshold, or just above
            a, b = sorted((a, b), key=len)
            band = np.searchsorted(_band_starts(what.percent), len(a), "right") - 1
            parts, shared = parts_of_band(int(band), what)
            assert (part_keys(a, band, what) == part_keys(b, band, what)).sum() >= shared
            x, y = sorted((np.frombuffer(parity_bits(s), np.uint64) for s in (a, b)), key=len)
            differ = np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)))).sum()
            assert differ <= len(np.setxor1d(a, b)) <= what.differences(len(a) + len(b))


def test_stored_documents(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").select("doc_id", "text")
    got = {r.doc_id: r.component_id for r in linked_groups(docs, Agreement(words=4, percent=85)).collect()}
    assert got == components([tuple(r) for r in docs.collect()], 4, 85)
