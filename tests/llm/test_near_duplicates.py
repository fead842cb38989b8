import os

import numpy as np
import pytest

from tallyflow.llm import near_duplicates
from tallyflow.llm.common import read_table
from tallyflow.llm.components import component_labels
from tallyflow.llm.words import shingle_hashes, word_hashes
from tests.llm.brute import components, shingles
from tests.llm.texts import ODD_TEXTS, prose


def edited(text, rng, share):
    return " ".join(w if rng.random() > share else f"new{rng.integers(10**6)}" for w in text.split())


def corpus():
    rng = np.random.default_rng(5)
    texts = [*ODD_TEXTS, "A b", "a B", "a b c d e f", "a b c d e f g"]
    shared = prose(99, 60)
    for seed in range(25):
        base = prose(seed, int(rng.integers(20, 300)))
        texts += [base, base.upper(), *(edited(base, rng, share) for share in (0.01, 0.03, 0.05, 0.1, 0.3)), f"{base} {shared}"]
    big = prose(1000, 150)
    texts += [edited(big, rng, share) for share in (0.005, 0.01, 0.02) for _ in range(150)]
    far = prose(3000, 150)  # most pairs of these lie just below the threshold
    texts += [edited(far, rng, 0.03) for _ in range(300)]
    drift = prose(2000, 200).split()
    for i in range(60):  # each is close to the one before it, the ends have nothing in common
        drift[i * 3 % 200] = f"d{i}"
        texts.append(" ".join(drift))
    return [((i * 7919) % 100003, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, size):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_shingles int, sketch string").repartition(7)
    got = near_duplicates.near_duplicate_groups(docs, near_duplicates.Similarity(words=size)).collect()
    assert {r.doc_id: r.component_id for r in got} == components(rows, size)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t, size)) for i, t in rows}


def test_copies_among_texts_from_one_template_are_found(spark):
    rng = np.random.default_rng(8)
    template = prose(4000, 170)
    texts = [f"{template} {prose(5000 + i, 30)}" for i in range(500)]  # no two of these are linked
    rows = list(enumerate(texts + [edited(t, rng, 0.005) for t in texts[:200]]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == components(rows, 5)


def test_copies_are_found_though_all_texts_share_their_smallest_hashes(spark):
    words = np.array([f"v{i}" for i in range(30000)])
    ranked = words[np.argsort(shingle_hashes(word_hashes([" ".join(words).encode()])[0], 1))]
    texts = [" ".join([*ranked[:12], *ranked[100 + 50 * i:150 + 50 * i]]) for i in range(300)]
    rows = list(enumerate(texts + [" ".join([*t.split()[:-2], f"new{i}"]) for i, t in enumerate(texts)]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = near_duplicates.near_duplicate_groups(docs, near_duplicates.Similarity(words=1)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 300 for i in range(600)}


def test_members_far_apart_in_a_list_are_compared(spark):
    rng = np.random.default_rng(4)
    sets = {i: sorted({7, *rng.integers(100, 10**9, 30).tolist()}) for i in range(40)}
    sets |= {1000 + i: [*s[:-1], 50 + i] for i, s in sets.items()}
    entries = spark.createDataFrame([(7, 0, 0, i, 31) for i in sets] + [(8, 0, 0, 1, 31), (8, 0, 0, 2, 31)], "list long, place1 long, place2 long, member long, size long")
    pairs, long_lists = near_duplicates.neighbour_pairs(entries, 3)
    assert (1, 2) in {tuple(r) for r in pairs.collect()} and 7 in {r.list for r in long_lists.collect()}
    members = near_duplicates.groups_in_lists(entries, long_lists, spark.createDataFrame([], "node long, label long"))
    links = near_duplicates.links_in_vicinities(members, spark.createDataFrame(list(sets.items()), "doc_id long, shingles array<long>"), 80, block=3000)
    assert {tuple(sorted(r)) for r in links.collect()} == {(i, 1000 + i) for i in range(40)}


def test_links_between_many_groups_grow_with_their_number(spark):
    texts = {i: [*range(90), 100 + i] for i in range(400)}  # all are linked with each other
    members = spark.createDataFrame([(i, i, 0, i > 0) for i in texts], "doc_id long, label long, vicinity long, outside boolean")
    links = near_duplicates.links_in_vicinities(members, spark.createDataFrame(list(texts.items()), "doc_id long, shingles array<long>"), 80).collect()
    assert len(links) == 399 and {r.label for r in component_labels(spark.createDataFrame(links)).collect()} == {0}


def test_shared_counts_of_sets():
    rng = np.random.default_rng(3)
    few, many = ([np.unique(rng.integers(0, 3000, n) ** 2 // 3000) for n in rng.integers(1, 400, size)] for size in (40, 300))
    expected = [[len(np.intersect1d(a, b)) for b in many] for a in few]
    assert near_duplicates.shared_counts(few, many, common=20, width=50).tolist() == expected


def test_stored_documents(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").select("doc_id", "text")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, near_duplicates.Similarity(words=2)).collect()}
    assert got == components([tuple(r) for r in docs.collect()], 2)


def test_one_of_each_group_stays(spark):
    rows = [(5, "a b c d e f", "x"), (3, "A b c d e f", "y"), (4, "other words here in this one", "z"), (3, "A b c d e f", "w"),
            (None, "a b c d e f", "n"), (8, None, "e"), (9, None, "f"), (10, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [10, 3, 4, 8, 9, None]
    assert near_duplicates.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_labels_of_long_chains_and_large_stars(spark):
    links = [(i, i + 1) for i in range(0, 200)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000), (1299, 999)]
    got = {r.node: r.label for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {i: 999 for i in range(999, 1300)}
