import numpy as np
from pyspark.sql import functions as F

from tallyflow.llm import repeated_passages
from tallyflow.llm.words import word_hashes
from tests.llm.texts import ODD_TEXTS, prose


def test_copied_passages_are_found_inside_other_texts(spark):
    rng = np.random.default_rng(3)
    rows, holders = [], {}
    for p in range(60):
        passage = prose(5000 + p, int(rng.integers(51, 110)))
        for copy in range(int(rng.integers(2, 5))):
            doc_id = len(rows) * 3 + 1
            words = prose(9000 + doc_id, 200).split()
            at = int(rng.integers(0, 200))
            rows.append((doc_id, " ".join([*words[:at], passage.upper() if copy == 1 else passage, *words[at:]])))
            holders[doc_id] = (p, at, len(passage.split()))
    clean = [(100_000 + i, prose(20_000 + i, 150) + "\nThis short line stands in many texts.") for i in range(80)]
    own = [(200_000, "\n".join([prose(1, 40)] * 5)), (None, prose(5000, 80)), *((300_000 + i, t) for i, t in enumerate(ODD_TEXTS))]
    docs = spark.createDataFrame([(*r, 0) for r in rows + clean + own], "doc_id long, text string, start int").repartition(5)
    got = repeated_passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in got} <= set(holders)
    assert len({r.doc_id for r in got}) >= 0.99 * len(holders)
    for r in got:
        p, at, n = holders[r.doc_id]
        assert at - 2 <= r.first_word and r.first_word + r.n_words <= at + n + 2  # single letters next to it may agree
        assert holders[r.kept_doc_id][0] == p and r.removed == (r.doc_id != r.kept_doc_id)


def test_slightly_different_paragraphs_are_linked(spark):
    words = prose(7, 400).split()
    starts = repeated_passages.paragraph_starts(word_hashes([" ".join(words).encode()])[0])
    longest = int(np.diff(starts).argmax())
    a, b = int(starts[longest]), int(starts[longest + 1])
    changed = [*words[:b - 1], "other", *words[b:]]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    got = {(r.doc_id, r.first_word, r.n_words) for r in repeated_passages.repeated_passages(docs).collect()}
    assert {d for d, *_ in got} == {1, 2}
    assert b - a >= 5


def test_similar_paragraphs_are_linked_though_all_share_their_bands(spark, monkeypatch):
    rng = np.random.default_rng(6)
    texts = [prose(600 + i, 20) for i in range(60)]
    texts += [t.rsplit(" ", 1)[0] + " other" for t in texts]
    whole = lambda docs: docs.select("doc_id", F.lit(0).alias("start"), F.lit(20).alias("n_words"), F.xxhash64("text").alias("key"), F.expr("array(1L, 2L, 3L)").alias("bands"))
    monkeypatch.setattr(repeated_passages, "paragraphs", whole)
    ids = rng.permutation(len(texts)).tolist()
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    got = {r.doc_id: r.kept_doc_id for r in repeated_passages.repeated_passages(docs).collect()}
    assert got == {i: min(ids[n % 60], ids[n % 60 + 60]) for n, i in enumerate(ids)}


def test_cuts_do_not_depend_on_what_stands_far_away():
    middle = prose(1, 300)
    one, two = (word_hashes([f"{prose(s, 50)} {middle} {prose(s + 1, 70)}".encode()])[0] for s in (10, 20))
    cuts = [set(repeated_passages.paragraph_starts(h)) for h in (one, two)]
    inside = range(50 + repeated_passages.REACH, 350 - repeated_passages.REACH - 1)
    assert cuts[0] & set(inside) == cuts[1] & set(inside) and len(cuts[0] & set(inside)) > 15


def test_empty_table(spark):
    assert repeated_passages.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
