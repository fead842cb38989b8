import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.llm import fingerprints


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, 9))) for _ in range(n))


def expected(rows):
    """Plain reading of the whole table: greatest id first, the first after the last."""
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    out = []
    for i, (doc_id, text) in enumerate(order):
        text, after = text or "", order[(i + 1) % len(order)][1] or ""
        third = len(text) // 3
        edited = (text[:len(text) - third] + after[:third]).encode()
        out.append((doc_id, len(text), hashlib.sha256(edited).hexdigest(), fingerprints.fingerprint(text.encode()),
                    fingerprints.fingerprint(edited), fingerprints.fingerprint(after.encode())))
    return sorted(out, key=repr)


ODD = [(7, None), (None, "no id é"), (3, ""), (3, "twice"), (3, "twice"), (-4, "𝒳" * 50), (9, "a" * 20000), (10, "ab" * 9000), (None, None)]


@pytest.mark.parametrize("rows", [ODD, [(i * 37 % 400, prose(i, i)) for i in range(400)], [(5, "alone " * 9)], [(None, "x y z w"), (None, "b")]])
def test_documents_meet_their_successors(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int")
    assert sorted(map(tuple, fingerprints.fingerprint_with_next(docs).collect()), key=repr) == expected(rows)


def test_empty_table(spark):
    assert fingerprints.fingerprint_with_next(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_likeness_follows_the_edit(spark):
    text = prose(1, 3000)
    words = text.split()
    near, half = " ".join(words[:1500] + ["new"] + words[1500:]), " ".join(words[:1500]) + prose(3, 1500)
    pairs = [text, near, half, prose(2, 3000), text[:20], ""]
    prints = [(i, fingerprints.fingerprint(text.encode()), fingerprints.fingerprint(t.encode())) for i, t in enumerate(pairs)]
    got = [r.x for r in spark.createDataFrame(prints, "i int, a string, b string").select("i", fingerprints.likeness(F.col("a"), F.col("b")).alias("x")).orderBy("i").collect()]
    assert got[0] == 1 and got[1] > 0.9 and 0.35 < got[2] < 0.75 and got[3] < 0.3 and got[4] == got[5] == 0


@pytest.mark.parametrize("text", ["a" * 100000, "ab" * 50000, "abc " * 30000, "\n" * 70000])
def test_repetitive_texts_have_short_fingerprints(text):
    assert len(fingerprints.fingerprint(text.encode())) < 3000
