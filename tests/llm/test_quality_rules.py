import re
from collections import Counter

from pyspark.sql import functions as F

from tallyflow.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


TEXTS = [
    None, "", " \n\t ", "one", "one two", "a b c", "a b c a b c", "a a a a a", "x y z w x y z w x y", "é ü 日本 𝒳𝒴 é",
    "same\nsame\n\n same\nsame", "ab c\nab c\nabc", "#*$ %&| <>!", "a b c d " * 50, "\x1c a \x85 b", "w" * 5000 + " v" * 3000,
    " ".join(str(i % 97) + str(i % 31) for i in range(4000)),
]


def test_measures_equal_a_plain_count(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    rows = df.select("doc_id", quality_rules.measures(F.coalesce("text", F.lit(""))).alias("m")).select("doc_id", "m.*").collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: brute(t) for i, t in enumerate(TEXTS)}


def good(i):
    return " ".join(f"w{i}x{j}" for j in range(60))


def noisy(i):
    return " ".join(f"w{i}x{j}***" for j in range(60))


def labelled(spark, n_good, n_bad, lang="en"):
    docs = [(i, good(i), lang, "kept as is") for i in range(n_good)] + [(n_good + i, noisy(i), lang, None) for i in range(n_bad)]
    docs += [(None, good(-1), None, "no id"), (-5, None, lang, "no text")]
    labels = [(i, int(i < n_good)) for i in range(n_good + n_bad)] + [(None, 0), (3, None)]
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string, stratum string"),
            spark.createDataFrame(labels, "doc_id long, quality int"))


def test_noisy_texts_go_and_clean_ones_stay(spark):
    docs, labels = labelled(spark, 1600, 60)
    kept = quality_rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert ids == set(range(1600)) | {None}


def test_few_labels_guarantee_no_cutoff(spark):
    docs, labels = labelled(spark, 40, 40)
    ids = {r.doc_id for r in quality_rules.keep_good_documents(docs, labels).collect()}
    assert ids == set(range(80)) | {None}
    assert quality_rules.keep_good_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_binomial_tail_is_exact(spark):
    from math import comb

    df = spark.createDataFrame([(0, 10), (2, 10), (3, 200), (10, 10), (40, 3000)], "k long, n long")
    for r in df.withColumn("p", quality_rules._binomial_tail(F.col("k"), F.col("n"), 0.01)).collect():
        exact = sum(comb(r.n, i) * 0.01 ** i * 0.99 ** (r.n - i) for i in range(r.k + 1))
        assert abs(r.p - exact) < 1e-9
