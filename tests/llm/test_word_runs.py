import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm.word_runs import Repetition, find_runs, repeated_words
from tests.llm.texts import ODD_TEXTS, prose


def brute_runs(words, least_words, least_repeats):
    """All runs by trying every period at every place."""
    n, runs = len(words), {}
    for period in range(1, n // least_repeats + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_repeats * period):
                runs.setdefault((start, end - start), period)  # the shortest period comes first
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.integers(1, 9), st.integers(2, 4))
def test_runs_equal_those_of_all_periods(words, least_words, least_repeats):
    found = find_runs(np.array(words), Repetition(least_words, least_repeats))
    assert sorted(found) == brute_runs(words, least_words, least_repeats)


def test_long_periodic_sequences():
    rng = np.random.default_rng(1)
    for period, n in [(1, 5000), (7, 3000), (400, 2500)]:
        words = np.concatenate([rng.integers(10, 10**6, 300), np.resize(rng.integers(10, 10**6, period), n), rng.integers(10, 10**6, 50)])
        assert find_runs(words, Repetition()) == [(300, n, period)]


def expected(text):
    words = (text or "").encode().split()
    runs = brute_runs(words, 24, 3)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def test_runs_and_collapsed_texts(spark):
    line, other = "\tone two  three\x0bfour\n", "a b c d "
    texts = [*ODD_TEXTS, "word " * 24, "word " * 23, prose(1, 50) + line * 9 + prose(2, 30) + "\n" + other * 7, line * 6, line * 5 + "one two three",
             (prose(3, 100) + " ") * 4 + other * 6, "Word word " * 12]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string").repartition(3)
    got = [(r.doc_id, (r.n_words, [tuple(run) for run in r.runs], r.collapsed)) for r in repeated_words(docs).collect()]
    assert sorted(got) == sorted((i // 2, expected(t)) for i, t in enumerate(texts))
    assert repeated_words(docs.limit(0)).count() == 0
