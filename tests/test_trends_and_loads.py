"""Trending words against every window of small inputs, and account files loaded again and out of order."""

import random
from collections import Counter

from tallyflow.operators.trends import trending_words
from tallyflow.operators.windows import sliding_change_log

from .helpers import at, seconds


def test_trending_words_equal_a_count_of_every_window(spark):
    rng = random.Random(11)
    tokens = [(rng.randrange(300), rng.choice("aabbbcdefg") * rng.choice([0, 1, 1])) for _ in range(400)] + [(900, "late"), (-7, "early")]
    size, slide, k = 20, 2, 3

    def counts(end):
        return Counter(w for t, w in tokens if end - size <= t < end)

    expected = set()
    for end in range(-40, 1000, slide):
        now, before = counts(end), counts(end - size)
        rising = sorted((before[w] - now[w], w) for w in now if now[w] > before[w])
        expected |= {(end, i, w, now[w], before[w]) for i, (_, w) in enumerate(rising[:k], 1)}
    changes = sliding_change_log(spark.createDataFrame([(at(t), w) for t, w in tokens], "ts timestamp, word string"), "ts", size, slide)
    for block_slides in (1, 5, 64):
        rows = trending_words(changes, size, slide, k, block_slides).collect()
        assert len(rows) == len(expected)
        assert {(int(seconds(r.window_end)), r["rank"], r.word, r.total, r.previous_total) for r in rows} == expected
