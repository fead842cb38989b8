"""Sliding counts against a brute-force count on generated token sets."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.operators.ranking import by_count, rank_within
from tallyflow.operators.windows import expand_changes, sliding_change_log, sliding_totals

SIZE, SLIDE = 8, 2

tokens_strategy = st.lists(
    st.tuples(st.integers(min_value=1000, max_value=1040), st.sampled_from(["a", "b", "", "é", "A"])),
    min_size=1,
    max_size=25,
)


def _brute_totals(tokens, size, slide):
    """Count of each word in every window [e - size, e) with e on the slide grid."""
    totals = Counter()
    for t, w in tokens:
        first = t - t % slide + slide
        for e in range(first, t + size + 1, slide):
            totals[(w, e)] += 1
    return totals


def _frame(spark, tokens):
    import datetime as dt

    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(epoch + dt.timedelta(seconds=t), w) for t, w in tokens]
    return spark.createDataFrame(rows, "ts timestamp, word string")


@settings(max_examples=12, deadline=None)
@given(tokens_strategy)
def test_change_log_matches_brute_force(spark, tokens):
    totals = _brute_totals(tokens, SIZE, SLIDE)
    expected = []
    for w in {w for _, w in tokens}:
        ends = sorted(e for (ww, e) in totals if ww == w)
        lo, hi = ends[0], ends[-1] + SLIDE
        prev = 0
        for e in range(lo, hi + 1, SLIDE):
            cur = totals.get((w, e), 0)
            if cur != prev:
                expected.append((w, e, cur))
            prev = cur
    changes = sliding_change_log(_frame(spark, tokens), "ts", SIZE, SLIDE)
    got = [(r.word, r.end_us // 1_000_000, r.total) for r in changes.collect()]
    assert sorted(got) == sorted(expected)
    # laws: never negative, each word's latest row is zero
    assert all(t >= 0 for _, _, t in got)
    last = {}
    for w, e, t in sorted(got, key=lambda x: x[1]):
        last[w] = t
    assert set(last.values()) == {0}
    expanded = expand_changes(changes, SLIDE).collect()
    assert sum(r.total for r in expanded) == (SIZE // SLIDE) * len(tokens)


@settings(max_examples=8, deadline=None)
@given(tokens_strategy)
def test_short_window_totals_and_ranks_match_brute_force(spark, tokens):
    size, slide = 10, 3
    totals = _brute_totals(tokens, size, slide)
    got = sliding_totals(_frame(spark, tokens), "ts", size, slide)
    rows = {(r.word, int(r.window_end.timestamp())): r.total for r in got.collect()}
    assert rows == dict(totals)
    ranked = rank_within(got, ["window_end"], by_count(), "rank", 2).collect()
    for r in ranked:
        e = int(r.window_end.timestamp())
        order = sorted(((-n, w) for (w, ee), n in totals.items() if ee == e))
        assert order[r.rank - 1] == (-r.total, r.word)
