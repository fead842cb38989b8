from tallyflow.operators.cells import cell_versions, cells_as_of, current_cells, non_empty_keys

SCHEMA = "table_name string, row_key binary, family string, qualifier string, value binary, version long, batch_id long"


def _puts(spark, rows):
    def n(x):
        return x.to_bytes(8, "big", signed=True)

    return spark.createDataFrame(
        [("word_counts", k.encode(), "data", "num", n(v), ver, b) for k, v, ver, b in rows], SCHEMA
    )


BATCH0 = [("a", 2, 1, 0), ("b", 1, 1, 0), ("", 4, 1, 0)]
BATCH1 = [("a", 3, 2, 1), ("a", 0, 3, 1)]


def _current(df):
    return {r.row_key.decode(): (int.from_bytes(r.value, "big", signed=True), r.version) for r in df.collect()}


def test_last_version_wins_and_replays_are_harmless(spark):
    once = _puts(spark, BATCH0 + BATCH1)
    twice = _puts(spark, BATCH0 + BATCH1 + BATCH1)
    assert _current(current_cells(non_empty_keys(once))) == {"a": (0, 3), "b": (1, 1)}
    assert _current(current_cells(non_empty_keys(twice))) == _current(current_cells(non_empty_keys(once)))
    assert _current(cells_as_of(non_empty_keys(once), 2)) == {"a": (3, 2), "b": (1, 1)}


def test_equal_versions_break_by_unsigned_value(spark):
    rows = [("k", 1, 5, 0), ("k", -1, 5, 0)]  # -1 is FF..FF, the greater unsigned value
    assert _current(current_cells(_puts(spark, rows))) == {"k": (-1, 5)}
    versions = cell_versions(_puts(spark, rows + [("k", 7, 9, 1)])).orderBy("age_rank").collect()
    assert [(r.version, r.age_rank) for r in versions] == [(9, 1), (5, 2)]
