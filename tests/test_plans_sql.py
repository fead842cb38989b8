"""Every query plan against its DuckDB reference SQL on the stored tables."""

import os

import pytest

from tallyflow.plans import  landing, records, sliding, words

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import data_root, duck

SCALES = ["sf0.001", "odd"]


def test_filled_zeros_match_reference(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    actual = spark_rows(sliding.tags_counts_filled_until(spark, data_dir))
    assert_same_rows(actual, duck_rows(duck(data_dir), sliding.TAGS_COUNTS_FILLED_UNTIL_SQL), "filled")


def test_height_quantiles_within_one_percent_of_rank(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    valid = records.valid_persons(spark, data_dir).select("gender", "tall").toPandas()
    got = {r.gender: r for r in records.person_height_quantiles(spark, data_dir).collect()}
    for gender, group in valid.groupby("gender"):
        heights = sorted(group["tall"])
        n = len(heights)
        assert got[gender].records == n
        for q, value in ((0.5, got[gender].p50_tall), (0.9, got[gender].p90_tall)):
            lo, hi = max(0, int((q - 0.01) * n) - 1), min(n - 1, int((q + 0.01) * n) + 1)
            assert heights[lo] <= value <= heights[hi]
