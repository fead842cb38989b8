import os

from tallyflow.operators.messages import late_records, mark_late
from tallyflow.plans.common import topic_records

from .conftest import data_root
from .helpers import messages


def test_block_scan_matches_one_block(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    recs = topic_records(spark, data_dir, None, ("topic", "partition", "offset", "timestamp"))
    small = sorted(late_records(recs, 20, block_offsets=3).collect())
    whole = sorted(late_records(recs, 20, block_offsets=1 << 40).collect())
    assert small == whole and len(whole) > 0


def test_first_record_is_never_late_and_marks_carry_across_blocks(spark):
    rows = [(100, "a", 0, 0), (50, "b", 0, 1), (60, "c", 0, 2), (200, "d", 0, 3), (170, "e", 0, 4), (185, "f", 0, 5), (10, "g", 1, 0)]
    marked = {r.offset if r.partition == 0 else -1: (r.behind_us, r.late) for r in mark_late(messages(spark, rows), 20, block_offsets=2).collect()}
    assert marked[0] == (None, False) and marked[-1] == (None, False)
    assert marked[1] == (50_000_000, True) and marked[2] == (40_000_000, True)
    assert marked[4] == (30_000_000, True) and marked[5] == (15_000_000, False)
