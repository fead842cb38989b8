"""Ordering, ranking and top-k.

Ties are always broken by the word (ascending by code point, which is the byte order
of UTF-8), so every ranking is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.runtime import cut_lineage


def by_count(total: str = "total", word: str = "word") -> list[Column]:
    return [F.col(total).desc(), F.col(word).asc()]


def rank_within(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column], name: str = "rank", k: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3 ... within each partition in the given order, without ties or
    gaps.  With ``k`` only the first ``k`` of each partition are kept; Spark then limits
    each group before the shuffle (``WindowGroupLimit``)."""
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w).cast("int"))
    if k is not None:
        out = out.filter(F.col(name) <= k)
    return out


def number_within(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3 ... within each value of ``group``.  Like :func:`rank_within`
    without ``k``, but a large group is spread over many tasks: rows get their global
    position, from which that of their group's first row is taken off."""
    placed = with_global_position(df, [F.col(group), *order], "_place")
    first = placed.groupBy(group).agg(F.min("_place").alias("_first"))
    return placed.join(first, group).withColumn(name, (F.col("_place") - F.col("_first") + 1).cast("int")).drop("_place", "_first")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given order, numbered from 1.  Planned as a single
    ``TakeOrderedAndProject``: each task keeps its own best ``k`` and only those ``k``
    rows per task are merged, so no full sort happens."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Number all rows 1..n in a total order without sending them to one task.

    The rows are range-partitioned and sorted, and that sorted result is materialised in
    the checkpoint folder so that partition contents are fixed.  Each partition's row
    count is then summed into a start offset (one small row per partition, joined back
    by broadcast, so its size is bounded by the partition count, not the data), and a
    row's position is its partition's offset plus its index inside the partition.
    """
    ordered = cut_lineage(df.orderBy(*order))
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id()
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local_index = F.col("_local") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local_index + F.lit(1))
        .drop("_part", "_local", "_offset")
    )
