"""Tumbling and sliding event-time windows.

Windows are ``[end - size, end)`` labelled by their end, with ends on multiples of the
slide since the epoch.  Instead of ``F.window`` with a sliding spec, which copies every
row once per window it falls into (``size / slide`` copies, 300 for ten minutes sliding
by two seconds), rows are first counted per *pane* (one slide wide), and sliding totals
are derived from pane counts:

* the change log adds a pane's count when it enters and subtracts it when it leaves,
  then takes a running sum per key; it has at most two rows per key and pane, however
  hot the key, and it reports the drop to zero when a key leaves the window;
* full sliding counts expand each change to the window ends until the next change.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.times import MICROS, grid_end_micros


def with_grid_end(df: DataFrame, ts_col: str, step_seconds: int, name: str) -> DataFrame:
    """Add the end of the tumbling interval holding ``ts_col`` as a timestamp column."""
    return df.withColumn(name, F.timestamp_micros(grid_end_micros(F.unix_micros(F.col(ts_col)), step_seconds)))


def tumbling_counts(tokens: DataFrame, ts_col: str, size_seconds: int, key: str = "word", end_name: str = "batch_end") -> DataFrame:
    """Count rows per key within each tumbling interval: ``(end_name, key, total)``.
    Counts are per interval, never running totals."""
    return (
        with_grid_end(tokens, ts_col, size_seconds, end_name)
        .groupBy(end_name, key)
        .agg(F.count(F.lit(1)).alias("total"))
    )


def tumbling_row_counts(rows: DataFrame, ts_col: str, size_seconds: int, end_name: str, count_name: str) -> DataFrame:
    """Count all rows per tumbling interval; intervals without rows give no row."""
    return (
        with_grid_end(rows, ts_col, size_seconds, end_name)
        .groupBy(end_name)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def window_ends_micros(ts_micros: Column, size_seconds: int, slide_seconds: int) -> Column:
    """Array of the ends (epoch microseconds) of every sliding window holding the
    instant: the slide-grid ends in ``(ts, ts + size]``."""
    first = grid_end_micros(ts_micros, slide_seconds)
    last = ts_micros + F.lit(size_seconds * MICROS)
    last_on_grid = last - F.pmod(last, F.lit(slide_seconds * MICROS))
    return F.sequence(first, last_on_grid, F.lit(slide_seconds * MICROS))


def sliding_rows(rows: DataFrame, ts_col: str, size_seconds: int, slide_seconds: int, end_name: str = "window_end") -> DataFrame:
    """Every row once per sliding window holding it, with that window's end."""
    ends = window_ends_micros(F.unix_micros(F.col(ts_col)), size_seconds, slide_seconds)
    return rows.withColumn("_end_us", F.explode(ends)).withColumn(end_name, F.timestamp_micros("_end_us")).drop("_end_us")


def pane_counts(tokens: DataFrame, ts_col: str, pane_seconds: int, key: str = "word") -> DataFrame:
    """Tokens counted per key and pane: ``(key, pane_end_us, n)``.  This is the only step
    that touches every token; partial aggregation combines it map-side."""
    return (
        tokens.select(key, grid_end_micros(F.unix_micros(F.col(ts_col)), pane_seconds).alias("pane_end_us"))
        .groupBy(key, "pane_end_us")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def sliding_totals(tokens: DataFrame, ts_col: str, size_seconds: int, slide_seconds: int, key: str = "word", end_name: str = "window_end", direct_limit: int = 8) -> DataFrame:
    """Count per key over every sliding window where the key is present:
    ``(end_name, key, total)``.

    When each row falls into at most ``direct_limit`` windows, rows go straight to the
    ends of their windows and are counted there (one shuffle, combined map-side).  For
    long windows over short slides rows are first counted per pane (``gcd(size, slide)``
    wide) and the pane counts are spread onto window ends, so the fan-out applies to
    pane counts rather than to rows.
    """
    if -(-size_seconds // slide_seconds) <= direct_limit:
        ends = window_ends_micros(F.unix_micros(F.col(ts_col)), size_seconds, slide_seconds)
        return (
            tokens.select(key, F.explode(ends).alias("end_us"))
            .groupBy("end_us", key)
            .agg(F.count(F.lit(1)).alias("total"))
            .select(F.timestamp_micros("end_us").alias(end_name), key, "total")
        )
    pane = gcd(size_seconds, slide_seconds)
    panes = pane_counts(tokens, ts_col, pane, key)
    # a pane [p - pane, p) lies in every window whose end e is on the slide grid with
    # p <= e <= p - pane + size
    first = F.col("pane_end_us") - F.lit(pane * MICROS)
    ends = window_ends_micros(first, size_seconds, slide_seconds)
    return (
        panes.select(key, "n", F.explode(ends).alias("end_us"))
        .groupBy("end_us", key)
        .agg(F.sum("n").alias("total"))
        .select(F.timestamp_micros("end_us").alias(end_name), key, "total")
    )


def sliding_change_log(tokens: DataFrame, ts_col: str, size_seconds: int, slide_seconds: int, key: str = "word") -> DataFrame:
    """Each key's sliding count only where it changes: ``(end_us, key, total)`` with
    ``end_us`` in epoch microseconds.  A key's count drops to zero exactly once after each
    run of positive windows, so every run ends with one zero row.

    Needs ``size`` to be a multiple of ``slide``.
    """
    if size_seconds % slide_seconds:
        raise ValueError("the change log needs the window size to be a multiple of the slide")
    panes = pane_counts(tokens, ts_col, slide_seconds, key)
    size_us = F.lit(size_seconds * MICROS)
    both = F.array(
        F.struct(F.col("pane_end_us").alias("end_us"), F.col("n").alias("d")),
        F.struct((F.col("pane_end_us") + size_us).alias("end_us"), (-F.col("n")).alias("d")),
    )
    deltas = panes.select(key, F.explode(both).alias("_e")).select(key, "_e.end_us", "_e.d")
    # After pane counting a key has at most two delta rows per pane, so one shuffle by key
    # serves both the net-delta aggregation and the running sum.
    net = deltas.repartition(key).groupBy(key, "end_us").agg(F.sum("d").alias("d")).filter(F.col("d") != 0)
    running = Window.partitionBy(key).orderBy("end_us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return net.select("end_us", key, F.sum("d").over(running).alias("total"))


def with_next_change(changes: DataFrame, key: str = "word") -> DataFrame:
    """Add ``next_us``, the time of the key's next change (null for its last row)."""
    w = Window.partitionBy(key).orderBy("end_us")
    return changes.withColumn("next_us", F.lead("end_us").over(w))


def expand_changes(changes: DataFrame, slide_seconds: int, key: str = "word", end_name: str = "window_end", until_us: int | None = None, keep_zero: bool = False) -> DataFrame:
    """Expand a change log to one row per window end until the next change.

    Without ``until_us`` only positive totals are expanded (a key's last change is to
    zero, so its successor always exists).  With ``until_us`` zero totals are expanded
    too and the last change of each key is filled forward to ``until_us`` inclusive.
    """
    step = slide_seconds * MICROS
    rows = with_next_change(changes, key)
    if until_us is None:
        rows = rows.filter(F.col("total") > 0) if not keep_zero else rows
        stop = F.coalesce(F.col("next_us") - F.lit(step), F.col("end_us"))
    else:
        rows = rows.filter(F.col("end_us") <= F.lit(until_us))
        stop = F.least(F.coalesce(F.col("next_us") - F.lit(step), F.lit(until_us)), F.lit(until_us))
    return rows.select(
        F.explode(F.sequence(F.col("end_us"), stop, F.lit(step))).alias("_e"), key, "total"
    ).select(F.timestamp_micros("_e").alias(end_name), key, "total")
