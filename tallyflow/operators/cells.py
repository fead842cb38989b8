"""Wide-column cells in long form.

A cell is ``(table_name, row_key, family, qualifier)``; each put adds a value at a
version (epoch milliseconds).  A store keeps every put; readers resolve the current
value per cell at read time: the greatest version wins and, between equal versions, the
greatest value comparing bytes as unsigned.  Because resolution is a maximum, applying
the same puts again, or in another order, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.binary import int32_bytes, int64_bytes, utf8_bytes

CELL = ["table_name", "row_key", "family", "qualifier"]


def non_empty_keys(puts: DataFrame) -> DataFrame:
    """Drop puts whose row key is null or empty: a keyed store refuses them."""
    return puts.filter(F.octet_length("row_key") > 0)


def current_cells(puts: DataFrame, cell: Sequence[str] = CELL) -> DataFrame:
    """Per cell the put with the greatest version, ties by greatest value (unsigned
    bytes): ``(*cell, value, version)``.  One hash aggregate with map-side combining."""
    latest = F.max(F.struct(F.col("version"), F.col("value"))).alias("_latest")
    return puts.groupBy(*cell).agg(latest).select(*cell, "_latest.value", "_latest.version")


def cells_as_of(puts: DataFrame, as_of_version: int, cell: Sequence[str] = CELL) -> DataFrame:
    """The store as it stood at ``as_of_version``: newer puts are ignored and cells
    without an older put are absent."""
    return current_cells(puts.filter(F.col("version") <= F.lit(as_of_version)), cell)


def compacted_versions(puts: DataFrame, horizon: int, cell: Sequence[str] = CELL) -> DataFrame:
    """The puts that readers as of ``horizon`` or later can still see: per cell every later
    version and the newest one up to ``horizon``, each with its greatest value."""
    later = puts.filter(F.col("version") > horizon).groupBy(*cell, "version").agg(F.max("value").alias("value"))
    return later.unionByName(cells_as_of(puts, horizon, cell))


def cell_versions(puts: DataFrame, cell: Sequence[str] = CELL) -> DataFrame:
    """Every stored version of every cell, newest first: one row per cell and version,
    with the greatest value among that version's puts and ``age_rank`` 1 for the newest.
    The rank window holds one row per version of a cell, never the raw puts."""
    versions = puts.groupBy(*cell, "version").agg(F.max("value").alias("value"))
    w = Window.partitionBy(*cell).orderBy(F.col("version").desc())
    return versions.withColumn("age_rank", F.row_number().over(w).cast("int"))


def pivot_qualifiers(cells: DataFrame, qualifiers: Sequence[str], key: str = "row_key") -> DataFrame:
    """One row per row key with a ``(value, version)`` struct per qualifier (null when the
    cell is absent).  Expects at most one current cell per key and qualifier."""
    aggs = [
        F.max(F.when(F.col("qualifier") == q, F.struct("value", "version"))).alias(q)
        for q in qualifiers
    ]
    return cells.groupBy(key).agg(*aggs)


def row_cells(rows: DataFrame, row_key: Column, family: str, columns: dict[str, Column], keep: Sequence[str] = ()) -> DataFrame:
    """Reshape typed rows into cells: one row per (row, qualifier) with the encoded value.
    ``columns`` maps each qualifier to its encoded binary column."""
    cells = F.array(
        *[F.struct(F.lit(q).alias("qualifier"), v.alias("value")) for q, v in columns.items()]
    )
    return rows.select(
        *keep, row_key.alias("row_key"), F.lit(family).alias("family"), F.explode(cells).alias("_c")
    ).select(*keep, "row_key", "family", "_c.qualifier", "_c.value")


def account_cells(accounts: DataFrame, keep: Sequence[str] = ("load_seq",)) -> DataFrame:
    """Account rows ``(id, name, age)`` as cells under the 4-byte id: ``CF:name`` (UTF-8)
    and ``CF:age`` (4-byte big-endian)."""
    return row_cells(
        accounts,
        int32_bytes(F.col("id")),
        "CF",
        {"name": utf8_bytes(F.col("name")), "age": int32_bytes(F.col("age"))},
        keep,
    )


def word_count_cells(counts: DataFrame, keep: Sequence[str] = ("version",)) -> DataFrame:
    """Word counts ``(word, total)`` as ``word_counts`` cells ``data:num``: UTF-8 word key,
    8-byte big-endian count."""
    cells = row_cells(counts, utf8_bytes(F.col("word")), "data", {"num": int64_bytes(F.col("total"))}, keep)
    return cells.withColumn("table_name", F.lit("word_counts"))
