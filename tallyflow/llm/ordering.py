"""Reading a large table in key order without gathering it in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _range_number(borders: list[int]) -> Column:
    """Number of borders above ``doc_id``: 0 for the greatest ids, the last for null."""
    if not borders:
        return F.lit(0)
    above = F.size(F.filter(F.lit(borders), lambda border: border > F.col("doc_id")))
    return F.when(F.col("doc_id").isNull(), len(borders)).otherwise(above)


def in_key_ranges(docs: DataFrame) -> DataFrame:
    """``(part, borrowed, doc_id, text)`` in descending ``doc_id`` order within ranges of ids.

    A range lies in one partition, and after its rows comes a copy of the first row of the
    next range, marked ``borrowed``, so that every row is followed by its successor; after
    the last range comes the first.  There are as many ranges as shuffle partitions.  Only
    their borders and first ids are looked up beforehand, from the key column.  Null ids
    come last, equal ids are ordered by text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id")
    shares = [i / n for i in range(1, n)]
    cuts = ids.agg(F.percentile_approx("doc_id", shares, 100 * n)).first()[0] if shares else None
    borders = sorted(set(cuts or []))
    part = _range_number(borders)
    first_ids = {r.part: r.first_id for r in ids.groupBy(part.alias("part")).agg(F.max("doc_id").alias("first_id")).collect()}
    full = sorted(first_ids)
    lender_of = dict(zip(full, [full[-1], *full[:-1]])) if full else {}
    first_id = F.get(F.lit([first_ids.get(i) if first_ids.get(i) is not None else -1 for i in range(len(borders) + 1)]), F.col("part"))
    only_null = F.get(F.lit([first_ids.get(i) is None for i in range(len(borders) + 1)]), F.col("part"))
    goes_to = F.get(F.lit([lender_of.get(i, 0) for i in range(len(borders) + 1)]), F.col("part"))
    is_first = F.when(F.col("doc_id").isNull(), only_null).otherwise(F.col("doc_id") == first_id)
    places = F.when(is_first, F.array(F.struct(F.col("part"), F.lit(False).alias("borrowed")), F.struct(goes_to.alias("part"), F.lit(True).alias("borrowed")))).otherwise(
        F.array(F.struct(F.col("part"), F.lit(False).alias("borrowed"))))
    placed = docs.withColumn("part", part).select("doc_id", "text", F.inline(places))
    return (
        placed.select("part", "borrowed", "doc_id", "text")
        .repartitionById(len(borders) + 1, "part")
        .sortWithinPartitions("part", "borrowed", F.desc_nulls_last("doc_id"), "text")
    )
