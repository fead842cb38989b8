"""Delimited records parsed by position into typed rows.

Fields come from the Java-style split of :mod:`tallyflow.functions.text` (no quoting).
Every line gets a ``reason``: null for a good record, else the first failed check.
Validation is a *filter*, never a projected column, so it runs even when a caller only
counts rows (Catalyst would prune an unused column together with its checks).

Modes: ``"reject"`` leaves bad records out (send them to a rejects table with
:func:`rejects`); ``"fail"`` raises on the first bad record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.numbers import strict_finite_double, strict_int
from tallyflow.functions.text import split_tokens

MODES = ("reject", "fail")


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def with_account_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``id``, ``name``, ``age`` and ``reason`` for ``id,name,age`` lines.

    At least three fields are needed and extra fields are ignored; id and age are
    optional sign plus decimal digits, spaces around allowed, within 32-bit range; the
    name is taken as is.  Reasons, checked in order: ``too_few_fields``, ``bad_id``,
    ``bad_age``.
    """
    fields = split_tokens(F.col(line_col), ",")
    parsed = lines.withColumn("_f", fields).select(
        "*",
        strict_int(_field(F.col("_f"), 0)).alias("id"),
        _field(F.col("_f"), 1).alias("name"),
        strict_int(_field(F.col("_f"), 2)).alias("age"),
    )
    reason = (
        F.when(F.size(F.col("_f")) < 3, F.lit("too_few_fields"))
        .when(F.col("id").isNull(), F.lit("bad_id"))
        .when(F.col("age").isNull(), F.lit("bad_age"))
    )
    return parsed.withColumn("reason", reason).drop("_f")


def with_person_fields(records: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``gender``, ``tall``, ``age``, ``driver_age`` and ``reason`` for
    ``gender,tall,age,driverAge`` records.

    At least four fields are needed; tall and driverAge are finite decimal numbers and
    age a 32-bit integer, each with surrounding spaces trimmed; gender is kept unchanged
    (" f", "F" and "f" differ).  Reasons, checked in order: ``too_few_fields``,
    ``bad_tall``, ``bad_age``, ``bad_driver_age``.
    """
    parsed = records.withColumn("_f", split_tokens(F.col(text_col), ",")).select(
        "*",
        _field(F.col("_f"), 0).alias("gender"),
        strict_finite_double(_field(F.col("_f"), 1)).alias("tall"),
        strict_int(_field(F.col("_f"), 2)).alias("age"),
        strict_finite_double(_field(F.col("_f"), 3)).alias("driver_age"),
    )
    reason = (
        F.when(F.size(F.col("_f")) < 4, F.lit("too_few_fields"))
        .when(F.col("tall").isNull(), F.lit("bad_tall"))
        .when(F.col("age").isNull(), F.lit("bad_age"))
        .when(F.col("driver_age").isNull(), F.lit("bad_driver_age"))
    )
    return parsed.withColumn("reason", reason).drop("_f")


def keep_valid(parsed: DataFrame, mode: str = "reject", what: str = "record") -> DataFrame:
    """Keep good rows.  In ``fail`` mode a bad row raises inside the filter, so the job
    fails even when only a count is requested."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    good = F.col("reason").isNull()
    if mode == "fail":
        message = F.concat(F.lit(f"bad {what}: "), F.col("reason"))
        return parsed.filter(F.when(good, F.lit(True)).otherwise(F.raise_error(message)))
    return parsed.filter(good)


def rejects(parsed: DataFrame) -> DataFrame:
    """The bad rows, with their reason."""
    return parsed.filter(F.col("reason").isNotNull())
