"""Strict parsing of delimited fields into numbers.

Spark's casts are lenient (they accept "1d", "inf" or tabs); these expressions accept
only the documented forms and return null otherwise, so a null result marks a bad field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"


def strict_int(field: Column) -> Column:
    """Optional sign and decimal digits, spaces around allowed, within 32-bit range."""
    return F.when(field.rlike(INT_PATTERN), F.trim(field).try_cast("int"))


def strict_finite_double(field: Column) -> Column:
    """A finite decimal number (optional sign, digits, fraction, exponent), spaces around
    allowed; "inf", "NaN", "n/a", "" and overflowing exponents give null."""
    value = F.trim(field).try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(field.rlike(DECIMAL_PATTERN) & finite, value)
