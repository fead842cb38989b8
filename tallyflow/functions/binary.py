"""Fixed-width big-endian integer codecs for binary cells and row keys.

Keyed wide-column stores keep numbers as big-endian two's complement bytes: 4 bytes
for an int, 8 bytes for a long.  These expressions stay inside the JVM (hex and
base conversion), so they run in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int64_bytes(x: Column) -> Column:
    """8-byte big-endian two's complement encoding of a long (``hex`` of a negative
    long already gives its 16-digit two's complement form)."""
    return F.unhex(F.lpad(F.hex(x.cast("bigint")), 16, "0"))


def int32_bytes(x: Column) -> Column:
    """4-byte big-endian two's complement encoding of an int."""
    return F.unhex(F.substring(F.lpad(F.hex(x.cast("bigint")), 16, "0"), 9, 8))


def bytes_to_int64(b: Column) -> Column:
    """Read 8 big-endian two's complement bytes as a long; null unless exactly 8 bytes."""
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint"))


def bytes_to_int32(b: Column) -> Column:
    """Read 4 big-endian two's complement bytes as an int; null unless exactly 4 bytes."""
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(b) == 4, signed.cast("int"))


def utf8_bytes(s: Column) -> Column:
    """UTF-8 bytes of a string."""
    return F.encode(s, "UTF-8")


def decimal_text_bytes(x: Column) -> Column:
    """A number written as decimal ASCII text, as bytes."""
    return F.encode(x.cast("string"), "UTF-8")


def decimal_text_to_long(b: Column) -> Column:
    """Read bytes holding optional sign and decimal digits as a long, else null."""
    s = F.make_valid_utf8(b.cast("string"))
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("bigint"))
