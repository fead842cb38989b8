"""Text columns: UTF-8 decoding and delimiter splitting with Java ``String.split`` rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(value: Column) -> Column:
    """Decode a binary column as UTF-8, replacing every ill-formed sequence with U+FFFD.

    Replacement follows the Unicode "maximal subpart" practice (one U+FFFD per maximal
    ill-formed subsequence).  A null value stays null and empty bytes give "".
    """
    return F.make_valid_utf8(value.cast("string"))


def _quoted(delimiter: str) -> str:
    if not delimiter or "\\E" in delimiter:
        raise ValueError(f"unsupported delimiter {delimiter!r}")
    return "\\Q" + delimiter + "\\E"


def split_tokens(text: Column, delimiter: str) -> Column:
    """Split ``text`` on a literal delimiter the way ``java.lang.String.split`` does.

    Trailing empty tokens are dropped, leading and inner empty tokens are kept, the
    empty string gives one empty token and a text made only of delimiters gives none.
    Nothing is trimmed or case-folded.  A null text gives a null array (no tokens).
    """
    quoted = _quoted(delimiter)
    stripped = F.regexp_replace(text, f"(?:{quoted})+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def first_token(text: Column, delimiter: str = " ") -> Column:
    """First token of ``split_tokens``: "" when the text is empty or starts with the
    delimiter, null when the split gives no token at all."""
    return F.get(split_tokens(text, delimiter), 0)
