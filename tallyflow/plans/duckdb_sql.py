"""SQL fragments for DuckDB reference queries over the same tables.

DuckDB has no lenient UTF-8 decoder, so :data:`UTF8_DECODE` rebuilds one from the
well-formed byte sequences of the Unicode standard (Table 3-7): the hex form of a value
is cut into well-formed sequences, truncated prefixes of them (maximal subparts) and
single bytes, and every piece that is not well formed becomes U+FFFD (EF BF BD).
"""

from __future__ import annotations

_CONT = "[89AB][0-9A-F]"

# Well-formed UTF-8 byte sequences (Unicode Table 3-7), as hex.
WELL_FORMED_HEX = "|".join(
    [
        "[0-7][0-9A-F]",
        "C[2-9A-F]" + _CONT,
        "D[0-9A-F]" + _CONT,
        "E0[AB][0-9A-F]" + _CONT,
        "E[1-9A-CEF]" + _CONT + _CONT,
        "ED[89][0-9A-F]" + _CONT,
        "F0[9AB][0-9A-F]" + _CONT + _CONT,
        "F[1-3]" + _CONT + _CONT + _CONT,
        "F48[0-9A-F]" + _CONT + _CONT,
    ]
)

# Truncated prefixes of well-formed sequences: each is one maximal subpart.
TRUNCATED_HEX = "|".join(
    [
        "F0[9AB][0-9A-F]" + _CONT,
        "F[1-3]" + _CONT + _CONT,
        "F48[0-9A-F]" + _CONT,
        "F0[9AB][0-9A-F]",
        "F[1-3]" + _CONT,
        "F48[0-9A-F]",
        "E0[AB][0-9A-F]",
        "E[1-9A-CEF]" + _CONT,
        "ED[89][0-9A-F]",
    ]
)

_PIECE = f"(?:{WELL_FORMED_HEX})|(?:{TRUNCATED_HEX})|.."


def utf8_decode(col: str) -> str:
    return (
        f"decode(unhex(array_to_string(list_transform(regexp_extract_all(hex({col}), '{_PIECE}'), "
        f"lambda x: CASE WHEN regexp_full_match(x, '{WELL_FORMED_HEX}') THEN x ELSE 'EFBFBD' END), '')))"
    )


def java_split(col: str, delim: str) -> str:
    """Java ``String.split`` on a one-character delimiter, as a DuckDB list expression."""
    return (
        f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} = '' THEN [''] "
        f"WHEN rtrim({col}, '{delim}') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({col}, '{delim}'), '{delim}') END"
    )


def records(topic: str | None) -> str:
    where = f"WHERE topic = '{topic}'" if topic else ""
    return f'SELECT DISTINCT topic, partition, "offset", "timestamp", value FROM messages {where}'


def tokens(topic: str, delim: str) -> str:
    """Tokens ``(partition, offset, pos, ts, ts_us, word)`` of a topic's records."""
    return f"""
        SELECT partition, "offset", ts, epoch_us(ts) AS ts_us,
               unnest(toks) AS word, CAST(unnest(range(len(toks))) AS INTEGER) AS pos
        FROM (SELECT partition, "offset", "timestamp" AS ts,
                     {java_split(utf8_decode('value'), delim)} AS toks
              FROM ({records(topic)}))"""


def grid_end_us(ts_us: str, step_seconds: int) -> str:
    step = step_seconds * 1_000_000
    return f"({ts_us} - (({ts_us} % {step}) + {step}) % {step} + {step})"
