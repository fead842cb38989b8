"""Finding credentials in texts: known shapes, and strings too random to be language.

Known shapes are assignments such as ``password = ...``, access key ids and long hexadecimal
runs.  Other candidates are long unbroken strings of one character class whose characters,
in some window, have a Shannon entropy above the class's limit.  Moving the window by one
character changes two character counts, and the entropy is updated from those alone.  An
allow list suppresses identifiers and text that look random but are harmless.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import let, read_table, text_or_empty

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
MIN_ASSIGNED = 8


@dataclass(frozen=True)
class CharacterClass:
    """Strings of at least ``window`` characters of a class, and the entropy (bits per
    character) within ``window`` characters above which they count as random."""

    name: str
    characters: str
    window: int
    bits: float


CLASSES = (CharacterClass("random_hex", "0-9A-Fa-f", 24, 3.2), CharacterClass("random_text", "A-Za-z0-9+/_-", 20, 3.85))
#: Random-looking strings that are no secrets: words and paths without digits, numbers and dates, UUIDs, the
#: alphabet in order, and placeholders.
ALLOWED = (
    r"^[A-Za-z+/_-]+$",
    r"^[0-9+/_-]+$",
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)abcdefghij|0123456789",
    r"(?i)example|placeholder|x{8}|0{8}",
)

SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def _found(text: Column, pattern: str, kind: str, rank: int, accept=None) -> Column:
    """Spans of all matches from left to right, in code points, end exclusive.

    Each match is taken together with the text since the previous one, so that the lengths
    of these pieces add up to positions.  ``accept`` filters by the matched string; a
    refused match still hides what overlaps it.
    """
    piece = rf"(?s)\G.*?({pattern})"
    both = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(piece), F.lit(0)).alias("piece"),
        F.regexp_extract_all(text, F.lit(piece), F.lit(1)).alias("hit"),
    )

    def step(a: Column, p: Column) -> Column:
        end = a["at"] + F.length(p["piece"])
        span = F.struct((end - F.length(p["hit"])).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        grown = F.array_append(a["out"], span)
        return F.struct(end.alias("at"), (F.when(accept(p["hit"]), grown).otherwise(a["out"]) if accept else grown).alias("out"))

    none = F.array().cast(SPANS)
    spans = F.aggregate(both, F.struct(F.lit(0).cast("long").alias("at"), none.alias("out")), step, lambda a: a["out"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _highest_entropy_of_piece(piece: Column, window: int) -> Column:
    """:func:`highest_entropy` by one pass that carries how often each character occurs in the
    window, and the sum of ``n * log2(n)`` over these counts."""

    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def counted(counts: Column, code: Column, by: Column) -> Column:
        changed = F.array((F.get(counts, code) + by).cast("int"))
        return F.concat(F.slice(counts, F.lit(1), code), changed, F.slice(counts, code + 2, F.lit(128)))

    def step(a: Column, i: Column) -> Column:
        leaves = F.when(i > window, 1).otherwise(0)
        new = F.ascii(F.substr(piece, i, F.lit(1)))
        old = F.ascii(F.substr(piece, F.greatest(i - window, F.lit(1)), F.lit(1)))

        def moved(codes: Column) -> Column:
            new, old = codes["new"], codes["old"]
            n_old = F.get(a["counts"], old)
            n_new = F.get(a["counts"], new) - F.when(old == new, leaves).otherwise(0)
            total = a["total"] + weight(n_old - leaves) - weight(n_old) + weight(n_new + 1) - weight(n_new)
            entropy = F.when(i >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
            counts = let(counted(a["counts"], old, -leaves), lambda c: counted(c, new, F.lit(1)))
            return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(a["best"], entropy).alias("best"))

        return let(F.struct(new.alias("new"), old.alias("old")), moved)

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(piece)), start, step, lambda a: a["best"])


def overlapping_pieces(string: Column, window: int, piece: int = 256) -> Column:
    """``string`` in pieces of ``piece`` characters, each followed by the next ``window - 1``, so
    that every window lies in one of them.  Reaching a character takes longer the further
    back it stands; in pieces, the time of a scan grows with the length alone."""
    return F.regexp_extract_all(string, F.lit(f"(?s)(?=(.{{1,{piece + window - 1}}})).{{1,{piece}}}"), F.lit(1))


def highest_entropy(string: Column, window: int) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters in a row of
    an ASCII string; 0 for shorter strings."""
    found = F.transform(overlapping_pieces(string, window), lambda p: _highest_entropy_of_piece(p, window))
    return F.coalesce(F.array_max(found), F.lit(0.0))


def reaches_entropy(string: Column, window: int, bits: float) -> Column:
    """Whether :func:`highest_entropy` is at least ``bits``; stops at the first piece where it is."""
    return F.exists(overlapping_pieces(string, window), lambda p: _highest_entropy_of_piece(p, window) >= bits)


def secret_spans(text: Column, classes: tuple[CharacterClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """All spans of one text as ``array<struct<start, rank, kind, end>>``, sorted by start, then
    kind.  Kinds ``assign``, ``access`` and ``hex`` are known shapes; spans of the character
    classes are added where they lie in no such span.  An empty text has none."""
    shapes = F.concat(
        _found(text, ASSIGNMENT, "assign", 0, lambda hit: F.length(F.regexp_extract(hit, ASSIGNMENT, 2)) >= MIN_ASSIGNED),
        _found(text, ACCESS_KEY, "access", 1),
        _found(text, HEX_RUN, "hex", 2),
    )

    def random_strings(known: Column) -> Column:
        added = []
        for rank, c in enumerate(classes, 3):
            def suspicious(hit: Column, c: CharacterClass = c) -> Column:
                harmless = F.lit(False)
                for pattern in allowed:
                    harmless = harmless | hit.rlike(pattern)
                return ~harmless & reaches_entropy(hit, c.window, c.bits)

            spans = _found(text, rf"(?<![{c.characters}])[{c.characters}]{{{c.window},}}", c.name, rank, suspicious)
            added.append(F.filter(spans, lambda s: ~F.exists(known, lambda k: (k["start"] <= s["start"]) & (s["end"] <= k["end"]))))
        return F.sort_array(F.concat(known, *added))

    return let(shapes, random_strings)


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scanned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known shapes, a digest of their spans, and
    all spans.  A null text counts as empty."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", secret_spans(text_or_empty()).alias("found"))
    kind_count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id", kind_count("assign").alias("n_assign"), kind_count("access").alias("n_access"), kind_count("hex").alias("n_hex"),
        F.sha2(as_text(F.filter("found", lambda s: s["rank"] < 3)), 256).alias("base_sha256"), as_text(F.col("found")).alias("spans"),
    )


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all other columns and the
    texts without secrets stay as they are."""

    def clean(spans: Column) -> Column:
        text = F.col("text")

        def step(a: Column, s: Column) -> Column:
            fresh = s["start"] >= a["at"]  # an overlapping span only extends the one before
            between = F.substr(text, (a["at"] + 1).cast("int"), F.greatest(s["start"] - a["at"], F.lit(0)).cast("int"))
            return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when(fresh, F.concat(a["out"], between, F.lit(mark))).otherwise(a["out"]).alias("out"))

        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
        return F.when(F.size(spans) == 0, text).otherwise(
            F.aggregate(spans, start, step, lambda a: F.concat(a["out"], F.substr(text, (a["at"] + 1).cast("int")))))

    cleaned = F.when(F.col("text").isNotNull(), let(secret_spans(text_or_empty()), clean))
    return docs.select(*[cleaned.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])
