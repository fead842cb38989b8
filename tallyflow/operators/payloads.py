"""JSON payloads parsed into typed fields.

Bodies are parsed into Spark's VARIANT type, which keeps each JSON value's own type, so
a number written as a string ("12") or an array holding a non-string is recognised
instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _member(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def payload_fields(text: Column) -> dict[str, Column]:
    """Columns ``valid``, ``user``, ``action``, ``n``, ``tags`` of a JSON text.

    ``valid``: the whole text is one JSON object.  ``user``/``action``: the member when it
    is a string.  ``n``: the member when it is a JSON integer (a string "12" or 12.5 give
    null).  ``tags``: the member when it is an array whose elements are all strings.
    Invalid texts give null for all four fields.
    """
    # the parser stops after the first value; inside brackets and as a member, trailing text is an error
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    v = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))), "$.k", "variant")
    whole_object = (F.size(listed) == 1) & _type_of(F.get(listed, F.lit(0))).startswith("OBJECT") & _type_of(v).startswith("OBJECT")
    user_v, action_v, n_v = _member(v, "user"), _member(v, "action"), _member(v, "n")
    tags_arr = F.try_variant_get(v, "$.tags", "array<variant>")
    all_strings = F.forall(tags_arr, lambda x: _type_of(x) == F.lit("STRING"))
    fields = {
        "user": F.when(_type_of(user_v) == "STRING", F.try_variant_get(user_v, "$", "string")),
        "action": F.when(_type_of(action_v) == "STRING", F.try_variant_get(action_v, "$", "string")),
        "n": F.when(_type_of(n_v).isin(*INTEGER_TYPES), F.try_variant_get(n_v, "$", "bigint")),
        "tags": F.when(all_strings, F.transform(tags_arr, lambda x: F.try_variant_get(x, "$", "string"))),
    }
    out = {"valid": F.coalesce(whole_object, F.lit(False))}
    for name, col in fields.items():
        out[name] = F.when(whole_object, col)
    return out


def parse_payloads(records: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("partition", "offset", "ts")) -> DataFrame:
    """One row per record: ``keep + (valid, user, action, n, tags)``.  Of members with the same
    name the last counts."""
    conf = records.sparkSession.conf
    name = "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(name, None)
    conf.set(name, "true")  # read when the parser's expression is made
    try:
        fields = payload_fields(F.col(text_col))
        return records.select(*keep, *[c.alias(n) for n, c in fields.items()])
    finally:
        conf.unset(name) if before is None else conf.set(name, before)
