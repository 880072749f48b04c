"""Strict JSON as Spark Column expressions.

``try_parse_json`` already rejects single quotes, byte-order marks, ``NaN`` and
``Infinity`` literals, comments, unescaped control characters and keys repeated
at any depth.  Two gaps remain and are closed here without leaving the JVM:

* it ignores text after the first value.  The text is therefore parsed wrapped
  as ``[<text>,"<md5 of text>"]``: the wrapper parses to an array whose second
  and last element is that hash only when the text is exactly one JSON value.
* it reads a number too large for a double (``1e999``) as infinity.  Only text
  with a three-digit exponent or a very long digit run can hold one; for such
  text the number tokens are scanned and any that overflows a double rejects it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON string token, or a JSON number token (used only on text that parsed).
_TOKEN = r'"(?:[^"\\]|\\.)*"|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?'

# JSON type of each leading word of ``schema_of_variant``.
_KINDS = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "TINYINT": "number",
    "SMALLINT": "number",
    "INT": "number",
    "BIGINT": "number",
    "FLOAT": "number",
    "DOUBLE": "number",
    "DECIMAL": "number",
}


# Text that may hold a number beyond a double: a three-digit exponent or a very long digit run.
_MAYBE_HUGE = r"[eE][+]?[0-9]{3}|[0-9]{200}"


def _overflows(text: Column) -> Column:
    return F.when(
        text.rlike(_MAYBE_HUGE),
        F.exists(
            F.regexp_extract_all(text, F.lit(_TOKEN), 0),
            lambda tok: (F.substring(tok, 1, 1) != F.lit('"'))
            & (F.abs(tok.try_cast("double")) == F.lit(float("inf"))),
        ),
    ).otherwise(F.lit(False))


def _wrapped(text: Column, tag: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), tag, F.lit('"]')))


def _value(wrapped: Column, tag: Column, text: Column) -> Column:
    one_value = (
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == tag)
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(one_value & ~_overflows(text), F.try_variant_get(wrapped, "$[0]", "variant"))


def strict_json(text: Column) -> Column:
    """Parse ``text`` as strict RFC 8259 JSON; a variant, or SQL NULL when not strict JSON.

    As one expression this parses the text more than once; on DataFrames prefer
    :func:`with_strict_json`, which parses each row once.
    """
    tag = F.md5(F.coalesce(text, F.lit("")))
    return _value(_wrapped(text, tag), tag, text)


def with_strict_json(df: DataFrame, text: Column, out: str, when: Column | None = None) -> DataFrame:
    """Add column ``out``: ``text`` parsed as strict JSON (see :func:`strict_json`).

    The wrapped parse and its tag are computed once per row behind a generator,
    which the optimizer cannot inline into the later checks.  With ``when``, rows
    where it is false get NULL without being parsed.
    """
    tag = F.md5(F.coalesce(text, F.lit("")))
    wrapped = _wrapped(text, tag) if when is None else F.when(when, _wrapped(text, tag))
    step = df.select(
        "*", F.inline(F.array(F.struct(tag.alias("_json_tag"), wrapped.alias("_json_wrapped"))))
    )
    value = _value(F.col("_json_wrapped"), F.col("_json_tag"), text)
    step = step.select(*df.columns, F.inline(F.array(F.struct(value.alias(out)))))
    return step


def json_kind(v: Column) -> Column:
    """JSON type of a variant: object, array, string, number, boolean or null.

    Pass a column reference: the argument appears twice in the expression.
    """
    kinds = F.create_map(*[F.lit(x) for kv in _KINDS.items() for x in kv])
    word = F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)
    return F.when(v.isNotNull(), F.coalesce(F.try_element_at(kinds, word), F.lit("other")))


def as_object(v: Column) -> Column:
    """A JSON object variant as ``map<string, variant>``; NULL for any other value."""
    return v.try_cast("map<string,variant>")


def as_array(v: Column) -> Column:
    """A JSON array variant as ``array<variant>``; NULL for any other value."""
    return v.try_cast("array<variant>")
