"""Strict, typed reads of JSON text, built on Spark's variant type.

Everything here returns a Column, so it runs inside the JVM and inside
whole-stage code generation; no Python touches a row.

Spark's ``try_parse_json`` already rejects malformed text and objects that
repeat a key, but it stops after the first JSON value, so ``{"a":1} x`` would
read as an object. :func:`with_strict_json` closes that gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

__all__ = [
    "json_path",
    "strict_json_value",
    "strict_json_object",
    "with_strict_json",
    "variant_type",
    "json_string",
    "json_integer",
    "json_string_or_null",
    "variant_fields",
    "string_value",
    "integer_value",
]


def json_path(dotted: str) -> str:
    """Variant path for a key path such as ``"others.title"``.

    Each key is matched exactly (case-sensitive). Keys are written in
    bracket form so that dots inside a key never split it.
    """
    if not dotted:
        raise ValueError("empty JSON field path")
    segments = []
    for key in dotted.split("."):
        if key == "":
            raise ValueError(f"empty key in JSON field path {dotted!r}")
        if '"' not in key:
            segments.append(f'["{key}"]')
        elif "'" not in key:
            segments.append(f"['{key}']")
        else:
            raise ValueError(f"key {key!r} holds both quote characters")
    return "$" + "".join(segments)


def _array_element(arr: Column, index: int) -> Column:
    return F.try_variant_get(arr, f"$[{index}]", "variant")


def _wrapped_parse(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def _single_value(wrapped: Column, text: Column) -> Column:
    """Element 0 of ``[text]`` when ``text`` was exactly one JSON value.

    The parser must reach our closing bracket, so trailing junk fails the
    parse or shows up as a second element. The one way to close the array
    early is a ``]`` inside the text, so only texts holding a ``]`` are
    parsed once more as ``[text,0]``, which must give exactly two elements.
    """
    single = wrapped.isNotNull() & _array_element(wrapped, 1).isNull()
    probe = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    closes_in_text = _array_element(probe, 1).isNull() | _array_element(probe, 2).isNotNull()
    no_early_close = (F.instr(text, "]") == 0) | ~closes_in_text
    return F.when(single & no_early_close, _array_element(wrapped, 0))


# An object value starts with '{' after optional JSON white space.
_OBJECT_START = r"^[ \t\n\r]*\{"


def strict_json_value(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON value, else NULL.

    White space may surround the value; repeated keys make it NULL. As a
    single column expression the parse may run more than once per row;
    :func:`with_strict_json` parses once.
    """
    return _single_value(_wrapped_parse(text), text)


def with_strict_json(df: DataFrame, text: str, name: str, *keep: str, objects_only: bool = True) -> DataFrame:
    """``keep…, text, name``: the text's strict JSON value (see
    :func:`strict_json_value`) or NULL, parsed exactly once per row.

    Each stage is its own projection and the last is a one-element explode:
    Catalyst does not inline an expensive expression used twice, and a filter
    on ``name`` cannot be pushed below the explode, where it would repeat
    the parse. With ``objects_only`` a value that is not an object is NULL;
    after a successful parse that is read from the first character.
    """
    t = F.col(text)
    wrapped = df.select(*keep, t, _wrapped_parse(t).alias("_wrapped"))
    single = wrapped.select(*keep, t, _single_value(F.col("_wrapped"), t).alias("_value"))
    value = F.col("_value")
    if objects_only:
        value = F.when(t.rlike(_OBJECT_START), value)
    return single.select(*keep, t, F.explode(F.array(value)).alias(name))


def variant_type(v: Column) -> Column:
    """Spark's type name of a variant value: STRING, BIGINT, OBJECT<...>, ..."""
    return F.schema_of_variant(v)


def strict_json_object(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON object, else NULL."""
    return F.when(text.rlike(_OBJECT_START), strict_json_value(text))


def variant_fields(v: Column, keys: list[str]) -> Column:
    """``struct`` of the values at ``keys`` of a variant object, each still a
    variant (NULL when absent, or when ``v`` is not an object).

    One cast reads all keys at once, matching them exactly; keeping the
    values as variants means the cast itself can never fail.
    """
    fields = ",".join("`" + k.replace("`", "``") + "`:variant" for k in keys)
    return F.try_variant_get(v, "$", f"struct<{fields}>")


def string_value(field: Column, default: str | None = "") -> Column:
    """A variant value as text if it is a JSON string, else ``default``."""
    value = F.when(variant_type(field) == "STRING", F.try_variant_get(field, "$", "string"))
    return value if default is None else F.coalesce(value, F.lit(default))


def integer_value(field: Column) -> Column:
    """A variant value as bigint if it is a JSON integer within 64 bits, else NULL."""
    return F.when(variant_type(field) == "BIGINT", F.try_variant_get(field, "$", "bigint"))


def json_string_or_null(v: Column, path: str) -> Column:
    """The JSON string at exactly ``path``; NULL for any other type or absence."""
    return string_value(F.try_variant_get(v, path, "variant"), None)


def json_string(v: Column, path: str, default: str = "") -> Column:
    """The JSON string at exactly ``path``, else ``default``.

    Numbers, nulls, objects, arrays and absent keys all give the default,
    so a numeric uid reads as ``''``.
    """
    return string_value(F.try_variant_get(v, path, "variant"), default)


def json_integer(v: Column, path: str) -> Column:
    """A JSON integer at ``path`` as bigint, else NULL.

    Only numbers written without fraction or exponent that fit 64 bits are
    stored by the variant encoder as integers; ``1.0``, ``1e2``, quoted
    numbers and larger numbers are other variant types and read as NULL.
    """
    return integer_value(F.try_variant_get(v, path, "variant"))
