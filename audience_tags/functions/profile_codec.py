"""Reading and writing stored profile lines.

A stored profile line is ``uid ␁ id␃id… ␁ {"tax":[{"w":W,"id":"ID","advs":[…]},…]}``
where ␁ is U+0001 and ␃ is U+0003. Parsing is strict: a line that breaks
any rule parses to NULL as a whole, so callers can quarantine it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .json_fields import variant_type, with_strict_json

# Field separator of a profile line, and the separator between its ids.
FIELD_SEP = "\x01"
ID_SEP = "\x03"

# A weight written as text: optional sign, digits, optionally '.' and digits.
WEIGHT_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

TAX_ENTRY_TYPE = "struct<w:bigint,id:string,advs:array<string>>"


def profile_uid(line: Column) -> Column:
    """The uid of a stored line: its text before the first U+0001 (or all of it)."""
    return F.substring_index(line, FIELD_SEP, 1)


def _entry_fields(entry: Column) -> Column:
    """The raw ``id``, ``w`` and ``advs`` of one tax entry with their variant types."""
    id_v = F.try_variant_get(entry, "$.id", "variant")
    w_v = F.try_variant_get(entry, "$.w", "variant")
    return F.struct(
        id_v.alias("id_v"),
        variant_type(id_v).alias("id_t"),
        w_v.alias("w_v"),
        variant_type(w_v).alias("w_t"),
        F.try_variant_get(entry, "$.advs", "array<variant>").alias("advs_v"),
    )


def _number_texts(body: Column, entries: Column) -> Column:
    """The ids of all tax entries as text, or NULL if none is a number beyond 64 bits.

    A variant doesn't tell such an integer from a fraction, but Spark's JSON reader
    gives an integer of any length as its digits, and a fraction with its point.
    """
    kinds = F.transform(entries, lambda e: variant_type(F.try_variant_get(e, "$.id", "variant")))
    wide = F.exists(kinds, lambda k: k.startswith("DECIMAL") | (k == "DOUBLE"))
    return F.when(wide, F.from_json(body, "tax array<struct<id:string>>")["tax"]["id"])


def _entry_id(raw: Column, number_text: Column) -> Column:
    kind = raw["id_t"]
    plain = F.when((kind == "STRING") | (kind == "BIGINT"), F.try_variant_get(raw["id_v"], "$", "string"))
    wide = kind.startswith("DECIMAL") | (kind == "DOUBLE")
    return F.when(wide & number_text.rlike(r"^-?[0-9]+\z"), number_text).otherwise(plain)


def _entry_weight(raw: Column) -> Column:
    """Weight truncated toward zero; NULL when missing, not numeric or beyond int32."""
    kind, value = raw["w_t"], raw["w_v"]
    text = F.try_variant_get(value, "$", "string")
    numeric = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    from_text = F.when(
        text.rlike(WEIGHT_TEXT),
        F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("int"),
    )
    return F.when(numeric, F.try_variant_get(value, "$", "int")).when(kind == "STRING", from_text).cast("bigint")


def _entry_sites(raw: Column) -> Column:
    items = raw["advs_v"]
    all_strings = F.forall(items, lambda x: variant_type(x) == "STRING")
    return F.when(all_strings, F.transform(items, lambda x: F.try_variant_get(x, "$", "string")))


def with_parsed_profile(lines: DataFrame, name: str, *keep: str) -> DataFrame:
    """``keep…, line, name``: each stored line with its typed profile
    ``struct<uid, ids, tax>``, or NULL when the line is invalid.

    Rules: at least three U+0001 fields (later ones ignored); ids are the
    non-empty U+0003 parts of field 2; field 3 is one JSON object without
    repeated keys whose ``tax`` is an array of objects with ``id`` (string
    or integer, read as text), ``w`` (number, or signed decimal text,
    truncated toward zero, within int32) and ``advs`` (array of strings).

    Every stage is a projection of its own so each parse and lookup runs
    once per line (see ``with_strict_json``).
    """
    cols = [*keep, "line"]
    fields = lines.select(*cols, F.split("line", FIELD_SEP, -1).alias("_f"))
    bodies = with_strict_json(
        fields.select(*cols, "_f", F.get("_f", 2).alias("_body_text")), "_body_text", "_body", *cols, "_f"
    )
    entries = bodies.select(*cols, "_f", "_body_text", F.try_variant_get("_body", "$.tax", "array<variant>").alias("_entries"))
    texts = _number_texts(F.col("_body_text"), F.col("_entries")).alias("_texts")
    raw = entries.select(*cols, "_f", "_entries", texts, F.transform("_entries", _entry_fields).alias("_raw"))
    typed = raw.select(
        *cols,
        "_f",
        "_entries",
        F.transform(
            "_raw",
            lambda r, i: F.struct(_entry_weight(r).alias("w"), _entry_id(r, F.get("_texts", i)).alias("id"), _entry_sites(r).alias("advs")),
        ).alias("_tax"),
    )
    complete = F.forall("_tax", lambda t: t["w"].isNotNull() & t["id"].isNotNull() & t["advs"].isNotNull())
    valid = (F.size("_f") >= 3) & F.col("_entries").isNotNull() & complete
    ids = F.filter(F.split(F.get("_f", 1), ID_SEP, -1), lambda x: x != "")
    profile = F.when(valid, F.struct(F.get("_f", 0).alias("uid"), ids.alias("ids"), F.col("_tax").alias("tax")))
    return typed.select(*cols, F.explode(F.array(profile)).alias(name))


def render_profile_line(uid: Column, ids: Column, tax: Column) -> Column:
    """Stored line of a profile, with compact JSON keyed ``w, id, advs``."""
    body = F.to_json(F.struct(tax.cast(f"array<{TAX_ENTRY_TYPE}>").alias("tax")))
    return F.concat_ws(FIELD_SEP, uid, F.array_join(ids, ID_SEP), body)
