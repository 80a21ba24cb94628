"""The two lookup tables that tag events: private site rules and the public
title dictionary. Both are parsed from their text lines with built-in
string functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters removed from both ends of a dictionary line: U+0000 to U+0020.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _literal_pattern(text: str) -> str:
    """A regular expression matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def rule_lines(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """``key, rule_id`` of every usable rule line.

    A line needs two fields; extra fields are ignored; an empty key or id
    drops the line. Nothing is trimmed or case-folded.
    """
    parts = F.split("line", _literal_pattern(sep), -1)
    return (
        lines.select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("rule_id"))
        .where((F.col("key") != "") & (F.col("rule_id") != ""))
    )


def private_rule_table(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """One ``key, rule_id`` per site key; a key with several ids keeps the
    greatest by code-point order (UTF-8 byte order gives the same order)."""
    return rule_lines(lines, sep).groupBy("key").agg(F.max("rule_id").alias("rule_id"))


def rule_key_conflicts(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Keys given two or more distinct rule ids, with the id that is kept."""
    return (
        rule_lines(lines, sep)
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("rule_id")).alias("rule_ids"), F.max("rule_id").alias("kept"))
        .where(F.size("rule_ids") >= 2)
    )


def group_dict_entries(lines: DataFrame) -> DataFrame:
    """``key, tag`` pairs of the public dictionary, one per tag field.

    Lines are trimmed of U+0000..U+0020 at both ends and split at TAB with
    empty inner fields kept; a line needs a key and at least one tag field.
    ``+`` in a key means a space; nothing else is decoded.
    """
    trimmed = F.regexp_replace("line", _EDGE_CONTROL, "")
    return (
        lines.select(trimmed.alias("text"))
        .where(F.col("text") != "")
        .select(F.split("text", "\t", -1).alias("parts"))
        .where(F.size("parts") >= 2)
        .select(
            F.replace(F.get("parts", 0), F.lit("+"), F.lit(" ")).alias("key"),
            F.explode(F.slice("parts", 2, F.size("parts") - 1)).alias("tag"),
        )
    )


def merged_group_dict(lines: DataFrame) -> DataFrame:
    """One ``key, tags`` row per key, ``tags`` the set of all its tags."""
    return (
        group_dict_entries(lines)
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    )
