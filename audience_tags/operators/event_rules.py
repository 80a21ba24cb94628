"""Tagging events by rules on their fields.

A rule looks for a text in one field of an event: the whole field, its beginning,
or any part of it. No event is compared with every rule. Each rule is filed under a
key, and an event looks up the keys that its own texts hold: the text itself, its
beginnings, and short substrings for rules that match anywhere.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.weights import truncated_weight
from .tagging import broadcast_small_ones

FIELDS = ("sid", "url", "title", "ref", "user_agent")
MATCHES = ("equals", "prefix", "contains")
# A rule that matches anywhere is filed under a substring of at most this many characters.
GRAM = 4
# With at most this many keys, events drop their other texts before the lookup.
KNOWN_KEYS = 20_000

CANDIDATES = "array<struct<field:string,match:string,key:string,text:string>>"


def event_rule_table(rules: DataFrame) -> DataFrame:
    """The usable rows of a rule table: ``field, match, value, rule_id, w``.

    A rule is left out if a column is null, its value or id is empty, its field or
    match is unknown, or its weight is no number that fits 32 bits once truncated.
    Repeated rules stay.
    """
    table = rules.select("field", "match", "value", "rule_id", truncated_weight(F.col("weight")).alias("w"))
    named = F.col("field").isin(*FIELDS) & F.col("match").isin(*MATCHES)
    return table.where(named & (F.col("value") != "") & (F.col("rule_id") != "") & F.col("w").isNotNull())


def _grams(text: Column, length: int) -> Column:
    """All substrings of ``length`` characters."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)


def rule_index(table: DataFrame) -> DataFrame:
    """Rules by their key: ``field, match, key, value, tags``, with one row for each
    text looked for and ``tags`` the ids and weights of all its rules.

    The key of a ``contains`` rule is the substring of its value that the fewest
    values hold, so that common ones such as ``http`` call up few rules.
    """
    texts = table.groupBy("field", "match", "value").agg(F.collect_list(F.struct("rule_id", "w")).alias("tags"))
    anywhere = texts.where("match = 'contains'")
    size = F.length("value")
    grams = F.when(size == 1, _grams(F.col("value"), 1))
    for n in range(2, GRAM):
        grams = grams.when(size == n, _grams(F.col("value"), n))
    held = anywhere.select("field", "value", F.explode(F.array_distinct(grams.otherwise(_grams(F.col("value"), GRAM)))).alias("key"))
    rare = held.join(held.groupBy("field", "key").agg(F.count("*").alias("n")), ["field", "key"])
    keys = rare.groupBy("field", "value").agg(F.min(F.struct("n", "key"))["key"].alias("key"))
    columns = ["field", "match", "key", "value", "tags"]
    whole = texts.where("match <> 'contains'").withColumn("key", F.col("value"))
    return whole.select(*columns).unionByName(anywhere.join(keys, ["field", "value"]).select(*columns))


def _keys(text: Column, match: str, lengths: list[int]) -> Column:
    """The keys under which rules that match ``text`` can be filed."""
    if match == "equals":
        return F.array(text)
    if match == "prefix":
        return F.array_distinct(F.array(*[F.substring(text, 1, n) for n in lengths]))
    return F.array_distinct(F.flatten(F.array(*[_grams(text, n) for n in lengths])))


def _places(field: str, match: str, keys: Column, known: list[str]) -> Column:
    """``keys`` as places in the index; only ``known`` ones, unless that is empty."""
    if known:
        keys = F.filter(keys, lambda k: k.isin(known))
    columns = [F.lit(field).alias("field"), F.lit(match).alias("match")]
    return F.transform(keys, lambda k: F.struct(*columns, k.alias("key"), F.col(field).alias("text")))


def candidate_rules(index: DataFrame) -> Column:
    """For an event, the places in ``index`` where matching rules can be, as an array
    of ``field, match, key`` with the event's text in that field.

    The keys come to the driver if they are few; then texts that hold none of them
    cost no lookup. Otherwise only their lengths do.
    """
    places = index.select("field", "match", F.length("key").alias("length"), "key")
    rows = places.limit(KNOWN_KEYS + 1).collect()
    few = len(rows) <= KNOWN_KEYS
    known, lengths = defaultdict(set), defaultdict(set)
    for r in rows if few else places.select("field", "match", "length").distinct().collect():
        lengths[r.field, r.match].add(r.length)
        if few:
            known[r.field, r.match].add(r.key)
    found = [F.array().cast(CANDIDATES)]
    for field, match in sorted(lengths):
        keys = _keys(F.col(field), match, sorted(lengths[field, match]))
        found.append(_places(field, match, keys, sorted(known[field, match])))
    return F.concat(*found)


def look_up(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """``candidates`` (with a column ``rule`` of :func:`candidate_rules`, or null) with
    ``tags`` of the rules that match. Rows with null stay, without tags."""
    (small,) = broadcast_small_ones([index.select(F.struct("field", "match", "key").alias("place"), "value", F.col("tags").alias("rule_tags"))])
    rule = F.col("rule")
    joined = candidates.join(small, F.struct(rule["field"], rule["match"], rule["key"]) == small["place"], "left")
    return joined.where(rule.isNull() | F.contains(rule["text"], F.col("value"))).withColumnRenamed("rule_tags", "tags").drop("place", "value")
