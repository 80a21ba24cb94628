"""The event parser: all tags that an event gets, from site rules, the title
dictionary and rules on event fields, as rows or as one packed text per event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.files import computed_once
from .event_rules import candidate_rules, event_rule_table, look_up, rule_index
from .tagging import HIT_SEP, PART_SEP, event_hits, with_lookups

FOUND = "array<struct<id:string,rule:struct<field:string,match:string,key:string,text:string>>>"


def _found(index: DataFrame, marked: bool) -> Column:
    """What an event's lookups found: ids of direct hits, and places of rules to check."""
    direct = F.transform(event_hits(), lambda h: F.named_struct(F.lit("id"), h["id"], F.lit("rule"), F.lit(None)))
    rules = F.transform(candidate_rules(index), lambda r: F.named_struct(F.lit("id"), F.lit(None), F.lit("rule"), r))
    found = F.concat(direct.cast(FOUND), rules.cast(FOUND))
    none = F.array(F.named_struct(F.lit("id"), F.lit(None), F.lit("rule"), F.lit(None))).cast(FOUND)
    return F.when(F.size(found) > 0, F.concat(none, found)) if marked else found


def _hits(events: DataFrame, rules: DataFrame, dictionary: DataFrame, event_rules: DataFrame, *keep: str, marked: bool = False) -> DataFrame:
    """``keep…, id, w`` of all hits. With ``marked``, each event that may have hits also
    gives a row with a null ``id``."""
    index = computed_once(rule_index(event_rule_table(event_rules)))
    joined = with_lookups(events, rules, dictionary, "sid", "title")
    found = joined.select(*keep, F.explode(_found(index, marked)).alias("found")).select(*keep, "found.*")
    own = F.array(F.struct(F.col("id").alias("rule_id"), F.lit(1).cast("bigint").alias("w")))
    tags = F.when(F.col("rule").isNull(), own).otherwise(F.col("tags"))
    return look_up(found, index).select(*keep, F.explode(tags).alias("tag")).select(*keep, F.col("tag.rule_id").alias("id"), "tag.w")


def parse_events(events: DataFrame, rules: DataFrame, dictionary: DataFrame, event_rules: DataFrame) -> DataFrame:
    """All hits of typed events: ``day_id, uid, id, adv, w``.

    Hits of the site rules and the title dictionary weigh 1. Each row of ``event_rules``
    that matches an event gives a hit with the rule's weight, also if that is 0. The log
    is read once for all three.
    """
    return _hits(events, rules, dictionary, event_rules, "day_id", "uid", "sid").select("day_id", "uid", "id", F.col("sid").alias("adv"), "w")


def packed_event_hits(events: DataFrame, rules: DataFrame, dictionary: DataFrame, event_rules: DataFrame) -> DataFrame:
    """The hits of :func:`parse_events` as one text for each tagged event: ``day_id, uid,
    hits``, where ``hits`` joins items ``id␃site␃weight`` by U+0002, sorted.

    Events that are equal in all fields looked at have equal hits. They are counted
    together and told apart again at the end, so a line logged very often is no burden.
    """
    texts = [c for c in events.columns if c != "day_id"]
    event = ["day_id", "uid", "sid", "event"]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*texts)), 256))
    hits = _hits(events.withColumn("event", digest), rules, dictionary, event_rules, *event, marked=True)
    counted = hits.groupBy(*event, "id", "w").agg(F.count("*").alias("n"))
    marks = F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("events")
    tagged = counted.groupBy(*event).agg(marks, F.array_sort(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("id", "w", "n")))).alias("found"))

    def items(hit: Column) -> Column:
        return F.array_repeat(F.concat_ws(PART_SEP, hit["id"], F.col("sid"), hit["w"].cast("string")), (hit["n"] / F.col("events")).cast("int"))

    packed = tagged.where(F.size("found") > 0).select("day_id", "uid", "events", F.array_join(F.flatten(F.transform("found", items)), HIT_SEP).alias("hits"))
    return packed.select("day_id", "uid", "hits", F.explode(F.sequence(F.lit(1), F.col("events"))).alias("copy")).drop("copy")
