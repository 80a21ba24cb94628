"""Tagging events: private site rules and the public title dictionary.

Both lookups are small, fixed-size tables, so they are broadcast to the
event scan after a size check (a shuffle join with adaptive skew handling
takes over beyond the bound). An event is scanned and parsed once; its
private and public hits are built side by side and exploded together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.weights import truncated_weight

# Separators of the packed hit form: hits joined by U+0002, parts by U+0003.
HIT_SEP = "\x02"
PART_SEP = "\x03"

# Lookup tables up to this size are broadcast; above it they shuffle.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def broadcast_small_ones(frames: list[DataFrame], max_bytes: int | None = None) -> list[DataFrame]:
    """``frames``, those with a broadcast hint whose rows' JSON text adds up to at
    most ``max_bytes`` bytes.

    One job computes all frames and adds up their sizes. Without the hint Spark
    plans a shuffle join, and adaptive execution may still broadcast it when
    runtime sizes are small.
    """
    max_bytes = BROADCAST_MAX_BYTES if max_bytes is None else max_bytes
    size = [F.octet_length(F.to_json(F.struct(*df.columns))) for df in frames]
    sums = [df.agg(F.lit(i).alias("i"), F.sum(size[i]).cast("bigint").alias("bytes")) for i, df in enumerate(frames)]
    small = {r.i: (r.bytes or 0) <= max_bytes for r in reduce(DataFrame.unionByName, sums).collect()}
    return [F.broadcast(df) if small[i] else df for i, df in enumerate(frames)]


def _private_hit(rule_id: Column, site: Column) -> Column:
    hit = F.struct(rule_id.alias("id"), site.alias("adv"))
    return F.filter(F.array(hit), lambda h: h["id"].isNotNull())


def _public_hits(tags: Column, site: Column) -> Column:
    empty = F.array().cast("array<string>")
    return F.transform(F.coalesce(tags, empty), lambda t: F.struct(t.alias("id"), site.alias("adv")))


def with_lookups(
    events: DataFrame, rules: DataFrame | None, dictionary: DataFrame | None, rule_key: str, dict_key: str
) -> DataFrame:
    lookups = []
    if rules is not None:
        lookups.append(rules.select(F.col("key").alias("_rule_key"), F.col("rule_id").alias("_rule_id")))
    if dictionary is not None:
        lookups.append(dictionary.select(F.col("key").alias("_dict_key"), F.col("tags").alias("_tags")))
    checked = broadcast_small_ones(lookups) if lookups else []
    out = events
    if rules is not None:
        r = checked.pop(0)
        out = out.join(r, out[rule_key] == r["_rule_key"], "left")
    else:
        out = out.withColumn("_rule_id", F.lit(None).cast("string"))
    if dictionary is not None:
        d = checked.pop(0)
        out = out.join(d, out[dict_key] == d["_dict_key"], "left")
    else:
        out = out.withColumn("_tags", F.lit(None).cast("array<string>"))
    return out


def event_hits() -> Column:
    site = F.col("sid")
    return F.concat(_private_hit(F.col("_rule_id"), site), _public_hits(F.col("_tags"), site))


def tag_events(
    events: DataFrame,
    rules: DataFrame | None,
    dictionary: DataFrame | None,
    rule_key: str = "sid",
    dict_key: str = "title",
) -> DataFrame:
    """All hits of typed events: ``day_id, uid, id, adv, w``.

    An event whose ``rule_key`` equals a rule key exactly gets that rule's
    audience id; an event whose ``dict_key`` equals a dictionary key gets one
    hit per tag of the key. ``adv`` is the event's site and ``w`` is 1.
    Events matching nothing give no row. Pass ``None`` to skip a lookup.
    """
    joined = with_lookups(events, rules, dictionary, rule_key, dict_key)
    return (
        joined.select("day_id", "uid", F.explode(event_hits()).alias("hit"))
        .select("day_id", "uid", F.col("hit.id").alias("id"), F.col("hit.adv").alias("adv"), F.lit(1).cast("bigint").alias("w"))
    )


def tag_coverage(events: DataFrame, rules: DataFrame, dictionary: DataFrame) -> DataFrame:
    """How much of the traffic the lookups tag: per day and site, and per day with
    ``sid`` NULL for all sites together.

    Counts events, those tagged by a rule, by the dictionary and by either, the
    users, and the users with a tagged event. Events are first counted per
    user, so a busy user or site shuffles few rows.
    """
    by_rule, by_dict = F.col("_rule_id").isNotNull(), F.coalesce(F.size("_tags") > 0, F.lit(False))
    counts = {"events": F.lit(True), "rule_events": by_rule, "dict_events": by_dict, "tagged_events": by_rule | by_dict}
    joined = with_lookups(events, rules, dictionary, "sid", "title")
    per_user = joined.groupBy("day_id", "sid", "uid").agg(*[F.count_if(c).alias(n) for n, c in counts.items()])
    sums = [F.sum(n).alias(n) for n in counts]
    users = [F.count("*").alias("users"), F.count_if(F.col("tagged_events") > 0).alias("tagged_users")]
    sites = per_user.groupBy("day_id", "sid").agg(*sums, *users)
    days = per_user.groupBy("day_id", "uid").agg(*sums).groupBy("day_id").agg(*sums, *users)
    return sites.unionByName(days.withColumn("sid", F.lit(None).cast("string")))


def drop_untagged(df: DataFrame, column: str = "hits") -> DataFrame:
    """Rows whose packed hit string is not empty."""
    return df.where(F.col(column) != "")


def parse_hits(df: DataFrame, column: str = "hits") -> DataFrame:
    """Unpack packed hit strings into ``day_id, uid, id, adv, w`` rows.

    Trailing separators are ignored, a hit needs three parts, and the weight
    is truncated toward zero, so ``.5`` gives 0 and ``1e1`` gives 10; hits with an
    unreadable weight are dropped.
    """
    item = F.regexp_replace(F.col("item"), PART_SEP + "+$", "")
    return (
        df.select("day_id", "uid", F.explode(F.split(column, HIT_SEP, -1)).alias("item"))
        .select("day_id", "uid", F.split(item, PART_SEP, -1).alias("parts"))
        .where(F.size("parts") >= 3)
        .select(
            "day_id",
            "uid",
            F.get("parts", 0).alias("id"),
            F.get("parts", 1).alias("adv"),
            truncated_weight(F.get("parts", 2)).alias("w"),
        )
        .where(F.col("w").isNotNull())
    )
