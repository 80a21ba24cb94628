"""Weighted tag profiles: building, merging and reading them.

A profile is ``uid, ids, tax`` with ``tax`` an array of
``struct<w bigint, id string, advs array<string>>``. Hits and stored
profiles are both turned into *contributions* (one row per user, tag id and
site) and folded by the same two aggregations:

1. per user and tag: summed weight and the set of sites, combined map-side
   so a hot user only ships one partial row per tag and task;
2. per user: the sorted ids and ``tax`` entries.

Sums and set unions are associative and commutative, so merging profiles in
any grouping or order gives the same result, and merging daily profiles
equals aggregating all of their hits at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.profile_codec import profile_uid, render_profile_line, with_parsed_profile

def _contribution(id_: Column, listed: bool, entry: bool, w: Column, adv: Column) -> Column:
    return F.struct(
        id_.cast("string").alias("id"),
        F.lit(listed).alias("listed"),
        F.lit(entry).alias("entry"),
        w.cast("bigint").alias("w"),
        adv.cast("string").alias("adv"),
    )


def hit_contributions(hits: DataFrame, keys: list[str]) -> DataFrame:
    """Hits as contributions: each hit lists its id and adds ``w`` from ``adv``."""
    return hits.select(
        *keys,
        F.col("id"),
        F.lit(True).alias("listed"),
        F.lit(True).alias("entry"),
        F.col("w").cast("bigint").alias("w"),
        F.col("adv"),
    )


def profile_contributions(profiles: DataFrame, keys: list[str]) -> DataFrame:
    """Profiles as contributions.

    Every profile row gives a presence row (NULL id) so that a user with
    empty ids and tax still appears; each listed id gives one row; each tax
    entry gives one row per site, with its weight on the first one only.
    """
    presence = F.array(_contribution(F.lit(None), False, False, F.lit(0), F.lit(None)))
    listed = F.transform(
        F.array_distinct(F.coalesce("ids", F.array().cast("array<string>"))),
        lambda i: _contribution(i, True, False, F.lit(0), F.lit(None)),
    )
    entries = F.flatten(
        F.transform(
            F.coalesce("tax", F.array().cast("array<struct<w:bigint,id:string,advs:array<string>>>")),
            lambda e: F.when(
                F.size(e["advs"]) == 0,
                F.array(_contribution(e["id"], False, True, e["w"], F.lit(None))),
            ).otherwise(
                F.transform(
                    e["advs"],
                    lambda a, i: _contribution(e["id"], False, True, F.when(i == 0, e["w"]).otherwise(0), a),
                )
            ),
        )
    )
    return profiles.select(*keys, F.explode(F.concat(presence, listed, entries)).alias("c")).select(
        *keys, "c.id", "c.listed", "c.entry", "c.w", "c.adv"
    )


def fold_tag_weights(contributions: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and tag id: ``listed``, ``entry``, summed ``w``, site set ``advs``."""
    return contributions.groupBy(*keys, "id").agg(
        F.max("listed").alias("listed"),
        F.max("entry").alias("entry"),
        F.sum("w").cast("bigint").alias("w"),
        F.array_sort(F.collect_set("adv")).alias("advs"),
    )


def nest_profiles(tag_weights: DataFrame, keys: list[str]) -> DataFrame:
    """One profile per ``keys`` from per-tag rows; arrays sorted by id.

    Rows may carry ``listed`` / ``entry`` flags (from :func:`fold_tag_weights`);
    without them every row is both listed and an entry.
    """
    listed = F.col("listed") if "listed" in tag_weights.columns else F.lit(True)
    entry = F.col("entry") if "entry" in tag_weights.columns else F.lit(True)
    ordered = F.struct("id", "w", "advs")
    return tag_weights.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(listed, F.col("id")))).alias("ids"),
        F.array_sort(F.collect_list(F.when(entry & F.col("id").isNotNull(), ordered))).alias("_tax"),
    ).select(
        *keys,
        "ids",
        F.transform("_tax", lambda e: F.struct(e["w"].alias("w"), e["id"].alias("id"), e["advs"].alias("advs"))).alias("tax"),
    )


def user_tag_weights(hits: DataFrame, keys: tuple[str, ...] = ("day_id", "uid")) -> DataFrame:
    """Per ``keys`` and tag: summed hit weight and the set of sites."""
    return hits.groupBy(*keys, "id").agg(
        F.sum("w").cast("bigint").alias("w"), F.array_sort(F.collect_set("adv")).alias("advs")
    )


def profiles_from_hits(hits: DataFrame, keys: tuple[str, ...] = ("day_id", "uid")) -> DataFrame:
    """Profiles of hits: one row per ``keys`` with at least one hit."""
    return nest_profiles(user_tag_weights(hits, keys), list(keys))


def union_profiles(*frames: DataFrame) -> DataFrame:
    """Bag union of profile sets (``uid, ids, tax``): every row of each kept."""
    out = frames[0].select("uid", "ids", "tax")
    for f in frames[1:]:
        out = out.unionByName(f.select("uid", "ids", "tax"))
    return out


def merge_profiles(*sources: DataFrame, keys: tuple[str, ...] = ("uid",)) -> DataFrame:
    """Merge profiles and/or hits into one profile per ``keys``.

    Each source is either profiles (``ids``, ``tax``) or hits (``id``,
    ``adv``, ``w``). Weights add over every occurrence, sites and ids union.
    Not idempotent: a profile fed twice counts twice.
    """
    keys_l = list(keys)
    parts = []
    for src in sources:
        if "tax" in src.columns:
            parts.append(profile_contributions(src, keys_l))
        else:
            parts.append(hit_contributions(src, keys_l))
    contributions = parts[0]
    for p in parts[1:]:
        contributions = contributions.unionByName(p)
    return nest_profiles(fold_tag_weights(contributions, keys_l), keys_l)


def parse_profile_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Stored lines with their parse: ``keep…, line, profile`` (NULL when invalid)."""
    return with_parsed_profile(lines, "profile", *keep)


def parsed_profiles(lines: DataFrame, *keep: str) -> DataFrame:
    """Valid stored lines as typed profiles: ``keep…, uid, ids, tax``."""
    return (
        parse_profile_lines(lines, *keep)
        .where(F.col("profile").isNotNull())
        .select(*keep, "profile.uid", "profile.ids", "profile.tax")
    )


def bad_profile_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Stored lines that do not parse, copied unchanged."""
    return parse_profile_lines(lines, *keep).where(F.col("profile").isNull()).select(*keep, "line")


def profile_tax_entries(profiles: DataFrame, *keep: str) -> DataFrame:
    """One row per tax entry: ``keep…, uid, id, w, advs``, order and repeats kept."""
    return profiles.select(*keep, "uid", F.inline("tax")).select(*keep, "uid", "id", "w", "advs")


def merged_tag_weights(profiles: DataFrame) -> DataFrame:
    """Per user and tag over all profiles: total weight and site set."""
    entries = profile_contributions(profiles, ["uid"]).where(F.col("entry"))
    return fold_tag_weights(entries, ["uid"]).select("uid", "id", "w", "advs")


def merged_tag_ids(profiles: DataFrame) -> DataFrame:
    """Per user: the set of ids listed in its profiles' id fields ([] if none)."""
    return (
        profiles.select("uid", F.explode_outer(F.array_distinct("ids")).alias("id"))
        .groupBy("uid")
        .agg(F.array_sort(F.collect_set("id")).alias("ids"))
    )


def render_profiles(profiles: DataFrame) -> DataFrame:
    """``uid, line``: profiles in the stored line format."""
    return profiles.select("uid", render_profile_line(F.col("uid"), F.col("ids"), F.col("tax")).alias("line"))


def with_line_uid(lines: DataFrame) -> DataFrame:
    """Adds ``uid``: the text of a stored line before its first U+0001."""
    return lines.withColumn("uid", profile_uid(F.col("line")))


def repeat_per_match(rows: DataFrame, keys: DataFrame, key: str = "uid") -> DataFrame:
    """Each row of ``rows`` once per row of ``keys`` with an equal ``key``, numbered by ``copy``.

    ``keys`` is first reduced to one count per key (combined map-side), so
    the join ships counts rather than whole rows and a hot key stays small;
    the count then fans the matching rows back out.
    """
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (
        rows.join(counts, key, "inner")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
        .drop("_n")
    )


def uid_conflicts(lines: DataFrame) -> DataFrame:
    """Users stored on two or more lines: ``uid, lines, distinct_lines``.
    Lines are told apart by their SHA-256, so no line is shuffled as text."""
    return (
        with_line_uid(lines)
        .select("uid", F.unhex(F.sha2("line", 256)).alias("digest"))
        .groupBy("uid")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("digest").alias("distinct_lines"))
        .where(F.col("lines") >= 2)
    )


def _no_sites() -> Column:
    return F.array().cast("array<string>")


def _tax_map(profile: Column) -> Column:
    """A merged profile's tax as a map ``id -> struct<w, advs>`` (ids are unique)."""
    return F.map_from_entries(
        F.transform(profile["tax"], lambda e: F.struct(e["id"], F.struct(e["w"].alias("w"), e["advs"].alias("advs"))))
    )


def merge_two_profiles(a: Column, b: Column) -> Column:
    """Merge two merged profiles ``struct<ids, tax>`` of one user.

    Same result as :func:`merge_profiles` on the two: ids union, weights add
    per id, sites union, arrays sorted. Hash maps keep it linear in the
    number of tags.
    """
    merged = F.map_zip_with(
        _tax_map(a),
        _tax_map(b),
        lambda _, x, y: F.struct(
            (F.coalesce(x["w"], F.lit(0)) + F.coalesce(y["w"], F.lit(0))).cast("bigint").alias("w"),
            F.array_sort(F.array_union(F.coalesce(x["advs"], _no_sites()), F.coalesce(y["advs"], _no_sites()))).alias("advs"),
        ),
    )
    tax = F.transform(
        F.array_sort(F.map_entries(merged)),
        lambda e: F.struct(e["value"]["w"].alias("w"), e["key"].alias("id"), e["value"]["advs"].alias("advs")),
    )
    return F.struct(F.array_sort(F.array_union(a["ids"], b["ids"])).alias("ids"), tax.alias("tax"))


def apply_profiles(
    table: DataFrame, updates: DataFrame, keys: tuple[str, ...] = ("uid",), folded: bool = False
) -> DataFrame:
    """``table`` (one merged row per ``keys``) with ``updates`` merged in.

    The updates are folded per key first (map-side combined, so a user
    holding a large share of the new rows stays cheap) unless ``folded``
    says they already hold one merged row per key; then a full outer join
    brings the stored row and the new row of each key together. Keys without
    new rows pass through unchanged, new keys are inserted, and only keys with
    both are merged. Keys are never null.
    """
    k = list(keys)
    new_rows = updates.select(*k, "ids", "tax")
    if not folded:
        new_rows = merge_profiles(new_rows, keys=keys)
    stored = table.select(*k, F.struct("ids", "tax").alias("_old"))
    joined = stored.join(new_rows.select(*k, F.struct("ids", "tax").alias("_new")), k, "full_outer")
    old, new = F.col("_old"), F.col("_new")
    merged = F.when(new.isNull(), old).when(old.isNull(), new).otherwise(merge_two_profiles(old, new))
    return joined.select(*k, merged.alias("_m")).select(*k, "_m.ids", "_m.tax")
