"""Serving export: device and user tag tables become key-value commands.

A command is ``key, ttl, value``; it is rendered as a RESP ``SETEX`` frame
(``kv``) and assigned to one of the store's shards (``partition_id``).
Mobile commands carry a device's tag list as stored; PC commands carry a
user's distinct valid tag ids in base 62.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import BASE62_ALPHABET, DEFAULT_SHARDS, base62, setex_frame, shard_of
from ..sources.tables import parse_day

DAY_SECONDS = 86_400
# Fixed expiry of mobile commands and of incremental PC commands, in days.
MOBILE_TTL_DAYS = 45
PC_TTL_DAYS = 30
# Tags older than this many days are not exported in full mode.
MAX_AGE_DAYS = 30
# Mobile devices with credit from CREDIT_LOW to CREDIT_HIGH are not exported in full mode.
CREDIT_LOW = 50.0
CREDIT_HIGH = 97.0
DEVICE_ID_LENGTH = 32
# A valid PC tag token: optional sign, digits, optionally '.' and more digits.
TAG_TOKEN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"

MODES = ("incr", "whole")


def check_mode(mode: str) -> str:
    """``incr`` or ``whole`` in any letter case; anything else raises."""
    m = str(mode).lower()
    if m not in MODES:
        raise ValueError(f"mode must be 'incr' or 'whole', got {mode!r}")
    return m


def _day(day: str | dt.date) -> Column:
    return F.lit(parse_day(day))


# Mobile device rows ---------------------------------------------------------


def has_valid_device_id(id_length: int = DEVICE_ID_LENGTH) -> Column:
    return F.length("zuid") == id_length


def has_tags() -> Column:
    return F.size("tags") >= 1


def is_recent(day: str | dt.date, max_days: int = MAX_AGE_DAYS) -> Column:
    """``updtime`` later than ``day`` minus ``max_days``: age 29 stays, 30 goes,
    future dates stay, NULL goes."""
    return F.col("updtime") > F.date_sub(_day(day), max_days)


def outside_credit_band(low: float = CREDIT_LOW, high: float = CREDIT_HIGH) -> Column:
    """Credit below ``low`` or above ``high``; the bounds themselves, NULL and
    NaN fail (Spark orders NaN above every number, so it is excluded here)."""
    credit = F.col("credit")
    return ((credit < low) | (credit > high)) & ~F.isnan(credit)


def valid_mobile_devices(df: DataFrame, id_length: int = DEVICE_ID_LENGTH) -> DataFrame:
    """Rows with an id of ``id_length`` characters and at least one tag element."""
    return df.where(has_valid_device_id(id_length) & has_tags())


def recent_rows(df: DataFrame, day: str | dt.date, max_days: int = MAX_AGE_DAYS) -> DataFrame:
    return df.where(is_recent(day, max_days))


def mobile_credit_outliers(df: DataFrame, low: float = CREDIT_LOW, high: float = CREDIT_HIGH) -> DataFrame:
    return df.where(outside_credit_band(low, high))


def mobile_rejection_reason(day: str | dt.date, mode: str = "incr") -> Column:
    """First reason the mobile export of ``mode`` drops a row, else NULL."""
    mode = check_mode(mode)
    reason = F.when(F.col("zuid").isNull() | ~has_valid_device_id(), F.lit("bad_id")).when(
        F.coalesce(F.size("tags"), F.lit(0)) < 1, F.lit("no_tags")
    )
    if mode == "whole":
        reason = reason.when(~F.coalesce(is_recent(day), F.lit(False)), F.lit("stale")).when(
            ~F.coalesce(outside_credit_band(), F.lit(False)), F.lit("credit_band")
        )
    return reason


def mobile_rejected_rows(df: DataFrame, day: str | dt.date, mode: str = "incr") -> DataFrame:
    """Rows of ``day`` the mobile export leaves out, with the first reason."""
    return (
        df.where(F.col("day_id") == _day(day))
        .withColumn("reason", mobile_rejection_reason(day, mode))
        .where(F.col("reason").isNotNull())
    )


# PC tag tokens ---------------------------------------------------------------


def pc_tokens(df: DataFrame) -> DataFrame:
    """``uid, updtime, day_id, token``: each comma-separated token of rows with
    a non-empty uid and tag string."""
    usable = df.where((F.col("uid") != "") & (F.col("tags") != ""))
    return usable.select("uid", "updtime", "day_id", F.explode(F.split("tags", ",", -1)).alias("token"))


def token_tag(token: Column) -> Column:
    """The tag id of a token, or NULL: the integer part of a signed decimal
    token, which must lie in 1..2147483647."""
    whole = F.regexp_extract(token, r"^([+-]?[0-9]+)", 1).try_cast("int")
    return F.when(token.rlike(TAG_TOKEN) & (whole >= 1), whole)


def pc_valid_tags(df: DataFrame) -> DataFrame:
    """One ``uid, updtime, day_id, tag`` row per valid token occurrence."""
    tokens = pc_tokens(df).withColumn("tag", token_tag(F.col("token")))
    return tokens.where(F.col("tag").isNotNull()).select("uid", "updtime", "day_id", "tag")


def pc_rejected_tokens(df: DataFrame) -> DataFrame:
    """Tokens that are not valid tag ids, as written, with their user and day."""
    tokens = pc_tokens(df)
    return tokens.where(token_tag(F.col("token")).isNull()).select("uid", "updtime", "day_id", "token")


def tag_codes_value(tag_ids: Column, alphabet: str = BASE62_ALPHABET) -> Column:
    """A sorted set of tag ids written in base 62 and joined by commas."""
    return F.array_join(F.transform(tag_ids, lambda t: base62(t, alphabet)), ",")


def compact_tag_sets(valid_tags: DataFrame, keys: list[str], alphabet: str = BASE62_ALPHABET) -> DataFrame:
    """Per ``keys``: ``tag_ids`` (sorted distinct tags) and their base-62 ``value``."""
    return (
        valid_tags.groupBy(*keys)
        .agg(F.array_sort(F.collect_set("tag")).alias("tag_ids"))
        .withColumn("value", tag_codes_value(F.col("tag_ids"), alphabet))
    )


def base62_tag_codes(valid_tags: DataFrame, alphabet: str = BASE62_ALPHABET) -> DataFrame:
    """Every distinct tag id with its base-62 code."""
    return valid_tags.select("tag").distinct().select("tag", base62(F.col("tag"), alphabet).alias("code"))


# Commands ----------------------------------------------------------------------


def join_device_tags(tags: Column) -> Column:
    """A device's tag list as stored: non-NULL elements joined by commas,
    order, repeats and empty elements kept."""
    return F.array_join(tags, ",")


def with_fixed_ttl(df: DataFrame, days: int) -> DataFrame:
    """Adds ``ttl``: a constant expiry of ``days`` days, in seconds."""
    return df.withColumn("ttl", F.lit(days * DAY_SECONDS).cast("bigint"))


def with_remaining_ttl(df: DataFrame, day: str | dt.date, max_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Adds ``ttl``: the rest of the ``max_days`` validity window of ``updtime``
    as seen on ``day``, in seconds (more than the window for future dates)."""
    age = F.datediff(_day(day), F.col("updtime"))
    return df.withColumn("ttl", ((F.lit(max_days) - age) * DAY_SECONDS).cast("bigint"))


def dedup_commands(commands: DataFrame) -> DataFrame:
    """Identical ``key, ttl, value`` commands once; a key with two values keeps both.
    Deduplication combines map-side, so a busy repeated device ships one row per task."""
    return commands.select("key", "ttl", "value").distinct()


def render_commands(commands: DataFrame, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """``key, ttl, value`` plus ``partition_id`` and the ``kv`` frame."""
    return commands.select(
        "key",
        F.col("ttl").cast("bigint").alias("ttl"),
        "value",
        shard_of(F.col("key"), shards).alias("partition_id"),
        setex_frame(F.col("key"), F.col("ttl"), F.col("value")).alias("kv"),
    )


def mobile_commands(day_rows: DataFrame, day: str | dt.date, mode: str = "incr", shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Mobile commands of one day slice.

    ``value`` is the non-NULL tag elements joined by commas in stored order.
    Identical commands are removed before rendering (map-side first), so a
    busy device repeated many times ships one row per task.
    """
    mode = check_mode(mode)
    rows = valid_mobile_devices(day_rows)
    if mode == "whole":
        rows = rows.where(is_recent(day) & outside_credit_band())
    commands = with_fixed_ttl(rows.select(F.col("zuid").alias("key"), join_device_tags(F.col("tags")).alias("value")), MOBILE_TTL_DAYS)
    return render_commands(dedup_commands(commands), shards)


def pc_commands(
    day_rows: DataFrame,
    day: str | dt.date,
    mode: str = "incr",
    shards: int = DEFAULT_SHARDS,
    alphabet: str = BASE62_ALPHABET,
) -> DataFrame:
    """PC commands of one day slice.

    ``incr``: one command per user, 30-day expiry. ``whole``: one per user and
    update day among recent rows, expiring at the end of the 30-day window.
    """
    mode = check_mode(mode)
    tags = pc_valid_tags(day_rows)
    if mode == "incr":
        sets = with_fixed_ttl(compact_tag_sets(tags, ["uid"], alphabet), PC_TTL_DAYS)
    else:
        sets = with_remaining_ttl(compact_tag_sets(tags.where(is_recent(day)), ["uid", "updtime"], alphabet), day)
    commands = sets.select(F.col("uid").alias("key"), "ttl", "value")
    return render_commands(commands, shards)


def shard_load(commands: DataFrame) -> DataFrame:
    """Per platform and shard: commands, distinct keys and file bytes
    (UTF-8 frame plus the CR LF that ends it)."""
    return commands.groupBy("platform", "partition_id").agg(
        F.count(F.lit(1)).alias("commands"),
        F.count_distinct("key").alias("keys"),
        F.sum(F.octet_length("kv") + 2).cast("bigint").alias("bytes"),
    )


def key_conflicts(commands: DataFrame) -> DataFrame:
    """Keys with two or more commands, with their count and ttl range."""
    return (
        commands.groupBy("key")
        .agg(F.count(F.lit(1)).alias("commands"), F.min("ttl").alias("min_ttl"), F.max("ttl").alias("max_ttl"))
        .where(F.col("commands") >= 2)
    )


def tag_membership(mobile: DataFrame, pc: DataFrame) -> DataFrame:
    """From when to when each device or user carried each tag: ``platform, key,
    tag, from_day, to_day``, one row per unbroken run of calendar days.

    Rows are combined to a set of days per tag before they shuffle; a set holds
    at most the days the tables cover.
    """
    tags = F.explode(F.filter("tags", lambda t: t.isNotNull()))
    devices = valid_mobile_devices(mobile).select(F.lit("mobile").alias("platform"), F.col("zuid").alias("key"), tags.alias("tag"), "day_id")
    users = pc_valid_tags(pc).select(F.lit("pc").alias("platform"), F.col("uid").alias("key"), F.col("tag").cast("string"), "day_id")
    carrier = ["platform", "key", "tag"]
    days = devices.unionByName(users).groupBy(*carrier).agg(F.array_sort(F.collect_set("day_id")).alias("days"))
    # In an unbroken run, a day less its place in the list stays the same.
    return (
        days.select(*carrier, F.posexplode("days").alias("place", "day"))
        .groupBy(*carrier, F.date_sub("day", F.col("place")).alias("run"))
        .agg(F.min("day").alias("from_day"), F.max("day").alias("to_day"))
        .drop("run")
    )
