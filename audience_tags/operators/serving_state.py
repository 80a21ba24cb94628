"""What the serving store holds after loading incremental exports day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import DEFAULT_SHARDS, shard_of
from ..sources.tables import parse_day
from .serving import MOBILE_TTL_DAYS, PC_TTL_DAYS, compact_tag_sets, join_device_tags, pc_valid_tags, valid_mobile_devices

KEY = ["platform", "key"]
COLUMNS = [*KEY, "partition_id", "value", "commands", "loaded_on", "expires_on"]


def loaded_keys(mobile: DataFrame, pc: DataFrame, day: str | dt.date, since: str | dt.date | None = None, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """The keys that the incremental exports of the days after ``since``, up to ``day``,
    leave in the store on ``day``: one row per ``platform, key``, as loaded last.

    Without ``since`` all days count. Days whose commands have expired by ``day`` are
    not read.
    """
    day = parse_day(day)

    def loaded(table: DataFrame, ttl: int) -> DataFrame:
        first = day - dt.timedelta(days=ttl - 1)
        if since is not None:
            first = max(first, parse_day(since) + dt.timedelta(days=1))
        return table.where(F.col("day_id").between(F.lit(first), F.lit(day)))

    devices = valid_mobile_devices(loaded(mobile, MOBILE_TTL_DAYS))
    devices = devices.select(F.col("zuid").alias("key"), "day_id", join_device_tags(F.col("tags")).alias("value")).distinct()
    users = compact_tag_sets(pc_valid_tags(loaded(pc, PC_TTL_DAYS)), ["uid", "day_id"]).select(F.col("uid").alias("key"), "day_id", "value")
    commands = devices.select(F.lit("mobile").alias("platform"), "*", F.lit(MOBILE_TTL_DAYS).alias("ttl")).unionByName(
        users.select(F.lit("pc").alias("platform"), "*", F.lit(PC_TTL_DAYS).alias("ttl"))
    )
    days = commands.groupBy(*KEY, "day_id", "ttl").agg(F.max("value").alias("value"), F.count("*").alias("commands"))
    last = days.groupBy(*KEY).agg(F.max(F.struct("day_id", "ttl", "value", "commands")).alias("last")).select(*KEY, "last.*")
    return last.withColumns(
        {"partition_id": shard_of(F.col("key"), shards), "loaded_on": F.col("day_id"), "expires_on": F.date_add("day_id", F.col("ttl"))}
    ).select(*COLUMNS)


def load_onto(state: DataFrame, loaded: DataFrame, day: str | dt.date) -> DataFrame:
    """``state`` after loading the keys of later days onto it, without those that have
    expired by ``day``. Loading the same days again changes nothing."""
    old = state.select(*KEY, F.struct(*COLUMNS[2:]).alias("old"))
    both = old.join(loaded.select(*KEY, F.struct(*COLUMNS[2:]).alias("new")), KEY, "full_outer")
    return both.select(*KEY, F.coalesce("new", "old").alias("held")).select(*KEY, "held.*").where(F.col("expires_on") > F.lit(parse_day(day)))
