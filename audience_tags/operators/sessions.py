"""Browsing sessions: a user's events cut wherever nothing happened for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.files import computed_once

GAP_SECONDS = 1800
# Length of the time slices in which a user's events are put in order.
SLICE_SECONDS = 21_600


def browsing_sessions(events: DataFrame, gap: int = GAP_SECONDS, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Sessions of events ``uid, server_time, url, sid``: ``uid, started, ended, events,
    pages, sites, entry_url``.

    An event more than ``gap`` seconds after its user's previous one starts a session.
    Events with an empty uid or without a time are left out.

    One user can hold a tenth of all events, so no task orders a whole user: events are
    ordered within slices of time, and then only one row for each slice is, to carry the
    open session from slice to slice.
    """
    timed = events.where((F.col("uid") != "") & F.col("server_time").isNotNull())
    sliced = timed.select("uid", "server_time", "url", "sid", F.floor(F.col("server_time") / slice_seconds).alias("slice"))
    in_slice = Window.partitionBy("uid", "slice").orderBy("server_time")
    pause = F.col("server_time") - F.lag("server_time").over(in_slice)
    cut = sliced.withColumn("start", F.when(pause > gap, F.col("server_time")))
    # Null until the first session that starts inside the slice.
    cut = computed_once(cut.withColumn("start", F.max("start").over(in_slice)))

    in_user = Window.partitionBy("uid").orderBy("slice")
    slices = cut.groupBy("uid", "slice").agg(F.min("server_time").alias("first"), F.max("server_time").alias("last"), F.max("start").alias("start"))
    before = F.lag("last").over(in_user)
    opened = slices.withColumn("opens", F.when(before.isNull() | (F.col("first") - before > gap), F.col("first")))
    carried = F.max(F.coalesce("start", "opens")).over(in_user.rowsBetween(Window.unboundedPreceding, -1))
    carried = opened.select("uid", "slice", F.coalesce("opens", carried).alias("carried"))

    sessions = cut.join(carried, ["uid", "slice"]).withColumn("started", F.coalesce("start", "carried")).groupBy("uid", "started")
    return sessions.agg(
        F.max("server_time").alias("ended"),
        F.count("*").alias("events"),
        F.count_distinct("url").alias("pages"),
        F.collect_set("sid").alias("sites"),
        F.min(F.struct("server_time", "url"))["url"].alias("entry_url"),
    )
