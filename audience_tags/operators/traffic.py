"""Traffic by user: who comes back, and who clicks faster or longer than people can."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600


def user_retention(events: DataFrame) -> DataFrame:
    """How many users come back to a site: ``sid, first_day, days_later, users, returned``.

    ``events`` has ``sid, uid, event_day``; events without a user or a day are left out, and
    repeated ones change nothing. Users first seen on a site on the same day form a group of
    ``users``, of which ``returned`` have an event there just ``days_later``. Rows with
    ``sid`` NULL do the same for all sites together.

    Events are reduced to each user's set of days before they shuffle, so a busy user is small.
    """
    seen = events.where((F.col("uid") != "") & F.col("event_day").isNotNull())
    sites = F.explode(F.array("sid", F.lit(None).cast("string"))).alias("sid")
    users = seen.select(sites, "uid", "event_day").groupBy("sid", "uid").agg(F.collect_set("event_day").alias("days"))
    first = users.withColumn("first_day", F.array_min("days"))
    later = F.explode(F.transform("days", lambda day: F.datediff(day, "first_day"))).alias("days_later")
    groups = first.select("sid", "first_day", later).groupBy("sid", "first_day", "days_later").agg(F.count("*").alias("returned"))
    on_first_day = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("sid", "first_day"))
    return groups.select("sid", "first_day", "days_later", on_first_day.alias("users"), "returned")


def click_rates(events: DataFrame, span: int = 60) -> DataFrame:
    """How fast and how long each user clicks: ``uid, events, peak_events, peak_start,
    busiest_day_hours``.

    ``events`` has ``uid, server_time`` (seconds), each event once; those without a user or a
    time are left out. ``peak_events`` is the largest number of events within ``span``
    seconds, the first such span beginning at ``peak_start``; ``busiest_day_hours`` is the
    largest number of clock hours with an event in one UTC day.

    One user can hold a tenth of all events, so events are first counted by second and then
    ordered within a day. Seconds at the start of a day also join the day before, for the
    spans that reach across midnight.
    """
    if not 0 < span <= DAY_SECONDS:
        raise ValueError(f"span must be between 1 and {DAY_SECONDS} seconds")
    timed = events.where((F.col("uid") != "") & F.col("server_time").isNotNull())
    seconds = timed.groupBy("uid", "server_time").agg(F.count("*").alias("n"))
    # The day's number rounds down, without leaving 64 bits for any time.
    day = F.expr(f"if(server_time < 0, (server_time + 1) div {DAY_SECONDS} - 1, server_time div {DAY_SECONDS})")
    placed = seconds.select("uid", "server_time", "n", day.alias("day"), F.pmod("server_time", F.lit(DAY_SECONDS)).alias("second"))
    own = F.struct("day", "second", F.lit(True).alias("own"))
    before = F.struct((F.col("day") - 1).alias("day"), (F.col("second") + DAY_SECONDS).alias("second"), F.lit(False).alias("own"))
    places = F.array_compact(F.array(own, F.when(F.col("second") < span - 1, before)))
    spread = placed.select("uid", "server_time", "n", F.inline(places))

    ahead = Window.partitionBy("uid", "day").orderBy("second").rangeBetween(0, span - 1)
    peaks = spread.withColumn("peak", F.sum("n").over(ahead)).where("own")
    # Inverted bits turn the order of times around, so the greatest pair has the earliest start.
    days = peaks.groupBy("uid", "day").agg(
        F.sum("n").alias("events"),
        F.max(F.struct("peak", F.bitwise_not("server_time").alias("start"))).alias("peak"),
        F.size(F.collect_set(F.floor(F.col("second") / HOUR_SECONDS))).alias("hours"),
    )
    users = days.groupBy("uid").agg(F.sum("events").alias("events"), F.max("peak").alias("peak"), F.max("hours").alias("busiest_day_hours"))
    start = F.bitwise_not(F.col("peak.start")).alias("peak_start")
    return users.select("uid", "events", F.col("peak.peak").alias("peak_events"), start, "busiest_day_hours")
