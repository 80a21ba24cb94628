"""The event store, which holds each event of the log once, and what is built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.event_store import distinct_events, fold_events
from ..operators.events import EVENT_FIELDS, bad_event_lines, extract_event_fields
from ..operators.near_misses import dictionary_near_misses as _near_misses
from ..operators.sessions import GAP_SECONDS
from ..operators.sessions import browsing_sessions as _sessions
from ..sources.files import check_no_overlap
from ..sources.tables import day_slice, read_event_log
from . import inputs

STORE_COLUMNS = ["event_day", "first_logged", "copies", *EVENT_FIELDS]
SESSION_FIELDS = {name: EVENT_FIELDS[name] for name in ("uid", "server_time", "url", "sid")}


def event_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event of the whole log once, under the UTC day it happened, with the day it
    was first logged and how often."""
    return distinct_events(inputs.event_log(spark, tables_dir)).select(*STORE_COLUMNS)


def browsing_sessions(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS) -> DataFrame:
    """Each user's browsing sessions, across sites and midnight. Events logged twice count once."""
    return _sessions(distinct_events(inputs.event_log(spark, tables_dir), SESSION_FIELDS), gap)


def dictionary_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page titles that miss a dictionary key only by case, spacing or Unicode form, and
    the traffic that goes untagged for it."""
    fields = {name: EVENT_FIELDS[name] for name in ("uid", "title")}
    return _near_misses(extract_event_fields(inputs.event_log(spark, tables_dir), fields), inputs.dictionary(spark, tables_dir))


# The store on disk -----------------------------------------------------------------


def add_to_event_store(spark: SparkSession, log_path: str, store: str, day: str | dt.date | None = None) -> None:
    """Add the days of a log to the event store in the folder ``store``.

    Each logged day has its own part, ``events/log_day=…/event_day=…``, with each of its
    distinct lines once. A day's part is replaced as a whole, so adding the day again, or
    days in another order, gives the same store, and a stopped run is simply repeated.
    Lines that are no events go to ``quarantine/log_day=…``, unchanged.
    """
    check_no_overlap(spark, store, [log_path])
    log = read_event_log(spark, log_path, day)
    for logged in sorted(r.day_id for r in log.select("day_id").distinct().collect()):
        lines = day_slice(log, logged)
        events = distinct_events(lines).drop("first_logged")
        events.repartition("event_day", F.pmod(F.xxhash64("line_digest"), F.lit(spark.sparkContext.defaultParallelism))).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "static").partitionBy("event_day").parquet(f"{store}/events/log_day={logged}")
        bad_event_lines(lines).select("line").write.mode("overwrite").parquet(f"{store}/quarantine/log_day={logged}")


def read_event_store(spark: SparkSession, store: str) -> DataFrame:
    """The events of a store, with the columns of :func:`event_store_job`. A line logged on
    several days is one event. A filter on ``event_day`` reads only that day's files."""
    parts = spark.read.parquet(f"{store}/events").withColumnRenamed("log_day", "first_logged")
    days = {c: F.col(c).cast("date") for c in ("event_day", "first_logged")}
    return fold_events(parts.withColumns(days)).select(*STORE_COLUMNS)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """``day_id, line``: the log lines that a store has set aside."""
    return spark.read.parquet(f"{store}/quarantine").select(F.col("log_day").cast("date").alias("day_id"), "line")
