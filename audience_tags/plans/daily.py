"""Daily profiles: raw page events to one weighted tag profile per user and day.

Plan: scan the log (one day's slice when a day is given, pushed to the
scan) → parse each line once → broadcast lookups of the site rules and the
title dictionary → explode hits → aggregate per user and tag (map-side
combined) → nest per user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.events import bad_event_lines as _bad_lines
from ..operators.events import events_with_string_field as _with_string
from ..operators.events import extract_event_fields
from ..operators.lookups import group_dict_entries as _dict_entries
from ..operators.lookups import merged_group_dict as _merged_dict
from ..operators.lookups import private_rule_table as _rule_table
from ..operators.lookups import rule_key_conflicts as _rule_conflicts
from ..operators.profiles import profiles_from_hits
from ..operators.profiles import user_tag_weights as _weights
from ..operators.event_parser import packed_event_hits, parse_events
from ..operators.tagging import tag_coverage, tag_events
from ..sources.files import check_no_overlap, list_names
from ..sources.tables import GROUP_DICT, TAG_RULES, latest_day, read_event_log, read_lines, table_path
from ..sources.writers import empty_partitions, fits_a_line, rejected_path, write_profile_lines
from . import inputs

# Most files a daily profile folder is written as.
DAILY_MAX_FILES = 50

# DuckDB statements of what the lookup-table jobs return.
_RULE_PARTS_SQL = """
    SELECT parts[1] AS key, parts[2] AS rule_id
    FROM (SELECT string_split(line, chr(9)) AS parts FROM tag_rules)
    WHERE len(parts) >= 2 AND parts[1] <> '' AND parts[2] <> ''"""
PRIVATE_RULE_TABLE_SQL = f"SELECT key, max(rule_id) AS rule_id FROM ({_RULE_PARTS_SQL}) GROUP BY key"
RULE_KEY_CONFLICTS_SQL = f"""
    SELECT key, list_sort(list(DISTINCT rule_id)) AS rule_ids, max(rule_id) AS kept
    FROM ({_RULE_PARTS_SQL}) GROUP BY key HAVING count(DISTINCT rule_id) >= 2"""
GROUP_DICT_ENTRIES_SQL = r"""
    SELECT replace(parts[1], '+', ' ') AS key, unnest(parts[2:]) AS tag
    FROM (SELECT string_split(text, chr(9)) AS parts
          FROM (SELECT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text FROM group_dict)
          WHERE text <> '')
    WHERE len(parts) >= 2"""
MERGED_GROUP_DICT_SQL = f"SELECT key, list_sort(list(DISTINCT tag)) AS tags FROM ({GROUP_DICT_ENTRIES_SQL}) GROUP BY key"
REPEATED_LOG_LINES_SQL = """
    SELECT line, count(*) AS copies, min(day_id) AS first_day, max(day_id) AS last_day
    FROM ua_log WHERE length(line) > 0 GROUP BY line HAVING count(*) >= 2"""


# Reading the log --------------------------------------------------------------


def event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events: one row per valid line of the log, fields read by JSON type."""
    return extract_event_fields(inputs.event_log(spark, tables_dir))


def bad_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty log lines that are not one event object, for quarantine."""
    return _bad_lines(inputs.event_log(spark, tables_dir))


def events_with_string_field(spark: SparkSession, tables_dir: str, path: str = "uid") -> DataFrame:
    """Valid event lines holding a JSON string at ``path`` (e.g. ``others.title``)."""
    return _with_string(inputs.event_log(spark, tables_dir), path)


def repeated_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty log lines logged more than once, with their number of copies
    and first and last day folder. Every copy of a tagged line adds weight to
    its user's profile, so this shows how much of the weight is repetition.

    Lines are compared as whole texts; the count combines map-side, so a line
    repeated very often still ships one partial row per task.
    """
    log = inputs.event_log(spark, tables_dir).where(F.length("line") > 0)
    return (
        log.groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("day_id").alias("first_day"), F.max("day_id").alias("last_day"))
        .where(F.col("copies") >= 2)
    )


# Epoch seconds of the second day of year 1 and of the last but one of year 9999.
SERVER_TIMES = (-62135510400, 253402214399)


def late_event_lines(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Valid events logged in a day folder later than the day of their
    ``serverTime`` (taken in ``time_zone``): ``day_id, server_day, days_late,
    uid, sid``. Late lines still count for their folder's day, so this shows
    how much of each day's profile happened earlier. Events without an
    integer ``serverTime`` are left out.
    """
    fields = {"uid": ("uid", "string"), "sid": ("sid", "string"), "server_time": ("serverTime", "integer")}
    events = extract_event_fields(inputs.event_log(spark, tables_dir), fields)
    # Wall-clock time in the session zone (how Spark shows an instant), moved to time_zone.
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    # A time outside the years 1 to 9999 has no day, so it is not late.
    known = F.when(F.col("server_time").between(*SERVER_TIMES), F.col("server_time"))
    wall = F.timestamp_seconds(known).cast("timestamp_ntz")
    server_day = F.to_date(F.convert_timezone(F.lit(session_zone), F.lit(time_zone), wall))
    return (
        events.where(F.col("server_time").isNotNull())
        .select("day_id", server_day.alias("server_day"), "uid", "sid")
        .where(F.col("server_day") < F.col("day_id"))
        .select("day_id", "server_day", F.datediff("day_id", "server_day").cast("bigint").alias("days_late"), "uid", "sid")
    )


# Lookup tables ------------------------------------------------------------------


def private_rule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Private audience rules: one audience id per site key."""
    return _rule_table(read_lines(spark, table_path(tables_dir, TAG_RULES)))


def rule_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site keys with several audience ids, and the id that is kept."""
    return _rule_conflicts(read_lines(spark, table_path(tables_dir, TAG_RULES)))


def group_dict_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public dictionary lines as ``key, tag`` pairs."""
    return _dict_entries(read_lines(spark, table_path(tables_dir, GROUP_DICT)))


def merged_group_dict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The public dictionary as one tag set per key."""
    return _merged_dict(read_lines(spark, table_path(tables_dir, GROUP_DICT)))


# Hits ---------------------------------------------------------------------------


def _events(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    return inputs.tagging_events(inputs.event_log(spark, tables_dir, day))


def private_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of events on sites that have a private audience rule."""
    return tag_events(_events(spark, tables_dir), inputs.rule_table(spark, tables_dir), None)


def public_dict_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of events whose page title is a public dictionary key, one per tag."""
    return tag_events(_events(spark, tables_dir), None, inputs.dictionary(spark, tables_dir))


def tag_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All hits of the log, private and public, from one scan of the log."""
    return tag_events(
        _events(spark, tables_dir), inputs.rule_table(spark, tables_dir), inputs.dictionary(spark, tables_dir)
    )


def ua_parser_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All hits of the log: those of ``tag_hits`` and those of the rules on event
    fields, each with its rule's weight."""
    return parse_events(*inputs.parser_inputs(spark, tables_dir))


def packed_parser_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same hits as one packed text for each tagged event."""
    return packed_event_hits(*inputs.parser_inputs(spark, tables_dir))


def user_tag_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, user and tag: summed hit weight and the set of sites."""
    return _weights(tag_hits(spark, tables_dir))


def audience_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and tag id: how many users the tag reached and how many hits
    it had. This is the audience size the serving store sells per tag.

    Built from the per-user tag weights, so each user counts once per tag
    and day; both counts are sums that combine map-side, so a very popular
    tag is not gathered in one task.
    """
    weights = user_tag_weights(spark, tables_dir)
    return weights.groupBy("day_id", "id").agg(
        F.count(F.lit(1)).alias("users"), F.sum("w").cast("bigint").alias("hits")
    )


# Profiles -------------------------------------------------------------------------


def daily_profiles(log: DataFrame, rules: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``day_id, uid, ids, tax`` for every day and user of ``log`` with a hit."""
    return profiles_from_hits(tag_events(inputs.tagging_events(log), rules, dictionary))


def daily_profile_job(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """Profiles of one day folder of the log (default: the latest day)."""
    log = inputs.event_log(spark, tables_dir)
    day = latest_day(log) if day is None else day
    day_log = inputs.event_log(spark, tables_dir, day)
    profiles = daily_profiles(day_log, inputs.rule_table(spark, tables_dir), inputs.dictionary(spark, tables_dir))
    return profiles.drop("day_id")


def daily_profile_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of every day of the log in one run: one row per day and user."""
    return daily_profiles(
        inputs.event_log(spark, tables_dir), inputs.rule_table(spark, tables_dir), inputs.dictionary(spark, tables_dir)
    )


def tag_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each day's and site's traffic the site rules and the title
    dictionary tag, to show where rules are missing."""
    events = inputs.tagging_events(inputs.event_log(spark, tables_dir))
    report = tag_coverage(events, inputs.rule_table(spark, tables_dir), inputs.dictionary(spark, tables_dir))
    counts = ["events", "rule_events", "dict_events", "tagged_events", "users", "tagged_users"]
    return report.select("day_id", "sid", *counts)


# File jobs -------------------------------------------------------------------------


def run_daily_profile_job(
    spark: SparkSession,
    log_path: str,
    rules_path: str,
    dict_path: str,
    out_path: str,
    day: str | dt.date | None = None,
    max_files: int = DAILY_MAX_FILES,
) -> None:
    """Write one day's profile lines as gzip text, replacing ``out_path``.

    ``log_path`` is one day folder of text lines (``day`` required) or a log
    table with ``day_id`` (``day`` defaults to its latest day). The output may
    not overlap an input.
    """
    check_no_overlap(spark, out_path, [log_path, rules_path, dict_path])
    if day is None:
        day = latest_day(read_event_log(spark, log_path))
    day_log = read_event_log(spark, log_path, day)
    rules = _rule_table(read_lines(spark, rules_path))
    dictionary = _merged_dict(read_lines(spark, dict_path))
    profiles = daily_profiles(day_log, rules, dictionary).drop("day_id")
    write_profile_lines(profiles, out_path, max_files)


def run_daily_backfill(
    spark: SparkSession,
    log_path: str,
    rules_path: str,
    dict_path: str,
    out_path: str,
    max_files: int = DAILY_MAX_FILES,
) -> None:
    """Write every day's profiles under ``out_path/day_id=…``; a rerun replaces
    the folders of all days of the log, empty ones included, and leaves other days
    alone."""
    check_no_overlap(spark, out_path, [log_path, rules_path, dict_path])
    log = read_event_log(spark, log_path)
    rules = _rule_table(read_lines(spark, rules_path))
    dictionary = _merged_dict(read_lines(spark, dict_path))
    profiles = daily_profiles(log, rules, dictionary).persist()
    fits = fits_a_line(F.col("uid"), F.col("ids"), F.col("tax"))
    filled = [(f"day_id={r.day_id}", r.fits) for r in profiles.select("day_id", fits.alias("fits")).distinct().collect()]
    days = {f"day_id={r.day_id}" for r in log.select("day_id").distinct().collect()}
    write_profile_lines(profiles, out_path, max_files, partition_by="day_id")
    for path, in_lines in ((out_path, True), (rejected_path(out_path), False)):
        old = days - {day for day, fit in filled if fit == in_lines}
        empty_partitions(spark, path, sorted(old & set(list_names(spark, path))), "text" if in_lines else "parquet")
