"""Profile maintenance: reading stored profiles, merging them into one
profile per user, and selecting a day's increment.

Stored lines are parsed once (strictly; bad lines are quarantined, not
fatal) and merged as typed columns. Every merge is the two-step fold of
``operators.profiles``: map-side combined per user and tag, then per user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.profile_codec import render_profile_line
from ..operators import profiles as P
from ..operators.lookups import merged_group_dict, private_rule_table
from ..operators.tagging import tag_events
from ..sources.files import check_no_overlap
from ..sources.tables import latest_day, parse_day, read_event_log, read_lines, read_profile_rows, read_profiles
from ..sources.writers import fits_a_line, rejected_path, write_lines, write_profile_lines
from . import inputs
from .daily import daily_profile_job

# Most files a merged profile folder and an increment folder are written as.
WHOLE_MAX_FILES = 60
INCREMENT_MAX_FILES = 40

# DuckDB statements of what the line-level jobs return.
INCREMENTAL_PROFILE_JOB_SQL = """
    SELECT d.uid, d.line
    FROM (SELECT split_part(line, chr(1), 1) AS uid, line FROM profile_daily
          WHERE day_id = (SELECT max(day_id) FROM profile_daily)) d
    JOIN (SELECT split_part(line, chr(1), 1) AS uid FROM profile_history) w ON d.uid = w.uid"""
PROFILE_UID_CONFLICTS_SQL = """
    SELECT split_part(line, chr(1), 1) AS uid, count(*) AS lines, count(DISTINCT line) AS distinct_lines
    FROM profile_history GROUP BY 1 HAVING count(*) >= 2"""


def parsed_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid stored lines of history and daily tables as typed profiles."""
    return P.parsed_profiles(inputs.stored_profile_lines(spark, tables_dir), "source", "day_id")


def bad_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines that cannot be read, for quarantine."""
    return P.bad_profile_lines(inputs.stored_profile_lines(spark, tables_dir), "source", "day_id")


def profile_tax_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tax entry of every valid stored line."""
    return P.profile_tax_entries(parsed_profiles(spark, tables_dir), "source", "day_id")


def merged_tag_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and tag over all stored profiles: total weight and sites."""
    return P.merged_tag_weights(parsed_profiles(spark, tables_dir))


def merged_tag_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user over all stored profiles: the ids of its id fields."""
    return P.merged_tag_ids(parsed_profiles(spark, tables_dir))


def whole_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History and all stored daily profiles merged into one profile per user."""
    return P.merge_profiles(parsed_profiles(spark, tables_dir).select("uid", "ids", "tax"))


def canonical_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged profiles rendered in the stored line format."""
    return P.render_profiles(whole_profile_job(spark, tables_dir))


def whole_from_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history and daily profiles merged with the profiles of every
    day of the raw log.

    The log's hits enter the fold directly: merging is associative, so this
    equals merging each day's profile, without building them first.
    """
    stored = parsed_profiles(spark, tables_dir).select("uid", "ids", "tax")
    hits = tag_events(
        inputs.tagging_events(inputs.event_log(spark, tables_dir)),
        inputs.rule_table(spark, tables_dir),
        inputs.dictionary(spark, tables_dir),
    ).select("uid", "id", "adv", "w")
    return P.merge_profiles(stored, hits)


def incremental_profile_job(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """Stored daily lines of ``day`` (default latest) whose uid is in the history,
    once per matching history line. Lines are not parsed."""
    daily = inputs.daily_lines(spark, tables_dir)
    day = latest_day(daily) if day is None else day
    day_lines = P.with_line_uid(daily.where(F.col("day_id") == F.lit(parse_day(day))).select("line"))
    whole = P.with_line_uid(inputs.history_lines(spark, tables_dir)).select("uid")
    return P.repeat_per_match(day_lines, whole).select("uid", "line")


def increment_from_event_log(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """Today's profiles from the raw log, once per history line of their user."""
    today = daily_profile_job(spark, tables_dir, day)
    whole = P.with_line_uid(inputs.history_lines(spark, tables_dir)).select("uid")
    return P.repeat_per_match(today, whole).select("uid", "ids", "tax")


def profile_uid_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users stored on several history lines, which the increment repeats."""
    return P.uid_conflicts(inputs.history_lines(spark, tables_dir))


# File jobs ------------------------------------------------------------------


def run_whole_profile_job(
    spark: SparkSession, profile_paths: list[str], out_path: str, max_files: int = WHOLE_MAX_FILES
) -> None:
    """Merge stored profiles from several folders, lines or typed tables, into ``out_path``.

    Invalid lines are skipped. The output may not overlap an input; write
    each merged snapshot to a new folder.
    """
    check_no_overlap(spark, out_path, profile_paths)
    write_profile_lines(P.merge_profiles(read_profiles(spark, profile_paths)), out_path, max_files)


def run_incremental_profile_job(
    spark: SparkSession, whole_paths: list[str], daily_paths: list[str], out_path: str, max_files: int = INCREMENT_MAX_FILES
) -> None:
    """Copy the daily lines of users present in the merged profiles to ``out_path``.

    Lines are copied unread. Typed daily profiles are rendered as lines; those that no
    line can hold go to ``<out_path>-rejected``, typed.
    """
    check_no_overlap(spark, out_path, [*whole_paths, *daily_paths])
    rows = P.repeat_per_match(read_profile_rows(spark, daily_paths), read_profile_rows(spark, whole_paths).select("uid"))
    ids, tax = F.col("profile.ids"), F.col("profile.tax")
    fits = F.col("profile").isNull() | fits_a_line(F.col("uid"), ids, tax)
    line = F.coalesce("line", render_profile_line(F.col("uid"), ids, tax)).alias("line")
    rows.where(~fits).select("uid", "profile.*").write.mode("overwrite").parquet(rejected_path(out_path))
    write_lines(rows.where(fits).select("uid", line, "copy"), out_path, max_files, ["uid", "line", "copy"])


def run_whole_from_event_log(
    spark: SparkSession,
    profile_paths: list[str],
    log_path: str,
    rules_path: str,
    dict_path: str,
    out_path: str,
    max_files: int = WHOLE_MAX_FILES,
) -> None:
    """Write a new merged snapshot: stored profiles plus every day of the log."""
    check_no_overlap(spark, out_path, [*profile_paths, log_path, rules_path, dict_path])
    rules, dictionary = private_rule_table(read_lines(spark, rules_path)), merged_group_dict(read_lines(spark, dict_path))
    hits = tag_events(inputs.tagging_events(read_event_log(spark, log_path)), rules, dictionary).select("uid", "id", "adv", "w")
    write_profile_lines(P.merge_profiles(read_profiles(spark, profile_paths), hits), out_path, max_files)
