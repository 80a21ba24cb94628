"""The jobs' inputs, read from a tables folder and prepared once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.events import extract_event_fields
from ..operators.lookups import merged_group_dict, private_rule_table
from ..sources.tables import (
    EVENT_LOG,
    EVENT_RULES,
    GROUP_DICT,
    TAG_RULES,
    PROFILE_DAILY,
    PROFILE_HISTORY,
    read_event_log,
    read_lines,
    read_table,
    spread,
    table_path,
)

# The event fields the tagging steps read.
HIT_FIELDS = {
    "uid": ("uid", "string"),
    "sid": ("sid", "string"),
    "title": ("others.title", "string"),
}

# The fields that rules can look at besides.
RULE_FIELDS = HIT_FIELDS | {
    "url": ("url", "string"),
    "ref": ("others.ref", "string"),
    "user_agent": ("userAgent", "string"),
}


def event_log(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None) -> DataFrame:
    return read_event_log(spark, table_path(tables_dir, EVENT_LOG), day)


def tagging_events(log: DataFrame) -> DataFrame:
    """``day_id, uid, sid, title`` of the valid events of a log."""
    return extract_event_fields(log, HIT_FIELDS)


def rule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return private_rule_table(read_lines(spark, table_path(tables_dir, TAG_RULES)))


def dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_group_dict(read_lines(spark, table_path(tables_dir, GROUP_DICT)))


def parser_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """What the event parser reads: events, site rules, title dictionary and event rules."""
    events = extract_event_fields(event_log(spark, tables_dir), RULE_FIELDS)
    rules = read_table(spark, tables_dir, EVENT_RULES)
    return events, rule_table(spark, tables_dir), dictionary(spark, tables_dir), rules


def history_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored merged profile lines; spread over all cores when the scan is
    small, since parsing them is CPU-bound."""
    return spread(read_table(spark, tables_dir, PROFILE_HISTORY).select("line"))


def daily_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, PROFILE_DAILY).select(F.col("day_id").cast("date"), "line"))


def stored_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored line as ``source, day_id, line``: history (no day) and daily."""
    history = history_lines(spark, tables_dir).select(
        F.lit("history").alias("source"), F.lit(None).cast("date").alias("day_id"), "line"
    )
    daily = daily_lines(spark, tables_dir).select(F.lit("daily").alias("source"), "day_id", "line")
    return history.unionByName(daily)
