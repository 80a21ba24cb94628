"""Serving export: one day of the mobile and PC tag tables becomes sharded
``SETEX`` command files for bulk loading into the key-value store.

Each export reads only its day's slice (the ``day_id`` filter reaches the
scan), filters rows, builds and deduplicates the narrow command columns,
then renders frames and shard numbers once per command.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import BASE62_ALPHABET, DEFAULT_SHARDS
from ..operators import serving as S
from ..operators.serving_state import load_onto, loaded_keys
from ..sources.files import check_no_overlap, new_run_dir
from ..sources.tables import MOBILE_TAGS, PC_TAGS, day_slice, latest_day, open_table, parse_day, read_table, table_location, table_path
from ..sources.writers import write_command_shards
from .duckdb_sql import VALID_TAG_TOKENS_SQL, base62_sql, command_columns_sql

# DuckDB statements of what the exports return, over views named after the
# tables; ``D`` is the export day, by default the latest day of mobile_tags.
LATEST_MOBILE_DAY_SQL = "(SELECT max(day_id) FROM mobile_tags)"
LATEST_PC_DAY_SQL = "(SELECT max(day_id) FROM pc_tags)"


def mobile_export_sql(mode: str, day_sql: str = LATEST_MOBILE_DAY_SQL) -> str:
    whole = "AND m.updtime > x.d - 30 AND (m.credit < 50 OR m.credit > 97)" if mode == "whole" else ""
    return f"""
        SELECT {command_columns_sql()} FROM (
          SELECT DISTINCT m.zuid AS key, 3888000 AS ttl,
                 array_to_string(list_filter(m.tags, lambda t: t IS NOT NULL), ',') AS value
          FROM mobile_tags m, (SELECT {day_sql} AS d) x
          WHERE m.day_id = x.d AND length(m.zuid) = 32 AND len(m.tags) >= 1 {whole})"""


def pc_export_sql(mode: str, day_sql: str = LATEST_PC_DAY_SQL) -> str:
    if mode == "whole":
        ttl, extra, group = "(30 - datediff('day', v.updtime, x.d)) * 86400", "AND v.updtime > x.d - 30", "v.uid, v.updtime, x.d"
    else:
        ttl, extra, group = "2592000", "", "v.uid"
    return f"""
        SELECT {command_columns_sql()} FROM (
          SELECT v.uid AS key, {ttl} AS ttl,
                 array_to_string(list_transform(list_sort(list(DISTINCT v.tag)), lambda t: {base62_sql('t')}), ',') AS value
          FROM ({VALID_TAG_TOKENS_SQL}) v, (SELECT {day_sql} AS d) x
          WHERE v.day_id = x.d AND v.tag IS NOT NULL {extra}
          GROUP BY {group})"""


def serving_export_sql(mode: str, day_sql: str = LATEST_MOBILE_DAY_SQL) -> str:
    return f"""
        SELECT 'mobile' AS platform, * FROM ({mobile_export_sql(mode, day_sql)})
        UNION ALL
        SELECT 'pc' AS platform, * FROM ({pc_export_sql(mode, day_sql)})"""


VALID_MOBILE_DEVICES_SQL = "SELECT * FROM mobile_tags WHERE length(zuid) = 32 AND len(tags) >= 1"
RECENT_MOBILE_DEVICES_SQL = f"""
    SELECT m.* FROM mobile_tags m, (SELECT {LATEST_MOBILE_DAY_SQL} AS d) x
    WHERE m.day_id = x.d AND m.updtime > x.d - 30"""
MOBILE_CREDIT_OUTLIERS_SQL = "SELECT * FROM mobile_tags WHERE credit < 50 OR credit > 97"
MOBILE_REJECTED_ROWS_SQL = f"""
    SELECT * FROM (
      SELECT m.*, CASE WHEN m.zuid IS NULL OR length(m.zuid) <> 32 THEN 'bad_id'
                       WHEN m.tags IS NULL OR len(m.tags) = 0 THEN 'no_tags' END AS reason
      FROM mobile_tags m, (SELECT {LATEST_MOBILE_DAY_SQL} AS d) x WHERE m.day_id = x.d)
    WHERE reason IS NOT NULL"""
PC_VALID_TAGS_SQL = f"SELECT uid, updtime, day_id, tag FROM ({VALID_TAG_TOKENS_SQL}) WHERE tag IS NOT NULL"
PC_REJECTED_TOKENS_SQL = f"SELECT uid, updtime, day_id, token FROM ({VALID_TAG_TOKENS_SQL}) WHERE tag IS NULL"
PC_TAG_SETS_SQL = f"""
    SELECT day_id, uid, tag_ids, array_to_string(list_transform(tag_ids, lambda t: {base62_sql('t')}), ',') AS value
    FROM (SELECT day_id, uid, list_sort(list(DISTINCT tag)) AS tag_ids
          FROM ({VALID_TAG_TOKENS_SQL}) WHERE tag IS NOT NULL GROUP BY day_id, uid)"""
BASE62_TAG_CODES_SQL = f"""
    SELECT tag, {base62_sql('tag')} AS code
    FROM (SELECT DISTINCT tag FROM ({VALID_TAG_TOKENS_SQL}) WHERE tag IS NOT NULL)"""
MOBILE_INCR_EXPORT_SQL = mobile_export_sql("incr")
MOBILE_WHOLE_EXPORT_SQL = mobile_export_sql("whole")
PC_INCR_EXPORT_SQL = pc_export_sql("incr")
PC_WHOLE_EXPORT_SQL = pc_export_sql("whole")
SERVING_EXPORT_JOB_SQL = serving_export_sql("incr")
SHARD_LOAD_REPORT_SQL = f"""
    SELECT platform, partition_id, count(*) AS commands, count(DISTINCT key) AS keys,
           CAST(sum(strlen(kv) + 2) AS BIGINT) AS bytes
    FROM ({SERVING_EXPORT_JOB_SQL}) GROUP BY platform, partition_id"""
PC_KEY_CONFLICTS_SQL = f"""
    SELECT key, count(*) AS commands, min(ttl) AS min_ttl, max(ttl) AS max_ttl
    FROM ({PC_WHOLE_EXPORT_SQL}) GROUP BY key HAVING count(*) >= 2"""


def _mobile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MOBILE_TAGS)


def _pc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PC_TAGS)


def _day_or_latest(df: DataFrame, day: str | dt.date | None) -> dt.date:
    return latest_day(df) if day is None else parse_day(day)


# Row filters -------------------------------------------------------------------


def valid_mobile_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile rows with a 32-character device id and at least one tag."""
    return S.valid_mobile_devices(_mobile(spark, tables_dir))


def recent_mobile_devices(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """Mobile rows of ``day`` updated within the last 30 days."""
    df = _mobile(spark, tables_dir)
    day = _day_or_latest(df, day)
    return S.recent_rows(day_slice(df, day), day)


def mobile_credit_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile rows with credit below 50 or above 97."""
    return S.mobile_credit_outliers(_mobile(spark, tables_dir))


def mobile_rejected_rows(
    spark: SparkSession, tables_dir: str, day: str | dt.date | None = None, mode: str = "incr"
) -> DataFrame:
    """Mobile rows of ``day`` the export of ``mode`` drops, with the first reason."""
    df = _mobile(spark, tables_dir)
    day = _day_or_latest(df, day)
    return S.mobile_rejected_rows(day_slice(df, day), day, mode)


def pc_valid_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid PC tag token."""
    return S.pc_valid_tags(_pc(spark, tables_dir))


def pc_rejected_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PC tag tokens that are not valid tag ids."""
    return S.pc_rejected_tokens(_pc(spark, tables_dir))


def pc_tag_sets(spark: SparkSession, tables_dir: str, alphabet: str = BASE62_ALPHABET) -> DataFrame:
    """Per day and PC user: the valid tag ids and their base-62 form."""
    return S.compact_tag_sets(S.pc_valid_tags(_pc(spark, tables_dir)), ["day_id", "uid"], alphabet)


def base62_tag_codes(spark: SparkSession, tables_dir: str, alphabet: str = BASE62_ALPHABET) -> DataFrame:
    """Every valid PC tag id with its base-62 code."""
    return S.base62_tag_codes(S.pc_valid_tags(_pc(spark, tables_dir)), alphabet)


def tag_membership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs of days on which each device or user carried each tag, which the
    day-by-day tables don't show."""
    return S.tag_membership(_mobile(spark, tables_dir), _pc(spark, tables_dir))


def serving_store_state(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """What the serving store holds on ``day`` (default: the latest of both tables) after
    all incremental exports up to it: each live key's value and expiry."""
    mobile, pc = _mobile(spark, tables_dir), _pc(spark, tables_dir)
    day = latest_day(mobile.select("day_id").union(pc.select("day_id"))) if day is None else day
    return loaded_keys(mobile, pc, day)


def run_serving_state_update(
    spark: SparkSession, mobile_table: str, pc_table: str, day: str, out_path: str, state_path: str | None = None, since: str | None = None
) -> None:
    """Write the store's state on ``day`` as a Parquet table that replaces ``out_path``.

    With ``state_path``, a state written on the day ``since``, only the days after it are
    read and loaded onto it; the result is the same as from all days.
    """
    if (state_path is None) != (since is None):
        raise ValueError("an earlier state needs the day it was written for, and that day its state")
    day = parse_day(day)
    sources = [p for p in (table_location(spark, t) for t in (mobile_table, pc_table)) if p]
    check_no_overlap(spark, out_path, [*sources, *([state_path] if state_path else [])])
    state = loaded_keys(open_table(spark, mobile_table), open_table(spark, pc_table), day, since)
    if state_path:
        state = load_onto(spark.read.parquet(state_path), state, day)
    state.write.mode("overwrite").parquet(out_path)


# Commands ------------------------------------------------------------------------


def mobile_commands(spark, tables_dir, day=None, mode="incr", shards=DEFAULT_SHARDS) -> DataFrame:
    df = _mobile(spark, tables_dir)
    day = _day_or_latest(df, day)
    return S.mobile_commands(day_slice(df, day), day, mode, shards)


def pc_commands(spark, tables_dir, day=None, mode="incr", shards=DEFAULT_SHARDS, alphabet=BASE62_ALPHABET) -> DataFrame:
    df = _pc(spark, tables_dir)
    day = _day_or_latest(df, day)
    return S.pc_commands(day_slice(df, day), day, mode, shards, alphabet)


def mobile_incr_export(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """Deduplicated mobile commands of one day, 45-day expiry."""
    return mobile_commands(spark, tables_dir, day, "incr")


def mobile_whole_export(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """Mobile commands of recent devices outside the credit band, 45-day expiry."""
    return mobile_commands(spark, tables_dir, day, "whole")


def pc_incr_export(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """One base-62 tag set command per PC user of one day, 30-day expiry."""
    return pc_commands(spark, tables_dir, day, "incr")


def pc_whole_export(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """One command per PC user and update day, expiring with its 30-day window."""
    return pc_commands(spark, tables_dir, day, "whole")


def pc_key_conflicts(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """PC users with several commands in one full export."""
    return S.key_conflicts(pc_whole_export(spark, tables_dir, day))


def export_commands(mobile: DataFrame, pc: DataFrame, date: str, mode: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Both platforms' commands for ``date`` and ``mode``, with a ``platform`` column.

    The date must be written ``yyyy-MM-dd`` and be a real day; the mode is
    ``incr`` or ``whole`` in any case. Both are checked before any work.
    """
    day = parse_day(date)
    mode = S.check_mode(mode)
    parts = [
        S.mobile_commands(day_slice(mobile, day), day, mode, shards).withColumn("platform", F.lit("mobile")),
        S.pc_commands(day_slice(pc, day), day, mode, shards).withColumn("platform", F.lit("pc")),
    ]
    return parts[0].unionByName(parts[1]).select("platform", "key", "ttl", "value", "partition_id", "kv")


def _default_date(spark: SparkSession, tables_dir: str, date: str | None) -> str:
    return str(latest_day(_mobile(spark, tables_dir))) if date is None else date


def serving_export_job(spark: SparkSession, tables_dir: str, date: str | None = None, mode: str = "incr") -> DataFrame:
    """All commands of an export run (``date`` defaults to the latest day)."""
    date = _default_date(spark, tables_dir, date)
    return export_commands(_mobile(spark, tables_dir), _pc(spark, tables_dir), date, mode)


def shard_load_report(spark: SparkSession, tables_dir: str, date: str | None = None, mode: str = "incr") -> DataFrame:
    """Commands, keys and bytes per platform shard of an export run."""
    return S.shard_load(serving_export_job(spark, tables_dir, date, mode))


# Most commands one file of a shard should hold when the file count is chosen automatically.
COMMANDS_PER_FILE = 2_000_000


def files_per_shard_for(mobile: DataFrame, pc: DataFrame, day: dt.date, shards: int = DEFAULT_SHARDS) -> int:
    """Files per shard so that no file holds more than ``COMMANDS_PER_FILE``
    commands. A platform never has more commands than input rows that day,
    and counting them reads only the day's slice."""
    rows = max(day_slice(mobile, day).count(), day_slice(pc, day).count())
    return max(1, math.ceil(rows / (shards * COMMANDS_PER_FILE)))


def write_serving_export(
    spark: SparkSession,
    mobile_table: str,
    pc_table: str,
    date: str,
    mode: str,
    out_path: str,
    files_per_shard: int | None = None,
    shards: int = DEFAULT_SHARDS,
) -> None:
    """Validate ``date`` and ``mode``, then replace ``out_path`` with gzip
    command files under ``platform=…/partition_id=…`` folders. Both tag tables
    are given by catalog name or by Parquet path
    (``files_per_shard`` by default from :func:`files_per_shard_for`)."""
    day = parse_day(date)
    mode = S.check_mode(mode)
    check_no_overlap(spark, out_path, [p for p in (table_location(spark, t) for t in (mobile_table, pc_table)) if p])
    mobile, pc = open_table(spark, mobile_table), open_table(spark, pc_table)
    if files_per_shard is None:
        files_per_shard = files_per_shard_for(mobile, pc, day, shards)
    commands = export_commands(mobile, pc, str(day), mode, shards)
    write_command_shards(commands, out_path, files_per_shard)


# Checking written files ------------------------------------------------------------

# The bytes every command begins with.
_HEADER = "*4\r\n$5\r\nsetex\r\n"


def _cut_bulk_string(frames: DataFrame, name: str) -> DataFrame:
    """Moves the bulk string at the start of the bytes in ``rest`` to column
    ``name``: ``$``, its length, CR LF, that many bytes, CR LF. Both columns are
    NULL where ``rest`` begins otherwise."""
    digits = F.regexp_extract(F.substring("rest", 1, 13).cast("string"), r"^\$([0-9]+)\r\n", 1)
    sized = frames.withColumns({"_start": F.length(digits) + 4, "_size": digits.try_cast("int")})
    end = F.col("_start") + F.col("_size")
    ends_well = F.substring("rest", end, F.lit(2)) == F.lit("\r\n").cast("binary")
    return sized.withColumns(
        {
            name: F.when(ends_well, F.substring("rest", F.col("_start"), F.col("_size"))),
            "rest": F.when(ends_well, F.substring("rest", end + 2, F.octet_length("rest"))),
        }
    ).drop("_start", "_size")


def check_command_files(spark: SparkSession, path: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Per platform and shard folder of written gzip command files: complete
    frames, bytes outside complete frames, and frames in the wrong shard.

    The text reader cuts each file at the header of a command, so a row holds
    one frame. Key, ttl and value are read by their declared byte lengths and
    may hold line breaks; bytes after them are bad. A folder without command
    files gives no rows.
    """
    reader = spark.read.schema("value string").option("lineSep", _HEADER).option("recursiveFileLookup", "true")
    file = F.col("_metadata.file_path")
    frames = reader.text(path).select(
        file.alias("file"),
        F.regexp_extract(file, "platform=([^/]*)/", 1).alias("platform"),
        F.regexp_extract(file, "partition_id=([0-9]+)/", 1).cast("int").alias("partition_id"),
        F.monotonically_increasing_id().alias("row"),
        F.octet_length("value").cast("bigint").alias("size"),
        F.col("value").cast("binary").alias("rest"),
    )
    for part in ("key", "ttl", "value"):
        frames = _cut_bulk_string(frames, part)
    complete = F.col("value").isNotNull() & F.col("ttl").cast("string").rlike(r"\A[0-9]+\z")
    misplaced = S.shard_of(F.col("key").cast("string"), shards) != F.col("partition_id")
    checked = frames.select(
        *["file", "platform", "partition_id", "row", "size"],
        F.when(complete, 1).otherwise(0).alias("frames"),
        F.when(complete, F.octet_length("rest")).otherwise(F.col("size") + len(_HEADER)).alias("bad_bytes"),
        F.when(complete & misplaced, 1).otherwise(0).alias("misplaced"),
    )
    # One task reads a gzip file from its start. Its first row is what stands
    # before the first header, so it is no frame, whatever it looks like.
    counts = ["frames", "bad_bytes", "misplaced"]
    files = checked.groupBy("platform", "partition_id", "file").agg(
        F.min_by("size", "row").alias("before"), *[(F.sum(c) - F.min_by(c, "row")).alias(c) for c in counts]
    )
    return files.withColumn("bad_bytes", F.col("bad_bytes") + F.col("before")).groupBy("platform", "partition_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts]
    )


def command_file_check(spark: SparkSession, tables_dir: str, date: str | None = None, mode: str = "incr") -> DataFrame:
    """Write an export run to a fresh folder and verify its files."""
    date = _default_date(spark, tables_dir, date)
    out = new_run_dir(spark, "serving-export")
    write_serving_export(spark, table_path(tables_dir, MOBILE_TAGS), table_path(tables_dir, PC_TAGS), date, mode, out)
    return check_command_files(spark, out)
