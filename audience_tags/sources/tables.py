"""Reading the jobs' inputs.

Inputs come either as Parquet tables (one file or folder per table, named
``<table>.parquet`` under a tables folder) or as the raw text files the
collectors write. Text readers return the same ``line`` column as the tables.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.profile_codec import TAX_ENTRY_TYPE
from ..operators.lookups import group_dict_entries, private_rule_table
from ..operators.profiles import parsed_profiles, with_line_uid
from .files import paths_by_format

EVENT_LOG = "ua_log"
TAG_RULES = "tag_rules"
GROUP_DICT = "group_dict"
EVENT_RULES = "event_rules"
PROFILE_HISTORY = "profile_history"
PROFILE_DAILY = "profile_daily"
MOBILE_TAGS = "mobile_tags"
PC_TAGS = "pc_tags"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def open_table(spark: SparkSession, source: str) -> DataFrame:
    """A catalog table given by its name, or else the Parquet table at a path."""
    return spark.table(source) if is_catalog_table(spark, source) else spark.read.parquet(source)


def is_catalog_table(spark: SparkSession, source: str) -> bool:
    return re.fullmatch(r"\w+(\.\w+)*", source) is not None and spark.catalog.tableExists(source)


def table_location(spark: SparkSession, source: str) -> str | None:
    """Where the files of a catalog table or path lie; None for a view."""
    if not is_catalog_table(spark, source):
        return source
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {source}").where("col_name = 'Location'").collect()
    return rows[-1].data_type if rows else None


def _tables_and_texts(
    spark: SparkSession, path: str | list[str], fmt: str | None, merge: bool = False
) -> tuple[list[DataFrame], list[str]]:
    """The Parquet tables among some paths, and the paths of text files. ``fmt`` is
    ``'text'`` or ``'parquet'``; by default the files of each path tell. With ``merge``
    a table has the columns of all its files, not only of the first."""
    if fmt not in (None, "text", "parquet"):
        raise ValueError(f"unknown line format {fmt!r}")
    tables, texts = [], []
    for p in [path] if isinstance(path, str) else path:
        found = {fmt: [p]} if fmt else paths_by_format(spark, p)
        tables += [spark.read.option("mergeSchema", merge).parquet(t) for t in found.get("parquet", [])]
        texts += found.get("text", [])
    return tables, texts


def _all_of(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_lines(spark: SparkSession, path: str | list[str], fmt: str | None = None) -> DataFrame:
    """Lines of one or more sources as column ``line`` (plus any partition columns).
    Text folders and Parquet tables can be mixed, also under one glob."""
    tables, texts = _tables_and_texts(spark, path, fmt)
    if texts:
        tables.append(spark.read.text(texts).withColumnRenamed("value", "line"))
    return _all_of(tables)


def _typed_and_lines(spark: SparkSession, paths: str | list[str], fmt: str | None) -> tuple[list[DataFrame], list[DataFrame]]:
    """Stored profiles as typed frames ``uid, ids, tax`` and as frames of a ``line``. A glob
    can match tables of both kinds; then the rows without a line are the typed ones."""
    tables, texts = _tables_and_texts(spark, paths, fmt, merge=True)
    typed, lines = [], [spark.read.text(texts).select(F.col("value").alias("line"))] if texts else []
    for table in tables:
        has_lines = "line" in table.columns
        if {"uid", "ids", "tax"} <= set(table.columns):
            rows = table.where(F.col("line").isNull()) if has_lines else table
            typed.append(rows.select("uid", "ids", F.col("tax").cast(f"array<{TAX_ENTRY_TYPE}>")))
            table = table.where(F.col("line").isNotNull()) if has_lines else table
        if has_lines:
            lines.append(table.select("line"))
    return typed, lines


def read_event_log(
    spark: SparkSession, path: str | list[str], day: str | dt.date | None = None, fmt: str | None = None
) -> DataFrame:
    """The event log as ``day_id, line``, including empty lines.

    A Parquet log carries ``day_id``; a text log takes it from ``day_id=…``
    folders or, for one day folder, from ``day``.
    """
    df = read_lines(spark, path, fmt)
    if "day_id" not in df.columns:
        if day is None:
            raise ValueError("a text log without day_id folders needs the day")
        df = df.withColumn("day_id", F.lit(parse_day(day)))
    elif day is not None:
        df = df.where(F.col("day_id") == F.lit(parse_day(day)))
    return spread(df.select(F.col("day_id").cast("date").alias("day_id"), "line"))


# Inputs with at most this many scan splits may be spread over all cores.
SPREAD_MAX_SPLITS = 64


def spread(df: DataFrame, max_splits: int = SPREAD_MAX_SPLITS) -> DataFrame:
    """``df`` spread over all cores when its scan is small.

    Parsing lines is CPU-bound; a small file with few row groups would
    otherwise be parsed by few tasks. Only inputs with at most ``max_splits``
    splits (a few GB at the default split size) are shuffled for this; larger
    inputs already run as many tasks and are never shuffled just to add more.
    """
    if df.isStreaming or not is_small_scan(df, max_splits):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def is_small_scan(df: DataFrame, max_splits: int = SPREAD_MAX_SPLITS) -> bool:
    """Whether a batch DataFrame's scan has fewer splits than cores and at
    most ``max_splits`` splits (cheap to reshuffle, worth spreading)."""
    try:
        splits = df.rdd.getNumPartitions()
        cores = df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        # Sessions that expose no RDDs (Spark Connect) keep the scan as it is.
        return False
    return splits < cores and splits <= max_splits


def parse_day(day: str | dt.date) -> dt.date:
    """A day given as ``yyyy-MM-dd`` text or a date; anything else raises."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    text = str(day)
    if len(text) != 10 or text[4] != "-" or text[7] != "-" or not (text[:4] + text[5:7] + text[8:]).isdigit():
        raise ValueError(f"day must be written yyyy-MM-dd, got {day!r}")
    return dt.date.fromisoformat(text)


def latest_day(df: DataFrame, column: str = "day_id") -> dt.date:
    """The greatest day of a day-sliced table (one small aggregate job)."""
    value = df.agg(F.max(column)).first()[0]
    if value is None:
        raise ValueError("the table holds no day")
    return value


def day_slice(df: DataFrame, day: str | dt.date, column: str = "day_id") -> DataFrame:
    """Rows of one day. The bare column is compared with a literal so the
    filter reaches the scan (partition pruning or row-group skipping)."""
    return df.where(F.col(column) == F.lit(parse_day(day)))


def read_tag_rules(spark: SparkSession, path: str, sep: str = "\t", fmt: str | None = None) -> DataFrame:
    """Private rules file as one ``key, rule_id`` per site key."""
    return private_rule_table(read_lines(spark, path, fmt), sep)


def read_group_dict(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Public dictionary file as ``key, tag`` rows (one per tag field)."""
    return group_dict_entries(read_lines(spark, path, fmt))


def read_profiles(spark: SparkSession, paths: str | list[str], fmt: str | None = None) -> DataFrame:
    """Stored profiles of one or more folders as ``uid, ids, tax``.

    Lines are parsed, and invalid ones skipped. Typed tables are taken as they are, so
    weights of 64 bits and any character in a uid or id survive.
    """
    typed, lines = _typed_and_lines(spark, paths, fmt)
    if lines:
        typed.append(parsed_profiles(spread(_all_of(lines))))
    return _all_of(typed)


def read_profile_rows(spark: SparkSession, paths: str | list[str], fmt: str | None = None) -> DataFrame:
    """Stored profiles without parsing them: ``uid, line, profile``. A line gives its uid
    and itself, a row of a typed table its uid and ``profile``; the other column is NULL."""
    typed, lines = _typed_and_lines(spark, paths, fmt)
    kind = f"struct<ids:array<string>,tax:array<{TAX_ENTRY_TYPE}>>"
    found = [with_line_uid(t).select("uid", "line", F.lit(None).cast(kind).alias("profile")) for t in lines]
    found += [t.select("uid", F.lit(None).cast("string").alias("line"), F.struct("ids", "tax").cast(kind).alias("profile")) for t in typed]
    return _all_of(found)


def read_day(spark: SparkSession, path: str, day: str | dt.date) -> DataFrame:
    """One day of a day-sliced Parquet table."""
    return day_slice(spark.read.parquet(path), day)
