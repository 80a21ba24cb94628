"""Merged profiles carried into the serving store: each recently seen user's tags become one
bulk-load command, as the tags of the PC platform do."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiles as P
from ..operators import serving as S
from ..operators.tagging import tag_events
from ..sources.files import check_no_overlap
from ..sources.tables import latest_day, parse_day
from ..sources.writers import write_command_shards
from . import inputs


def profile_tags(stored: DataFrame, hits: DataFrame, day: dt.date) -> DataFrame:
    """A tag table ``uid, tags, updtime, day_id`` of all users up to ``day``.

    ``stored`` has ``day_id, uid, ids`` of stored profiles, without a day for those of the
    history, and ``hits`` has ``day_id, uid, id``. ``tags`` joins all ids of a user, as its
    merged profile lists them; ``updtime`` is the last day with a daily profile or a hit,
    NULL for users known from the history alone. Weights aren't needed, so only distinct
    ids shuffle.
    """
    ids = stored.select("day_id", "uid", F.explode_outer("ids").alias("id")).unionByName(hits.select("day_id", "uid", "id"))
    known = ids.where(F.col("day_id").isNull() | (F.col("day_id") <= F.lit(day)))
    users = known.groupBy("uid").agg(F.array_sort(F.collect_set("id")).alias("ids"), F.max("day_id").alias("updtime"))
    return users.select("uid", F.array_join("ids", ",").alias("tags"), "updtime", F.lit(day).alias("day_id"))


def _tags_and_day(spark: SparkSession, tables_dir: str, day: str | dt.date | None) -> tuple[DataFrame, dt.date]:
    log = inputs.event_log(spark, tables_dir)
    day = latest_day(log) if day is None else parse_day(day)
    events = inputs.tagging_events(log.where(F.col("day_id") <= F.lit(day)))
    hits = tag_events(events, inputs.rule_table(spark, tables_dir), inputs.dictionary(spark, tables_dir))
    stored = P.parsed_profiles(inputs.stored_profile_lines(spark, tables_dir), "day_id")
    return profile_tags(stored, hits, day), day


def profile_serving_job(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """One command for each user seen in the 30 days up to ``day`` (default: the log's latest),
    with the tags of its merged profile."""
    tags, day = _tags_and_day(spark, tables_dir, day)
    return S.pc_commands(tags, day, "whole")


def run_profile_serving_job(
    spark: SparkSession, tables_dir: str, tags_path: str, out_path: str, day: str | dt.date | None = None, files_per_shard: int = 1
) -> None:
    """Write the users' tag table to ``tags_path`` as Parquet, and its commands to ``out_path``
    as gzip files under ``partition_id=…`` folders. Both folders are replaced as a whole."""
    check_no_overlap(spark, tags_path, [tables_dir])
    check_no_overlap(spark, out_path, [tables_dir, tags_path])
    tags, day = _tags_and_day(spark, tables_dir, day)
    tags.write.mode("overwrite").parquet(tags_path)
    write_command_shards(S.pc_commands(spark.read.parquet(tags_path), day, "whole"), out_path, files_per_shard)
