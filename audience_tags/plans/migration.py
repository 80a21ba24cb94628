"""Moving stored profile lines into a typed table, with an account of every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.profiles import parse_profile_lines
from ..sources.files import new_run_dir
from . import inputs


def migrate_profile_lines(lines: DataFrame, out_path: str) -> DataFrame:
    """Write stored lines ``source, day_id, line`` as typed profiles to ``<out_path>/profiles``
    and those that can't be read, unchanged, to ``<out_path>/rejects``; a rerun replaces
    both. Returns :func:`migration_account` of the two.

    Other jobs read the typed table like any folder of profiles.
    """
    parsed = parse_profile_lines(lines, "source", "day_id").persist()
    valid = F.col("profile").isNotNull()
    profiles = parsed.where(valid).select("source", "day_id", "profile.*")
    profiles.write.mode("overwrite").parquet(f"{out_path}/profiles")
    parsed.where(~valid).select("source", "day_id", "line").write.mode("overwrite").parquet(f"{out_path}/rejects")
    parsed.unpersist()
    return migration_account(lines.sparkSession, out_path)


def migration_account(spark: SparkSession, out_path: str) -> DataFrame:
    """What the two tables of a migration hold, for each source and day: ``profiles``,
    ``rejects``, distinct ``users``, ``tag_entries`` and their summed ``weight``."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    weight = F.aggregate("tax", none, lambda total, t: total + t["w"])
    typed = spark.read.parquet(f"{out_path}/profiles").select(
        "source", "day_id", "uid", one.alias("profiles"), none.alias("rejects"), F.size("tax").cast("bigint").alias("tag_entries"), weight.alias("weight")
    )
    rejects = spark.read.parquet(f"{out_path}/rejects").select(
        "source", "day_id", F.lit(None).cast("string").alias("uid"), none.alias("profiles"), one.alias("rejects"), none.alias("tag_entries"), none.alias("weight")
    )
    # Counted by user first, so that a busy user or day ships few rows.
    counts = ["profiles", "rejects", "tag_entries", "weight"]
    users = typed.unionByName(rejects).groupBy("source", "day_id", "uid").agg(*[F.sum(c).alias(c) for c in counts])
    account = users.groupBy("source", "day_id").agg(F.count("uid").alias("users"), *[F.sum(c).alias(c) for c in counts])
    return account.select("source", "day_id", "profiles", "rejects", "users", "tag_entries", "weight")


def profile_store_migration(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Move the stored history and daily profiles to typed tables and account for every line."""
    return migrate_profile_lines(inputs.stored_profile_lines(spark, tables_dir), out_path or new_run_dir(spark, "typed-profiles"))
