"""Stored merged-profile tables that change day by day.

``ProfileStore`` keeps the merged table as numbered versions under one
folder. A version is written in full, then committed by a small manifest
that also records the days applied so far; readers only see committed
versions. A stop mid-run leaves an uncommitted folder that the next run
overwrites, so the table is always either before or after a day.

``rolling_snapshots`` replays stored days one at a time, writing each
day's merged snapshot to its own folder and resuming after the last one
that finished.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.profiles import apply_profiles, merge_profiles, parsed_profiles
from ..sources.files import exists, list_names, new_run_dir, read_marker, rename, write_marker
from ..sources.tables import PROFILE_DAILY, latest_day, parse_day, read_table
from . import inputs

PROFILE_SCHEMA = "uid string, ids array<string>, tax array<struct<w:bigint,id:string,advs:array<string>>>"
_KEY_TYPES = {"day_id": "date", "uid": "string"}


class ProfileStore:
    """A merged profile table kept as committed versions under ``root``.

    Each version is one row per ``keys`` (``uid``, or ``day_id, uid``) plus a
    manifest naming everything applied so far (days, or input files), so the
    same input is never applied twice. A store has one writer at a time
    (schedule its upserts or compactions one after another); readers may run
    at any time and see the latest committed version.
    """

    def __init__(self, spark: SparkSession, root: str, keys: tuple[str, ...] = ("uid",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = tuple(keys)

    def _data(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def _manifest(self, version: int) -> str:
        return f"{self.root}/v{version:06d}.json"

    def version(self) -> int | None:
        """The latest committed version, or None for an empty store."""
        committed = [
            int(name[1:7]) for name in list_names(self.spark, self.root) if name.startswith("v") and name.endswith(".json")
        ]
        return max(committed) if committed else None

    def applied(self) -> list[str]:
        """Names of everything applied to the latest version."""
        v = self.version()
        if v is None:
            return []
        return json.loads(read_marker(self.spark, self._manifest(v)))["applied"]

    def table(self) -> DataFrame:
        v = self.version()
        if v is None:
            key_ddl = ", ".join(f"{k} {_KEY_TYPES[k]}" for k in self.keys if k != "uid")
            return self.spark.createDataFrame([], f"{key_ddl + ', ' if key_ddl else ''}{PROFILE_SCHEMA}")
        return self.spark.read.parquet(self._data(v))

    def _commit(self, version: int, frame: DataFrame, applied: list[str]) -> None:
        frame.select(*self.keys, "ids", "tax").write.mode("overwrite").parquet(self._data(version))
        tmp = self._manifest(version) + ".tmp"
        write_marker(self.spark, tmp, json.dumps({"applied": sorted(applied)}))
        rename(self.spark, tmp, self._manifest(version))

    def initialize(self, profiles: DataFrame) -> None:
        """Store ``profiles`` as the first version if the store is empty."""
        if self.version() is None:
            self._commit(0, profiles, [])

    def apply(self, names: list[str], updates: DataFrame, folded: bool = False) -> bool:
        """Merge ``updates`` (profiles; ``folded`` if already one merged row per
        key) in under ``names`` as one new version; False, and nothing
        written, if any of the names was applied before."""
        done = self.applied()
        if set(names) & set(done):
            return False
        v = self.version()
        merged = apply_profiles(self.table(), updates, self.keys, folded)
        self._commit(0 if v is None else v + 1, merged, [*done, *names])
        return True

    def apply_day(self, day: str | dt.date, updates: DataFrame) -> bool:
        """Merge one day's profiles into the table once; False if already applied."""
        return self.apply([str(parse_day(day))], updates)


def _daily_profiles_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_profiles(inputs.daily_lines(spark, tables_dir), "day_id")


def _history_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_profiles(parsed_profiles(inputs.history_lines(spark, tables_dir)))


def upsert_daily_into_whole(
    spark: SparkSession, tables_dir: str, day: str | dt.date | None = None, store_root: str | None = None
) -> DataFrame:
    """The merged history after applying one stored day (default the latest)
    as an upsert; applying the same day again changes nothing."""
    daily = _daily_profiles_of(spark, tables_dir)
    day = latest_day(inputs.daily_lines(spark, tables_dir)) if day is None else parse_day(day)
    store = ProfileStore(spark, store_root or new_run_dir(spark, "profile-store"))
    store.initialize(_history_profiles(spark, tables_dir))
    store.apply_day(day, daily.where(F.col("day_id") == F.lit(day)).drop("day_id"))
    return store.table()


def rolling_snapshots(
    spark: SparkSession, root: str, start: DataFrame, daily: DataFrame, days: list[dt.date]
) -> DataFrame:
    """Merged snapshot after each of ``days``, oldest first, one folder per snapshot.

    Each step reads only its day of ``daily`` (``day_id, uid, ids, tax``); a day
    without profiles repeats the snapshot before it. A folder is named by its day
    and by a digest of all days replayed so far. A stopped run therefore resumes
    after the last finished day, a later run adds the days that are new, and a
    day that arrives late gives all days after it new snapshots.
    """
    snapshots = f"{root.rstrip('/')}/snapshots"
    previous, folders, replayed = start.select("uid", "ids", "tax"), [], hashlib.sha256()
    for day in sorted(days):
        replayed.update(str(day).encode())
        folder = f"{snapshots}/day_id={day}/replayed={replayed.hexdigest()[:16]}"
        if not exists(spark, f"{folder}/_SUCCESS"):
            updates = daily.where(F.col("day_id") == F.lit(day))
            apply_profiles(previous, updates).write.mode("overwrite").parquet(folder)
        previous = spark.read.parquet(folder)
        folders.append(folder)
    if not folders:
        return spark.createDataFrame([], f"day_id date, {PROFILE_SCHEMA}")
    found = spark.read.option("basePath", snapshots).parquet(*folders)
    return found.select(F.col("day_id").cast("date"), "uid", "ids", "tax")


def rolling_whole_snapshots(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replay the stored days one by one onto the history: ``day_id, uid, ids, tax``
    for the merged snapshot after each day, covering every user known so far."""
    root = (root or new_run_dir(spark, "rolling-snapshots")).rstrip("/")
    start_path = f"{root}/start"
    if not exists(spark, f"{start_path}/_SUCCESS"):
        _history_profiles(spark, tables_dir).write.mode("overwrite").parquet(start_path)
    days = [r.day_id for r in read_table(spark, tables_dir, PROFILE_DAILY).select("day_id").distinct().collect()]
    return rolling_snapshots(spark, root, spark.read.parquet(start_path), _daily_profiles_of(spark, tables_dir), days)
