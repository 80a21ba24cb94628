"""Profiles maintained while log lines stream in.

The stream turns each arriving log row into its tag hits (the same parse
and broadcast lookups as the batch jobs) and appends them to a Parquet hit
table through Spark's file sink. The sink's commit log plus the source
offsets in the checkpoint make every log row count exactly once across
restarts. Compaction folds committed hit files into a versioned profile
store (per day and user, or per user starting from the merged history),
recording the files it folded in the same commit. Because merging is
associative, the current profiles are the store plus the hits committed
since; rows for a day keep changing as late lines of that day arrive, and
nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.lookups import merged_group_dict, private_rule_table
from ..operators.profiles import apply_profiles, profiles_from_hits
from ..operators.tagging import tag_events
from ..plans import inputs
from ..plans.snapshots import ProfileStore
from ..plans.whole import whole_profile_job
from ..sources.files import exists, is_file, new_run_dir
from ..sources.tables import EVENT_LOG, GROUP_DICT, TAG_RULES, is_small_scan, read_lines, table_path

LOG_SCHEMA = "day_id date, line string"
HIT_SCHEMA = "day_id date, uid string, id string, adv string, w bigint"


def start_hit_stream(
    spark: SparkSession,
    log_path: str,
    rules: DataFrame,
    dictionary: DataFrame,
    out_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    spread: bool | None = None,
) -> StreamingQuery:
    """Stream the Parquet log under ``log_path`` into the hit table ``out_path``.

    ``available_now`` processes what is there and stops (a scheduled run);
    otherwise the query keeps running and picks up new log files. ``spread``
    reshuffles each micro-batch over all cores before parsing; by default it
    is on only when the source, as it stands, is a small scan (few splits),
    so a large backlog is never shuffled just to add tasks.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    glob = None
    if is_file(spark, log_path):
        # A file source watches a folder; a single-file table is watched
        # through its folder, restricted to that file's name.
        log_path, glob = log_path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(log_path)
    if spread is None:
        static = spark.read.schema(LOG_SCHEMA)
        if glob:
            static = static.option("pathGlobFilter", glob)
        spread = is_small_scan(static.parquet(log_path))
    if spread:
        log = log.repartition(spark.sparkContext.defaultParallelism)
    hits = tag_events(inputs.tagging_events(log), rules, dictionary)
    writer = (
        hits.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_path)


def committed_hit_files(spark: SparkSession, hits_path: str) -> list[str]:
    """Files the hit stream has committed (read through the sink's log)."""
    if not exists(spark, f"{hits_path}/_spark_metadata"):
        return []
    return sorted(spark.read.schema(HIT_SCHEMA).parquet(hits_path).inputFiles())


def _read_hits(spark: SparkSession, files: list[str]) -> DataFrame:
    return spark.read.schema(HIT_SCHEMA).parquet(*files)


def compact_hits(spark: SparkSession, hits_path: str, store: ProfileStore) -> int:
    """Fold the committed hit files not yet in ``store`` into a new version of
    it; returns how many files were folded. The files folded are recorded in
    the same commit, so a rerun after a stop folds each file exactly once."""
    folded = set(store.applied())
    new = [f for f in committed_hit_files(spark, hits_path) if f not in folded]
    if new:
        store.apply(new, profiles_from_hits(_read_hits(spark, new), store.keys), folded=True)
    return len(new)


def current_profiles(spark: SparkSession, hits_path: str, store: ProfileStore) -> DataFrame:
    """The stored profiles with every committed hit not yet folded merged in.

    Reads grow with the stored table plus the hits since the last
    compaction, not with the whole history of the stream.
    """
    folded = set(store.applied())
    new = [f for f in committed_hit_files(spark, hits_path) if f not in folded]
    if not new:
        return store.table()
    new_profiles = profiles_from_hits(_read_hits(spark, new), store.keys)
    return apply_profiles(store.table(), new_profiles, store.keys, folded=True)


def _lookups(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    rules = private_rule_table(read_lines(spark, table_path(tables_dir, TAG_RULES)))
    dictionary = merged_group_dict(read_lines(spark, table_path(tables_dir, GROUP_DICT)))
    return rules, dictionary


def _run_stream(spark: SparkSession, tables_dir: str, run_dir: str) -> str:
    rules, dictionary = _lookups(spark, tables_dir)
    hits = f"{run_dir}/hits"
    query = start_hit_stream(spark, table_path(tables_dir, EVENT_LOG), rules, dictionary, hits, f"{run_dir}/checkpoint")
    query.awaitTermination()
    return hits


def stream_daily_profiles(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the log stream over all available rows, fold its hits into the
    stored daily profiles, and return them (one row per day and user)."""
    run_dir = run_dir or new_run_dir(spark, "stream-daily")
    hits = _run_stream(spark, tables_dir, run_dir)
    store = ProfileStore(spark, f"{run_dir}/profiles", ("day_id", "uid"))
    compact_hits(spark, hits, store)
    return current_profiles(spark, hits, store)


def stream_whole_profiles(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Start from the stored merged profiles, stream the log in, fold its hits
    into the merged profiles and return them (one row per user)."""
    run_dir = run_dir or new_run_dir(spark, "stream-whole")
    store = ProfileStore(spark, f"{run_dir}/profiles", ("uid",))
    store.initialize(whole_profile_job(spark, tables_dir))
    hits = _run_stream(spark, tables_dir, run_dir)
    compact_hits(spark, hits, store)
    return current_profiles(spark, hits, store)
