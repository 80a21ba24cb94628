"""Jobs that read and write files: round trips, reruns, refusals, recovery."""

import datetime as dt
import gzip
import os
from collections import Counter
from pathlib import Path

import brute_force as B
import pytest
from pyspark.sql import functions as F

from audience_tags.operators import profiles as P
from audience_tags.operators.lookups import merged_group_dict, private_rule_table
from audience_tags.operators.serving import TAG_TOKEN
from audience_tags.plans import daily, export, inputs, migration, snapshots, whole
from audience_tags.sources.tables import read_lines, read_profiles, table_path
from audience_tags.streaming import profiles as streams


def _files(folder, suffix=".gz"):
    return sorted(p for p in Path(folder).rglob(f"*{suffix}"))


def _profile_set(df, stored=False):
    """Profiles as comparable tuples; ``stored`` drops empty ids, which the
    stored line format cannot carry in its id field."""
    return sorted(
        (r.uid, tuple(i for i in r.ids if i or not stored), tuple((t.id, t.w, tuple(t.advs)) for t in r.tax))
        for r in df.collect()
    )


def test_daily_job_writes_readable_lines(spark, odd, scratch):
    out = f"{scratch}/daily"
    args = (table_path(odd, "ua_log"), table_path(odd, "tag_rules"), table_path(odd, "group_dict"), out)
    daily.run_daily_profile_job(spark, *args, max_files=5)
    first = {p.name: gzip.decompress(p.read_bytes()) for p in _files(out)}
    assert 0 < len(first) <= 5
    back = P.parsed_profiles(read_lines(spark, out, "text"))
    assert _profile_set(back) == _profile_set(daily.daily_profile_job(spark, odd), stored=True)
    daily.run_daily_profile_job(spark, *args, max_files=5)
    assert sorted(gzip.decompress(p.read_bytes()) for p in _files(out)) == sorted(first.values())


def test_outputs_may_not_overlap_inputs(spark, odd, scratch):
    with pytest.raises(ValueError):
        daily.run_daily_profile_job(
            spark, f"{scratch}/log", table_path(odd, "tag_rules"), table_path(odd, "group_dict"), f"{scratch}/log/out"
        )
    with pytest.raises(ValueError):
        whole.run_whole_profile_job(spark, [f"{scratch}/a/day=1"], f"{scratch}/a")


def test_backfill_rerun_replaces_days(spark, odd, scratch):
    out = f"{scratch}/backfill"
    args = (table_path(odd, "ua_log"), table_path(odd, "tag_rules"), table_path(odd, "group_dict"), out)
    daily.run_daily_backfill(spark, *args, max_files=2)
    daily.run_daily_backfill(spark, *args, max_files=2)
    days = sorted(p.name for p in Path(out).iterdir() if p.name.startswith("day_id="))
    assert len(days) == daily.daily_profile_backfill(spark, odd).select("day_id").distinct().count()
    lines = spark.read.text(out).count()
    assert lines == daily.daily_profile_backfill(spark, odd).count()


def test_whole_and_increment_jobs(spark, odd, scratch):
    hist, day_tbl = table_path(odd, "profile_history"), table_path(odd, "profile_daily")
    whole.run_whole_profile_job(spark, [hist, day_tbl], f"{scratch}/whole", max_files=3)
    back = P.parsed_profiles(read_lines(spark, f"{scratch}/whole", "text"))
    assert _profile_set(back) == _profile_set(whole.whole_profile_job(spark, odd))
    last = spark.read.parquet(day_tbl).agg(F.max("day_id")).first()[0]
    spark.read.parquet(day_tbl).where(F.col("day_id") == last).select("line").write.text(f"{scratch}/day")
    whole.run_incremental_profile_job(spark, [hist], [f"{scratch}/day"], f"{scratch}/incr", max_files=2)
    got = Counter(r.value for r in spark.read.text(f"{scratch}/incr").collect())
    assert got == Counter(r.line for r in whole.incremental_profile_job(spark, odd).collect())


def test_serving_files_check_out(spark, odd, scratch):
    out = f"{scratch}/export"
    stale = Path(out, "platform=pc", "partition_id=99")
    stale.mkdir(parents=True)
    (stale / "old.txt.gz").write_bytes(gzip.compress(b"stale"))
    mob, pc = table_path(odd, "mobile_tags"), table_path(odd, "pc_tags")
    day = str(spark.read.parquet(mob).agg(F.max("day_id")).first()[0])
    export.write_serving_export(spark, mob, pc, day, "whole", out, files_per_shard=2)
    assert not stale.exists()
    report = {(r.platform, r.partition_id): r for r in export.shard_load_report(spark, odd, day, "whole").collect()}
    check = {(r.platform, r.partition_id): r for r in export.check_command_files(spark, out).collect()}
    assert set(check) == set(report)
    for k, r in check.items():
        assert (r.frames, r.bad_bytes, r.misplaced) == (report[k].commands, 0, 0)
        size = sum(len(gzip.decompress(p.read_bytes())) for p in _files(f"{out}/platform={k[0]}/partition_id={k[1]}"))
        assert size == report[k].bytes
    def contents():
        by_folder = {}
        for f in _files(out):
            by_folder.setdefault(str(f.parent.relative_to(out)), []).append(gzip.decompress(f.read_bytes()))
        return {k: sorted(v) for k, v in by_folder.items()}

    first = contents()
    export.write_serving_export(spark, mob, pc, day, "whole", out, files_per_shard=2)
    assert contents() == first
    with pytest.raises(ValueError):
        export.write_serving_export(spark, mob, pc, day, "full", out)


def test_corrupted_command_file_is_reported(spark, scratch):
    folder = Path(scratch, "cmds", "platform=pc", "partition_id=2")
    folder.mkdir(parents=True)
    good = "*4\r\n$5\r\nsetex\r\n$2\r\nu1\r\n$7\r\n2592000\r\n$3\r\n7,A\r\n"
    wrong_shard = "*4\r\n$5\r\nsetex\r\n$2\r\nu2\r\n$1\r\n5\r\n$1\r\nx\r\n"
    # Damaged bytes made up for the test: junk, a short length and a cut frame.
    junk = "junk"
    short = "*4\r\n$5\r\nsetex\r\n$3\r\nu1\r\n$1\r\n5\r\n$1\r\nx\r\n"
    cut = "*4\r\n$5\r\nsetex\r\n$2\r\nu1\r\n$1"
    data = (good + junk + wrong_shard + short + good + cut).encode()
    (folder / "part.txt.gz").write_bytes(gzip.compress(data))
    row = export.check_command_files(spark, f"{scratch}/cmds").first()
    assert (row.frames, row.misplaced) == (3, 1)
    assert row.bad_bytes == len(junk) + len(short.encode()) + len(cut.encode())


def test_profile_store_applies_a_day_once(spark, odd, scratch):
    root = f"{scratch}/store"
    a = snapshots.upsert_daily_into_whole(spark, odd, store_root=root)
    before = _profile_set(a)
    store = snapshots.ProfileStore(spark, root)
    assert store.version() == 1 and len(store.applied()) == 1
    again = snapshots.upsert_daily_into_whole(spark, odd, store_root=root)
    assert _profile_set(again) == before and store.version() == 1
    # A version written without its manifest is invisible.
    a.write.parquet(f"{root}/v000002")
    assert store.version() == 1
    history = P.merge_profiles(P.parsed_profiles(spark.read.parquet(table_path(odd, "profile_history"))))
    day_lines = spark.read.parquet(table_path(odd, "profile_daily"))
    last = day_lines.agg(F.max("day_id")).first()[0]
    todays = P.parsed_profiles(day_lines.where(F.col("day_id") == last).select("line"))
    assert before == _profile_set(P.merge_profiles(history, todays))


def test_rolling_snapshots_resume_and_end_at_whole(spark, odd, scratch):
    root = f"{scratch}/rolling"
    full = snapshots.rolling_whole_snapshots(spark, odd, root=root)
    days = sorted(r[0] for r in full.select("day_id").distinct().collect())
    last = full.where(F.col("day_id") == days[-1]).drop("day_id")
    assert _profile_set(last) == _profile_set(whole.whole_profile_job(spark, odd))
    stamp = {p: p.stat().st_mtime_ns for p in Path(root, "snapshots").rglob("*.parquet")}
    again = snapshots.rolling_whole_snapshots(spark, odd, root=root)
    assert {p: p.stat().st_mtime_ns for p in Path(root, "snapshots").rglob("*.parquet")} == stamp
    assert again.count() == full.count()


def test_stream_restart_counts_each_row_once(spark, odd, scratch):
    log = spark.read.parquet(table_path(odd, "ua_log"))
    days = sorted(r[0] for r in log.select("day_id").distinct().collect())
    src = f"{scratch}/log"
    half = len(days) // 2
    log.where(F.col("day_id") <= days[half]).repartition(3).write.parquet(src)
    run = f"{scratch}/stream"
    rules = private_rule_table(read_lines(spark, table_path(odd, "tag_rules")))
    dictionary = merged_group_dict(read_lines(spark, table_path(odd, "group_dict")))
    store = snapshots.ProfileStore(spark, f"{run}/profiles", ("day_id", "uid"))

    def run_once():
        q = streams.start_hit_stream(spark, src, rules, dictionary, f"{run}/hits", f"{run}/cp", max_files_per_trigger=1)
        q.awaitTermination()

    def key(df):
        return sorted((r.day_id, r.uid, tuple(r.ids), tuple((t.id, t.w, tuple(t.advs)) for t in r.tax)) for r in df.collect())

    run_once()
    assert streams.compact_hits(spark, f"{run}/hits", store) > 0
    log.where(F.col("day_id") > days[half]).repartition(3).write.mode("append").parquet(src)
    run_once()
    run_once()
    want = key(daily.daily_profile_backfill(spark, odd))
    # Stored profiles plus the hits committed since the last compaction.
    assert key(streams.current_profiles(spark, f"{run}/hits", store)) == want
    assert streams.compact_hits(spark, f"{run}/hits", store) > 0
    assert streams.compact_hits(spark, f"{run}/hits", store) == 0
    assert key(store.table()) == want
    assert os.path.isdir(f"{run}/cp/offsets")


def test_daily_job_reads_a_text_day_folder(spark, scratch):
    folder = Path(scratch, "log", "day_id=2024-01-30")
    folder.mkdir(parents=True)
    # Made-up log lines for the test, including a broken one and an empty one.
    folder.joinpath("part-0.txt").write_text(
        '{"uid":"u1","sid":"s","others":{"title":"red hat"}}\n'
        '{"uid":"u1","sid":"t","others":{"title":"red hat"}}\n'
        '{"uid":"u2",\n'
        "\n"
    )
    rules = Path(scratch, "rules.txt")
    rules.write_text("s\t100\n")
    words = Path(scratch, "dict.txt")
    words.write_text("red+hat\t7\t8\n")
    out = f"{scratch}/out"
    daily.run_daily_profile_job(spark, str(folder), str(rules), str(words), out, day="2024-01-30", max_files=2)
    lines = [gzip.decompress(p.read_bytes()).decode() for p in _files(out)]
    text = "".join(lines).strip().split("\n")
    assert text == ['u1\x01100\x037\x038\x01{"tax":[{"w":1,"id":"100","advs":["s"]},{"w":2,"id":"7","advs":["s","t"]},{"w":2,"id":"8","advs":["s","t"]}]}']


def test_integer_ids_of_any_length(spark):
    ids = ["1" * 40, "-" + "2" * 25, "9223372036854775808", "5"]
    line = 'u\x01\x01{{"tax":[{{"w":1,"id":{},"advs":[]}}]}}'
    lines = [line.format(i) for i in [*ids, "12345678901234567890.0", "1e30", "1.0"]]
    found = P.parsed_profiles(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert sorted(r.tax[0].id for r in found) == sorted(ids)


def test_line_breaks_are_no_part_of_numbers(spark):
    tokens = spark.createDataFrame([("7",), ("7\n",)], "t string")
    assert [r[0] for r in tokens.select(F.col("t").rlike(TAG_TOKEN)).collect()] == [True, False]


def test_snapshots_cover_invalid_new_and_late_days(spark, scratch):
    line = 'u{0}\x017\x01{{"tax":[{{"w":1,"id":"7","advs":["s"]}}]}}'
    spark.createDataFrame([(line.format(0),)], "line string").write.parquet(table_path(scratch, "profile_history"))

    def users_after(*new_lines):
        rows = [(dt.date(2024, 1, day), text) for day, text in new_lines]
        spark.createDataFrame(rows, "day_id date, line string").write.mode("append").parquet(table_path(scratch, "profile_daily"))
        found = {}
        for r in snapshots.rolling_whole_snapshots(spark, scratch, f"{scratch}/rolling").collect():
            found.setdefault(r.day_id.day, set()).add(r.uid)
        return found

    # The line of day 4 is broken on purpose.
    assert users_after((2, line.format(2)), (4, "broken")) == {2: {"u0", "u2"}, 4: {"u0", "u2"}}
    assert users_after((5, line.format(5))) == {2: {"u0", "u2"}, 4: {"u0", "u2"}, 5: {"u0", "u2", "u5"}}
    late = users_after((3, line.format(3)))
    assert late == {2: {"u0", "u2"}, 3: {"u0", "u2", "u3"}, 4: {"u0", "u2", "u3"}, 5: {"u0", "u2", "u3", "u5"}}


def test_backfill_empties_days_that_lost_their_profiles(spark, scratch):
    # Made-up log lines; the second log no longer has a tagged event on day 2.
    def log(name, site):
        rows = [(dt.date(2024, 1, 1), '{"uid":"u","sid":"s"}'), (dt.date(2024, 1, 2), f'{{"uid":"u","sid":"{site}"}}')]
        spark.createDataFrame(rows, "day_id date, line string").write.parquet(f"{scratch}/{name}")
        return f"{scratch}/{name}"

    for name, text in (("rules", "s\t100\n"), ("words", "title\t7\n")):
        Path(scratch, name).write_text(text)
    lookups_and_out = [f"{scratch}/rules", f"{scratch}/words", f"{scratch}/out"]
    daily.run_daily_backfill(spark, log("before", "s"), *lookups_and_out)

    def days():
        return sorted(r.day_id.day for r in spark.read.text(f"{scratch}/out").collect())

    assert days() == [1, 2]
    daily.run_daily_backfill(spark, log("after", "x"), *lookups_and_out)
    assert days() == [1]


def test_export_takes_named_tables_and_tags_with_line_breaks(spark, scratch):
    day = dt.date(2024, 1, 1)
    mobile = [("a" * 32, ["1\r\n2", "é"], day, 10.0, day)]
    spark.createDataFrame(mobile, "zuid string, tags array<string>, updtime date, credit double, day_id date").write.parquet(
        f"{scratch}/mobile"
    )
    spark.sql(f"CREATE TABLE named_mobile_tags USING parquet LOCATION '{scratch}/mobile'")
    spark.createDataFrame([("u", "7", day, day)], "uid string, tags string, updtime date, day_id date").createOrReplaceTempView("named_pc_tags")
    try:
        with pytest.raises(ValueError):
            export.write_serving_export(spark, "named_mobile_tags", "named_pc_tags", "2024-01-01", "incr", f"{scratch}/mobile/out")
        export.write_serving_export(spark, "named_mobile_tags", "named_pc_tags", "2024-01-01", "incr", f"{scratch}/full")
        export.write_serving_export(spark, "named_mobile_tags", "named_pc_tags", "2024-01-02", "incr", f"{scratch}/none")
    finally:
        spark.sql("DROP TABLE named_mobile_tags")
    found = export.check_command_files(spark, f"{scratch}/full").collect()
    assert sorted((r.platform, r.frames, r.bad_bytes, r.misplaced) for r in found) == [("mobile", 1, 0, 0), ("pc", 1, 0, 0)]
    assert export.check_command_files(spark, f"{scratch}/none").collect() == []


def test_migration_accounts_for_every_line(spark, odd, scratch):
    for _ in range(2):
        account = migration.profile_store_migration(spark, odd, f"{scratch}/typed").collect()
    want = {}
    for r in inputs.stored_profile_lines(spark, odd).collect():
        row = want.setdefault((r.source, r.day_id), [0, 0, set(), 0, 0])
        profile = B.parse_profile(r.line)
        row[profile is None] += 1
        if profile:
            row[2].add(profile[0])
            row[3] += len(profile[2])
            row[4] += sum(w for _, w, _ in profile[2])
    assert {(r.source, r.day_id): list(r)[2:] for r in account} == {k: [*v[:2], len(v[2]), *v[3:]] for k, v in want.items()}
    assert sum(r.rejects for r in account) == whole.bad_profile_lines(spark, odd).count() > 0

    # A typed history merges with days that are still text.
    typed = spark.read.parquet(f"{scratch}/typed/profiles")
    typed.where("source = 'history'").write.parquet(f"{scratch}/history")
    inputs.daily_lines(spark, odd).select("line").write.text(f"{scratch}/days")
    merged = P.merge_profiles(read_profiles(spark, [f"{scratch}/history", f"{scratch}/days"]))
    same = whole.whole_profile_job(spark, odd)
    assert sorted(map(str, merged.collect())) == sorted(map(str, same.collect()))
