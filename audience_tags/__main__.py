"""Command line for the file jobs, for ``spark-submit`` or ``python -m``.

Examples::

    spark-submit --py-files audience_tags.zip -m audience_tags daily \\
        --log /logs/day_id=2025-06-30 --day 2025-06-30 \\
        --rules /conf/tag_rules.txt --dict /conf/group_dict.txt --out /profiles/daily/2025-06-30
    python -m audience_tags export --mobile /t/mobile_tags.parquet --pc /t/pc_tags.parquet \\
        --date 2025-06-30 --mode incr --out /serving/2025-06-30
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans import daily, export, whole


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="audience_tags", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="job", required=True)

    d = sub.add_parser("daily", help="one day of the event log to profile lines")
    d.add_argument("--log", required=True)
    d.add_argument("--rules", required=True)
    d.add_argument("--dict", required=True)
    d.add_argument("--out", required=True)
    d.add_argument("--day")
    d.add_argument("--max-files", type=int, default=daily.DAILY_MAX_FILES)

    b = sub.add_parser("backfill", help="every day of the log to day_id=… folders")
    b.add_argument("--log", required=True)
    b.add_argument("--rules", required=True)
    b.add_argument("--dict", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--max-files", type=int, default=daily.DAILY_MAX_FILES)

    w = sub.add_parser("whole", help="merge stored profile folders into a new snapshot")
    w.add_argument("--profiles", nargs="+", required=True)
    w.add_argument("--out", required=True)
    w.add_argument("--max-files", type=int, default=whole.WHOLE_MAX_FILES)

    wl = sub.add_parser("whole-log", help="stored profiles plus every day of the log into a new snapshot")
    wl.add_argument("--profiles", nargs="+", required=True)
    wl.add_argument("--log", required=True)
    wl.add_argument("--rules", required=True)
    wl.add_argument("--dict", required=True)
    wl.add_argument("--out", required=True)
    wl.add_argument("--max-files", type=int, default=whole.WHOLE_MAX_FILES)

    i = sub.add_parser("increment", help="daily lines of users present in the merged profiles")
    i.add_argument("--whole", nargs="+", required=True)
    i.add_argument("--daily", nargs="+", required=True)
    i.add_argument("--out", required=True)
    i.add_argument("--max-files", type=int, default=whole.INCREMENT_MAX_FILES)

    e = sub.add_parser("export", help="serving command files for a date and mode")
    e.add_argument("--mobile", required=True, help="catalog table or Parquet path")
    e.add_argument("--pc", required=True, help="catalog table or Parquet path")
    e.add_argument("--date", required=True)
    e.add_argument("--mode", required=True)
    e.add_argument("--out", required=True)
    e.add_argument("--files-per-shard", type=int, help="default: from the day's row count")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"audience-tags-{args.job}").getOrCreate()
    if args.job == "daily":
        daily.run_daily_profile_job(spark, args.log, args.rules, args.dict, args.out, args.day, args.max_files)
    elif args.job == "backfill":
        daily.run_daily_backfill(spark, args.log, args.rules, args.dict, args.out, args.max_files)
    elif args.job == "whole":
        whole.run_whole_profile_job(spark, args.profiles, args.out, args.max_files)
    elif args.job == "whole-log":
        whole.run_whole_from_event_log(spark, args.profiles, args.log, args.rules, args.dict, args.out, args.max_files)
    elif args.job == "increment":
        whole.run_incremental_profile_job(spark, args.whole, args.daily, args.out, args.max_files)
    else:
        export.write_serving_export(
            spark, args.mobile, args.pc, args.date, args.mode, args.out, files_per_shard=args.files_per_shard
        )


if __name__ == "__main__":
    main()
