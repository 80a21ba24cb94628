"""The command line runs the file jobs and refuses bad arguments before writing."""

import gzip
from pathlib import Path

import pytest

from audience_tags.__main__ import main
from audience_tags.sources.tables import table_path


def test_daily_and_export_from_the_command_line(spark, odd, scratch):
    out = f"{scratch}/daily"
    main(["daily", "--log", table_path(odd, "ua_log"), "--rules", table_path(odd, "tag_rules"),
          "--dict", table_path(odd, "group_dict"), "--out", out, "--max-files", "3"])
    files = list(Path(out).glob("*.gz"))
    assert 0 < len(files) <= 3 and all(gzip.decompress(f.read_bytes()) for f in files)
    mob, pc = table_path(odd, "mobile_tags"), table_path(odd, "pc_tags")
    main(["export", "--mobile", mob, "--pc", pc, "--date", "2025-06-30", "--mode", "Incr", "--out", f"{scratch}/srv"])
    assert {p.name for p in Path(scratch, "srv").iterdir() if p.is_dir()} == {"platform=mobile", "platform=pc"}
    with pytest.raises(ValueError):
        main(["export", "--mobile", mob, "--pc", pc, "--date", "2025-6-30", "--mode", "incr", "--out", f"{scratch}/bad"])
    assert not Path(scratch, "bad").exists()


def test_whole_from_log_on_the_command_line(spark, odd, scratch):
    from audience_tags.operators.profiles import parsed_profiles
    from audience_tags.plans import whole
    from audience_tags.sources.tables import read_lines

    out = f"{scratch}/whole"
    main(["whole-log", "--profiles", table_path(odd, "profile_history"), table_path(odd, "profile_daily"),
          "--log", table_path(odd, "ua_log"), "--rules", table_path(odd, "tag_rules"),
          "--dict", table_path(odd, "group_dict"), "--out", out, "--max-files", "4"])
    back = parsed_profiles(read_lines(spark, out, "text"))

    def tax(df):
        return sorted((r.uid, tuple((t.id, t.w, tuple(t.advs)) for t in r.tax)) for r in df.collect())

    assert tax(back) == tax(whole.whole_from_event_log(spark, odd))
