"""Physical plans: lookups are broadcast, day filters reach the scan, and
no job evaluates Python per row."""

import re

import pytest

from audience_tags.plans import daily, export, whole

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_daily_job_broadcasts_and_prunes(spark, odd, capsys):
    plan = _plan(daily.daily_profile_job(spark, odd), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert re.search(r"PushedFilters: \[.*EqualTo\(day_id,", plan)
    assert "ReadSchema: struct<day_id:date,line:string>" in plan


@pytest.mark.parametrize("fn", [export.mobile_incr_export, export.pc_whole_export, export.recent_mobile_devices])
def test_exports_read_one_day(spark, odd, capsys, fn):
    assert re.search(r"PushedFilters: \[.*EqualTo\(day_id,", _plan(fn(spark, odd), capsys))


JOBS = [
    daily.event_fields, daily.tag_hits, daily.daily_profile_backfill, daily.audience_reach,
    whole.parsed_profiles, whole.whole_profile_job, whole.whole_from_event_log, whole.increment_from_event_log,
    export.serving_export_job, export.pc_tag_sets, export.shard_load_report,
]


@pytest.mark.parametrize("fn", JOBS, ids=lambda f: f.__name__)
def test_no_python_per_row(spark, odd, capsys, fn):
    assert not PYTHON_NODES.search(_plan(fn(spark, odd), capsys))
