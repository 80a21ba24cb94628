"""Each job with a DuckDB statement of its result returns exactly that result
(as a multiset of rows, arrays compared as sets) on the odd tables and sf0.01."""

from collections import Counter

import duckdb
import pytest

from audience_tags.plans import daily, export, whole

TABLES = ["ua_log", "tag_rules", "group_dict", "profile_history", "profile_daily", "mobile_tags", "pc_tags"]

CASES = {
    "private_rule_table": (daily.private_rule_table, daily.PRIVATE_RULE_TABLE_SQL),
    "rule_key_conflicts": (daily.rule_key_conflicts, daily.RULE_KEY_CONFLICTS_SQL),
    "group_dict_entries": (daily.group_dict_entries, daily.GROUP_DICT_ENTRIES_SQL),
    "merged_group_dict": (daily.merged_group_dict, daily.MERGED_GROUP_DICT_SQL),
    "repeated_log_lines": (daily.repeated_log_lines, daily.REPEATED_LOG_LINES_SQL),
    "incremental_profile_job": (whole.incremental_profile_job, whole.INCREMENTAL_PROFILE_JOB_SQL),
    "profile_uid_conflicts": (whole.profile_uid_conflicts, whole.PROFILE_UID_CONFLICTS_SQL),
    "valid_mobile_devices": (export.valid_mobile_devices, export.VALID_MOBILE_DEVICES_SQL),
    "recent_mobile_devices": (export.recent_mobile_devices, export.RECENT_MOBILE_DEVICES_SQL),
    "mobile_credit_outliers": (export.mobile_credit_outliers, export.MOBILE_CREDIT_OUTLIERS_SQL),
    "mobile_rejected_rows": (export.mobile_rejected_rows, export.MOBILE_REJECTED_ROWS_SQL),
    "pc_valid_tags": (export.pc_valid_tags, export.PC_VALID_TAGS_SQL),
    "pc_rejected_tokens": (export.pc_rejected_tokens, export.PC_REJECTED_TOKENS_SQL),
    "pc_tag_sets": (export.pc_tag_sets, export.PC_TAG_SETS_SQL),
    "base62_tag_codes": (export.base62_tag_codes, export.BASE62_TAG_CODES_SQL),
    "mobile_incr_export": (export.mobile_incr_export, export.MOBILE_INCR_EXPORT_SQL),
    "mobile_whole_export": (export.mobile_whole_export, export.MOBILE_WHOLE_EXPORT_SQL),
    "pc_incr_export": (export.pc_incr_export, export.PC_INCR_EXPORT_SQL),
    "pc_whole_export": (export.pc_whole_export, export.PC_WHOLE_EXPORT_SQL),
    "serving_export_job": (export.serving_export_job, export.SERVING_EXPORT_JOB_SQL),
    "shard_load_report": (export.shard_load_report, export.SHARD_LOAD_REPORT_SQL),
    "pc_key_conflicts": (export.pc_key_conflicts, export.PC_KEY_CONFLICTS_SQL),
}


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(sorted((_norm(x) for x in v), key=repr))
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, scale, name):
    fn, sql = CASES[name]
    folder = f"{data_dir}/{scale}"
    df = fn(spark, folder)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    cols, want = _duck(folder, sql)
    assert cols == df.columns
    assert got == want
