"""Reports compared with plain-Python versions over whole tables."""

import datetime as dt
from collections import defaultdict

from audience_tags.plans import daily, export


def test_tag_coverage(spark, odd):
    rules = {r.key for r in daily.private_rule_table(spark, odd).withColumnRenamed("site", "key").collect()}
    titles = {r.key for r in daily.merged_group_dict(spark, odd).collect()}
    want = defaultdict(lambda: [0, 0, 0, 0, set(), set()])
    for e in daily.event_fields(spark, odd).collect():
        by_rule, by_dict = e.sid in rules, e.title in titles
        for sid in (e.sid, None):
            row = want[e.day_id, sid]
            for i, counts in enumerate((True, by_rule, by_dict, by_rule or by_dict)):
                row[i] += counts
            row[4].add(e.uid)
            if by_rule or by_dict:
                row[5].add(e.uid)
    got = {(r.day_id, r.sid): list(r)[2:] for r in daily.tag_coverage_report(spark, odd).collect()}
    assert got == {k: [*v[:4], len(v[4]), len(v[5])] for k, v in want.items()}
    assert any(row[3] for row in got.values())


def test_tag_membership(spark, odd):
    days = defaultdict(set)
    for r in export.valid_mobile_devices(spark, odd).collect():
        for tag in r.tags:
            if tag is not None:
                days["mobile", r.zuid, tag].add(r.day_id)
    for r in export.pc_valid_tags(spark, odd).collect():
        days["pc", r.uid, str(r.tag)].add(r.day_id)
    one = dt.timedelta(days=1)
    want = set()
    for carrier, found in days.items():
        for first in (d for d in found if d - one not in found):
            last = first
            while last + one in found:
                last += one
            want.add((*carrier, first, last))
    got = [tuple(r) for r in export.tag_membership_history(spark, odd).collect()]
    assert len(got) == len(want) and set(got) == want
