"""Audience reports and the state of the serving store, compared with plain-Python versions."""

import datetime as dt
from collections import Counter
from itertools import combinations
from math import sqrt

import brute_force as B
import pytest

from audience_tags.operators.audiences import audience_overlap, lookalikes
from audience_tags.plans import audiences, daily, export, whole
from audience_tags.sources.tables import read_table, table_path

SETS = "uid string, ids array<string>"


def overlaps(sets):
    users, shared = Counter(), Counter()
    for ids in sets.values():
        users.update(ids)
        shared.update(combinations(sorted(ids), 2))
    return {(a, b): (users[a], users[b], n, n / (users[a] + users[b] - n)) for (a, b), n in shared.items()}


def scores(sets, wanted):
    out = {}
    for a in wanted:
        members = [ids for ids in sets.values() if a in ids]
        p = {t: n / len(members) for t, n in Counter(t for ids in members for t in ids if t != a).items()}
        length = sqrt(sum(x * x for x in p.values()))
        for uid, ids in sets.items():
            both = [p[t] for t in ids if t in p]
            if a not in ids and both:
                out[a, uid] = (len(both), pytest.approx(sum(both) / length / sqrt(len(ids))))
    return out


@pytest.fixture(scope="module")
def sets(spark, odd):
    return {r.uid: set(r.ids) for r in whole.merged_tag_ids(spark, odd).collect()}


def test_overlap(spark, odd, sets):
    got = audiences.audience_overlap(spark, odd).collect()
    assert {(r.id_a, r.id_b): tuple(r)[2:] for r in got} == overlaps(sets)
    assert len(got) == len(overlaps(sets)) > 0


def test_overlap_of_large_sets(spark):
    made = {"u": {f"t{k}" for k in range(600)}, "v": {"t1", "t599", "x"}, "w": {"x"}, "": set()}
    got = audience_overlap(spark.createDataFrame([(u, sorted(i)) for u, i in made.items()], SETS)).collect()
    assert {(r.id_a, r.id_b): tuple(r)[2:] for r in got} == overlaps(made)


def test_lookalikes(spark, odd, sets):
    wanted = {r.rule_id for r in daily.private_rule_table(spark, odd).collect()}
    got = audiences.lookalike_audience_job(spark, odd).collect()
    assert {(r.audience, r.uid): (r.shared_tags, r.score) for r in got} == scores(sets, wanted)
    assert len(got) == len(scores(sets, wanted)) > 0


def test_audiences_without_likeness(spark):
    made = {"m": ["a"], "n": ["b", "c"], "o": ["c"], "p": []}
    frames = spark.createDataFrame(list(made.items()), SETS), spark.createDataFrame([("a",), ("b",), ("z",)], "audience string")
    assert [tuple(r) for r in lookalikes(*frames).collect()] == [("b", "o", 1, 1.0)]


def replay(mobile, pc, day):
    held = {}
    for d in sorted({r[-1] for r in [*mobile, *pc]}):
        for platform, ttl, found in (("mobile", 45, B.mobile_commands(mobile, d, "incr")), ("pc", 30, B.pc_commands(pc, d, "incr"))):
            values = {}
            for key, _, value in found if d <= day else []:
                values.setdefault(key, set()).add(value)
            held |= {(platform, key): (B.shard(key), v, len(v), d, d + dt.timedelta(days=ttl)) for key, v in values.items()}
    return {k: v for k, v in held.items() if v[-1] > day}


def check_state(df, want):
    got = df.collect()
    assert {(r.platform, r.key): (r.partition_id, r.commands, r.loaded_on, r.expires_on) for r in got} == {k: (v[0], *v[2:]) for k, v in want.items()}
    assert len(got) == len(want) and all(r.value in want[r.platform, r.key][1] for r in got)


def test_serving_state(spark, odd, scratch):
    tables = [table_path(odd, name) for name in ("mobile_tags", "pc_tags")]
    mobile = [tuple(r) for r in read_table(spark, odd, "mobile_tags").select("zuid", "tags", "updtime", "credit", "day_id").collect()]
    pc = [tuple(r) for r in read_table(spark, odd, "pc_tags").select("uid", "tags", "updtime", "day_id").collect()]
    days = sorted({r[-1] for r in [*mobile, *pc]})
    check_state(export.serving_store_state(spark, odd), replay(mobile, pc, days[-1]))
    far = days[len(days) // 2] + dt.timedelta(days=30)
    check_state(export.serving_store_state(spark, odd, far), replay(mobile, pc, far))
    early = days[len(days) // 2]
    export.run_serving_state_update(spark, *tables, str(early), f"{scratch}/a")
    check_state(spark.read.parquet(f"{scratch}/a"), replay(mobile, pc, early))
    for since, source, out in [(early, "a", "b"), (early, "b", "c")]:
        export.run_serving_state_update(spark, *tables, str(days[-1]), f"{scratch}/{out}", f"{scratch}/{source}", str(since))
        check_state(spark.read.parquet(f"{scratch}/{out}"), replay(mobile, pc, days[-1]))
