"""The event store, sessions and title report, compared with plain-Python versions."""

import datetime as dt
import random
import re
import unicodedata
from collections import Counter, defaultdict

import brute_force as B
import pytest
from pyspark.sql import functions as F

from audience_tags.operators.near_misses import dictionary_near_misses
from audience_tags.operators.sessions import browsing_sessions
from audience_tags.plans import daily, events
from audience_tags.sources.tables import read_table

EPOCH = dt.date(1970, 1, 1)


@pytest.fixture(scope="module")
def log(spark, odd):
    return [tuple(r) for r in read_table(spark, odd, "ua_log").select("day_id", "line").collect()]


def stored(log):
    days = defaultdict(list)
    for day, line in log:
        days[line].append(day)
    out = []
    for line, logged in days.items():
        for e in B.event_fields([(min(logged), line)]):
            t = e["server_time"]
            known = t is not None and -62135596800 <= t <= 253402300799
            out.append({"event_day": EPOCH + dt.timedelta(days=t // 86400) if known else None, "first_logged": min(logged), "copies": len(logged)} | e)
    return out


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_each_event_once(spark, odd, log):
    want = stored(log)
    got = events.event_store_job(spark, odd)
    assert rows(got) == Counter(tuple(e[c] for c in got.columns) for e in want)
    assert max(e["copies"] for e in want) > 1


def test_store_grows_by_day(spark, odd, log, scratch):
    days = sorted({d for d, _ in log})
    table = spark.createDataFrame(log, "day_id date, line string")
    order = [days[-1], *days[:-1], days[0]]
    for day in order[:4] + order[-1:]:
        table.where(F.col("day_id") == day).select("line").write.mode("overwrite").text(f"{scratch}/log/{day}")
        events.add_to_event_store(spark, f"{scratch}/log/{day}", f"{scratch}/store", day)
    added = [(d, line) for d, line in log if d in order[:4] + order[-1:] and not re.search("[\r\n]", line)]
    got = events.read_event_store(spark, f"{scratch}/store")
    assert rows(got) == Counter(tuple(e[c] for c in got.columns) for e in stored(added))
    assert rows(events.read_quarantine(spark, f"{scratch}/store")) == Counter(B.bad_event_lines(added))


def sessions(found, gap):
    users = defaultdict(list)
    for uid, t, url, sid in found:
        if uid and t is not None:
            users[uid].append((t, url, sid))
    out = {}
    for uid, seen in users.items():
        seen.sort()
        for k, (t, url, sid) in enumerate(seen):
            if k == 0 or t - seen[k - 1][0] > gap:
                start = t
                out[uid, start] = [t, 0, set(), set(), {u for x, u, _ in seen if x == t}]
            s = out[uid, start]
            s[0], s[1] = t, s[1] + 1
            s[2].add(url)
            s[3].add(sid)
    return out


def check_sessions(df, want):
    got = df.collect()
    assert {(r.uid, r.started): [r.ended, r.events, r.pages, set(r.sites)] for r in got} == {k: [v[0], v[1], len(v[2]), v[3]] for k, v in want.items()}
    assert len(got) == len(want) and all(r.entry_url in want[r.uid, r.started][4] for r in got)


def test_sessions_of_the_log(spark, odd, log):
    found = [(e["uid"], e["server_time"], e["url"], e["sid"]) for e in stored(log)]
    check_sessions(events.browsing_sessions(spark, odd), sessions(found, 1800))


def test_sessions_span_slices(spark):
    r = random.Random(3)
    found = [(r.choice("abc"), r.randrange(-3000, 3000), r.choice("xyz"), r.choice("pq")) for _ in range(300)]
    found += [("d", t, "x", "p") for t in range(0, 2000, 10)] + [("e", 0, "x", ""), ("e", 10, "y", ""), ("e", 21, "y", ""), ("", 1, "x", ""), ("f", None, "x", "")]
    table = spark.createDataFrame(found, "uid string, server_time long, url string, sid string")
    check_sessions(browsing_sessions(table, gap=10, slice_seconds=25), sessions(found, 10))
    assert browsing_sessions(table.limit(0)).count() == 0


SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def near_misses(found, keys):
    def form(text):
        return re.sub(SPACE, " ", unicodedata.normalize("NFC", text).lower()).strip(" ")

    forms, titles = defaultdict(set), defaultdict(list)
    for key in keys:
        forms[form(key)].add(key)
    for uid, title in found:
        titles[title].append(uid)
    return {
        t: (forms[form(t)], len(uids), len(set(uids))) for t, uids in titles.items() if t not in keys and form(t) and form(t) in forms
    }


def test_titles_near_a_key(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    keys = {r.key for r in daily.merged_group_dict(spark, tables).collect()}
    want = near_misses([(e.uid, e.title) for e in daily.event_fields(spark, tables).collect()], keys)
    assert want
    assert {r.title: (set(r["keys"]), r.events, r.users) for r in events.dictionary_near_misses(spark, tables).collect()} == want


def test_forms_of_titles(spark):
    found = [("u", t) for t in ["café", "CAFÉ", "café", "ca fé", "　Big\xa0\x85 Title ", "big\x1ctitle", " ", "", "I", "ı"]] + [("u", "CAFÉ"), ("", "CAFÉ")]
    keys = ["café", "big title", "BIG TITLE", "i", "", "  "]
    table = spark.createDataFrame(found, "uid string, title string")
    got = dictionary_near_misses(table, spark.createDataFrame([(k,) for k in keys], "key string")).collect()
    assert {r.title: (set(r["keys"]), r.events, r.users) for r in got} == near_misses(found, set(keys))
    assert len(got) == 4
