"""Traffic reports and profile commands, compared with plain-Python versions."""

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict
from urllib.parse import unquote_to_bytes

import brute_force as B
import pytest
from pyspark.sql import functions as F

from audience_tags.operators.search_terms import search_terms
from audience_tags.operators.traffic import click_rates, user_retention
from audience_tags.plans import daily, export, profile_serving, traffic, whole
from audience_tags.sources.tables import read_table

EPOCH = dt.date(1970, 1, 1)


@pytest.fixture(scope="module")
def log(spark, odd):
    return [tuple(r) for r in read_table(spark, odd, "ua_log").select("day_id", "line").collect()]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def retention(events):
    days = defaultdict(set)
    for sid, uid, day in events:
        if uid and day is not None:
            days[sid, uid].add(day)
            days[None, uid].add(day)
    users, returned = Counter(), Counter()
    for (sid, _), seen in days.items():
        users[sid, min(seen)] += 1
        returned.update((sid, min(seen), (d - min(seen)).days) for d in seen)
    return Counter((*key, users[key[:2]], n) for key, n in returned.items())


def rates(events, span):
    times = defaultdict(list)
    for uid, t in events:
        if uid and t is not None:
            times[uid].append(t)
    out = Counter()
    for uid, own in times.items():
        peak, start = max((sum(s <= t < s + span for t in own), -s) for s in set(own))
        hours = defaultdict(set)
        for t in own:
            hours[t // 86400].add(t // 3600)
        out[uid, len(own), peak, -start, max(map(len, hours.values()))] += 1
    return out


def test_retention(spark, odd, log):
    day = lambda t: EPOCH + dt.timedelta(days=t // 86400) if t is not None and -62135596800 <= t <= 253402300799 else None
    events = [(e["sid"], e["uid"], day(e["server_time"])) for e in B.event_fields(log)]
    found = traffic.user_retention_report(spark, odd)
    assert rows(found) == retention(events)
    assert found.where("days_later = 0 and users <> returned").count() == 0
    assert user_retention(spark.createDataFrame([], "sid string, uid string, event_day date")).count() == 0


def test_click_rates(spark, odd, log):
    events = [(e["uid"], e["server_time"]) for line in {line for _, line in log} for e in B.event_fields([(EPOCH, line)])]
    assert rows(traffic.invalid_traffic_report(spark, odd)) == rates(events, 60)
    # Made-up times around midnight, before 1970, and at the ends of 64 bits.
    times = [86390, 86399, 86400, 86400, 86449, 86450, -1, 0, 5, -86401, -86400, 2**63 - 1, -(2**63)]
    made_up = [("u", t) for t in times] + [("", 1), ("v", None), ("w", 7)]
    table = spark.createDataFrame(made_up, "uid string, server_time long")
    for span in (1, 60, 86400):
        assert rows(click_rates(table, span)) == rates(made_up, span)
    assert click_rates(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        click_rates(table, 0)


def plain(text):
    return re.sub("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+", " ", unicodedata.normalize("NFC", text).lower()).strip(" ")


def terms_of(url, name):
    query = url.split("#")[0].partition("?")[2]
    for part in query.split("&"):
        if part.startswith(name + "="):
            term = part[len(name) + 1 :].replace("+", " ")
            if not re.search("%(?![0-9A-Fa-f]{2})", term):
                try:
                    term = unquote_to_bytes(term).decode()
                except UnicodeDecodeError:
                    pass
            yield plain(term)


def searched(events, keys, name="q"):
    tags, found = defaultdict(set), defaultdict(list)
    for key, own in keys:
        tags[plain(key)].update(own)
    for uid, sid, url in events:
        for term in set(terms_of(url, name)) - {""}:
            found[term].append((uid, sid))
    return Counter((t, len(e), len({u for u, _ in e}), len({s for _, s in e}), len(tags.get(t, ()))) for t, e in found.items())


def test_search_terms(spark, odd, log):
    keys = [(r.key, r.tags) for r in daily.merged_group_dict(spark, odd).collect()]
    events = [(e["uid"], e["sid"], e["url"]) for e in B.event_fields(log)]
    assert rows(traffic.search_term_report(spark, odd)) == searched(events, keys)
    # Made-up addresses with broken and odd encodings.
    queries = ["q=Red+Shoes", "q=red%20%20shoes&q=RED+shoes", "x=1&q=%C3%A9", "q=e%CC%81", "q=%E9", "q=%zz+a", "q=%", "q=%+1a", "q=%EF%BF%BD", "q=%ef%bf%bd%E9", "q=\ufffd+b", "Q=no", "qq=no", "q=", "q", "q=a=b?c", "q=+%09"]
    made_up = [(f"u{i % 3}", f"s{i % 2}", f"http://x.example/p?{q}") for i, q in enumerate(queries)]
    made_up += [("u", "s", "http://x.example/#?q=no"), ("u", "s", ""), ("u", "s", "?q=red shoes#&q=no")]
    table = spark.createDataFrame(made_up, "uid string, sid string, url string")
    dictionary = spark.createDataFrame([("red shoes", ["1", "2"]), ("Red  Shoes", ["2", "3"])], "key string, tags array<string>")
    assert rows(search_terms(table, dictionary)) == searched(made_up, [tuple(r) for r in dictionary.collect()])
    assert search_terms(table.limit(0), dictionary).count() == 0


def test_profile_commands(spark, odd, scratch):
    """One command for each user with a valid tag whose last day is recent enough."""
    ids = {r.uid: {t for t in r.ids} for r in whole.whole_from_event_log(spark, odd).collect()}
    last = defaultdict(lambda: dt.date.min)
    seen = daily.tag_hits(spark, odd).select("uid", "day_id").union(whole.parsed_profiles(spark, odd).where("source = 'daily'").select("uid", "day_id"))
    for uid, day in seen.distinct().collect():
        last[uid] = max(last[uid], day)
    day = max(r.day_id for r in read_table(spark, odd, "ua_log").select("day_id").distinct().collect())
    table = [(u, ",".join(own), last[u], day) for u, own in ids.items() if last[u] > dt.date.min]
    expected = export.S.pc_commands(spark.createDataFrame(table, "uid string, tags string, updtime date, day_id date"), day, "whole")
    found = profile_serving.profile_serving_job(spark, odd)
    assert found.count() == found.select("key").distinct().count() > 0
    assert rows(found) == rows(expected)

    profile_serving.run_profile_serving_job(spark, odd, f"{scratch}/tags", f"{scratch}/commands")
    profile_serving.run_profile_serving_job(spark, odd, f"{scratch}/tags", f"{scratch}/commands")
    assert spark.read.parquet(f"{scratch}/tags").columns == ["uid", "tags", "updtime", "day_id"]
    checked = export.check_command_files(spark, f"{scratch}/commands")
    sums = checked.agg(F.sum("frames"), F.sum("bad_bytes"), F.sum("misplaced")).first()
    assert tuple(sums) == (found.count(), 0, 0)
