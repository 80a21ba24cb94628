"""Spark jobs against the plain-Python versions over the odd tables (nulls,
repeated rows and keys, malformed lines)."""

import datetime as dt
from collections import Counter

import brute_force as B
import pyarrow.parquet as pq
import pytest

from audience_tags.plans import daily, export, whole

pytestmark = pytest.mark.usefixtures("spark")


def _rows(path, cols):
    t = pq.read_table(path, columns=cols).to_pylist()
    return [tuple(r[c] for c in cols) for r in t]


@pytest.fixture(scope="module")
def log(odd):
    return _rows(f"{odd}/ua_log.parquet", ["day_id", "line"])


@pytest.fixture(scope="module")
def rule_lines(odd):
    return [r[0] for r in _rows(f"{odd}/tag_rules.parquet", ["line"])]


@pytest.fixture(scope="module")
def dict_lines(odd):
    return [r[0] for r in _rows(f"{odd}/group_dict.parquet", ["line"])]


def test_event_fields(spark, odd, log):
    got = Counter(tuple(r) for r in daily.event_fields(spark, odd).collect())
    cols = ["day_id", "version", "type", "uid", "is_new", "sid", "session_id", "server_time", "url",
            "user_agent", "ip", "tid", "ms", "ref", "title", "bfs"]
    want = Counter(tuple(r[c] for c in cols) for r in B.event_fields(log))
    assert got == want


def test_bad_lines_complete_the_log(spark, odd, log):
    bad = Counter(tuple(r) for r in daily.bad_event_lines(spark, odd).collect())
    assert bad == Counter(B.bad_event_lines(log))
    good = daily.event_fields(spark, odd).count()
    empty = sum(1 for _, l in log if len(l) == 0)
    assert good + sum(bad.values()) + empty == len(log)


@pytest.mark.parametrize("path", ["uid", "others.title", "type"])
def test_events_with_string_field(spark, odd, log, path):
    got = Counter(tuple(r) for r in daily.events_with_string_field(spark, odd, path).collect())
    want = Counter()
    for d, l in log:
        obj = B.event_object(l)
        if obj is not None:
            v, found = B._at(obj, path)
            if found and isinstance(v, str):
                want[(d, l)] += 1
    assert got == want


def test_rule_table_and_conflicts(spark, odd, rule_lines):
    got = {r.key: r.rule_id for r in daily.private_rule_table(spark, odd).collect()}
    assert got == B.rule_table(rule_lines)
    ids = {}
    for line in rule_lines:
        p = line.split("\t")
        if len(p) >= 2 and p[0] and p[1]:
            ids.setdefault(p[0], set()).add(p[1])
    want = {k: (sorted(v), max(v)) for k, v in ids.items() if len(v) >= 2}
    got = {r.key: (r.rule_ids, r.kept) for r in daily.rule_key_conflicts(spark, odd).collect()}
    assert got == want


def test_dictionary(spark, odd, dict_lines):
    got = Counter(tuple(r) for r in daily.group_dict_entries(spark, odd).collect())
    assert got == Counter(B.dict_entries(dict_lines))
    merged = {r.key: sorted(r.tags) for r in daily.merged_group_dict(spark, odd).collect()}
    assert merged == {k: sorted(v) for k, v in B.merged_dict(dict_lines).items()}


def test_hits(spark, odd, log, rule_lines, dict_lines):
    def bag(df):
        return Counter(tuple(r) for r in df.collect())

    assert bag(daily.private_rule_hits(spark, odd)) == Counter(B.hits(log, rule_lines, dict_lines, public=False))
    assert bag(daily.public_dict_hits(spark, odd)) == Counter(B.hits(log, rule_lines, dict_lines, private=False))
    assert bag(daily.tag_hits(spark, odd)) == Counter(B.hits(log, rule_lines, dict_lines))


def _profile_map(rows, key):
    return {key(r): (sorted(r.ids), sorted((t.id, t.w, tuple(sorted(t.advs))) for t in r.tax)) for r in rows}


def test_backfill_and_daily_job(spark, odd, log, rule_lines, dict_lines):
    want = B.profiles_of_hits(B.hits(log, rule_lines, dict_lines))
    got = _profile_map(daily.daily_profile_backfill(spark, odd).collect(), lambda r: (r.day_id, r.uid))
    assert got == want
    last = max(d for d, _ in log)
    one = _profile_map(daily.daily_profile_job(spark, odd).collect(), lambda r: r.uid)
    assert one == {u: v for (d, u), v in want.items() if d == last}


def test_weights(spark, odd, log, rule_lines, dict_lines):
    acc = {}
    for d, u, i, a, w in B.hits(log, rule_lines, dict_lines):
        e = acc.setdefault((d, u, i), [0, set()])
        e[0] += w
        e[1].add(a)
    got = {(r.day_id, r.uid, r.id): (r.w, sorted(r.advs)) for r in daily.user_tag_weights(spark, odd).collect()}
    assert got == {k: (w, sorted(a)) for k, (w, a) in acc.items()}


def _stored(odd):
    hist = [("history", None, l) for (l,) in _rows(f"{odd}/profile_history.parquet", ["line"])]
    day = [("daily", d, l) for d, l in _rows(f"{odd}/profile_daily.parquet", ["day_id", "line"])]
    return hist + day


def test_parsed_and_bad_profiles(spark, odd):
    stored = _stored(odd)
    want_good = Counter()
    want_bad = Counter()
    for src, d, line in stored:
        p = B.parse_profile(line)
        if p is None:
            want_bad[(src, d, line)] += 1
        else:
            want_good[(src, d, p[0], tuple(p[1]), tuple(p[2]))] += 1
    got_good = Counter(
        (r.source, r.day_id, r.uid, tuple(r.ids), tuple((t.id, t.w, tuple(t.advs)) for t in r.tax))
        for r in whole.parsed_profiles(spark, odd).collect()
    )
    got_bad = Counter(tuple(r) for r in whole.bad_profile_lines(spark, odd).collect())
    assert got_bad == want_bad
    assert got_good == want_good


def test_whole_profiles(spark, odd):
    parsed = [B.parse_profile(l) for _, _, l in _stored(odd)]
    want = B.merge(p for p in parsed if p is not None)
    got = _profile_map(whole.whole_profile_job(spark, odd).collect(), lambda r: r.uid)
    assert got == want


def test_incremental_profile_job(spark, odd):
    hist = [l for (l,) in _rows(f"{odd}/profile_history.parquet", ["line"])]
    days = _rows(f"{odd}/profile_daily.parquet", ["day_id", "line"])
    last = max(d for d, _ in days)
    counts = Counter(l.split("\x01", 1)[0] for l in hist)
    want = Counter()
    for d, l in days:
        u = l.split("\x01", 1)[0]
        if d == last and counts[u]:
            want[(u, l)] += counts[u]
    got = Counter(tuple(r) for r in whole.incremental_profile_job(spark, odd).collect())
    assert got == want


@pytest.mark.parametrize("mode", ["incr", "whole"])
def test_exports(spark, odd, mode):
    mob = _rows(f"{odd}/mobile_tags.parquet", ["zuid", "tags", "updtime", "credit", "day_id"])
    pc = _rows(f"{odd}/pc_tags.parquet", ["uid", "tags", "updtime", "day_id"])
    day = max(r[4] for r in mob)
    fn_m = export.mobile_incr_export if mode == "incr" else export.mobile_whole_export
    fn_p = export.pc_incr_export if mode == "incr" else export.pc_whole_export
    got_m = fn_m(spark, odd).collect()
    assert Counter((r.key, r.ttl, r.value) for r in got_m) == Counter(B.mobile_commands(mob, day, mode))
    for r in got_m:
        assert r.kv == B.frame(r.key, r.ttl, r.value) and r.partition_id == B.shard(r.key)
    pday = max(r[3] for r in pc)
    got_p = fn_p(spark, odd).collect()
    assert Counter((r.key, r.ttl, r.value) for r in got_p) == Counter(B.pc_commands(pc, pday, mode))
    for r in got_p:
        assert r.kv == B.frame(r.key, r.ttl, r.value) and r.partition_id == B.shard(r.key)


def test_pc_tokens_split_exactly(spark, odd):
    pc = _rows(f"{odd}/pc_tags.parquet", ["uid", "tags", "updtime", "day_id"])
    valid, rejected = Counter(), Counter()
    for uid, tags, upd, day in pc:
        if not uid or not tags:
            continue
        for tok in tags.split(","):
            t = B.token_tag(tok)
            if t is None:
                rejected[(uid, upd, day, tok)] += 1
            else:
                valid[(uid, upd, day, t)] += 1
    assert Counter(tuple(r) for r in export.pc_valid_tags(spark, odd).collect()) == valid
    assert Counter(tuple(r) for r in export.pc_rejected_tokens(spark, odd).collect()) == rejected
    codes = {r.tag: r.code for r in export.base62_tag_codes(spark, odd).collect()}
    assert codes == {t: B.base62(t) for (_, _, _, t) in valid}


def _parsed_stored(odd):
    return [p for p in (B.parse_profile(l) for _, _, l in _stored(odd)) if p is not None]


def test_tax_entries_and_merged_parts(spark, odd):
    parsed = _parsed_stored(odd)
    entries = Counter((u, i, w, tuple(a)) for u, _, tax in parsed for i, w, a in tax)
    got = Counter((r.uid, r.id, r.w, tuple(r.advs)) for r in whole.profile_tax_entries(spark, odd).collect())
    assert got == entries
    merged = B.merge(parsed)
    weights = {(r.uid, r.id): (r.w, r.advs) for r in whole.merged_tag_weights(spark, odd).collect()}
    assert weights == {(u, i): (w, list(a)) for u, (_, tax) in merged.items() for i, w, a in tax}
    ids = {r.uid: r.ids for r in whole.merged_tag_ids(spark, odd).collect()}
    assert ids == {u: i for u, (i, _) in merged.items()}


def test_whole_from_log_and_its_stream(spark, odd, log, rule_lines, dict_lines):
    hits = B.hits(log, rule_lines, dict_lines)
    extra = [(u, [i], [(i, w, (a,))]) for _, u, i, a, w in hits]
    want = B.merge(_parsed_stored(odd) + extra)
    got = _profile_map(whole.whole_from_event_log(spark, odd).collect(), lambda r: r.uid)
    assert got == want
    from audience_tags.streaming import profiles as streams

    streamed = _profile_map(streams.stream_whole_profiles(spark, odd).collect(), lambda r: r.uid)
    assert streamed == want


def test_increment_from_log(spark, odd, log, rule_lines, dict_lines):
    last = max(d for d, _ in log)
    today = {u: v for (d, u), v in B.profiles_of_hits(B.hits(log, rule_lines, dict_lines)).items() if d == last}
    hist = Counter(l.split("\x01", 1)[0] for (l,) in _rows(f"{odd}/profile_history.parquet", ["line"]))
    want = Counter()
    for u, (ids, tax) in today.items():
        want[(u, tuple(ids), tuple(tax))] += hist[u]
    want = +want
    got = Counter(
        (r.uid, tuple(sorted(r.ids)), tuple(sorted((t.id, t.w, tuple(sorted(t.advs))) for t in r.tax)))
        for r in whole.increment_from_event_log(spark, odd).collect()
    )
    assert got == want


def test_canonical_lines_read_back(spark, odd):
    lines = whole.canonical_profile_lines(spark, odd)
    from audience_tags.operators import profiles as P

    back = _profile_map(P.parsed_profiles(lines.select("line")).collect(), lambda r: r.uid)
    assert back == _profile_map(whole.whole_profile_job(spark, odd).collect(), lambda r: r.uid)
    assert lines.where("uid <> split_part(line, '\\u0001', 1)").count() == 0


def test_audience_reach(spark, odd, log, rule_lines, dict_lines):
    per_user = {}
    for d, u, i, _, w in B.hits(log, rule_lines, dict_lines):
        per_user[(d, u, i)] = per_user.get((d, u, i), 0) + w
    want = {}
    for (d, _, i), w in per_user.items():
        users, hits = want.get((d, i), (0, 0))
        want[(d, i)] = (users + 1, hits + w)
    got = {(r.day_id, r.id): (r.users, r.hits) for r in daily.audience_reach(spark, odd).collect()}
    assert got == want


def test_packed_parser_output_unpacks_to_hits(spark, odd, log, rule_lines, dict_lines):
    from audience_tags.operators.tagging import parse_hits

    packed = daily.packed_parser_hits(spark, odd)
    assert packed.where("hits = ''").count() == 0
    got = Counter(tuple(r) for r in parse_hits(packed).collect())
    assert not Counter(B.hits(log, rule_lines, dict_lines)) - got


def test_every_rolling_snapshot(spark, odd):
    from audience_tags.plans import snapshots

    hist = [B.parse_profile(l) for (l,) in _rows(f"{odd}/profile_history.parquet", ["line"])]
    days = _rows(f"{odd}/profile_daily.parquet", ["day_id", "line"])
    got = {}
    for r in snapshots.rolling_whole_snapshots(spark, odd).collect():
        got.setdefault(r.day_id, {})[r.uid] = (
            sorted(r.ids), sorted((t.id, t.w, tuple(sorted(t.advs))) for t in r.tax)
        )
    assert sorted(got) == sorted({d for d, _ in days})
    for d in got:
        upto = [B.parse_profile(l) for dd, l in days if dd <= d]
        want = B.merge(p for p in hist + upto if p is not None)
        assert got[d] == want


def test_late_event_lines(spark, odd, log):
    import datetime as _dt

    want = Counter()
    for ev in B.event_fields(log):
        if ev["server_time"] is None:
            continue
        server_day = (_dt.datetime(1970, 1, 1) + _dt.timedelta(seconds=ev["server_time"])).date()
        if server_day < ev["day_id"]:
            want[(ev["day_id"], server_day, (ev["day_id"] - server_day).days, ev["uid"], ev["sid"])] += 1
    got = Counter(tuple(r) for r in daily.late_event_lines(spark, odd).collect())
    assert got == want and sum(want.values()) > 0
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert Counter(tuple(r) for r in daily.late_event_lines(spark, odd).collect()) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
