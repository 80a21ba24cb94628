"""Properties over generated inputs: merging is order-free and counts repeats,
reading inverts rendering, and the code and token rules agree with plain
Python on many values at once."""

import brute_force as B
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from audience_tags.operators import profiles as P
from audience_tags.operators import serving as S

PROFILE_TYPE = "uid string, ids array<string>, tax array<struct<w:bigint,id:string,advs:array<string>>>"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.sampled_from(["1", "2", "30", "100022", "", "x y", "店"])
sites = st.sampled_from(["s", "t", "", "a\"b", "店"])
entry = st.tuples(st.integers(-(2**31), 2**31 - 1), ids, st.lists(sites, max_size=3))
profile = st.tuples(st.sampled_from(["u", "v", "", "U"]), st.lists(ids, max_size=3), st.lists(entry, max_size=4))
# Weights small enough that sums over a generated set stay within 32 bits,
# the range a stored line may hold.
small_entry = st.tuples(st.integers(-(2**24), 2**24), ids, st.lists(sites, max_size=3))
small_profile = st.tuples(st.sampled_from(["u", "v", "", "U"]), st.lists(ids, max_size=3), st.lists(small_entry, max_size=4))


def _as_set(df):
    return sorted((r.uid, tuple(r.ids), tuple((t.id, t.w, tuple(t.advs)) for t in r.tax)) for r in df.collect())


def _brute(rows):
    merged = B.merge((u, i, [(e[1], e[0], e[2]) for e in t]) for u, i, t in rows)
    return sorted((u, tuple(i), tuple(t)) for u, (i, t) in merged.items())


@SETTINGS
@given(st.lists(profile, min_size=1, max_size=12), st.randoms())
def test_merge_is_order_free(spark, rows, rnd):
    df = spark.createDataFrame(rows, PROFILE_TYPE)
    whole = P.merge_profiles(df)
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    cut = len(shuffled) // 2
    left = P.merge_profiles(spark.createDataFrame(shuffled[:cut], PROFILE_TYPE)) if cut else None
    right = spark.createDataFrame(shuffled[cut:], PROFILE_TYPE).repartition(3)
    stepwise = P.merge_profiles(left, right) if left is not None else P.merge_profiles(right)
    assert _as_set(whole) == _as_set(stepwise) == _brute(rows)


@SETTINGS
@given(st.lists(small_profile, min_size=1, max_size=12))
def test_reading_inverts_rendering(spark, rows):
    merged = P.merge_profiles(spark.createDataFrame(rows, PROFILE_TYPE))
    back = P.parsed_profiles(P.render_profiles(merged).select("line"))
    # The id field cannot carry an empty id; everything else comes back.
    expect = [(u, tuple(i for i in ids_ if i), tax) for u, ids_, tax in _as_set(merged)]
    assert _as_set(back) == sorted(expect)


token = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,12}(\.[0-9]{0,3})?", fullmatch=True),
    st.text(alphabet="0123456789+-. eExN", max_size=8),
)


@SETTINGS
@given(st.lists(token, min_size=1, max_size=40))
def test_tokens_match_plain_python(spark, toks):
    df = spark.createDataFrame([(t,) for t in toks], "t string")
    got = [r[0] for r in df.select(S.token_tag(F.col("t"))).collect()]
    assert got == [B.token_tag(t) for t in toks]


@SETTINGS
@given(st.lists(profile, min_size=1, max_size=10), st.lists(profile, min_size=1, max_size=10), st.integers(0, 30))
def test_applying_a_day_equals_merging_all(spark, stored, day, hot_copies):
    from audience_tags.operators.profiles import apply_profiles

    table = P.merge_profiles(spark.createDataFrame(stored, PROFILE_TYPE))
    # One user holding many of the day's rows.
    day_rows = day + [day[0]] * hot_copies
    updates = spark.createDataFrame(day_rows, PROFILE_TYPE)
    assert _as_set(apply_profiles(table, updates)) == _brute(stored + day_rows)


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n"), max_size=12)
command = st.tuples(text, st.integers(0, 10**9), text)


@SETTINGS
@given(st.lists(st.tuples(command, st.sampled_from(["", "junk", "*4\r\n", "$9\r\n"])), min_size=1, max_size=15))
def test_command_checker_counts_frames_exactly(spark, items):
    import gzip
    import tempfile
    from pathlib import Path

    from audience_tags.plans.export import check_command_files

    # Frames and junk made up for the test; the folder says shard 3.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = Path(root, "platform=pc", "partition_id=3")
    folder.mkdir(parents=True)
    data = "".join(B.frame(k, t, v) + "\r\n" + junk for (k, t, v), junk in items).encode()
    folder.joinpath("part-0.txt.gz").write_bytes(gzip.compress(data))
    row = check_command_files(spark, root).first()
    bad = sum(len(junk.encode()) for _, junk in items)
    misplaced = sum(1 for (k, _, _), _ in items if B.shard(k) != 3)
    assert (row.frames, row.bad_bytes, row.misplaced) == (len(items), bad, misplaced)


json_value = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-(2**70), 2**70), st.text(max_size=6)),
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)),
    max_leaves=6,
)
event_like = st.dictionaries(st.sampled_from(["uid", "sid", "type", "others", "Uid"]), json_value, max_size=4)
edges = st.sampled_from(["", " ", "\t", "\r\n", "x", "}", "]", "{}", ",1]", "] {}", "]", "[", '"'])


@SETTINGS
@given(st.lists(st.tuples(event_like, edges, edges, st.booleans()), min_size=1, max_size=25))
def test_event_validity_matches_strict_json(spark, cases):
    import datetime as dt
    import json

    from audience_tags.operators.events import bad_event_lines, extract_event_fields

    lines = []
    for obj, before, after, repeat_key in cases:
        text = json.dumps(obj, ensure_ascii=False)
        if repeat_key and obj:
            # A made-up line that repeats its first key.
            key = json.dumps(next(iter(obj)), ensure_ascii=False)
            text = text[:-1] + ", " + key + ": 1}"
        lines.append(before + text + after)
    log = spark.createDataFrame([(dt.date(2024, 1, 1), l) for l in lines], "day_id date, line string")
    got_bad = sorted(r.line for r in bad_event_lines(log).collect())
    want_bad = sorted(l for l in lines if l and B.event_object(l) is None)
    assert got_bad == want_bad
    uids = sorted(r.uid for r in extract_event_fields(log).collect())
    assert uids == sorted(B.get_string(B.event_object(l), "uid") for l in lines if B.event_object(l) is not None)


weight = st.one_of(
    st.integers(-(2**33), 2**33),
    st.floats(-1e10, 1e10, allow_nan=False),
    st.from_regex(r"[+-]?[0-9]{1,11}(\.[0-9]{1,3})?", fullmatch=True),
    st.sampled_from(["abc", "", " 1", "1.", "1e3", None, True]),
)
tax_id = st.one_of(st.text(max_size=4), st.integers(-5, 10**20), st.sampled_from([1.5, None, True]))
sites_list = st.one_of(st.lists(st.text(max_size=3), max_size=3), st.just([1, "a"]), st.just("s"))
tax_entry = st.fixed_dictionaries({"w": weight, "id": tax_id, "advs": sites_list})


@SETTINGS
@given(st.lists(st.tuples(st.text(max_size=3), st.lists(tax_entry, max_size=3), st.booleans()), min_size=1, max_size=20))
def test_profile_parsing_matches_plain_python(spark, cases):
    import json

    lines = []
    for uid, entries, drop_field in cases:
        uid = uid.replace("\x01", "")
        body = json.dumps({"tax": entries}, ensure_ascii=False)
        if drop_field and entries:
            # A made-up entry missing its sites.
            body = body.replace('"advs"', '"sites"', 1)
        lines.append(f"{uid}\x01a\x03\x03b\x01{body}")
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = sorted(
        (r.uid, tuple(r.ids), tuple((t.id, t.w, tuple(t.advs)) for t in r.tax)) for r in P.parsed_profiles(df).collect()
    )
    want = sorted(
        (p[0], tuple(p[1]), tuple(p[2])) for p in (B.parse_profile(l) for l in lines) if p is not None
    )
    assert got == want
    assert P.bad_profile_lines(df).count() == len(lines) - len(want)
