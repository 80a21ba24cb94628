"""Tagging by rules on event fields, compared with a plain-Python version."""

import re
from collections import Counter
from decimal import Decimal

import brute_force as bf
import pytest
from pyspark.sql import functions as F

from audience_tags.functions.weights import truncated_weight
from audience_tags.operators import event_rules
from audience_tags.operators.event_parser import packed_event_hits, parse_events
from audience_tags.operators.tagging import parse_hits
from audience_tags.plans import daily
from audience_tags.sources.tables import read_table

EVENT = "day_id date, uid string, sid string, url string, title string, ref string, user_agent string"
RULE = "rule_id string, field string, match string, value string, weight string"


def weight(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    w = int(Decimal(text))
    return w if -(2**31) <= w < 2**31 else None


def rule_hits(events, rules):
    checks = {"equals": str.__eq__, "prefix": str.startswith, "contains": str.__contains__}
    out = Counter()
    for r in rules:
        w = weight(r.weight)
        if r.match in checks and r.field in event_rules.FIELDS and r.value and r.rule_id and w is not None:
            out.update((e["day_id"], e["uid"], r.rule_id, e["sid"], w) for e in events if checks[r.match](e[r.field], r.value))
    return out


def test_weights(spark):
    texts = [".5", "1e1", "+4", "-1", "2.0", "5.", ".", "", "x", "1e", "NaN", " 1", "1\n", None, "2147483647.99999999999999999999"]
    texts += ["2147483648", "-2147483648.9", "0.99999999999999999999", "1E+2", "000123e-2", "0x1", "1.2.3", "١"]
    far = {"1e400": None, "1e-400": 0, "0e99999999999999999999": 0, "12345e-99999999999999999999": 0, "1e99999999999999999999": None}
    rows = spark.createDataFrame([(t,) for t in [*texts, *far]], "t string").select("t", truncated_weight(F.col("t")).alias("w")).collect()
    assert {r.t: r.w for r in rows} == {t: weight(t) for t in texts} | far


@pytest.mark.parametrize("folder, known_keys", [("odd", 0), ("sf0.001", event_rules.KNOWN_KEYS)])
def test_whole_tables(spark, data_dir, folder, known_keys, monkeypatch):
    monkeypatch.setattr(event_rules, "KNOWN_KEYS", known_keys)
    tables = f"{data_dir}/{folder}"
    events = bf.event_fields([tuple(r) for r in read_table(spark, tables, "ua_log").select("day_id", "line").collect()])
    want = rule_hits(events, read_table(spark, tables, "event_rules").collect())
    assert want
    want.update(tuple(r) for r in daily.tag_hits(spark, tables).collect())
    assert Counter(tuple(r) for r in daily.ua_parser_tagging(spark, tables).collect()) == want
    packed = daily.packed_parser_hits(spark, tables)
    assert Counter(tuple(r) for r in parse_hits(packed).collect()) == want


def test_special_characters_and_repeats(spark):
    """All events and rules are made up."""
    long = "x" * 5000 + "needle" + "😀y"
    rows = [("u", "s", "http://a.example/100%_.*[\\", "Big Title", "", long)] * 3 + [("v", "", "http", "a😀b", "é", "")]
    events = spark.createDataFrame(rows, "uid string, sid string, url string, title string, ref string, user_agent string")
    events = events.select(F.lit("2025-06-01").cast("date").alias("day_id"), "*")
    rules = [("1", "url", "contains", v, "1") for v in ["%", "_.*", "[\\", "100%_.*[\\", "a.e", "axe"]]
    rules += [("2", "user_agent", "contains", "needle", "0.5"), ("2", "user_agent", "contains", "needle", "0.5"), ("3", "user_agent", "contains", "😀", "7")]
    rules += [("4", "title", "prefix", v, "2") for v in ["B", "Big Title", "Big Title ", "big", "a😀"]] + [("5", "ref", "equals", "é", "1e1"), ("6", "ref", "equals", "é", "1")]
    none = spark.createDataFrame([], "key string, rule_id string"), spark.createDataFrame([], "key string, tags array<string>")
    table = spark.createDataFrame(rules, RULE)
    want = rule_hits([r.asDict() for r in events.collect()], table.collect())
    assert Counter(tuple(r) for r in parse_events(events, *none, table).collect()) == want
    packed = packed_event_hits(events, *none, table).collect()
    assert Counter(r.uid for r in packed) == {"u": 3, "v": 1}
    assert packed_event_hits(events, *none, table.limit(0)).count() == 0
