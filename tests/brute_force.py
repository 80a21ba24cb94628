"""Plain-Python versions of the jobs, written independently of the Spark code
and straight from their rules, for comparing results on small inputs."""

from __future__ import annotations

import datetime as dt
import json
import re
import zlib
from collections import Counter, defaultdict

ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


class _Invalid(Exception):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Invalid("repeated key")
    return dict(pairs)


def _bad_constant(name):
    raise _Invalid(name)


def strict_loads(text):
    """One JSON value with only white space around it, no repeated keys."""
    try:
        return json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_bad_constant)
    except (ValueError, _Invalid, RecursionError):
        raise _Invalid(text) from None


def event_object(line):
    if line is None or len(line) == 0:
        return None
    try:
        v = strict_loads(line)
    except _Invalid:
        return None
    return v if isinstance(v, dict) else None


def _at(obj, path):
    cur = obj
    for key in path.split("."):
        if not isinstance(cur, dict) or key not in cur:
            return None, False
        cur = cur[key]
    return cur, True


def get_string(obj, path):
    v, _ = _at(obj, path)
    return v if isinstance(v, str) else ""


def get_int(obj, path):
    v, _ = _at(obj, path)
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**63) <= v < 2**63 else None


STRING_FIELDS = {
    "version": "version", "uid": "uid", "sid": "sid", "session_id": "sessionid", "url": "url",
    "user_agent": "userAgent", "ip": "ip", "tid": "others.tid", "ms": "others.ms", "ref": "others.ref",
    "title": "others.title", "bfs": "others.bfs",
}
INT_FIELDS = {"type": "type", "is_new": "isNew", "server_time": "serverTime"}


def event_fields(log_rows):
    out = []
    for day, line in log_rows:
        obj = event_object(line)
        if obj is None:
            continue
        row = {"day_id": day}
        row.update({c: get_string(obj, p) for c, p in STRING_FIELDS.items()})
        row.update({c: get_int(obj, p) for c, p in INT_FIELDS.items()})
        out.append(row)
    return out


def bad_event_lines(log_rows):
    return [(d, l) for d, l in log_rows if l is not None and len(l) > 0 and event_object(l) is None]


def rule_table(lines):
    best = {}
    for line in lines:
        parts = line.split("\t")
        if len(parts) < 2 or parts[0] == "" or parts[1] == "":
            continue
        k, r = parts[0], parts[1]
        if k not in best or r > best[k]:
            best[k] = r
    return best


def dict_entries(lines):
    out = []
    for line in lines:
        t = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", line)
        if t == "":
            continue
        parts = t.split("\t")
        if len(parts) < 2:
            continue
        key = parts[0].replace("+", " ")
        out.extend((key, tag) for tag in parts[1:])
    return out


def merged_dict(lines):
    d = defaultdict(set)
    for k, t in dict_entries(lines):
        d[k].add(t)
    return d


def hits(log_rows, rule_lines, dict_lines, private=True, public=True):
    rules = rule_table(rule_lines)
    dictionary = merged_dict(dict_lines)
    out = []
    for ev in event_fields(log_rows):
        if private and ev["sid"] in rules:
            out.append((ev["day_id"], ev["uid"], rules[ev["sid"]], ev["sid"], 1))
        if public and ev["title"] in dictionary:
            out.extend((ev["day_id"], ev["uid"], tag, ev["sid"], 1) for tag in dictionary[ev["title"]])
    return out


def profiles_of_hits(hit_rows, by_day=True):
    acc = defaultdict(lambda: defaultdict(lambda: [0, set()]))
    for day, uid, id_, adv, w in hit_rows:
        key = (day, uid) if by_day else uid
        acc[key][id_][0] += w
        acc[key][id_][1].add(adv)
    return {
        k: (sorted(tags), sorted((tag, w, tuple(sorted(advs))) for tag, (w, advs) in tags.items()))
        for k, tags in acc.items()
    }


WEIGHT_TEXT = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def _weight(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, str):
        if not WEIGHT_TEXT.fullmatch(v):
            return None
        w = int(v.split(".")[0])
    elif isinstance(v, int):
        w = v
    elif isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")):
            return None
        w = int(v)
    else:
        return None
    return w if -(2**31) <= w < 2**31 else None


def parse_profile(line):
    """(uid, ids, tax) or None; tax entries are (id, w, advs)."""
    fields = line.split("\x01")
    if len(fields) < 3:
        return None
    try:
        obj = json.loads(fields[2], object_pairs_hook=_no_dupes, parse_constant=_bad_constant)
    except (ValueError, _Invalid, RecursionError):
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("tax"), list):
        return None
    tax = []
    for e in obj["tax"]:
        if not isinstance(e, dict) or not {"id", "w", "advs"} <= set(e):
            return None
        i = e["id"]
        if isinstance(i, bool) or not isinstance(i, (str, int)):
            return None
        w = _weight(e["w"])
        advs = e["advs"]
        if w is None or not isinstance(advs, list) or not all(isinstance(a, str) for a in advs):
            return None
        tax.append((str(i), w, tuple(advs)))
    ids = [x for x in fields[1].split("\x03") if x != ""]
    return fields[0], ids, tax


def merge(profiles):
    """profiles: iterable of (uid, ids, tax) → uid → (sorted ids, sorted tax)."""
    ids = defaultdict(set)
    tax = defaultdict(lambda: defaultdict(lambda: [0, set()]))
    seen = set()
    for uid, i, t in profiles:
        seen.add(uid)
        ids[uid].update(i)
        for id_, w, advs in t:
            tax[uid][id_][0] += w
            tax[uid][id_][1].update(advs)
    return {
        u: (sorted(ids[u]), sorted((k, w, tuple(sorted(a))) for k, (w, a) in tax[u].items()))
        for u in seen
    }


def base62(n, alphabet=ALPHABET):
    s = ""
    while True:
        n, r = divmod(n, 62)
        s = alphabet[r] + s
        if n == 0:
            return s


TOKEN = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?")


def token_tag(tok):
    if not TOKEN.fullmatch(tok):
        return None
    v = int(tok.split(".")[0])
    return v if 1 <= v <= 2**31 - 1 else None


def frame(key, ttl, value):
    parts = ["*4", "$5", "setex"]
    for p in (key, str(ttl), value):
        parts += [f"${len(p.encode())}", p]
    return "\r\n".join(parts)


def shard(key, n=10):
    return zlib.crc32(key.encode()) % n


def mobile_commands(rows, day, mode):
    out = set()
    for zuid, tags, updtime, credit, day_id in rows:
        if day_id != day or zuid is None or len(zuid) != 32 or tags is None or len(tags) < 1:
            continue
        if mode == "whole":
            if updtime is None or not updtime > day - dt.timedelta(days=30):
                continue
            if credit is None or not (credit < 50 or credit > 97):
                continue
        out.add((zuid, 3888000, ",".join(t for t in tags if t is not None)))
    return out


def pc_commands(rows, day, mode):
    groups = defaultdict(set)
    for uid, tags, updtime, day_id in rows:
        if day_id != day or not uid or not tags:
            continue
        if mode == "whole" and (updtime is None or not updtime > day - dt.timedelta(days=30)):
            continue
        for tok in tags.split(","):
            t = token_tag(tok)
            if t is not None:
                groups[(uid, updtime if mode == "whole" else None)].add(t)
    out = set()
    for (uid, upd), tags in groups.items():
        ttl = 2592000 if mode == "incr" else (30 - (day - upd).days) * 86400
        out.add((uid, ttl, ",".join(base62(t) for t in sorted(tags))))
    return out


def counter(rows):
    return Counter(rows)
